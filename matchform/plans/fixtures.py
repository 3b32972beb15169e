"""Fixture jobs: the current version of each match, the clean fixture, team rows.

The fixture feed delivers several versions of a match (scheduled, played,
corrected, sometimes months late and repeated). Every fixture analysis
starts from the current version: per match id, the row with the latest
``updated``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators.dedup import latest_per_key
from matchform.sources.readers import Feeds
from matchform.sources.schemas import FIXTURE_COLUMNS
from matchform.sources.storage import store_and_reload, table_path, write_table

CLEAN_FIXTURE_COLUMNS = (
    "comp_id", "year", "round", "date", "time", "region", "venue", "hteam", "ateam",
    "hscore", "ascore", "hdiff", "is_grand_final", "is_final", "home_win", "away_win", "id",
)


def current_fixture(feed: DataFrame) -> DataFrame:
    """Per match id, the version with the greatest ``updated``; delivery order is irrelevant."""
    return latest_per_key(feed, ["id"], "updated")


def played(current: DataFrame) -> DataFrame:
    """Played matches: complete and both scores present."""
    return current.where(
        (F.col("complete") == 100) & F.col("hscore").isNotNull() & F.col("ascore").isNotNull()
    )


def venue_lookup(venues: DataFrame) -> DataFrame:
    """``venue -> region`` as a join side."""
    return venues.select(F.col("venue").alias("_venue"), F.col("region").alias("region")).dropDuplicates(["_venue"])


def with_region(df: DataFrame, venues: DataFrame, venue_col: str = "venue") -> DataFrame:
    """Adds ``region`` by exact venue text (case and spaces matter); unknown gives null."""
    lk = venue_lookup(venues)
    return df.join(lk, df[venue_col] == lk["_venue"], "left").drop("_venue")


def clean_fixtures(current: DataFrame, venues: DataFrame) -> DataFrame:
    """The clean fixture: date, time, region, margin and win flags per current match."""
    return with_region(current, venues).select(
        "comp_id", "year", "round",
        C.match_date("localtime").alias("date"),
        C.match_time("localtime").alias("time"),
        "region", "venue", "hteam", "ateam", "hscore", "ascore",
        (F.col("hscore") - F.col("ascore")).alias("hdiff"),
        "is_grand_final", "is_final",
        C.win_flag("hscore", "ascore").alias("home_win"),
        C.win_flag("ascore", "hscore").alias("away_win"),
        "id",
    )


def team_rows(fixture: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each match as a home row and an away row, with the team's and opponent's scores.

    One ``inline`` over a two-element array: a single scan, no shuffle.
    """
    keep = ("id", "comp_id", "year", "round", "localtime", "venue", "complete",
            "is_final", "is_grand_final") + tuple(extra)

    def side(name, team, opp, gf, ga, bf, ba, pf, pa):
        return F.struct(
            F.lit(name).alias("side"), F.col(team).alias("team"), F.col(opp).alias("opponent"),
            F.col(gf).alias("goals_for"), F.col(ga).alias("goals_against"),
            F.col(bf).alias("behinds_for"), F.col(ba).alias("behinds_against"),
            F.col(pf).alias("points_for"), F.col(pa).alias("points_against"),
        )

    sides = F.array(
        side("home", "hteam", "ateam", "hgoals", "agoals", "hbehinds", "abehinds", "hscore", "ascore"),
        side("away", "ateam", "hteam", "agoals", "hgoals", "abehinds", "hbehinds", "ascore", "hscore"),
    )
    return fixture.select(*keep, F.inline(sides))


def team_match_rows(current: DataFrame) -> DataFrame:
    """One row per team per current match with scores for and against and the win flag."""
    return team_rows(current).select(
        "id", "comp_id", "year", "round", C.match_date("localtime").alias("date"),
        "team", "opponent", "side", "goals_for", "goals_against", "points_for", "points_against",
        C.win_flag("points_for", "points_against").alias("won"),
    )


def team_match_history(clean: DataFrame, comp_id: int, team: str) -> DataFrame:
    """Every clean fixture of ``team`` (exact name) in competition ``comp_id``, home or away."""
    return clean.where(
        (F.col("comp_id") == F.lit(comp_id))
        & ((F.col("hteam") == F.lit(team)) | (F.col("ateam") == F.lit(team)))
    )


INVALID_REASONS = (
    "bad_localtime", "same_team", "missing_score", "early_score", "score_mismatch", "unknown_venue",
)


def invalid_fixture_rows(current: DataFrame, venues: DataFrame) -> DataFrame:
    """One row per (match, failed check) of the current fixture; passing matches give nothing."""
    lk = venues.select(F.col("venue").alias("_known")).distinct()
    df = current.join(lk, current["venue"] == lk["_known"], "left")
    scores = ["hgoals", "hbehinds", "hscore", "agoals", "abehinds", "ascore"]
    any_null = F.greatest(*[F.col(c).isNull() for c in scores])
    any_set = F.greatest(*[F.col(c).isNotNull() for c in scores])

    def mismatch(g, b, s):
        g, b, s = F.col(g), F.col(b), F.col(s)
        return F.coalesce(s != g * 6 + b, F.lit(False))

    checks = [
        (C.valid_kickoff("localtime").isNull(), "bad_localtime"),
        (F.coalesce(F.col("hteam") == F.col("ateam"), F.lit(False)), "same_team"),
        ((F.col("complete") == 100) & any_null, "missing_score"),
        ((F.col("complete") == 0) & any_set, "early_score"),
        (mismatch("hgoals", "hbehinds", "hscore") | mismatch("agoals", "abehinds", "ascore"),
         "score_mismatch"),
        (F.col("_known").isNull(), "unknown_venue"),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))
    return df.select(
        "id", F.explode(reasons).alias("reason"), "comp_id", "year", "round", "localtime", "venue",
    )


def venue_regions(current: DataFrame, venues: DataFrame) -> DataFrame:
    """Each distinct venue text of the current fixture, its region and match counts."""
    counts = current.where(F.col("venue").isNotNull()).groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"),
        C.count_where(F.col("complete") == 100).alias("played"),
    )
    return with_region(counts, venues).select("venue", "region", "matches", "played")


def score_corrections(feed: DataFrame) -> DataFrame:
    """Matches whose scores changed after the first played version, with the delay in hours."""
    scores = ["hgoals", "hbehinds", "hscore", "agoals", "abehinds", "ascore"]
    version = F.struct("comp_id", "year", "round", *scores)
    per_id = feed.where(F.col("complete") == 100).groupBy("id").agg(
        F.min_by(version, "updated").alias("first"),
        F.max_by(version, "updated").alias("current"),
        F.min("updated").alias("first_updated"),
        F.max("updated").alias("current_updated"),
    )
    changed = F.greatest(*[~F.col(f"first.{c}").eqNullSafe(F.col(f"current.{c}")) for c in scores])
    micros = F.timestamp_diff("MICROSECOND", F.col("first_updated"), F.col("current_updated"))
    return per_id.where(changed).select(
        "id", F.col("current.comp_id").alias("comp_id"), F.col("current.year").alias("year"),
        F.col("current.round").alias("round"),
        F.col("first.hscore").alias("first_hscore"), F.col("first.ascore").alias("first_ascore"),
        F.col("current.hscore").alias("current_hscore"),
        F.col("current.ascore").alias("current_ascore"),
        (micros / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )


# ---------------------------------------------------------------- jobs


def clean_fixtures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean fixture table of the whole feed, stored partitioned by year."""
    feeds = Feeds(spark, data_dir)
    clean = clean_fixtures(current_fixture(feeds.fixture_feed()), feeds.venues())
    return store_and_reload(clean, table_path(spark, data_dir, "clean_fixtures"))


def fixture_current_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every match, stored by season and sorted by id within files."""
    current = current_fixture(Feeds(spark, data_dir).fixture_feed()).select(*FIXTURE_COLUMNS)
    path = table_path(spark, data_dir, "fixture_current")
    write_table(current.sortWithinPartitions("id"), path)
    return spark.read.schema(current.schema).parquet(path).select(*FIXTURE_COLUMNS)


def team_match_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_match_rows(current_fixture(Feeds(spark, data_dir).fixture_feed()))


def first_listed_team(clean: DataFrame) -> tuple[int, str]:
    """The competition and home team of the lowest match id: a default team to inspect."""
    row = clean.where(F.col("id").isNotNull()).orderBy("id").select("comp_id", "hteam").first()
    return (row["comp_id"], row["hteam"]) if row else (0, "")


def team_match_history_job(
    spark: SparkSession, data_dir: str, comp_id: int | None = None, team: str | None = None
) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    clean = clean_fixtures(current_fixture(feeds.fixture_feed()), feeds.venues())
    if comp_id is None or team is None:
        comp_id, team = first_listed_team(clean)
    return team_match_history(clean, comp_id, team)


def invalid_fixture_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of failing current matches, stored as a table partitioned by year."""
    feeds = Feeds(spark, data_dir)
    bad = invalid_fixture_rows(current_fixture(feeds.fixture_feed()), feeds.venues())
    return store_and_reload(bad, table_path(spark, data_dir, "fixture_quarantine"))


def venue_regions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return venue_regions(current_fixture(feeds.fixture_feed()), feeds.venues())


def score_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_corrections(Feeds(spark, data_dir).fixture_feed())


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the feeds, stating what the jobs
# above return; the tests compare each job with its statement.

CURRENT_FIXTURE_SQL = """
SELECT * FROM fixture_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1
"""

PLAYED_FIXTURE_SQL = f"""
SELECT * FROM ({CURRENT_FIXTURE_SQL})
WHERE complete = 100 AND hscore IS NOT NULL AND ascore IS NOT NULL
"""

CLEAN_FIXTURES_SQL = f"""
SELECT c.comp_id, c.year, c.round,
  CASE WHEN regexp_full_match(substr(c.localtime, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
       THEN try_cast(substr(c.localtime, 1, 10) AS DATE) END AS date,
  CASE WHEN regexp_full_match(c.localtime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
        AND try_cast(c.localtime AS TIMESTAMP) IS NOT NULL
       THEN substr(c.localtime, 12, 8) END AS time,
  v.region, c.venue, c.hteam, c.ateam, c.hscore, c.ascore, c.hscore - c.ascore AS hdiff,
  c.is_grand_final, c.is_final,
  CAST(c.hscore > c.ascore AS INTEGER) AS home_win,
  CAST(c.ascore > c.hscore AS INTEGER) AS away_win, c.id
FROM ({CURRENT_FIXTURE_SQL}) c LEFT JOIN venues v ON c.venue = v.venue
"""

FIXTURE_CURRENT_STATE_SQL = f"""
SELECT id, comp_id, year, round, roundname, localtime, tz, venue, hteam, ateam, hteamid, ateamid,
  hgoals, hbehinds, hscore, agoals, abehinds, ascore, complete, is_final, is_grand_final, updated
FROM ({CURRENT_FIXTURE_SQL})
"""

TEAM_MATCH_ROWS_SQL = f"""
WITH c AS ({CURRENT_FIXTURE_SQL}),
r AS (
  SELECT id, comp_id, year, round, localtime, hteam AS team, ateam AS opponent, 'home' AS side,
         hgoals AS goals_for, agoals AS goals_against, hscore AS points_for, ascore AS points_against
  FROM c
  UNION ALL
  SELECT id, comp_id, year, round, localtime, ateam, hteam, 'away', agoals, hgoals, ascore, hscore
  FROM c)
SELECT id, comp_id, year, round,
  CASE WHEN regexp_full_match(substr(localtime, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
       THEN try_cast(substr(localtime, 1, 10) AS DATE) END AS date,
  team, opponent, side, goals_for, goals_against, points_for, points_against,
  CAST(points_for > points_against AS INTEGER) AS won
FROM r
"""

TEAM_MATCH_HISTORY_SQL = f"""
WITH clean AS ({CLEAN_FIXTURES_SQL}),
pick AS (SELECT comp_id, hteam FROM clean WHERE id IS NOT NULL ORDER BY id LIMIT 1)
SELECT clean.* FROM clean, pick
WHERE clean.comp_id = pick.comp_id AND (clean.hteam = pick.hteam OR clean.ateam = pick.hteam)
"""

INVALID_FIXTURE_ROWS_SQL = f"""
WITH c AS ({CURRENT_FIXTURE_SQL}),
k AS (
  SELECT c.*,
    CASE WHEN regexp_full_match(localtime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
          AND try_cast(localtime AS TIMESTAMP) IS NOT NULL THEN 0 ELSE 1 END AS bad_time,
    (hgoals IS NULL OR hbehinds IS NULL OR hscore IS NULL
       OR agoals IS NULL OR abehinds IS NULL OR ascore IS NULL) AS any_null,
    (hgoals IS NOT NULL OR hbehinds IS NOT NULL OR hscore IS NOT NULL
       OR agoals IS NOT NULL OR abehinds IS NOT NULL OR ascore IS NOT NULL) AS any_set,
    venue IN (SELECT venue FROM venues) AS known
  FROM c)
SELECT id, 'bad_localtime' AS reason, comp_id, year, round, localtime, venue FROM k WHERE bad_time = 1
UNION ALL SELECT id, 'same_team', comp_id, year, round, localtime, venue FROM k WHERE hteam = ateam
UNION ALL SELECT id, 'missing_score', comp_id, year, round, localtime, venue FROM k
  WHERE complete = 100 AND any_null
UNION ALL SELECT id, 'early_score', comp_id, year, round, localtime, venue FROM k
  WHERE complete = 0 AND any_set
UNION ALL SELECT id, 'score_mismatch', comp_id, year, round, localtime, venue FROM k
  WHERE coalesce(hscore <> 6 * hgoals + hbehinds, false) OR coalesce(ascore <> 6 * agoals + abehinds, false)
UNION ALL SELECT id, 'unknown_venue', comp_id, year, round, localtime, venue FROM k
  WHERE venue IS NULL OR NOT known
"""

VENUE_REGIONS_SQL = f"""
SELECT c.venue, any_value(v.region) AS region, count(*) AS matches,
  count(*) FILTER (WHERE complete = 100) AS played
FROM ({CURRENT_FIXTURE_SQL}) c LEFT JOIN venues v ON c.venue = v.venue
WHERE c.venue IS NOT NULL
GROUP BY c.venue
"""

SCORE_CORRECTIONS_SQL = """
WITH p AS (SELECT * FROM fixture_feed WHERE complete = 100),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated) = 1),
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1)
SELECT l.id, l.comp_id, l.year, l.round, f.hscore AS first_hscore, f.ascore AS first_ascore,
  l.hscore AS current_hscore, l.ascore AS current_ascore,
  (epoch_us(l.updated) - epoch_us(f.updated)) / 3600000000.0 AS delay_hours
FROM f JOIN l ON f.id = l.id
WHERE f.hgoals IS DISTINCT FROM l.hgoals OR f.hbehinds IS DISTINCT FROM l.hbehinds
   OR f.hscore IS DISTINCT FROM l.hscore OR f.agoals IS DISTINCT FROM l.agoals
   OR f.abehinds IS DISTINCT FROM l.abehinds OR f.ascore IS DISTINCT FROM l.ascore
"""
