"""Match-level feature tables: each match with both teams' numbers.

``match_features`` is the main product: every match with its labels and
both teams' pre-match form, the table a match-outcome model trains on.
The other tables use the same join layout with same-match totals
(descriptive, not predictive) or per-player averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.functions.metrics import METRIC_LEAVES
from matchform.operators.sides import attach_sides
from matchform.plans import form as FM
from matchform.plans import players as P
from matchform.plans.fixtures import (
    CLEAN_FIXTURE_COLUMNS, CLEAN_FIXTURES_SQL, clean_fixtures, current_fixture,
)
from matchform.sources.readers import Feeds, seasons
from matchform.sources.storage import replace_seasons, store_and_reload, table_path

FEATURE_MAPS = ("ht_prev", "ht_cum", "at_prev", "at_cum")
FEATURE_COLUMNS = (*CLEAN_FIXTURE_COLUMNS, *FEATURE_MAPS)


def _clean(feed: DataFrame, venues: DataFrame) -> DataFrame:
    return clean_fixtures(current_fixture(feed), venues)


def match_box_score(feed, venues, raw, aliases, missing_match: bool = False) -> DataFrame:
    """Each match with both teams' basic totals from that same match.

    Here and below, ``missing_match`` lets missing keys match each other (see ``attach_sides``).
    """
    groups = P.team_totals(raw, aliases, P.BASIC)
    return attach_sides(_clean(feed, venues), groups, list(P.BASIC), CLEAN_FIXTURE_COLUMNS,
                        missing_match=missing_match)


def match_features_from(clean: DataFrame, form: DataFrame, missing_match: bool = False) -> DataFrame:
    """The feature layout from a clean fixture and team form as arrays (``prev``, ``cum``)."""
    wide = attach_sides(clean, form, ["prev", "cum"], CLEAN_FIXTURE_COLUMNS, missing_match=missing_match)
    return wide.select(*CLEAN_FIXTURE_COLUMNS,
                       *[FM.metric_map(F.col(m)).alias(m) for m in FEATURE_MAPS])


def match_features(feed, venues, raw, aliases, missing_match: bool = False) -> DataFrame:
    form = FM.form_arrays(FM.team_form_flat(P.team_totals(raw, aliases)))
    return match_features_from(_clean(feed, venues), form, missing_match)


def match_player_averages(feed, venues, raw, aliases, missing_match: bool = False) -> DataFrame:
    """Each match with both teams' per-player averages (four counts summed, the rest averaged)."""
    # Each group's values travel as one array; a missing group gives a null array, so a null map.
    totals = P.team_totals(raw, aliases, P.MIXED)
    groups = totals.select(*P.TEAM_KEYS, F.array(*[F.col(m).cast("double") for m in P.MIXED])
                           .alias("stats"))
    wide = attach_sides(_clean(feed, venues), groups, ["stats"], CLEAN_FIXTURE_COLUMNS, missing_match=missing_match)
    return wide.select(*CLEAN_FIXTURE_COLUMNS, FM.metric_map(F.col("ht_stats")).alias("ht_stats"),
                       FM.metric_map(F.col("at_stats")).alias("at_stats"))


def team_results_with_outcome(feed, venues, raw, aliases) -> DataFrame:
    """Two rows per current match, each side's result with that side's basic totals."""
    clean = _clean(feed, venues)
    groups = P.team_totals(raw, aliases, P.BASIC)
    rows = clean.select(
        "id", "comp_id", "year", "round",
        F.inline(F.array(
            F.struct(F.col("hteam").alias("team"), F.lit("home").alias("side"),
                     F.col("home_win").alias("won")),
            F.struct(F.col("ateam").alias("team"), F.lit("away").alias("side"),
                     F.col("away_win").alias("won")),
        )),
    )
    out = rows.join(groups, list(P.TEAM_KEYS), "left")
    return out.select("id", "comp_id", "year", "round", "team", "side", "won", *P.BASIC)


# ---------------------------------------------------------------- CSV export


def csv_header_columns() -> list[str]:
    """Flat CSV names: fixture columns, then ``<map>_<leaf>`` for each feature map."""
    return [*CLEAN_FIXTURE_COLUMNS, *[f"{m}_{leaf}" for m in FEATURE_MAPS for leaf in METRIC_LEAVES]]


def features_to_csv_rows(features: DataFrame) -> DataFrame:
    """The feature maps spread into one column per key; NaN becomes null (written NA)."""
    flat = [F.col(c) for c in CLEAN_FIXTURE_COLUMNS]
    for m in FEATURE_MAPS:
        flat += [C.nan_to_null(F.col(m).getItem(leaf)).alias(f"{m}_{leaf}") for leaf in METRIC_LEAVES]
    return features.select(*flat)


CSV_OPTIONS = {
    "header": True, "nullValue": "NA", "emptyValue": '""', "quoteAll": False, "escape": '"',
    "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(features: DataFrame, path: str) -> None:
    """CSV part files with a header line, missing values as ``NA``, quoted where needed.

    Text is written exactly, surrounding spaces included (a venue spelled
    with a trailing space stays distinct from the plain spelling).
    """
    features_to_csv_rows(features).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an export back into the feature layout (maps rebuilt from the flat columns)."""
    from pyspark.sql import types as T

    fields = [like.schema[c] for c in CLEAN_FIXTURE_COLUMNS]
    fields += [T.StructField(f"{m}_{leaf}", T.DoubleType()) for m in FEATURE_MAPS for leaf in METRIC_LEAVES]
    flat = (spark.read.schema(T.StructType(fields)).options(**CSV_OPTIONS)
            .option("mode", "FAILFAST").csv(path))

    def rebuild(m: str):
        values = {leaf: F.col(f"{m}_{leaf}") for leaf in METRIC_LEAVES}
        present = F.greatest(*[F.col(f"{m}_{leaf}").isNotNull() for leaf in METRIC_LEAVES])
        return C.map_or_null(present, values).alias(m)

    return flat.select(*CLEAN_FIXTURE_COLUMNS, *[rebuild(m) for m in FEATURE_MAPS])


# ---------------------------------------------------------------- jobs


def match_box_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return match_box_score(f.fixture_feed(), f.venues(), f.player_match_stats(), f.team_aliases())


def stored_match_features(spark: SparkSession, data_dir: str,
                          table: str = "match_features") -> DataFrame:
    """Match features of the whole feed, stored by year under ``table`` and read back.

    Jobs that make several passes over the features (profiles, models) read
    the stored rows instead of recomputing them; each names its own table.
    """
    f = Feeds(spark, data_dir)
    feats = match_features(f.fixture_feed(), f.venues(), f.player_match_stats(), f.team_aliases())
    return store_and_reload(feats, table_path(spark, data_dir, table))


def match_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match features of the whole feed, stored partitioned by year."""
    return stored_match_features(spark, data_dir)


def match_player_averages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return match_player_averages(f.fixture_feed(), f.venues(), f.player_match_stats(),
                                 f.team_aliases())


def team_results_with_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return team_results_with_outcome(f.fixture_feed(), f.venues(), f.player_match_stats(),
                                     f.team_aliases())


def export_match_features_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV export and return the rows read back from it."""
    f = Feeds(spark, data_dir)
    feats = match_features(f.fixture_feed(), f.venues(), f.player_match_stats(), f.team_aliases())
    path = table_path(spark, data_dir, "match_features_csv")
    export_csv(feats, path)
    return read_exported_csv(spark, path, feats)


def season_feature_build(spark: SparkSession, data_dir: str, first_year: int | None = None,
                         last_year: int | None = None) -> DataFrame:
    """The whole job for a range of seasons, from raw feeds to stored tables and CSV export.

    Each table is written with dynamic partition overwrite, so a rerun (or a
    restart after a stop) replaces exactly the seasons of the range and
    never duplicates or drops one. Later stages read the stored tables
    rather than recomputing, which also cuts the lineage.
    """
    f = Feeds(spark, data_dir)
    feed = seasons(f.fixture_feed(), first_year, last_year)
    raw = seasons(f.player_match_stats(), first_year, last_year)
    aliases, venues = f.team_aliases(), f.venues()
    rng = dict(first_year=first_year, last_year=last_year)

    def path(name):
        return table_path(spark, data_dir, f"build/{name}")

    clean = store_and_reload(_clean(feed, venues), path("clean_fixtures"), **rng)
    store_and_reload(P.clean_player_stats(raw, aliases), path("clean_player_stats"), dealt=True, **rng)
    flat = FM.team_form_flat(P.team_totals(raw, aliases))
    form = store_and_reload(FM.form_maps(flat), path("team_form"), **rng)
    arrays = form.select(*P.TEAM_KEYS, FM.metric_array(F.col("prev")).alias("prev"),
                         FM.metric_array(F.col("cum")).alias("cum"))
    feats = store_and_reload(match_features_from(clean, arrays), path("match_features"), **rng)
    # One CSV folder per season (the year column stays in the files), replaced per season.
    csv_path = path("match_features_csv")
    replace_seasons(features_to_csv_rows(feats).withColumn("season", F.col("year")), csv_path, **rng,
                    column="season", file_format="csv", options=CSV_OPTIONS)
    return feats


def season_feature_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_feature_build(spark, data_dir)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the feeds, stating what the jobs
# above return; the tests compare each job with its statement.


def side_join_sql(groups_sql: str, values: list[str]) -> str:
    """``away LEFT JOIN (clean fixture INNER JOIN home)`` over a per-side group statement."""
    ht = ", ".join(f"h.{v} AS ht_{v}" for v in values)
    at = ", ".join(f"a.{v} AS at_{v}" for v in values)
    hts = ", ".join(f"fh.ht_{v}" for v in values)
    return f"""
WITH clean AS ({CLEAN_FIXTURES_SQL}), g AS ({groups_sql}),
fh AS (
  SELECT clean.*, {ht} FROM clean JOIN g h
  ON h.side = 'home' AND h.comp_id = clean.comp_id AND h.year = clean.year
     AND h.round = clean.round AND h.team = clean.hteam)
SELECT a.comp_id, a.year, a.round, fh.date, fh.time, fh.region, fh.venue, fh.hteam,
  a.team AS ateam, fh.hscore, fh.ascore, fh.hdiff, fh.is_grand_final, fh.is_final, fh.home_win,
  fh.away_win, fh.id, {hts}, {at}
FROM g a LEFT JOIN fh ON fh.comp_id = a.comp_id AND fh.year = a.year AND fh.round = a.round
  AND fh.ateam = a.team
WHERE a.side = 'away'
"""


MATCH_BOX_SCORE_SQL = side_join_sql(P.BASIC_GROUPS_SQL, list(P.BASIC))

TEAM_RESULTS_WITH_OUTCOME_SQL = f"""
WITH clean AS ({CLEAN_FIXTURES_SQL}), g AS ({P.BASIC_GROUPS_SQL}),
s AS (SELECT id, comp_id, year, round, hteam AS team, 'home' AS side, home_win AS won FROM clean
      UNION ALL
      SELECT id, comp_id, year, round, ateam, 'away', away_win FROM clean)
SELECT s.id, s.comp_id, s.year, s.round, s.team, s.side, s.won, g.avg_time_on_ground, g.goals,
  g.behinds, g.kicks, g.handballs, g.disposals
FROM s LEFT JOIN g ON g.comp_id = s.comp_id AND g.year = s.year AND g.round = s.round
  AND g.team = s.team AND g.side = s.side
"""
