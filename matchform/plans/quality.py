"""Data-quality jobs: missing values, coverage, and reconciliation between feeds.

The three providers (fixture, player statistics, results) must agree on
rounds, team names and scores for the joins of the feature tables to hold.
These jobs measure where they do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions import columns as C
from matchform.functions.metrics import METRICS
from matchform.operators.dedup import distinct_rows
from matchform.plans import players as P
from matchform.plans.fixtures import CURRENT_FIXTURE_SQL, current_fixture
from matchform.plans.trends import DISTINCT_RESULTS_SQL, distinct_results
from matchform.sources.readers import Feeds


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Every leaf field of a (nested) schema as ``(dotted path, type)``."""
    out = []
    for f in schema.fields:
        path = prefix + f.name
        if isinstance(f.dataType, T.StructType):
            out += leaf_paths(f.dataType, path + ".")
        else:
            out.append((path, f.dataType))
    return out


def _leaf(path: str):
    parts = path.split(".")
    c = F.col(parts[0])
    for p in parts[1:]:
        c = c.getField(p)
    return c


def missing_value_report(raw: DataFrame) -> DataFrame:
    """Missing cells per leaf field: null, NaN, or inside a null struct. One scan, one row out."""
    leaves = leaf_paths(raw.schema)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (path, dtype) in enumerate(leaves):
        floating = isinstance(dtype, (T.DoubleType, T.FloatType))
        aggs.append(C.count_where(C.is_missing(_leaf(path), floating)).alias(f"m{i}"))
    one = raw.agg(*aggs)
    long = one.select("rows", F.inline(F.array(*[
        F.struct(F.lit(path).alias("column"), F.col(f"m{i}").alias("missing"))
        for i, (path, _) in enumerate(leaves)
    ])))
    return long.select("column", "rows", "missing",
                       (F.col("missing") == F.col("rows")).alias("all_missing"))


def metric_coverage_by_season(raw: DataFrame) -> DataFrame:
    """Per season and metric: distinct rows, rows lacking the metric, and their share."""
    rows = distinct_rows(raw, {"year": "year", **{f: f for f in P.METRIC_FIELDS}})
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [C.count_where(C.is_missing(m.column(), m.kind == "double")).alias(m.snake)
             for m in METRICS]
    per_year = rows.groupBy("year").agg(*aggs)
    long = per_year.select("year", "rows", F.inline(F.array(*[
        F.struct(F.lit(m.snake).alias("metric"), F.col(m.snake).alias("missing")) for m in METRICS
    ])))
    return long.select("year", "metric", "rows", "missing",
                       (F.col("missing") / F.col("rows")).alias("share"))


def stats_fixture_reconciliation(feed: DataFrame, raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per played match side with player rows: fixture goals against the players' goal sum."""
    cur = current_fixture(feed).where(F.col("complete") == 100)
    sides = cur.select("id", "comp_id", "year", "round", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("hteam").alias("team"),
                 F.col("hgoals").alias("fixture_goals")),
        F.struct(F.lit("away").alias("side"), F.col("ateam").alias("team"),
                 F.col("agoals").alias("fixture_goals")),
    )))
    goals = P.roll_up(P.player_rows(raw, aliases, {"goals"}), {"player_goals": ("goals", "sum")})
    out = sides.join(goals, list(P.TEAM_KEYS), "inner")
    return out.select("id", "side", "team", "fixture_goals", "player_goals",
                      (F.col("fixture_goals") == F.col("player_goals")).alias("agree"))


def orphan_sides_report(feed: DataFrame, raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Match sides present in only one of the fixture (played) and the statistics."""
    cur = current_fixture(feed).where(F.col("complete") == 100)
    fixture_sides = cur.select("comp_id", "year", "round", F.inline(F.array(
        F.struct(F.col("hteam").alias("team"), F.lit("home").alias("side")),
        F.struct(F.col("ateam").alias("team"), F.lit("away").alias("side")),
    ))).withColumn("source", F.lit("fixture"))
    stats = raw.where(F.col("teamStatus").isNotNull()).select(
        "comp_id", "year", F.col("round.roundNumber").alias("round"), F.col("team.name").alias("team"),
        F.col("teamStatus").alias("side")).distinct()
    stats_sides = P.AliasLookup.of(aliases).canonical(stats, "team").select(
        *P.TEAM_KEYS, F.lit("stats").alias("source"))
    both = fixture_sides.select(*P.TEAM_KEYS, "source").unionByName(stats_sides)
    agg = both.groupBy(*P.TEAM_KEYS).agg(F.min("source").alias("_a"), F.max("source").alias("_b"))
    return agg.where(F.col("_a") == F.col("_b")).select(*P.TEAM_KEYS, F.col("_a").alias("source"))


def results_fixture_reconciliation(results: DataFrame, feed: DataFrame,
                                   aliases: DataFrame) -> DataFrame:
    """Each result matched to the current fixture (smallest id on ties) and its score agreement."""
    r = P.AliasLookup.of(aliases).canonical(distinct_results(results), "home_team")
    first = current_fixture(feed).groupBy("comp_id", "year", "round", "hteam").agg(
        F.min(F.struct("id", "hscore", "ascore")).alias("_m"))
    joined = r.join(first, (r["comp_id"] == first["comp_id"]) & (r["year"] == first["year"])
                    & (r["round"] == first["round"]) & (r["home_team"] == first["hteam"]), "left")
    return joined.select(
        F.col("providerId").alias("provider_id"), F.col("_m.id").alias("id"),
        "home_points", "away_points", F.col("_m.hscore").alias("hscore"),
        F.col("_m.ascore").alias("ascore"),
        F.when(F.col("home_points").isNotNull() & F.col("away_points").isNotNull()
               & F.col("_m.hscore").isNotNull() & F.col("_m.ascore").isNotNull(),
               (F.col("home_points") == F.col("_m.hscore"))
               & (F.col("away_points") == F.col("_m.ascore"))).alias("agree"),
    )


def team_name_audit(raw: DataFrame, aliases: DataFrame, feed: DataFrame) -> DataFrame:
    """Every team name the statistics use per competition, its canonical name and coverage."""
    named = [("team.name", True), ("home.team.name", False), ("away.team.name", False),
             ("home.team.club.name", False), ("away.team.club.name", False)]
    names = raw.select("comp_id", F.inline(F.array(*[
        F.struct(_leaf(p).alias("name"), F.lit(is_team).alias("is_team")) for p, is_team in named
    ]))).where(F.col("name").isNotNull())
    counted = names.groupBy("comp_id", "name").agg(C.count_where(F.col("is_team")).alias("rows"))
    mapped = P.AliasLookup.of(aliases).mapped(counted, "name")
    known = feed.select("comp_id", F.explode(F.array("hteam", "ateam")).alias("_t")).distinct()
    out = mapped.join(known, (mapped["comp_id"] == known["comp_id"])
                      & (mapped["team"] == known["_t"]), "left")
    return out.select(mapped["comp_id"], "name", "team", "mapped",
                      known["_t"].isNotNull().alias("in_fixture"), "rows")


# ---------------------------------------------------------------- jobs


def missing_value_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_value_report(Feeds(spark, data_dir).player_match_stats())


def metric_coverage_by_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_coverage_by_season(Feeds(spark, data_dir).player_match_stats())


def stats_fixture_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return stats_fixture_reconciliation(f.fixture_feed(), f.player_match_stats(), f.team_aliases())


def orphan_sides_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return orphan_sides_report(f.fixture_feed(), f.player_match_stats(), f.team_aliases())


def results_fixture_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return results_fixture_reconciliation(f.results_feed(), f.fixture_feed(), f.team_aliases())


def team_name_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return team_name_audit(f.player_match_stats(), f.team_aliases(), f.fixture_feed())


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the feeds, stating what the jobs
# above return; the tests compare each job with its statement.

_GOAL_GROUPS_SQL = P.team_groups_sql({"player_goals": ("goals", "sum")})

STATS_FIXTURE_RECONCILIATION_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_FIXTURE_SQL}) WHERE complete = 100),
s AS (SELECT id, comp_id, year, round, 'home' AS side, hteam AS team, hgoals AS fixture_goals FROM c
      UNION ALL
      SELECT id, comp_id, year, round, 'away', ateam, agoals FROM c)
SELECT s.id, s.side, s.team, s.fixture_goals, g.player_goals,
  s.fixture_goals = g.player_goals AS agree
FROM s JOIN ({_GOAL_GROUPS_SQL}) g ON g.comp_id = s.comp_id AND g.year = s.year
  AND g.round = s.round AND g.team = s.team AND g.side = s.side
"""

ORPHAN_SIDES_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({CURRENT_FIXTURE_SQL}) WHERE complete = 100),
f AS (SELECT comp_id, year, round, hteam AS team, 'home' AS side FROM c
      UNION SELECT comp_id, year, round, ateam, 'away' FROM c),
s AS (SELECT DISTINCT p.comp_id, p.year, struct_extract(p."round", 'roundNumber') AS round,
        coalesce(a.team, struct_extract(p.team, 'name')) AS team, p.teamStatus AS side
      FROM player_match_stats p
      LEFT JOIN team_aliases a ON a.comp_id = p.comp_id AND a.alias = struct_extract(p.team, 'name')
      WHERE p.teamStatus IS NOT NULL)
SELECT *, 'fixture' AS source FROM (SELECT * FROM f EXCEPT SELECT * FROM s)
UNION ALL
SELECT *, 'stats' AS source FROM (SELECT * FROM s EXCEPT SELECT * FROM f)
"""

RESULTS_FIXTURE_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT r.*, coalesce(a.team, r.home_team) AS canon FROM ({DISTINCT_RESULTS_SQL}) r
  LEFT JOIN team_aliases a ON a.comp_id = r.comp_id AND a.alias = r.home_team),
m AS (
  SELECT r.providerId, c.id, c.hscore, c.ascore, r.home_points, r.away_points
  FROM r LEFT JOIN ({CURRENT_FIXTURE_SQL}) c ON c.comp_id = r.comp_id AND c.year = r.year
    AND c.round = r."round" AND c.hteam = r.canon
  QUALIFY row_number() OVER (PARTITION BY r.providerId ORDER BY c.id NULLS LAST) = 1)
SELECT providerId AS provider_id, id, home_points, away_points, hscore, ascore,
  CASE WHEN home_points IS NOT NULL AND away_points IS NOT NULL AND hscore IS NOT NULL AND ascore IS NOT NULL
    THEN home_points = hscore AND away_points = ascore END AS agree
FROM m
"""

TEAM_NAME_AUDIT_SQL = """
WITH n AS (
  SELECT comp_id, struct_extract(team, 'name') AS name, 1 AS is_team FROM player_match_stats
  UNION ALL SELECT comp_id, home.team.name, 0 FROM player_match_stats
  UNION ALL SELECT comp_id, away.team.name, 0 FROM player_match_stats
  UNION ALL SELECT comp_id, home.team.club.name, 0 FROM player_match_stats
  UNION ALL SELECT comp_id, away.team.club.name, 0 FROM player_match_stats),
c AS (SELECT comp_id, name, CAST(sum(is_team) AS BIGINT) AS rows FROM n
      WHERE name IS NOT NULL GROUP BY ALL),
k AS (SELECT DISTINCT comp_id, hteam AS t FROM fixture_feed
      UNION SELECT DISTINCT comp_id, ateam FROM fixture_feed)
SELECT c.comp_id, c.name, coalesce(a.team, c.name) AS team, a.team IS NOT NULL AS mapped,
  EXISTS (SELECT 1 FROM k WHERE k.comp_id = c.comp_id AND k.t = coalesce(a.team, c.name))
    AS in_fixture,
  c.rows
FROM c LEFT JOIN team_aliases a ON a.comp_id = c.comp_id AND a.alias = c.name
"""


def _coverage_sql() -> str:
    parts = []
    for m in METRICS:
        text = f"struct_extract({m.parent}, '{m.leaf}')" if m.parent else m.leaf
        miss = f"({text} IS NULL OR isnan({text}))" if m.kind == "double" else f"{text} IS NULL"
        parts.append(f"SELECT year, '{m.snake}' AS metric, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {miss}) AS missing FROM d GROUP BY year")
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH d AS ({P.DISTINCT_PLAYER_ROWS_SQL}),
u AS ({union})
SELECT year, metric, rows, missing, missing::DOUBLE / rows AS share FROM u
"""


METRIC_COVERAGE_BY_SEASON_SQL = _coverage_sql()
