"""Standings and records from played matches.

All jobs start from the played current fixture turned into team rows (one
per team per match) and aggregate; running records use one window per team
season. Team names are compared as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators import windows as W
from matchform.plans.fixtures import PLAYED_FIXTURE_SQL, current_fixture, played, team_rows
from matchform.sources.readers import Feeds


def played_team_rows(feed: DataFrame) -> DataFrame:
    return team_rows(played(current_fixture(feed)))


def _record_aggs():
    pf, pa = F.col("points_for"), F.col("points_against")
    return [
        F.count(F.lit(1)).alias("played"),
        C.count_where(pf > pa).alias("wins"),
        C.count_where(pf == pa).alias("draws"),
        C.count_where(pf < pa).alias("losses"),
        F.sum(pf).alias("points_for"),
        F.sum(pa).alias("points_against"),
    ]


def ladder_from_rows(rows: DataFrame) -> DataFrame:
    """Home-and-away standings per (comp_id, year, team) from played team rows."""
    agg = rows.where(F.col("is_final") == 0).groupBy("comp_id", "year", "team").agg(*_record_aggs())
    return with_percentage(agg)


def with_percentage(ladder: DataFrame) -> DataFrame:
    """Adds points for as a percentage of points against; null without the latter."""
    return ladder.withColumn(
        "percentage",
        F.when(F.col("points_against") != 0,
               F.lit(100.0) * F.col("points_for") / F.col("points_against")),
    )


def season_ladder(feed: DataFrame) -> DataFrame:
    return ladder_from_rows(played_team_rows(feed))


def ladder_by_round(feed: DataFrame) -> DataFrame:
    """Each team's cumulative home-and-away record after every round it played."""
    rows = played_team_rows(feed).where(F.col("is_final") == 0)
    per_round = rows.groupBy("comp_id", "year", "team", "round").agg(*_record_aggs())
    w = W.spec(["comp_id", "year", "team"], ["round"])
    values = ["played", "wins", "draws", "losses", "points_for", "points_against"]
    return per_round.select("comp_id", "year", "team", "round", *W.running_totals(values, w))


def home_away_split(feed: DataFrame) -> DataFrame:
    return played_team_rows(feed).groupBy("comp_id", "year", "team", "side").agg(*_record_aggs())


def team_venue_record(feed: DataFrame) -> DataFrame:
    rows = played_team_rows(feed)
    recs = _record_aggs()[:4]
    return rows.groupBy("comp_id", "team", "venue").agg(
        *recs, F.avg(F.col("points_for") - F.col("points_against")).alias("mean_margin"))


def finals_history(feed: DataFrame) -> DataFrame:
    rows = played_team_rows(feed).where(F.col("is_final") == 1)
    won = F.col("points_for") > F.col("points_against")
    grand = F.col("is_grand_final") == 1
    return rows.groupBy("comp_id", "team").agg(
        F.count(F.lit(1)).alias("finals"),
        C.count_where(won).alias("finals_won"),
        C.count_where(grand).alias("grand_finals"),
        C.count_where(grand & won).alias("premierships"),
        F.count_distinct("year").alias("seasons"),
    )


def head_to_head(feed: DataFrame) -> DataFrame:
    """All-time record of every pair that met; ``team_a`` sorts first by code points."""
    m = played(current_fixture(feed))
    home_is_a = F.col("hteam") <= F.col("ateam")
    a_pts = F.when(home_is_a, F.col("hscore")).otherwise(F.col("ascore"))
    b_pts = F.when(home_is_a, F.col("ascore")).otherwise(F.col("hscore"))
    pairs = m.select(
        "comp_id",
        F.least("hteam", "ateam").alias("team_a"), F.greatest("hteam", "ateam").alias("team_b"),
        a_pts.alias("a_pts"), b_pts.alias("b_pts"),
    )
    return pairs.groupBy("comp_id", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        C.count_where(F.col("a_pts") > F.col("b_pts")).alias("team_a_wins"),
        C.count_where(F.col("a_pts") < F.col("b_pts")).alias("team_b_wins"),
        C.count_where(F.col("a_pts") == F.col("b_pts")).alias("draws"),
        F.sum("a_pts").alias("team_a_points"),
        F.sum("b_pts").alias("team_b_points"),
    )


def team_win_streaks(feed: DataFrame) -> DataFrame:
    """Longest winning and losing runs per team season, matches ordered by round then id."""
    rows = played_team_rows(feed).select(
        "comp_id", "year", "team", "round", "id", "side",
        (F.col("points_for") > F.col("points_against")).alias("_win"),
        (F.col("points_for") < F.col("points_against")).alias("_loss"),
    )
    w = W.spec(["comp_id", "year", "team"], ["round", "id", "side"])
    ranked = rows.withColumn("_k", F.row_number().over(w))
    runs = ranked.select(
        "comp_id", "year", "team",
        W.run_lengths("_win", w).alias("_win_run"),
        W.run_lengths("_loss", w).alias("_loss_run"),
    )
    return runs.groupBy("comp_id", "year", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.max("_win_run").cast("long").alias("longest_win_streak"),
        F.max("_loss_run").cast("long").alias("longest_loss_streak"),
    )


def season_premiers(feed: DataFrame) -> DataFrame:
    """The premier of each season from its played grand final (latest round, then id)."""
    gf = played(current_fixture(feed)).where(F.col("is_grand_final") == 1)
    w = W.spec(["comp_id", "year"], [F.col("round").desc(), F.col("id").desc()])
    top = gf.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    h, a = F.col("hscore"), F.col("ascore")
    return top.select(
        "comp_id", "year", "id",
        F.when(h > a, F.col("hteam")).when(a > h, F.col("ateam")).alias("premier"),
        F.when(h > a, F.col("ateam")).when(a > h, F.col("hteam")).alias("runner_up"),
        F.abs(h - a).alias("margin"),
    )


# ---------------------------------------------------------------- jobs


def _feed(spark, data_dir):
    return Feeds(spark, data_dir).fixture_feed()


def season_ladder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_ladder(_feed(spark, data_dir))


def ladder_by_round_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ladder_by_round(_feed(spark, data_dir))


def home_away_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return home_away_split(_feed(spark, data_dir))


def team_venue_record_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_venue_record(_feed(spark, data_dir))


def finals_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return finals_history(_feed(spark, data_dir))


def head_to_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return head_to_head(_feed(spark, data_dir))


def team_win_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_win_streaks(_feed(spark, data_dir))


def season_premiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_premiers(_feed(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the feeds, stating what the jobs
# above return; the tests compare each job with its statement.

PLAYED_TEAM_ROWS_SQL = f"""
WITH m AS ({PLAYED_FIXTURE_SQL})
SELECT id, comp_id, year, round, venue, is_final, is_grand_final, hteam AS team, 'home' AS side,
       hscore AS pf, ascore AS pa FROM m
UNION ALL
SELECT id, comp_id, year, round, venue, is_final, is_grand_final, ateam, 'away', ascore, hscore FROM m
"""

_RECORD = """count(*) AS played, count(*) FILTER (WHERE pf > pa) AS wins,
  count(*) FILTER (WHERE pf = pa) AS draws, count(*) FILTER (WHERE pf < pa) AS losses,
  CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against"""

SEASON_LADDER_SQL = f"""
SELECT comp_id, year, team, {_RECORD},
  CASE WHEN sum(pa) <> 0 THEN 100.0::DOUBLE * sum(pf) / sum(pa) END AS percentage
FROM ({PLAYED_TEAM_ROWS_SQL}) WHERE is_final = 0 GROUP BY comp_id, year, team
"""

LADDER_BY_ROUND_SQL = f"""
WITH r AS (
  SELECT comp_id, year, team, round, {_RECORD}
  FROM ({PLAYED_TEAM_ROWS_SQL}) WHERE is_final = 0 GROUP BY comp_id, year, team, round)
SELECT comp_id, year, team, round,
  CAST(sum(played) OVER w AS BIGINT) AS played, CAST(sum(wins) OVER w AS BIGINT) AS wins,
  CAST(sum(draws) OVER w AS BIGINT) AS draws, CAST(sum(losses) OVER w AS BIGINT) AS losses,
  CAST(sum(points_for) OVER w AS BIGINT) AS points_for,
  CAST(sum(points_against) OVER w AS BIGINT) AS points_against
FROM r
WINDOW w AS (PARTITION BY comp_id, year, team ORDER BY round
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

HOME_AWAY_SPLIT_SQL = f"""
SELECT comp_id, year, team, side, {_RECORD}
FROM ({PLAYED_TEAM_ROWS_SQL}) GROUP BY comp_id, year, team, side
"""

TEAM_VENUE_RECORD_SQL = f"""
SELECT comp_id, team, venue, count(*) AS played, count(*) FILTER (WHERE pf > pa) AS wins,
  count(*) FILTER (WHERE pf = pa) AS draws, count(*) FILTER (WHERE pf < pa) AS losses,
  avg(pf - pa) AS mean_margin
FROM ({PLAYED_TEAM_ROWS_SQL}) GROUP BY comp_id, team, venue
"""

FINALS_HISTORY_SQL = f"""
SELECT comp_id, team, count(*) AS finals, count(*) FILTER (WHERE pf > pa) AS finals_won,
  count(*) FILTER (WHERE is_grand_final = 1) AS grand_finals,
  count(*) FILTER (WHERE is_grand_final = 1 AND pf > pa) AS premierships,
  count(DISTINCT year) AS seasons
FROM ({PLAYED_TEAM_ROWS_SQL}) WHERE is_final = 1 GROUP BY comp_id, team
"""

HEAD_TO_HEAD_SQL = f"""
WITH m AS ({PLAYED_FIXTURE_SQL}),
p AS (
  SELECT comp_id, least(hteam, ateam) AS team_a, greatest(hteam, ateam) AS team_b,
    CASE WHEN hteam <= ateam THEN hscore ELSE ascore END AS a_pts,
    CASE WHEN hteam <= ateam THEN ascore ELSE hscore END AS b_pts
  FROM m)
SELECT comp_id, team_a, team_b, count(*) AS matches,
  count(*) FILTER (WHERE a_pts > b_pts) AS team_a_wins,
  count(*) FILTER (WHERE a_pts < b_pts) AS team_b_wins,
  count(*) FILTER (WHERE a_pts = b_pts) AS draws,
  CAST(sum(a_pts) AS BIGINT) AS team_a_points, CAST(sum(b_pts) AS BIGINT) AS team_b_points
FROM p GROUP BY comp_id, team_a, team_b
"""

TEAM_WIN_STREAKS_SQL = f"""
WITH r AS (
  SELECT comp_id, year, team, round, id, side,
    CASE WHEN pf > pa THEN 'W' WHEN pf < pa THEN 'L' ELSE 'D' END AS res,
    row_number() OVER (PARTITION BY comp_id, year, team ORDER BY round, id, side) AS k
  FROM ({PLAYED_TEAM_ROWS_SQL})),
g AS (
  SELECT *, k - row_number() OVER (PARTITION BY comp_id, year, team, res
                                   ORDER BY round, id, side) AS grp
  FROM r),
runs AS (SELECT comp_id, year, team, res, grp, count(*) AS len FROM g GROUP BY ALL)
SELECT p.comp_id, p.year, p.team, p.played,
  coalesce((SELECT max(len) FROM runs WHERE runs.comp_id = p.comp_id AND runs.year = p.year
            AND runs.team = p.team AND res = 'W'), 0) AS longest_win_streak,
  coalesce((SELECT max(len) FROM runs WHERE runs.comp_id = p.comp_id AND runs.year = p.year
            AND runs.team = p.team AND res = 'L'), 0) AS longest_loss_streak
FROM (SELECT comp_id, year, team, count(*) AS played FROM r GROUP BY ALL) p
"""

SEASON_PREMIERS_SQL = f"""
WITH g AS (
  SELECT * FROM ({PLAYED_FIXTURE_SQL}) WHERE is_grand_final = 1
  QUALIFY row_number() OVER (PARTITION BY comp_id, year ORDER BY round DESC, id DESC) = 1)
SELECT comp_id, year, id,
  CASE WHEN hscore > ascore THEN hteam WHEN ascore > hscore THEN ateam END AS premier,
  CASE WHEN hscore > ascore THEN ateam WHEN ascore > hscore THEN hteam END AS runner_up,
  abs(hscore - ascore) AS margin
FROM g
"""
