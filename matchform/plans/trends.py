"""Scoring and competitiveness summaries over played matches and results.

Each job is one grouped aggregate over the played current fixture (or the
de-duplicated results feed): partial aggregation before the shuffle, so a
hot group (a ground hosting a large share of matches, say) is reduced on
the map side before it crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.plans.fixtures import (
    CURRENT_FIXTURE_SQL, PLAYED_FIXTURE_SQL, current_fixture, played, with_region,
)
from matchform.plans.players import AliasLookup
from matchform.sources.readers import Feeds



def _scores():
    return F.col("hscore"), F.col("ascore")


def _played(feed: DataFrame) -> DataFrame:
    return played(current_fixture(feed))


def close_match_share(feed: DataFrame, close_margin: int = 6) -> DataFrame:
    """Share of matches decided by at most one goal (6 points), mean margin and draws."""
    H, A = _scores()
    margin = F.abs(H - A)
    agg = _played(feed).groupBy("comp_id", "year").agg(
        F.count(F.lit(1)).alias("matches"),
        C.count_where(margin <= close_margin).alias("close"),
        F.avg(margin).alias("mean_margin"),
        C.count_where(H == A).alias("draws"),
    )
    return agg.select("comp_id", "year", "matches", "close",
                      (F.col("close") / F.col("matches")).alias("close_share"),
                      "mean_margin", "draws")


def kickoff_time_profile(feed: DataFrame) -> DataFrame:
    """Scoring and home wins by wall-clock kick-off hour (null hour for bad kick-off text)."""
    H, A = _scores()
    return _played(feed).groupBy(C.kickoff_hour("localtime").alias("hour")).agg(
        F.count(F.lit(1)).alias("matches"),
        C.count_where(H > A).alias("home_wins"),
        F.avg(H + A).alias("mean_total_points"),
    )


def home_advantage_by_region(feed: DataFrame, venues: DataFrame) -> DataFrame:
    H, A = _scores()
    agg = with_region(_played(feed), venues).groupBy("region", "year").agg(
        F.count(F.lit(1)).alias("matches"),
        C.count_where(H > A).alias("home_wins"),
        C.count_where(H == A).alias("draws"),
    )
    return agg.withColumn("home_win_rate", F.col("home_wins") / F.col("matches"))


def venue_season_summary(feed: DataFrame) -> DataFrame:
    H, A = _scores()
    return _played(feed).groupBy("venue", "year").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(H + A).alias("mean_total_points"),
        F.max(F.abs(H - A)).alias("max_margin"),
    )


def scoring_trends(feed: DataFrame) -> DataFrame:
    """Goals, behinds, kicking accuracy and mean team score per competition season."""
    H, A = _scores()
    detail = (F.col("hgoals").isNotNull() & F.col("hbehinds").isNotNull()
              & F.col("agoals").isNotNull() & F.col("abehinds").isNotNull())
    agg = _played(feed).groupBy("comp_id", "year").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(H + A).alias("_points"),
        F.sum(F.when(detail, F.col("hgoals") + F.col("agoals"))).alias("goals"),
        F.sum(F.when(detail, F.col("hbehinds") + F.col("abehinds"))).alias("behinds"),
    )
    kicks = F.col("goals") + F.col("behinds")
    return agg.select(
        "comp_id", "year", "matches",
        (F.col("_points") / (F.lit(2) * F.col("matches"))).alias("mean_team_points"),
        "goals", "behinds",
        F.when(kicks != 0, F.col("goals") / kicks).alias("accuracy"),
    )


def round_summary(feed: DataFrame) -> DataFrame:
    """Per round: played matches, points, home wins, draws, biggest margin and scheduled count."""
    H, A = _scores()
    cur = current_fixture(feed)
    is_played = (F.col("complete") == 100) & H.isNotNull() & A.isNotNull()
    agg = cur.groupBy("comp_id", "year", "round").agg(
        C.count_where(is_played).alias("matches"),
        F.sum(F.when(is_played, H + A)).alias("total_points"),
        C.count_where(is_played & (H > A)).alias("home_wins"),
        C.count_where(is_played & (H == A)).alias("draws"),
        F.max(F.when(is_played, F.abs(H - A))).alias("biggest_margin"),
        F.count(F.lit(1)).alias("scheduled"),
    )
    return agg.where(F.col("matches") > 0)


# ---------------------------------------------------------------- results feed


def distinct_results(results: DataFrame) -> DataFrame:
    """One row per providerId (rows sharing it are identical deliveries)."""
    return results.dropDuplicates(["providerId"])


def weather_scoring_effect(results: DataFrame) -> DataFrame:
    """Scoring and temperature by weather, the text trimmed and lower-cased (empty as null)."""
    r = distinct_results(results)
    key = F.lower(F.regexp_replace(F.col("weather"), r"^\s+|\s+$", ""))
    both = F.col("home_points").isNotNull() & F.col("away_points").isNotNull()
    return r.groupBy(F.when(key != "", key).alias("weather")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(F.when(both, F.col("home_points") + F.col("away_points"))).alias("mean_total_points"),
        F.avg(C.nan_to_null("temperature")).alias("mean_temperature"),
    )


def attendance_by_home_team(results: DataFrame, aliases: DataFrame) -> DataFrame:
    r = AliasLookup.of(aliases).canonical(distinct_results(results), "home_team")
    return r.groupBy("comp_id", "year", F.col("home_team").alias("team")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("attendance").alias("mean_attendance"),
        F.max("attendance").alias("max_attendance"),
        C.count_where(F.col("attendance").isNull()).alias("missing"),
    )


# ---------------------------------------------------------------- jobs


def _feed(spark, data_dir):
    return Feeds(spark, data_dir).fixture_feed()


def close_match_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_match_share(_feed(spark, data_dir))


def kickoff_time_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kickoff_time_profile(_feed(spark, data_dir))


def home_advantage_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return home_advantage_by_region(f.fixture_feed(), f.venues())


def venue_season_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return venue_season_summary(_feed(spark, data_dir))


def scoring_trends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring_trends(_feed(spark, data_dir))


def round_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_summary(_feed(spark, data_dir))


def weather_scoring_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_scoring_effect(Feeds(spark, data_dir).results_feed())


def attendance_by_home_team_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return attendance_by_home_team(f.results_feed(), f.team_aliases())


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the feeds, stating what the jobs
# above return; the tests compare each job with its statement.

CLOSE_MATCH_SHARE_SQL = f"""
SELECT comp_id, year, count(*) AS matches,
  count(*) FILTER (WHERE abs(hscore - ascore) <= 6) AS close,
  (count(*) FILTER (WHERE abs(hscore - ascore) <= 6))::DOUBLE / count(*) AS close_share,
  avg(abs(hscore - ascore)) AS mean_margin, count(*) FILTER (WHERE hscore = ascore) AS draws
FROM ({PLAYED_FIXTURE_SQL}) GROUP BY comp_id, year
"""

KICKOFF_TIME_PROFILE_SQL = f"""
SELECT CASE WHEN regexp_full_match(localtime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
             AND try_cast(localtime AS TIMESTAMP) IS NOT NULL
            THEN CAST(hour(CAST(localtime AS TIMESTAMP)) AS INTEGER) END AS hour,
  count(*) AS matches, count(*) FILTER (WHERE hscore > ascore) AS home_wins,
  avg(hscore + ascore) AS mean_total_points
FROM ({PLAYED_FIXTURE_SQL}) GROUP BY 1
"""

HOME_ADVANTAGE_BY_REGION_SQL = f"""
SELECT v.region, m.year, count(*) AS matches,
  count(*) FILTER (WHERE hscore > ascore) AS home_wins,
  count(*) FILTER (WHERE hscore = ascore) AS draws,
  (count(*) FILTER (WHERE hscore > ascore))::DOUBLE / count(*) AS home_win_rate
FROM ({PLAYED_FIXTURE_SQL}) m LEFT JOIN venues v ON m.venue = v.venue
GROUP BY v.region, m.year
"""

VENUE_SEASON_SUMMARY_SQL = f"""
SELECT venue, year, count(*) AS matches, avg(hscore + ascore) AS mean_total_points,
  max(abs(hscore - ascore)) AS max_margin
FROM ({PLAYED_FIXTURE_SQL}) GROUP BY venue, year
"""

SCORING_TRENDS_SQL = f"""
WITH m AS ({PLAYED_FIXTURE_SQL}),
a AS (
  SELECT comp_id, year, count(*) AS matches, sum(hscore + ascore) AS pts,
    CAST(sum(hgoals + agoals) FILTER (WHERE hgoals IS NOT NULL AND hbehinds IS NOT NULL
         AND agoals IS NOT NULL AND abehinds IS NOT NULL) AS BIGINT) AS goals,
    CAST(sum(hbehinds + abehinds) FILTER (WHERE hgoals IS NOT NULL AND hbehinds IS NOT NULL
         AND agoals IS NOT NULL AND abehinds IS NOT NULL) AS BIGINT) AS behinds
  FROM m GROUP BY comp_id, year)
SELECT comp_id, year, matches, pts::DOUBLE / (2 * matches) AS mean_team_points, goals, behinds,
  CASE WHEN goals + behinds <> 0 THEN goals::DOUBLE / (goals + behinds) END AS accuracy
FROM a
"""

ROUND_SUMMARY_SQL = f"""
WITH c AS (
  SELECT *, (complete = 100 AND hscore IS NOT NULL AND ascore IS NOT NULL) AS p
  FROM ({CURRENT_FIXTURE_SQL}))
SELECT comp_id, year, round, count(*) FILTER (WHERE p) AS matches,
  CAST(sum(hscore + ascore) FILTER (WHERE p) AS BIGINT) AS total_points,
  count(*) FILTER (WHERE p AND hscore > ascore) AS home_wins,
  count(*) FILTER (WHERE p AND hscore = ascore) AS draws,
  max(abs(hscore - ascore)) FILTER (WHERE p) AS biggest_margin,
  count(*) AS scheduled
FROM c GROUP BY comp_id, year, round HAVING count(*) FILTER (WHERE p) > 0
"""

DISTINCT_RESULTS_SQL = """
SELECT * FROM results_feed QUALIFY row_number() OVER (PARTITION BY providerId) = 1
"""

WEATHER_SCORING_EFFECT_SQL = f"""
WITH r AS (
  SELECT *, lower(regexp_replace(weather, '^\\s+|\\s+$', '', 'g')) AS k FROM ({DISTINCT_RESULTS_SQL}))
SELECT CASE WHEN k <> '' THEN k END AS weather, count(*) AS matches,
  avg(home_points + away_points) AS mean_total_points,
  avg(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS mean_temperature
FROM r GROUP BY 1
"""

ATTENDANCE_BY_HOME_TEAM_SQL = f"""
SELECT r.comp_id, r.year, coalesce(a.team, r.home_team) AS team, count(*) AS matches,
  avg(attendance) AS mean_attendance, max(attendance) AS max_attendance,
  count(*) FILTER (WHERE attendance IS NULL) AS missing
FROM ({DISTINCT_RESULTS_SQL}) r
LEFT JOIN team_aliases a ON a.comp_id = r.comp_id AND a.alias = r.home_team
GROUP BY 1, 2, 3
"""
