"""What surrounds a match: the teams' days of rest and the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.plans.fixtures import CURRENT_FIXTURE_SQL, current_fixture
from matchform.plans.players import AliasLookup
from matchform.plans.trends import DISTINCT_RESULTS_SQL
from matchform.sources.readers import Feeds

SIDE_KEYS = ("comp_id", "year", "round", "hteam", "ateam")


def with_rest_days(matches: DataFrame) -> DataFrame:
    """Adds both teams' days since their latest match on an earlier date of the season.

    Two matches of a team on one day don't count as rest for each other. A missing date gives null.
    """
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    sides = matches.withColumn("day", day).select("*", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("hteam").alias("team")),
        F.struct(F.lit("away").alias("side"), F.col("ateam").alias("team")))))
    earlier = Window.partitionBy("comp_id", "year", "team").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    rest = sides.withColumn("rest", F.when(F.col("day").isNotNull(), F.col("day") - F.max("day").over(earlier)))
    return rest.groupBy(*matches.columns).agg(
        F.max(F.when(F.col("side") == "home", F.col("rest"))).alias("home_rest_days"),
        F.max(F.when(F.col("side") == "away", F.col("rest"))).alias("away_rest_days"))


def match_weather(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Weather and temperature per match, from the result whose provider id comes first."""
    lookup = AliasLookup.of(aliases)
    named = lookup.canonical(lookup.canonical(results, "home_team"), "away_team")
    text = F.lower(F.regexp_replace("weather", r"^\s+|\s+$", ""))
    first = F.min_by(F.struct(F.when(text != "", text).alias("weather"), "temperature"), "providerId").alias("_first")
    return named.groupBy("comp_id", "year", "round", F.col("home_team").alias("hteam"), F.col("away_team").alias("ateam")).agg(
        first).select(*SIDE_KEYS, "_first.*")


def match_context(feed: DataFrame, results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every current match with both teams' days of rest, and weather and temperature where reported."""
    matches = current_fixture(feed).select("id", "comp_id", "year", "round", C.match_date("localtime").alias("date"), "hteam", "ateam")
    return with_rest_days(matches).join(match_weather(results, aliases), list(SIDE_KEYS), "left").select(
        *matches.columns, "home_rest_days", "away_rest_days", "weather", "temperature")


def match_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return match_context(f.fixture_feed(), f.results_feed(), f.team_aliases())


# ---------------------------------------------------------------- reference SQL
# A DuckDB statement over views named after the feeds, stating what the job above returns.

MATCH_CONTEXT_SQL = f"""
WITH c AS (
  SELECT id, comp_id, year, round, hteam, ateam,
    CASE WHEN regexp_full_match(substr(localtime, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
         THEN try_cast(substr(localtime, 1, 10) AS DATE) END AS date
  FROM ({CURRENT_FIXTURE_SQL})),
t AS (SELECT comp_id, year, hteam AS team, date FROM c UNION ALL SELECT comp_id, year, ateam, date FROM c),
r AS (
  SELECT r.comp_id, r.year, r."round", coalesce(h.team, r.home_team) AS hteam, coalesce(a.team, r.away_team) AS ateam,
    lower(regexp_replace(weather, '^\\s+|\\s+$', '', 'g')) AS weather, temperature
  FROM ({DISTINCT_RESULTS_SQL}) r
  LEFT JOIN team_aliases h ON h.comp_id = r.comp_id AND h.alias = r.home_team
  LEFT JOIN team_aliases a ON a.comp_id = r.comp_id AND a.alias = r.away_team
  QUALIFY row_number() OVER (PARTITION BY r.comp_id, r.year, r."round", coalesce(h.team, r.home_team),
                             coalesce(a.team, r.away_team) ORDER BY providerId) = 1)
SELECT c.id, c.comp_id, c.year, c.round, c.date, c.hteam, c.ateam,
  c.date - (SELECT max(date) FROM t WHERE t.comp_id = c.comp_id AND t.year = c.year AND t.team = c.hteam
            AND t.date < c.date) AS home_rest_days,
  c.date - (SELECT max(date) FROM t WHERE t.comp_id = c.comp_id AND t.year = c.year AND t.team = c.ateam
            AND t.date < c.date) AS away_rest_days,
  nullif(r.weather, '') AS weather, r.temperature
FROM c LEFT JOIN r ON r.comp_id = c.comp_id AND r.year = c.year AND r."round" = c.round
  AND r.hteam = c.hteam AND r.ateam = c.ateam
"""
