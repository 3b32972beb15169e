"""How well both teams know the ground of a match, and whether they travel to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.plans.fixtures import CURRENT_FIXTURE_SQL, current_fixture
from matchform.sources.readers import Feeds

ROUNDS = 1 << 20                # room for round numbers in ``turn``, which orders rounds across seasons


def ground_name(venue: str | Column) -> Column:
    """One spelling per ground: lower case, no outer white space, straight apostrophes; null if nothing is left."""
    name = F.regexp_replace(F.lower(F.regexp_replace(venue, r"^\s+|\s+$", "")), "’", "'")
    return F.when(name != "", name)


def ground_familiarity(feed: DataFrame, venues: DataFrame) -> DataFrame:
    """Every current match with both teams' earlier visits to its ground and whether it lies outside their home region.

    Visits are played matches of earlier rounds, of any season, at home or away. A team's home region is
    where it hosts most home-and-away matches of the season.
    """
    regions = venues.groupBy(ground_name("venue").alias("ground")).agg(F.min_by("region", "venue").alias("region"))
    matches = current_fixture(feed).select(
        "id", "comp_id", "year", "round", "hteam", "ateam", "complete", "is_final", ground_name("venue").alias("ground")).join(regions, "ground", "left")

    hosted = matches.where("is_final = 0 and region is not null").groupBy("comp_id", "year", F.col("hteam").alias("team"), "region").agg(
        F.count("*").alias("n"))
    most = Window.partitionBy("comp_id", "year", "team").orderBy(F.desc("n"), "region")
    homes = hosted.withColumn("k", F.row_number().over(most)).where("k = 1").select("comp_id", "year", "team", F.col("region").alias("home"))

    # A match of a team against itself is one visit.
    second = F.col("hteam") == F.col("ateam")
    sides = matches.select("*", (F.col("year").cast("long") * ROUNDS + F.col("round")).alias("turn"), F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("hteam").alias("team"), F.lit(False).alias("again")),
        F.struct(F.lit("away").alias("side"), F.col("ateam").alias("team"), second.alias("again")))))
    earlier = Window.partitionBy("comp_id", "team", "ground").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    visit = F.when((F.col("complete") == 100) & ~F.col("again"), 1)
    known = sides.withColumn("visits", F.when(F.col("ground").isNotNull(), F.count(visit).over(earlier))).join(
        homes, ["comp_id", "year", "team"], "left").withColumn("travels", F.col("region") != F.col("home"))
    of = lambda side, value: F.max(F.when(F.col("side") == side, F.col(value))).alias(f"{side}_{value}")
    return known.groupBy("id", "comp_id", "year", "round", "hteam", "ateam", "ground", "region").agg(
        of("home", "visits"), of("away", "visits"), of("home", "travels"), of("away", "travels"))


def ground_familiarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return ground_familiarity(f.fixture_feed(), f.venues())


# ---------------------------------------------------------------- reference SQL
# A DuckDB statement over views named after the feeds, stating what the job above returns.

_GROUND_SQL = "nullif(replace(lower(regexp_replace(venue, '^\\s+|\\s+$', '', 'g')), '’', ''''), '')"

GROUND_FAMILIARITY_SQL = f"""
WITH v AS (SELECT {_GROUND_SQL} AS ground, arg_min(region, venue) AS region FROM venues GROUP BY 1),
c AS (SELECT f.*, v.region FROM (SELECT *, {_GROUND_SQL} AS ground FROM ({CURRENT_FIXTURE_SQL})) f LEFT JOIN v ON v.ground = f.ground),
h AS (
  SELECT comp_id, year, hteam AS team, region AS home FROM c WHERE is_final = 0 AND region IS NOT NULL
  GROUP BY comp_id, year, hteam, region
  QUALIFY row_number() OVER (PARTITION BY comp_id, year, hteam ORDER BY count(*) DESC, region) = 1)
SELECT c.id, c.comp_id, c.year, c.round, c.hteam, c.ateam, c.ground, c.region,
  CASE WHEN c.ground IS NOT NULL THEN (SELECT count(*) FROM c p WHERE p.complete = 100 AND p.comp_id = c.comp_id AND p.ground = c.ground
    AND (p.hteam = c.hteam OR p.ateam = c.hteam) AND (p.year < c.year OR (p.year = c.year AND p.round < c.round))) END AS home_visits,
  CASE WHEN c.ground IS NOT NULL THEN (SELECT count(*) FROM c p WHERE p.complete = 100 AND p.comp_id = c.comp_id AND p.ground = c.ground
    AND (p.hteam = c.ateam OR p.ateam = c.ateam) AND (p.year < c.year OR (p.year = c.year AND p.round < c.round))) END AS away_visits,
  c.region <> hh.home AS home_travels, c.region <> ha.home AS away_travels
FROM c LEFT JOIN h hh ON hh.comp_id = c.comp_id AND hh.year = c.year AND hh.team = c.hteam
  LEFT JOIN h ha ON ha.comp_id = c.comp_id AND ha.year = c.year AND ha.team = c.ateam
"""
