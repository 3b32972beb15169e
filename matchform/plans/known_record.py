"""Team records as the feed showed them at kick-off.

Results arrive late and are corrected, so today's standings hold more than a
tipster could know before a match. Every delivered version of a match counts from
its delivery until the next one: it adds its result to a team's season at the one
moment and takes it back at the other. A running sum over these changes, in order
of time, gives the record at any kick-off in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.plans.fixtures import CURRENT_FIXTURE_SQL, current_fixture, played, team_rows
from matchform.sources.readers import Feeds

SEASON_TEAM = ("comp_id", "year", "team")
RECORD = ("played", "wins", "draws", "losses", "points_for", "points_against")


def delivered_results(feed: DataFrame) -> DataFrame:
    """Both teams' results in every played version of a match, with the time ``since`` and ``until`` which it was current."""
    versions = feed.dropDuplicates(["id", "updated"])
    following = F.lead("updated").over(Window.partitionBy("id").orderBy("updated"))
    rows = team_rows(played(versions.withColumn("until", following)), ("updated", "until"))
    won, lost = F.col("points_for") > F.col("points_against"), F.col("points_for") < F.col("points_against")
    flag = lambda condition: condition.cast("long")
    return rows.select("id", *SEASON_TEAM, F.col("updated").alias("since"), "until", F.lit(1).cast("long").alias("played"),
                       flag(won).alias("wins"), flag(~won & ~lost).alias("draws"), flag(lost).alias("losses"), "points_for", "points_against")


def record_at_kickoff(feed: DataFrame) -> DataFrame:
    """Two rows per current match: each team's season record from what had been delivered before kick-off.

    The match itself never counts, nor does anything delivered at or after kick-off. Without a valid
    kick-off time the record is null.
    """
    sides = team_rows(current_fixture(feed)).select("id", "comp_id", "year", "round", "team", "side", C.valid_kickoff("localtime").alias("kickoff"))
    results = delivered_results(feed)
    added = results.select(*SEASON_TEAM, F.col("since").alias("time"), *RECORD)
    taken = results.where("until is not null").select(*SEASON_TEAM, F.col("until").alias("time"), *[(-F.col(c)).alias(c) for c in RECORD])
    # Questions come before the changes of the same moment.
    asked = sides.withColumn("time", F.col("kickoff")).withColumn("change", F.lit(0))
    line = asked.unionByName(added.union(taken).withColumn("change", F.lit(1)), allowMissingColumns=True)
    so_far = Window.partitionBy(*SEASON_TEAM).orderBy("time", "change").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in RECORD]
    known = line.select("id", *SEASON_TEAM, "round", "side", "kickoff", "change", *totals).where("change = 0")

    # A version of the match itself that claims a result before kick-off is taken out again.
    own = sides.join(results, ["id", *SEASON_TEAM]).where("since < kickoff and (until is null or until >= kickoff)").groupBy("id", "side").agg(
        *[F.sum(c).alias(f"own_{c}") for c in RECORD])
    return known.join(own, ["id", "side"], "left").select(
        "id", "comp_id", "year", "round", "team", "side", "kickoff",
        *[F.when(F.col("kickoff").isNotNull(), F.col(c) - F.coalesce(f"own_{c}", F.lit(0))).alias(c) for c in RECORD])


def record_at_kickoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_at_kickoff(Feeds(spark, data_dir).fixture_feed())


# ---------------------------------------------------------------- reference SQL
# A DuckDB statement over views named after the feeds, stating what the job above returns.

RECORD_AT_KICKOFF_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN regexp_full_match(localtime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                 THEN try_cast(localtime AS TIMESTAMP) END AS kickoff
  FROM ({CURRENT_FIXTURE_SQL})),
s AS (SELECT id, comp_id, year, round, hteam AS team, 'home' AS side, kickoff FROM c
      UNION ALL SELECT id, comp_id, year, round, ateam, 'away', kickoff FROM c),
k AS (
  SELECT c.id AS asked, v.* FROM c JOIN fixture_feed v ON v.id <> c.id AND v.updated < c.kickoff
  QUALIFY row_number() OVER (PARTITION BY c.id, v.id ORDER BY v.updated DESC) = 1),
r AS (
  SELECT asked, comp_id, year, hteam AS team, hscore AS pf, ascore AS pa FROM k
  WHERE complete = 100 AND hscore IS NOT NULL AND ascore IS NOT NULL
  UNION ALL SELECT asked, comp_id, year, ateam, ascore, hscore FROM k
  WHERE complete = 100 AND hscore IS NOT NULL AND ascore IS NOT NULL)
SELECT s.id, s.comp_id, s.year, s.round, s.team, s.side, s.kickoff,
  CASE WHEN s.kickoff IS NOT NULL THEN count(r.asked) END AS played,
  CASE WHEN s.kickoff IS NOT NULL THEN count(*) FILTER (WHERE pf > pa) END AS wins,
  CASE WHEN s.kickoff IS NOT NULL THEN count(*) FILTER (WHERE pf = pa) END AS draws,
  CASE WHEN s.kickoff IS NOT NULL THEN count(*) FILTER (WHERE pf < pa) END AS losses,
  CASE WHEN s.kickoff IS NOT NULL THEN CAST(coalesce(sum(pf), 0) AS BIGINT) END AS points_for,
  CASE WHEN s.kickoff IS NOT NULL THEN CAST(coalesce(sum(pa), 0) AS BIGINT) END AS points_against
FROM s LEFT JOIN r ON r.asked = s.id AND r.comp_id = s.comp_id AND r.year = s.year AND r.team = s.team
GROUP BY s.id, s.comp_id, s.year, s.round, s.team, s.side, s.kickoff
"""
