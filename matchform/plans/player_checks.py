"""Player rows that would distort team totals, with the reasons, in a quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.operators.dedup import content_digest
from matchform.plans.players import DISTINCT_PLAYER_ROWS_SQL
from matchform.sources.readers import Feeds
from matchform.sources.storage import store_and_reload, table_path


def row_checks() -> dict[str, Column]:
    """The checks that need one row alone; true where it fails."""
    side, team = F.col("teamStatus"), F.col("team.name")
    own = F.when(side == "home", F.col("home.team.name")).when(side == "away", F.col("away.team.name"))
    return {
        "missing_player": F.col("player.playerId").isNull(),
        "missing_side": ~C.is_in(side, ("home", "away")),
        "wrong_team": team != own,
        "disposals_mismatch": F.col("disposals") != F.col("kicks") + F.col("handballs"),
    }


def failing_player_rows(raw: DataFrame) -> DataFrame:
    """Each distinct failing row once, all fields unchanged, with its ``reasons``.

    Rows of one player and match that differ in any field are in conflict. All rows cross the network
    once, match by match; after that only failing rows do.
    """
    rows = raw.withColumn("_digest", content_digest(raw, raw.columns)).repartition("providerId")
    same = Window.partitionBy("providerId", "player.playerId")
    checked = rows.withColumn("_conflict", F.min("_digest").over(same) != F.max("_digest").over(same))
    checks = row_checks() | {"conflicting_rows": F.col("player.playerId").isNotNull() & F.col("_conflict")}
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks.items()]))
    return checked.select(*raw.columns, reasons.alias("reasons"), "_digest").where(F.size("reasons") > 0).dropDuplicates(
        ["_digest"]).drop("_digest")


def invalid_player_rows(failing: DataFrame) -> DataFrame:
    """How many distinct rows of each match and player fail for each reason."""
    failures = failing.select(F.col("providerId").alias("provider_id"), F.col("player.playerId").alias("player_id"),
                              F.explode("reasons").alias("reason"))
    return failures.groupBy("provider_id", "player_id", "reason").agg(F.count("*").alias("rows"))


def invalid_player_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over the quarantine table, which is stored by season."""
    failing = failing_player_rows(Feeds(spark, data_dir).player_match_stats())
    return invalid_player_rows(store_and_reload(failing, table_path(spark, data_dir, "player_quarantine")))


# ---------------------------------------------------------------- reference SQL
# A DuckDB statement over views named after the feeds, stating what the job above returns.

INVALID_PLAYER_ROWS_SQL = f"""
WITH d AS (
  SELECT providerId AS provider_id, struct_extract(player, 'playerId') AS player_id, teamStatus AS side,
    struct_extract(team, 'name') AS team, home.team.name AS home_name, away.team.name AS away_name,
    disposals, kicks, handballs
  FROM ({DISTINCT_PLAYER_ROWS_SQL})),
f AS (
  SELECT provider_id, player_id, 'missing_player' AS reason FROM d WHERE player_id IS NULL
  UNION ALL SELECT provider_id, player_id, 'missing_side' FROM d WHERE side IS NULL OR side NOT IN ('home', 'away')
  UNION ALL SELECT provider_id, player_id, 'wrong_team' FROM d
    WHERE (side = 'home' AND team <> home_name) OR (side = 'away' AND team <> away_name)
  UNION ALL SELECT provider_id, player_id, 'conflicting_rows' FROM (
    SELECT *, count(*) OVER (PARTITION BY provider_id, player_id) AS n FROM d) WHERE n > 1 AND player_id IS NOT NULL
  UNION ALL SELECT provider_id, player_id, 'disposals_mismatch' FROM d WHERE disposals <> kicks + handballs)
SELECT provider_id, player_id, reason, count(*) AS rows FROM f GROUP BY ALL
"""
