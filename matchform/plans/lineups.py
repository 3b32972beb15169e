"""Rating a fielded line-up by what its players did before, for any team.

Unlike team form this follows the players: a newcomer brings nothing, and a
player who changed teams brings their own record along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.functions import columns as C
from matchform.functions.metrics import METRICS
from matchform.plans import players as P
from matchform.sources.readers import Feeds

ROUNDS = 1 << 20                # room for round numbers in ``turn``, which orders rounds across seasons


def earlier_means(rows: DataFrame) -> DataFrame:
    """Player rows with ``newcomer`` and each metric replaced by its mean over the player's earlier rounds.

    ``turn`` orders the rounds; rows of the same round don't see each other. A player counts once per
    round, team and side, however many rows they have there.
    """
    career = Window.partitionBy("comp_id", "player_id").orderBy("turn")
    before = career.rangeBetween(Window.unboundedPreceding, -1)
    once = Window.partitionBy("comp_id", "player_id", "turn", "team", "side").orderBy("turn")
    return rows.select(
        *P.TEAM_KEYS, F.row_number().over(once).alias("_n"), (F.count(F.lit(1)).over(before) == 0).alias("newcomer"),
        *[F.avg(m.leaf).over(before).alias(m.leaf) for m in METRICS]).where("_n = 1").drop("_n")


def lineup_form(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per match side: players, newcomers, and the mean of the players' own earlier means of every metric.

    Missing values are skipped. Players without any earlier value of a metric are left out of its mean,
    which is null when nobody remains.
    """
    rows = P.player_identity_rows(raw, {
        "comp_id": "comp_id", "year": "year", "round": "round.roundNumber", "team": "team.name", "side": "teamStatus",
        **{m.leaf: m.path for m in METRICS}}, together=("comp_id", "player_id")).where("side is not null")
    rows = P.AliasLookup.of(aliases).canonical(rows, "team").select(
        *P.TEAM_KEYS, "player_id", (F.col("year").cast("long") * ROUNDS + F.coalesce("round", F.lit(-1))).alias("turn"),
        *[C.nan_to_null(F.col(m.leaf).cast("double")).alias(m.leaf) for m in METRICS])
    sides = earlier_means(rows).groupBy(*P.TEAM_KEYS).agg(
        F.count("*").alias("players"), C.count_where(F.col("newcomer")).alias("newcomers"),
        *[F.avg(m.leaf).alias(m.leaf) for m in METRICS])
    return sides.select(*P.TEAM_KEYS, "players", "newcomers", C.to_map({m.leaf: F.col(m.leaf) for m in METRICS}).alias("lineup"))


def lineup_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return lineup_form(f.player_match_stats(), f.team_aliases())
