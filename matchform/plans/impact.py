"""Player ratings from match margins: how the margin changes when a player is fielded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators.ridge import sparse_ridge
from matchform.plans.trends import distinct_results
from matchform.sources.readers import Feeds
from matchform.sources.storage import checkpointed


def fielded_players(raw: DataFrame, results: DataFrame) -> DataFrame:
    """``comp_id, year, match, player_id, sign, margin`` for matches with a score and players on both sides.

    ``sign`` is 1 for a home player and -1 for an away player; a player listed on both sides has both.
    """
    players = raw.select(F.col("providerId").alias("match"), F.col("player.playerId").alias("player_id"),
                         F.when(F.col("teamStatus") == "home", 1.0).when(F.col("teamStatus") == "away", -1.0).alias("sign"))
    players = players.dropna().distinct()
    both_sides = players.groupBy("match").agg(F.max("sign").alias("h"), F.min("sign").alias("a")).where("h > a").select("match")
    margins = distinct_results(results).select(
        "comp_id", "year", F.col("providerId").alias("match"), (F.col("home_points") - F.col("away_points")).cast("double").alias("margin"))
    return players.join(margins.where("margin is not null").join(both_sides, "match"), "match").select(
        "comp_id", "year", "match", "player_id", "sign", "margin")


def player_impact_ratings(raw: DataFrame, results: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Each player's rating in points per competition, with the common home advantage.

    Margins are explained by the home advantage, plus the ratings of the home players, minus those of
    the away players. ``penalty`` pulls the ratings of players with few matches towards zero.
    """
    fielded = checkpointed(fielded_players(raw, results))
    # The matches of a season share most of their players.
    entries = fielded.select(F.col("comp_id").alias("group"), F.col("year").alias("part"), F.col("match").alias("row"),
                             F.col("player_id").alias("column"), F.col("sign").alias("value"))
    targets = fielded.select(F.col("comp_id").alias("group"), F.col("match").alias("row"), F.col("margin").alias("y")).distinct()
    games = fielded.groupBy("comp_id", "player_id").agg(F.count_distinct("match").alias("matches"))
    solved = sparse_ridge(entries, targets, penalty).select(
        F.col("group").alias("comp_id"), F.col("column").alias("player_id"), F.col("weight").alias("rating"),
        F.col("intercept").alias("home_advantage"))
    return solved.join(games, ["comp_id", "player_id"]).select("comp_id", "player_id", "rating", "home_advantage", "matches")


def player_impact_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return player_impact_ratings(f.player_match_stats(), f.results_feed())
