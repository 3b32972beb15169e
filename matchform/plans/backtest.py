"""Backtest of the home-win model: every season scored by what the seasons before it teach.

A linear discriminant needs only counts, sums and products of the features. They
are summed once per season; running sums over the seasons then hold all that the
model of each season may know, so one pass over the matches serves every season.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators.numbering import numbered
from matchform.plans import features as FE
from matchform.plans.models import feature_differences, labelled, log_loss
from matchform.sources.readers import Feeds
from matchform.sources.storage import checkpointed

TOP_FEATURES = 16
SHRINKAGE = 0.5                 # added to the variances of the standardised features
MOMENTS = "year int, line int, sums array<double>"


def season_moments(rows: DataFrame) -> DataFrame:
    """Per season, the sums of all products of two of: the features ``x``, the label ``y``, and 1.

    One line of that matrix is one row. Rows are summed inside the tasks first.
    """
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for year, part in batch.groupby("year"):
                z = np.c_[np.stack(part["x"].to_numpy()), part["y"], np.ones(len(part))]
                sums[year] = sums.get(year, 0) + z.T @ z
        for year, matrix in sums.items():
            yield pd.DataFrame({"year": year, "line": np.arange(len(matrix)), "sums": list(matrix)})

    def added(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(*key, np.sum(np.stack(lines["sums"].to_numpy()), axis=0))], columns=["year", "line", "sums"])

    return rows.select("year", "x", "y").mapInPandas(products, MOMENTS).groupBy("year", "line").applyInPandas(added, MOMENTS)


def earlier_moments(moments: DataFrame) -> DataFrame:
    """For each season but the first, the moments of all seasons before it."""
    def running(lines: pd.DataFrame) -> pd.DataFrame:
        lines = lines.sort_values("year")
        before = np.cumsum(np.stack(lines["sums"].to_numpy()), axis=0)[:-1]
        return pd.DataFrame({"year": lines["year"].to_numpy()[1:], "line": lines["line"].iloc[0], "sums": list(before)})
    return moments.groupBy("line").applyInPandas(running, MOMENTS)


def discriminant(moments: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset whose logistic function is the chance of label 1.

    Only the features that differ most between the labels get a weight. With a single label seen so
    far, the chance is its smoothed share.
    """
    products, of_ones, totals = moments[:-2, :-2], moments[-2, :-2], moments[-1, :-2]
    n, ones = moments[-1, -1], moments[-1, -2]
    weights, odds = np.zeros(len(totals)), np.log((ones + 0.5) / (n - ones + 0.5))
    if min(ones, n - ones) < 1 or n < 3:
        return weights, odds
    high, low = of_ones / ones, (totals - of_ones) / (n - ones)
    within = (products - ones * np.outer(high, high) - (n - ones) * np.outer(low, low)) / (n - 2)
    spread = np.sqrt(np.maximum(np.diag(within), 0))
    gap = np.divide(high - low, spread, out=np.zeros_like(spread), where=spread > 1e-9)
    top = np.argsort(-np.abs(gap), kind="stable")[:TOP_FEATURES]
    top = top[gap[top] != 0]
    related = within[np.ix_(top, top)] / np.outer(spread[top], spread[top]) + SHRINKAGE * np.eye(len(top))
    weights[top] = np.linalg.solve(related, gap[top]) / spread[top]
    return weights, odds - weights @ (high + low) / 2


def season_models(moments: DataFrame) -> DataFrame:
    """``year, weights, offset`` of the model that scores each season."""
    def solve(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
        weights, offset = discriminant(np.stack(lines.sort_values("line")["sums"].to_numpy()))
        return pd.DataFrame({"year": [key[0]], "weights": [weights], "offset": [offset]})
    return earlier_moments(moments).groupBy("year").applyInPandas(solve, "year int, weights array<double>, offset double")


def area_under_curve(scored: DataFrame) -> DataFrame:
    """``year, auc``: the chance that a home win got the higher score, ties counting half; null with one label."""
    ranks = numbered(scored.select("year", "p", "y"), ["year"], ["p"]).groupBy("year", "p").agg(
        F.avg(F.col("position") + 1).alias("rank"), F.sum("y").alias("ones"), F.count("*").alias("n"))
    sums = ranks.groupBy("year").agg(F.sum(F.col("rank") * F.col("ones")).alias("ranks"), F.sum("ones").alias("ones"), F.sum("n").alias("n"))
    others = F.col("n") - F.col("ones")
    return sums.select("year", F.when((F.col("ones") > 0) & (others > 0), (
        F.col("ranks") - F.col("ones") * (F.col("ones") + 1) / 2) / (F.col("ones") * others)).alias("auc"))


def win_model_backtest(features: DataFrame) -> DataFrame:
    """Size, area under the curve, log loss and accuracy of every season that has an earlier one."""
    usable = features.where("ht_cum is not null and at_cum is not null")
    rows = checkpointed(labelled(usable).select("year", feature_differences().alias("x"), F.col("label").alias("y")))
    models = season_models(season_moments(rows))
    product = F.aggregate(F.zip_with("x", "weights", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    scored = checkpointed(rows.join(models, "year").select("year", "y", (1 / (1 + F.exp(-product - F.col("offset")))).alias("p")))
    quality = scored.groupBy("year").agg(
        F.count("*").alias("n"), F.avg(log_loss("p", "y")).alias("log_loss"),
        F.avg(((F.col("p") >= 0.5).cast("double") == F.col("y")).cast("double")).alias("accuracy"))
    return quality.join(area_under_curve(scored), "year").select("year", "n", "auc", "log_loss", "accuracy")


def win_model_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Feeds(spark, data_dir)
    return win_model_backtest(FE.match_features(f.fixture_feed(), f.venues(), f.player_match_stats(), f.team_aliases()))
