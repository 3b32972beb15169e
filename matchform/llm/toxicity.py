"""Toxicity scores from class-conditional Kneser-Ney models.

Two letter models, one of toxic and one of ordinary documents, read each
expression (a run of letters). The log-likelihood difference per letter tells
how much more likely the toxic model finds it. A document is judged by that
difference over its whole text and by its most toxic expression, since a few
words make a long document toxic. A logistic curve fitted on labelled rows that
the models have not read turns both into a score from 0 to 1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.kneser_ney import ClassModels, Ratios, count_grams
from matchform.llm.tables import fold, in_batches, read

LETTERS = re.compile(r"[^\W\d_]+")
ORDER = 4
# Labelled rows of each class that the classifier reads at most; every third one sets the curve.
TRAINING_ROWS = 6000


def measures(text: str | None, ratios: Ratios) -> tuple[float, float, float]:
    """Log-likelihood difference per letter of the whole text, the greatest one of an expression,
    and the sum of clear differences per expression."""
    found = list(map(ratios.__getitem__, LETTERS.findall((text or "").lower())))
    if not found:
        return 0.0, 0.0, 0.0
    letters, values = zip(*found)
    clear = [v for v in values if v > 2]
    return sum(values) / sum(letters), max(clear, default=0.0), sum(clear) / len(found) ** 0.5


class ToxicityModel:
    def __init__(self, models: ClassModels, weights: np.ndarray, scale: np.ndarray):
        self.models, self.weights, self.scale = models, weights, scale
        self.ratios: Ratios | None = None          # filled where texts are scored

    def score(self, texts: pd.Series) -> pd.Series:
        if self.ratios is None:
            self.ratios = Ratios(self.models)
        x = np.array([measures(t, self.ratios) for t in texts], dtype=float).reshape(-1, 3)
        z = np.c_[x / self.scale, np.ones(len(x))] @ self.weights
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def _fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps; the classes count alike."""
    x = np.c_[x, np.ones(len(x))]
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (weight * (p - y)) + penalty * w
        w -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty * np.eye(len(w)), slope)
    return w


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from the documents that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    At most ``rows_per_class`` rows of each class are read, chosen by a hash of their id. Ids that
    are null or marked both ways are left out. Without rows of both classes every score is 0.5.
    """
    spark = docs.sparkSession
    clear = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("high")).where("toxic = high").select("doc_id", "toxic")
    chosen = [tuple(r) for c in (0, 1) for r in clear.where(F.col("toxic") == c)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class).collect()]
    if not chosen:
        return ToxicityModel(ClassModels({}, ORDER), np.zeros(4), np.ones(3))
    ids = F.broadcast(spark.createDataFrame(chosen, "doc_id long, toxic int"))
    sample = docs.select("doc_id", "text").join(ids, "doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(3))

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"]):
                words[toxic].update(LETTERS.findall((text or "").lower()))
        for toxic, counts in words.items():
            found = count_grams(counts.items(), ORDER)
            yield from in_batches(pd.DataFrame({"toxic": toxic, "gram": list(found), "n": list(found.values())}))

    counts: dict[int, dict[str, int]] = {0: {}, 1: {}}
    for toxic, gram, n in sample.where(part > 0).mapInPandas(grams, "toxic int, gram string, n long").groupBy(
            "toxic", "gram").agg(F.sum("n")).collect():
        counts[toxic][gram] = n
    shared = spark.sparkContext.broadcast(ClassModels(counts, ORDER))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        ratios = Ratios(shared.value)
        return pd.Series([list(measures(t, ratios)) for t in texts])

    held = sample.where(part == 0).select("toxic", measured("text")).collect()
    if len({r[0] for r in held}) < 2:
        return ToxicityModel(shared.value, np.zeros(4), np.ones(3))
    x, y = np.array([r[1] for r in held]), np.array([r[0] for r in held])
    scale = x.std(axis=0) + 1e-9
    return ToxicityModel(shared.value, _fit_curve(x / scale, y), scale)


def toxicity(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """A score from 0 to 1 for each text; null and empty texts have a score like any other."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return shared.value.score(texts)
    return run(text)


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for all documents.

    A fifth of the documents, chosen by the checksum of their id, is held out: their labels are
    not read. Repeated rows stay repeated and null ids are kept.
    """
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = train(docs, labels.where(fold("doc_id") != 0))
    scored = docs.select("doc_id", (fold("doc_id") == 0).alias("held_out"), toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
