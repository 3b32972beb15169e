"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors lie in lists around centroids. A vector near the boundary between
lists is copied to each of them, and lists are cut into blocks of bounded size.
Queries find their lists by searching an in-memory graph of the centroids, and
keep those whose distance is within a ratio of the nearest one. Each block is
then scored against the queries that chose its list.

For the largest inner product, every vector gets one more component that brings
all of them to the same length; the nearest vector then has the largest product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.centroid_graph import CentroidGraph, fit_centroids
from matchform.llm.tables import in_batches, read
from matchform.sources.storage import checkpointed

SAMPLE_ROWS = 20_000           # vectors that the centroids are fitted on, at most
MAX_LISTS = 4096               # centroids are broadcast
BLOCK_ROWS = 2048              # rows of a list that one task holds at a time
BOUNDARY_RATIO = 1.03          # a vector also joins lists up to this ratio of its nearest one
MAX_COPIES = 4
SEARCH_RATIO = 1.1             # a query searches lists up to this ratio of its nearest one
LEAST_LISTS = 16               # also for a query that lies very close to a centroid
AT_ONCE = 512


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is finite and not zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


class ListChooser:
    """Assigns vectors to posting lists."""

    def __init__(self, sample: np.ndarray, length: float, lists: int):
        self.length = length           # of the longest vector
        self.graph = CentroidGraph(fit_centroids(self.stretch(sample), lists)) if lists > 1 else None

    def stretch(self, x: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(1 - ((x / self.length) ** 2).sum(axis=1), 0))
        return np.c_[x / self.length, missing]

    def homes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and lists: each vector's nearest list and those at the boundary."""
        if self.graph is None:
            return np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
        distance, near = self.graph.search(self.stretch(x), BOUNDARY_RATIO)
        order = np.argsort(distance, axis=1)[:, :MAX_COPIES]
        row, copy = np.nonzero(np.take_along_axis(near, order, axis=1))
        return row, order[row, copy]

    def probes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and lists that queries search."""
        if self.graph is None:
            return np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        return np.nonzero(self.graph.search(np.c_[x, np.zeros(len(x))], SEARCH_RATIO, LEAST_LISTS)[1])


def _top(queries: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[list[int], list[float]]]:
    """Ids and products of each query's ``k`` best vectors in ``block``; ties go to the smaller id."""
    k = min(k, len(ids))
    for i in range(0, len(queries), AT_ONCE):
        part = queries[i:i + AT_ONCE]
        products = part @ block.T
        least = np.partition(products, len(ids) - k, axis=1)[:, len(ids) - k]
        for query, row, low in zip(part, products, least):
            best = np.flatnonzero(row >= low - 1e-12 * abs(low))
            exact = (block[best] * query).sum(axis=1)       # the same sum wherever the vector is stored
            order = np.lexsort((ids[best], -exact))[:k]
            yield ids[best[order]].tolist(), exact[order].tolist()


def _score_blocks(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Best vectors of each query in each block; a block's vectors come before its queries."""
    key, vectors, ids = None, [], []
    for batch in batches:
        found = []
        for own, rows in batch.groupby(["list", "block"], sort=False):
            if own != key:
                key, vectors, ids = own, [], []
            stored = rows[~rows["is_query"]]
            if len(stored):
                vectors.append(_matrix(stored["embedding"]))
                ids.append(stored["id"].to_numpy())
            asked = rows[rows["is_query"]]
            if len(asked) and vectors:
                vectors, ids = [np.concatenate(vectors)], [np.concatenate(ids)]
                best = _top(_matrix(asked["embedding"]), vectors[0], ids[0], k)
                found += [(q, *b) for q, b in zip(asked["id"], best)]
        yield pd.DataFrame(found, columns=["query", "ids", "scores"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding`` (arrays of one length). A query's own id is no
    candidate. Ties go to the smaller ``vec_id``; with fewer candidates all found are returned. Null
    ids and vectors that are null, zero or hold null or non-finite values take no part, and repeated
    ids with equal vectors count once. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    # Equal vectors are searched as one, which stands for its smallest ids.
    equal = Window.partitionBy("embedding").orderBy("vec_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = checkpointed(_usable(vectors).distinct().select(
        "*", F.row_number().over(equal).alias("n"), F.first("vec_id").over(equal).alias("first")).where(F.col("n") <= k + 1))
    distinct = rows.where("n = 1").select(F.col("vec_id").alias("id"), "embedding")
    length, total = distinct.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))), F.count("*")).first()
    sample = [r[0] for r in distinct.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("embedding").collect()]
    lists = int(min(MAX_LISTS, max(1, total ** 0.5 / 2), max(1, len(sample) // 4)))
    chooser = spark.sparkContext.broadcast(ListChooser(np.array(sample), length, lists) if sample else None)

    def placed(choose: str):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for part in in_batches(batch, AT_ONCE):
                    row, at = getattr(chooser.value, choose)(_matrix(part["embedding"]))
                    yield part.iloc[row].assign(list=at)
        return run

    schema = "id long, embedding array<double>, list long"
    posted = checkpointed(distinct.mapInPandas(placed("homes"), schema))
    blocks = posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    stored = posted.join(F.broadcast(blocks), "list").select(
        "list", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), F.lit(False).alias("is_query"), "id", "embedding")
    asked = _usable(queries).distinct().select(F.col("vec_id").alias("id"), "embedding").mapInPandas(placed("probes"), schema)
    asked = asked.join(F.broadcast(blocks), "list").select(
        "list", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.lit(True).alias("is_query"), "id", "embedding")
    found = stored.union(asked).repartition("list", "block").sortWithinPartitions("list", "block", "is_query").mapInPandas(
        lambda batches: _score_blocks(batches, k + 1), "query long, ids array<long>, scores array<double>")

    # Copies of a vector in several lists have the same score and fall together here.
    best = F.transform(F.arrays_zip("scores", "ids"), lambda z: F.struct((-z["scores"]).alias("lost"), z["ids"].alias("first")))
    merged = found.groupBy("query").agg(F.array_sort(F.flatten(F.collect_list(best))).alias("all"))
    once = F.filter("all", lambda x, i: (i == 0) | (x != F.get("all", i - 1)))
    merged = merged.select("query", F.inline(F.slice(once, 1, k + 1)))
    order = Window.partitionBy("query").orderBy("lost", "vec_id")
    return merged.join(rows.select("first", "vec_id"), "first").where("vec_id <> query").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", "vec_id", (-F.col("lost")).alias("score"))


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
