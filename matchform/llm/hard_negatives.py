"""Hard negatives: vectors of another label that score almost as high as a positive.

Vectors are dealt into blocks, and every block meets all anchors in turn, so
neither side is ever in one place. Inside a block one-bit codes bound each score;
only vectors whose bounds leave them in question are scored, in whole numbers.
A first pass finds the positives, a second one the negatives just below them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.bit_codes import BitCoder
from matchform.sources.storage import checkpointed

BLOCK_ROWS = 1 << 15
CENTRE_ROWS = 10_000           # vectors whose mean is the centre of the codes, at most; it only sharpens the bounds


class Block:
    """Labelled vectors of whole numbers with their codes."""

    def __init__(self, rows: pd.DataFrame, coder: BitCoder):
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = np.stack(rows["vector"].to_numpy())
        self.coder, self.codes = coder, coder.encode(self.vectors.astype(np.float64))

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.coder.bounds(query.astype(np.float64), self.codes)

    def best(self, at: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """Which of the rows ``at`` are first: by score, then by id."""
        return np.lexsort((self.ids[at], -scores))[:count]


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th greatest value; without so many, no limit."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _in_blocks(search: Callable[[Block, pd.Series], Iterator[tuple]], coder: BitCoder, columns: list[str]):
    """Calls ``search`` for each block and anchor; a block's vectors come before its anchors."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, rows, block = None, [], None
        for batch in batches:
            found = []
            for own, part in batch.groupby("block", sort=False):
                if own != key:
                    key, rows, block = own, [], None
                stored, asked = part[~part["is_anchor"]], part[part["is_anchor"]]
                if len(stored):
                    rows.append(stored)
                if len(asked) and rows:
                    block = block or Block(pd.concat(rows), coder)
                    for _, anchor in asked.iterrows():
                        found += search(block, anchor)
            yield pd.DataFrame(found, columns=columns)
    return run


def _positives(count: int):
    def search(block: Block, anchor: pd.Series) -> Iterator[tuple]:
        same = np.flatnonzero((block.labels == anchor["label"]) & (block.ids != anchor["id"]))
        low, high = (b[same] for b in block.bounds(anchor["vector"]))
        same = same[high >= _kth(low, count)]
        scores = block.vectors[same] @ anchor["vector"]
        for i in block.best(same, scores, count):
            yield anchor["id"], int(block.ids[same[i]]), int(scores[i])
    return search


def _negatives(count: int, least: int, most: int):
    def search(block: Block, anchor: pd.Series) -> Iterator[tuple]:
        low, high = block.bounds(anchor["vector"])
        other = block.labels != anchor["label"]
        for positive, limit in zip(anchor["positives"], anchor["limits"]):
            floor, ceiling = least * limit / 100, most * limit / 100
            if floor > ceiling:
                continue
            sure = other & (low >= floor) & (high <= ceiling)
            open_rows = np.flatnonzero(other & (low <= ceiling) & (high >= max(floor, _kth(low[sure], count))))
            scores = block.vectors[open_rows] @ anchor["vector"]
            inside = (least * limit <= 100 * scores) & (100 * scores <= most * limit)
            open_rows, scores = open_rows[inside], scores[inside]
            for i in block.best(open_rows, scores, count):
                yield anchor["id"], positive, limit, int(block.ids[open_rows[i]]), int(scores[i])
    return search


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100, scale: int = 256) -> DataFrame:
    """For every anchor and each of its positives, the best rows of another label that score between
    ``least`` and ``most`` per cent of the positive's score.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` has the ``vec_id`` of some of them. Components
    are multiplied by ``scale`` and rounded down, and a score is the inner product of these whole numbers
    (which have to stay below 2**28 each). Positives are the anchor's best other rows of its label. Higher
    scores come first, ties by smaller id; fewer rows than asked for are all returned.

    Rows with a null id or label, a null or empty vector, or a component that is null or not finite take no
    part, and equal rows count once. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, without rows for positives that have no such negative.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(finite & (F.size("embedding") > 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = checkpointed(rows.select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector")).distinct())
    sample = [r[0] for r in rows.orderBy(F.xxhash64("id"), "id").limit(CENTRE_ROWS).select("vector").collect()]
    coder = BitCoder(np.mean(sample, axis=0) if sample else np.zeros(1))

    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    none = F.lit(None).cast("array<long>")
    stored = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("is_anchor"),
                         "id", "label", "vector", none.alias("positives"), none.alias("limits"))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")

    def searched(asked: DataFrame, search, schema: str) -> DataFrame:
        asked = asked.select(everywhere, F.lit(True).alias("is_anchor"), "id", "label", "vector", "positives", "limits")
        columns = [c.split()[0] for c in schema.split(", ")]
        return stored.union(asked).repartition("block").sortWithinPartitions("block", "is_anchor").mapInPandas(
            _in_blocks(search, coder, columns), schema)

    asked = rows.join(anchors.select(F.col("vec_id").alias("id")).distinct(), "id", "left_semi")
    found = searched(asked.select("*", none.alias("positives"), none.alias("limits")), _positives(positives),
                     "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    kept = found.withColumn("n", F.row_number().over(first)).where(F.col("n") <= positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("limits"))
    found = searched(checkpointed(asked.join(kept, "id")), _negatives(negatives, least, most),
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
