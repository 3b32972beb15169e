"""Connected components of a graph held as an edge table.

Alternating star contraction: the large-star step links each node's larger
neighbours to its smallest one, the small-star step does the same with the
smaller neighbours. The edges turn into one star around each component's
smallest node after a number of rounds that grows with the logarithm of the
longest chain. The edges of a node are dealt into parts, which find their own
minimum first, so a node with very many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.sources.storage import checkpointed


SALTS = 64                    # parts that the edges of one node are dealt into


def with_lowest(edges: DataFrame) -> DataFrame:
    """``edges`` (``a, b``) with the smallest ``b`` of each ``a`` as ``m``."""
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)))
    parts = salted.groupBy("a", "salt").agg(F.min("b").alias("m"))
    lowest = parts.groupBy("a").agg(F.min("m").alias("m"), F.collect_list("salt").alias("salts"))
    return salted.join(lowest.select("a", "m", F.explode("salts").alias("salt")), ["a", "salt"]).select("a", "b", "m")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = with_lowest(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    ends = F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b"))))
    return down.select(ends.alias("e")).select("e.*").where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (the smallest node reachable), for every node that has
    an edge to another node.

    ``edges`` has two columns of one orderable type. Rows with a null end and edges from a node
    to itself are ignored, repeated edges count once, and an empty table gives an empty result.
    """
    a, b = edges.columns
    now = checkpointed(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    seen = None
    while True:
        digest = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if digest == seen:
            break
        seen, now = digest, checkpointed(_small_star(_large_star(now)))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
