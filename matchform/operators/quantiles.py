"""Exact quantiles of large columns.

Values are counted, so repeated ones take one row, and sorted into ranges that
are split over the tasks. Range totals turn into starting ranks, and a running
count inside each range finds the rows that hold the wanted ranks. No task
holds a whole column, and only the wanted values reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.sources.storage import checkpointed


def exact_quantiles(long: DataFrame, probs: Sequence[float]) -> dict:
    """Linear-interpolated quantiles per key of ``long`` (columns ``key``, ``v``; no nulls).

    Returns ``{key: (n, [q for each p])}``; the p-quantile sits at position
    ``1 + (n - 1) p`` of the sorted values, between its neighbours.
    """
    counted = long.groupBy("key", "v").agg(F.count(F.lit(1)).alias("c"))
    placed = checkpointed(counted.repartitionByRange("key", "v").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("key").orderBy("part")
    parts = placed.groupBy("key", "part").agg(F.sum("c").alias("size")).select(
        "key", "part", (F.sum("size").over(earlier) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy("key")).alias("n"))
    inside = Window.partitionBy("key", "part").orderBy("v")
    ranked = placed.join(parts, ["key", "part"]).select(
        "key", "v", "n", "c", (F.col("before") + F.sum("c").over(inside)).alias("last"))
    wanted = F.array(*[1 + F.floor((F.col("n") - 1) * p) + i for p in probs for i in (0, 1)])
    hit = F.filter(wanted, lambda r: (r > F.col("last") - F.col("c")) & (r <= F.col("last")))
    values: dict = {}
    for key, v, n, ranks in ranked.select("key", "v", "n", hit.alias("ranks")).where(F.size("ranks") > 0).collect():
        values.setdefault(key, (n, {}))[1].update(dict.fromkeys(ranks, v))
    out = {}
    for key, (n, at) in values.items():
        quantiles = []
        for p in probs:
            position = 1 + (n - 1) * p
            low = math.floor(position)
            quantiles.append(at[low] + (position - low) * (at[min(n, low + 1)] - at[low]))
        out[key] = (n, quantiles)
    return out
