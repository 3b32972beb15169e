"""Numbering the rows of large groups without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.sources.storage import checkpointed


def numbered(df: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` with ``position`` (from 0, within the group) and ``size`` (rows of the group).

    Rows are sorted into ranges by group and order, nulls first, and stored; each range then only needs
    to know how many rows of its groups the earlier ranges hold. Rows that agree in ``order`` are
    numbered in any order, but have to fit into one range together.
    """
    keys = [*group, *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    placed = checkpointed(placed).withColumn("_range", F.shiftright("_row", 33))
    ranges = placed.groupBy("_range", *group).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy(*group)
    ranges = ranges.select(
        F.col("_range").alias("_r"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        (F.sum("_n").over(whole.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"))
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)], F.col("_range") == F.col("_r"))
    return placed.join(ranges, same).select(*df.columns, (F.col("_row") + F.col("_shift")).alias("position"), "size")
