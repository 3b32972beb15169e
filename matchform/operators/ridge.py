"""Ridge regression on a sparse matrix that is stored as a table of its entries.

Many separate regressions (one per group) are solved at once by conjugate
gradients. The matrix is cut into blocks, whose rows share many columns. They are
dealt out once and stay where they are. In a step each block gets the vector's
values for its own columns and gives back one sum for each of them, so what
travels grows with the columns of the blocks and not with the entries. Nothing
but one number per step reaches the driver, and no group has to fit into a task.
"""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.sources.storage import checkpointed, temporary_table

MAX_STEPS = 1000
BLOCK_ENTRIES = 100_000       # entries that are multiplied at a time, about


def _dot(a: str, b: str):
    return F.sum(F.col(a) * F.col(b)).alias(a + b)


def _blocks(entries: DataFrame) -> DataFrame:
    """``block, i, j, group, column, value``: the entries by block, whose rows ``i`` and columns ``j`` are numbered from 0.

    A block holds several small parts whole, or some rows of a large one.
    """
    entries = entries.withColumn("part", F.coalesce("part", F.lit(-1)))
    cuts = entries.groupBy("group", "part").agg(F.ceil(F.count("*") / BLOCK_ENTRIES).alias("cuts"))
    block = F.pmod(F.xxhash64("group", "part", F.pmod(F.xxhash64("row"), "cuts")), F.lit(1 + entries.count() // BLOCK_ENTRIES))
    tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = entries.join(cuts, ["group", "part"]).withColumn("block", block).repartition(tasks, "block")
    number = lambda c: F.dense_rank().over(Window.partitionBy("block").orderBy("group", c)) - 1
    return dealt.select("block", number("row").alias("i"), number("column").alias("j"), "group", "column", "value")


def _multiplied(entries: pd.DataFrame, vector: pd.DataFrame) -> pd.DataFrame:
    """A block of the matrix times the vector ``p``, and the transposed block times the result, as ``g`` per column."""
    i, j, value = (entries[c].to_numpy() for c in ("i", "j", "value"))
    p = np.zeros(j.max(initial=-1) + 1)
    p[vector["j"]] = vector["p"]
    product = np.bincount(i, value * p[j])
    g = np.bincount(j, value * product[i])
    return pd.DataFrame({"group": vector["group"], "column": vector["column"], "g": g[vector["j"]]})


def sparse_ridge(entries: DataFrame, targets: DataFrame, penalty: float, precision: float = 1e-4) -> DataFrame:
    """Per group, the weights w and the intercept h that minimise
    ``sum over rows (y - h - sum(value * w))^2 + penalty * sum(w^2)``.

    ``entries`` has ``group, part, row, column, value`` and ``targets`` has ``group, row, y``, one line per
    matrix row. ``part`` is an integer for rows that are likely to share columns, the same in all entries
    of a row. It changes how much data travels, not the result. Entries of one row and column add up. Returns ``group, column, weight, intercept``
    for every column that has an entry. ``precision`` bounds the distance of a group's weights from
    the exact ones: that distance is at most the length of the gradient's half divided by ``penalty``,
    which therefore has to be positive.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    blocks = _blocks(entries).persist(StorageLevel.MEMORY_AND_DISK)
    places = blocks.select("block", "j", "group", "column").distinct().repartition("group", "column").persist(StorageLevel.MEMORY_AND_DISK)
    means = checkpointed(targets.groupBy("group").agg(F.count("*").alias("n"), F.avg("y").alias("mean")))

    # The intercept is eliminated by taking every row's value relative to the group's mean.
    first = entries.join(targets, ["group", "row"]).groupBy("group", "column").agg(
        F.sum(F.col("value") * F.col("y")).alias("g"), F.sum("value").alias("s"))
    first = first.join(means, "group").withColumn("r", F.col("g") - F.col("mean") * F.col("s"))
    state = first.select("group", "column", "s", F.lit(0.0).alias("x"), "r", F.col("r").alias("p"))
    sums_of = state.select("group", "column", F.col("p").alias("g")).schema
    kept = ExitStack()
    try:
        for _ in range(MAX_STEPS):
            sent = places.join(state.select("group", "column", "p"), ["group", "column"])
            sent = sent.select(*[F.col(c).alias(c) for c in ("block", "j", "group", "column", "p")])     # no column is that of ``blocks``
            product = blocks.select("block", "i", "j", "value").groupBy("block").cogroup(sent.groupBy("block")).applyInPandas(
                _multiplied, sums_of)
            step = state.join(product.groupBy("group", "column").agg(F.sum("g").alias("g")), ["group", "column"])
            older, kept = kept, ExitStack()
            step = kept.enter_context(temporary_table(step))
            older.close()
            sums = step.groupBy("group").agg(*[_dot(a, b) for a, b in ("rr", "gg", "ss", "pp", "gs", "gp", "sp", "rg", "rs", "rp")])
            sums = sums.join(means, "group").withColumn("c", F.col("sp") / F.col("n"))
            # v = g - c s + penalty p is the system's matrix times p.
            sums = sums.select(
                "group", "c", "rr", (F.col("gp") - F.col("c") * F.col("sp") + penalty * F.col("pp")).alias("pv"),
                (F.col("rg") - F.col("c") * F.col("rs") + penalty * F.col("rp")).alias("rv"),
                (F.col("gg") + F.col("c") ** 2 * F.col("ss") + penalty ** 2 * F.col("pp") - 2 * F.col("c") * F.col("gs")
                 + 2 * penalty * F.col("gp") - 2 * penalty * F.col("c") * F.col("sp")).alias("vv"))
            sums = sums.withColumn("alpha", F.when(F.col("pv") > 0, F.col("rr") / F.col("pv")).otherwise(0.0)).withColumn(
                "left", F.greatest(F.lit(0.0), F.col("rr") - 2 * F.col("alpha") * F.col("rv") + F.col("alpha") ** 2 * F.col("vv")))
            sums = sums.withColumn("beta", F.when(F.col("rr") > 0, F.col("left") / F.col("rr")).otherwise(0.0))
            v = F.col("g") - F.col("c") * F.col("s") + penalty * F.col("p")
            state = step.join(sums, "group").withColumn("r", F.col("r") - F.col("alpha") * v).select(
                "group", "column", "s", (F.col("x") + F.col("alpha") * F.col("p")).alias("x"), "r",
                (F.col("r") + F.col("beta") * F.col("p")).alias("p"))
            if (sums.agg(F.max("left")).first()[0] or 0.0) <= (precision * penalty) ** 2:
                break
        else:
            raise RuntimeError(f"no solution within {MAX_STEPS} steps")
        solved = checkpointed(state.select("group", "column", "s", "x"))
    finally:
        kept.close()
        places.unpersist()
        blocks.unpersist()
    level = solved.groupBy("group").agg(F.sum(F.col("s") * F.col("x")).alias("sx")).join(means, "group").select(
        "group", (F.col("mean") - F.col("sx") / F.col("n")).alias("intercept"))
    return solved.join(level, "group").select("group", "column", F.col("x").alias("weight"), "intercept")
