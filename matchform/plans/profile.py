"""Profiles of feature and statistics columns: summaries, histograms, sketches.

Summaries are single grouped aggregates whose one-row result is unpivoted
on the executors; the only values brought to the driver are histogram
bounds when the caller gives no break points.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions import columns as C
from matchform.functions.metrics import METRIC_LEAVES, METRICS
from matchform.operators.dedup import distinct_rows
from matchform.operators.quantiles import exact_quantiles
from matchform.plans import features as FE
from matchform.plans import players as P
from matchform.sources.readers import Feeds
from matchform.sources.schemas import METRICS_MAP

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def numeric_values(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, Column]:
    """The numeric columns of ``df`` (all by default) as doubles by name, missing values as null.

    Entries of metric maps are columns too, named ``map.entry``.
    """
    plain = {c: F.col(c) for c in numeric_columns(df)}
    entries = {f"{f.name}.{leaf}": F.col(f.name)[leaf] for f in df.schema.fields if f.dataType == METRICS_MAP for leaf in METRIC_LEAVES}
    return {c: C.nan_to_null(v.cast("double")) for c, v in (plain | entries).items() if columns is None or c in columns}


def column_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Minimum, linear-interpolated quartiles, mean, maximum and missing count per column.

    Null and NaN are missing. Quartiles sit at position ``1 + (n - 1) p`` of
    the sorted values, between neighbours, found by exact distributed
    selection (``operators.quantiles``) rather than by holding every distinct
    value of a column in one task.
    """
    values = numeric_values(df, columns)
    columns = list(values)
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("key"), v.alias("v")) for c, v in values.items()])))
    stats = long.groupBy("key").agg(
        F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"),
        (F.count(F.lit(1)) - F.count("v")).alias("missing"))
    quart = exact_quantiles(long.where(F.col("v").isNotNull()), [0.25, 0.5, 0.75])
    qrows = [(c, *(quart[c][1] if c in quart else (None, None, None))) for c in columns]
    q = df.sparkSession.createDataFrame(qrows, "key string, q1 double, median double, q3 double")
    out = stats.join(F.broadcast(q), "key", "right")
    return out.select(F.col("key").alias("column"), "min", "q1", "median", "q3", "mean", "max",
                      F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"))


def feature_column(features: DataFrame, name: str) -> Column:
    """A numeric column of the feature table by name.

    Plain columns by their name; map entries as ``<map>_<leaf>`` (e.g.
    ``ht_cum_goals``); ``ht_<leaf>`` and ``at_<leaf>`` stand for the
    previous-match value, as in the project's flat feature layout.
    """
    if name in features.columns:
        return F.col(name)
    for m in FE.FEATURE_MAPS:
        if name.startswith(m + "_"):
            return F.col(m).getItem(name[len(m) + 1:])
    for side in ("ht", "at"):
        if name.startswith(side + "_"):
            leaf = name[len(side) + 1:]
            from matchform.functions.metrics import BY_LEAF

            match = [m for m in METRICS if m.totals_name == leaf] or (
                [BY_LEAF[leaf]] if leaf in BY_LEAF else [])
            if match:
                return F.col(f"{side}_prev").getItem(match[0].leaf)
    raise ValueError(f"unknown numeric column {name!r}")


def nice_breaks(lo: float, hi: float, n: int) -> list[float]:
    """Round break points covering ``[lo, hi]`` in about ``ceil(log2(n) + 1)`` bins."""
    bins = max(1, math.ceil(math.log2(max(n, 1)) + 1))
    if hi <= lo:
        return [lo - 0.5, lo + 0.5] if lo == math.floor(lo) else [math.floor(lo), math.floor(lo) + 1]
    raw = (hi - lo) / bins
    mag = 10 ** math.floor(math.log10(raw))
    step = next(m * mag for m in (1, 2, 5, 10) if m * mag >= raw)
    start = math.floor(lo / step) * step
    edges = [start]
    while edges[-1] < hi:
        edges.append(edges[-1] + step)
    return [float(round(e, 12)) for e in edges]


def histogram(df: DataFrame, value: Column, breaks: Sequence[float]) -> DataFrame:
    """Counts in right-closed bins ``(b(i-1), b(i)]``, the first also holding ``b0``.

    Empty bins are kept (count 0); missing values and values outside the
    breaks are not counted.
    """
    b = [float(x) for x in breaks]
    if len(b) < 2 or any(x >= y for x, y in zip(b, b[1:])):
        raise ValueError("breaks must be at least two increasing values")
    v = C.nan_to_null(value.cast("double"))
    bin_of = F.when(v == b[0], F.lit(1))
    for i in range(1, len(b)):
        bin_of = bin_of.when((v > b[i - 1]) & (v <= b[i]), F.lit(i))
    counts = df.select(bin_of.alias("bin")).where(F.col("bin").isNotNull()).groupBy("bin").count()
    spark = df.sparkSession
    bins = spark.createDataFrame([(i, b[i - 1], b[i]) for i in range(1, len(b))],
                                 "bin int, lower double, upper double")
    out = bins.join(F.broadcast(counts), "bin", "left")
    return out.select("bin", "lower", "upper",
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def metric_histogram(features: DataFrame, column: str = "ht_goals",
                     breaks: Sequence[float] | None = None) -> DataFrame:
    value = feature_column(features, column)
    if breaks is None:
        v = C.nan_to_null(value.cast("double"))
        row = features.agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n")).first()
        if row["n"] == 0:
            breaks = [0.0, 1.0]
        else:
            breaks = nice_breaks(row["lo"], row["hi"], row["n"])
    return histogram(features, value, breaks)


def approx_metric_quartiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of each metric from mergeable sketches (rank error about 1/accuracy of n)."""
    rows = distinct_rows(raw, list(P.METRIC_FIELDS))
    aggs = []
    for i, m in enumerate(METRICS):
        v = C.nan_to_null(m.column().cast("double"))
        aggs += [F.count(v).alias(f"n{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    one = rows.agg(*aggs)
    return one.select(F.inline(F.array(*[F.struct(
        F.lit(m.snake).alias("metric"), F.col(f"n{i}").alias("n"),
        F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("median"),
        F.col(f"q{i}")[2].alias("q3"),
    ) for i, m in enumerate(METRICS)])))


def approx_distinct_players(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per season, with the exact match count."""
    keys = ["comp_id", "year"]
    players = raw.groupBy(*keys).agg(F.approx_count_distinct(F.col("player.playerId"), rsd).alias("players"))
    # Counted apart, so that one sketch a season crosses the shuffle and not one a match.
    matches = raw.select(*keys, "providerId").distinct().groupBy(*keys).agg(F.count("providerId").alias("matches"))
    same = [players[k].eqNullSafe(matches[k]) for k in keys]
    return players.join(matches, same).select(*[players[k] for k in keys], "players", "matches")


# ---------------------------------------------------------------- jobs


def _features(spark, data_dir, use):
    """The match features, stored once for this job's passes and read back."""
    return FE.stored_match_features(spark, data_dir, f"match_features_for_{use}")


def feature_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_summary(_features(spark, data_dir, "summary"))


def metric_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_histogram(_features(spark, data_dir, "histogram"), "ht_goals")


def approx_metric_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_metric_quartiles(Feeds(spark, data_dir).player_match_stats())


def approx_distinct_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_players(Feeds(spark, data_dir).player_match_stats())
