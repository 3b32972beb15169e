"""Building blocks of the streaming jobs.

Feeds are read with Structured Streaming's file source and processed in
micro-batches through ``foreachBatch``. Every batch step is idempotent: a
batch replayed after a failure (Spark re-runs the last uncommitted batch on
restart from its checkpoint) leaves the stored tables exactly as one run would.

``land_distinct`` appends only rows not already stored, compared by a SHA-256
digest stored beside each row, so a repeat in the same or any later batch is
stored once. Tables derived from landed rows are rebuilt for the seasons that a
batch touches; a stop in the middle loses nothing, as the batch runs again and
rebuilds those seasons from the landed rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions.metrics import METRIC_LEAVES
from matchform.operators.dedup import one_per_digest, row_fingerprint
from matchform.operators.selection import matching
from matchform.sources.readers import feed_path
from matchform.sources.storage import temporary_table, write_table


def read_feed_stream(spark: SparkSession, data_dir: str, feed: str, schema: T.StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed ``<data_dir>/<feed>.parquet`` as a stream (a single file or a folder of parts)."""
    path = feed_path(data_dir, feed)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + posixpath.basename(path))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single:
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(
            posixpath.dirname(path))
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records which input has been committed, so a later run
    (after a stop, or when new files have landed) resumes where this ended.
    """
    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def distinct_values(df: DataFrame, column: str) -> list:
    """The distinct values of a low-cardinality column (seasons) of a micro-batch."""
    return [r[0] for r in df.select(column).distinct().collect()]


def one_of(column: str, values: list) -> Column:
    """Whether the column holds one of the values; a null among them matches nulls."""
    found = F.coalesce(F.col(column).isin([v for v in values if v is not None]), F.lit(False))
    return found | F.col(column).isNull() if None in values else found


def land_distinct(rows: DataFrame, target: str, partition_col: str = "year", match: str = "provider_id") -> None:
    """Appends the flattened player rows that are not stored yet, with their digest as ``_digest``.

    The metrics cross the network as an array: a map would repeat all their names in every row.
    """
    values = rows.withColumn("_digest", row_fingerprint(rows)).withColumn("metrics", F.map_values("metrics"))
    fresh = one_per_digest(values, partition_col, match).withColumn(
        "metrics", F.map_from_arrays(F.lit(list(METRIC_LEAVES)), "metrics"))
    current = stored(rows.sparkSession, target, fresh.schema)
    if current is not None:
        have = current.where(one_of(partition_col, distinct_values(rows, partition_col)))
        fresh = fresh.join(have.select("_digest"), "_digest", "left_anti")
    fresh.write.mode("append").partitionBy(partition_col).parquet(target)


def recompute_seasons(source: DataFrame, arrived: DataFrame, build: Callable[[DataFrame], DataFrame],
                      target: str) -> None:
    """Rebuilds the competition seasons of the ``arrived`` rows from all their source rows.

    ``target`` is partitioned by year and competition; other seasons' files stay as they are.
    """
    with temporary_table(arrived.select("year", "comp_id").distinct()) as touched:     # one pass over the batch
        source = source.where(one_of("year", distinct_values(touched, "year")))
        built = build(matching(source, touched, ["year", "comp_id"]))
        write_table(built, target, ("year", "comp_id"), replace_partitions=True)
