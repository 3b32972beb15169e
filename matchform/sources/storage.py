"""Where jobs store their tables, and how they write them.

Tables live under a warehouse root taken from the session: the setting
``spark.matchform.warehouse.dir`` when present, else Spark's own
``spark.sql.warehouse.dir``. On a cluster both name shared storage. Each
landing folder gets its own namespace under the root, so jobs over
different feeds never overwrite each other's tables.

Season tables are partitioned by ``year``. A job over a range of seasons
overwrites exactly the partitions it produces (dynamic partition
overwrite); a job over the whole feed replaces the whole table.
"""

from __future__ import annotations

import atexit
import hashlib
import math
import os
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"              # Spark's folder for nulls
WAREHOUSE_CONF = "spark.matchform.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def namespace(data_dir: str) -> str:
    """A readable, collision-free folder name for one landing folder."""
    norm = data_dir.rstrip("/")
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "feeds"
    digest = hashlib.sha1(norm.encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    return f"{warehouse_root(spark)}/matchform/{namespace(data_dir)}/{table}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the session names none, one under the warehouse root is registered,
    so that ``DataFrame.checkpoint`` and streaming checkpoints land on
    storage that every executor and a restarted driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{warehouse_root(spark)}/matchform/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stream_checkpoint(spark: SparkSession, target: str) -> str:
    """The checkpoint of the stream that maintains ``target``.

    Named by a digest of the target's full path, so a checkpoint always
    belongs to one stored table and a stream writing elsewhere starts fresh.
    """
    digest = hashlib.sha1(target.rstrip("/").encode()).hexdigest()[:12]
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(target.rstrip("/")))
    return f"{checkpoint_root(spark)}/streams/{name}-{digest}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = ("year",),
    replace_partitions: bool = False,
    file_format: str = "parquet",
    options: Mapping[str, object] = {},
    dealt: bool = False,
) -> None:
    """Write ``df`` as files, partitioned, replacing the table or only its touched partitions.

    ``dealt`` says that few tasks hold rows of the same partition already.
    """
    if partition_by and not dealt:
        # Each season is written by few tasks, and a large one by several.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(file_format).options(**options).mode("overwrite").partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def clear_partitions(spark: SparkSession, path: str, column: str, values: Collection[int | None], schema: T.StructType,
                     file_format: str = "parquet", options: Mapping[str, object] = {}) -> None:
    """Empties the partitions ``column=value`` of a stored table with the given columns."""
    nothing = spark.createDataFrame([], T.StructType([f for f in schema if f.name != column]))
    for value in values:
        folder = NULL_PARTITION if value is None else value
        nothing.write.format(file_format).options(**options).mode("overwrite").save(f"{path}/{column}={folder}")


def _files(spark: SparkSession, path: str, column: str, file_format: str) -> dict[str, int | None]:
    """The stored files of a table, each with its value of the partition column; no file is read."""
    try:
        files = spark.read.format(file_format).schema("x string").load(path).inputFiles()
    except AnalysisException:
        return {}                                              # nothing stored yet
    values = {f: re.search(rf"/{column}=([^/]+)/", f) for f in files}
    return {f: None if v[1] == NULL_PARTITION else int(v[1]) for f, v in values.items() if v}


def replace_seasons(df: DataFrame, path: str, first_year: int | None, last_year: int | None, column: str = "year",
                    file_format: str = "parquet", options: Mapping[str, object] = {}, dealt: bool = False) -> None:
    """Makes ``df`` the stored rows of the seasons in range; without a range, of the whole table.

    ``column`` holds the season. Seasons of the range without rows in ``df`` end up empty: they are
    those of which only old files are left after the write.
    """
    kind = {"file_format": file_format, "options": options}
    if first_year is None and last_year is None:
        write_table(df, path, (column,), dealt=dealt, **kind)
        return
    spark = df.sparkSession
    before = _files(spark, path, column, file_format)
    write_table(df, path, (column,), replace_partitions=True, dealt=dealt, **kind)
    after = _files(spark, path, column, file_format)
    written = {year for f, year in after.items() if f not in before}
    first, last = (-math.inf if first_year is None else first_year), (math.inf if last_year is None else last_year)
    stale = {year for year in after.values() if year is not None and first <= year <= last} - written
    clear_partitions(spark, path, column, stale, df.schema, **kind)


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a stored table back, with the column order and types of ``like``."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def store_and_reload(
    df: DataFrame,
    path: str,
    first_year: int | None = None,
    last_year: int | None = None,
    dealt: bool = False,
) -> DataFrame:
    """Store ``df`` by season and return the stored rows, which cuts the lineage for later stages."""
    replace_seasons(df, path, first_year, last_year, dealt=dealt)
    out = read_table(df.sparkSession, path, df)
    if first_year is not None:
        out = out.where(F.col("year") >= first_year)
    if last_year is not None:
        out = out.where(F.col("year") <= last_year)
    return out


def checkpointed(df: DataFrame, options: Mapping[str, object] = {}) -> DataFrame:
    """``df`` written once as a temporary table in the shared checkpoint folder, its lineage cut.

    Used before iterative work (model fitting, several actions over one
    table) so each pass reads the stored rows instead of recomputing them,
    and a lost executor costs a re-read. The table is removed when the
    Python process ends.
    """
    path = _temporary_path(df.sparkSession)
    df.write.options(**options).parquet(path)
    atexit.register(_remove, df.sparkSession.sparkContext._jvm, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written once, as by ``checkpointed``, and removed at the end of the ``with`` block."""
    path = _temporary_path(df.sparkSession)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        _remove(df.sparkSession.sparkContext._jvm, path)


def _temporary_path(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"


def _remove(jvm, path: str) -> None:
    """Deletes a table that this process wrote."""
    try:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(folder, True)
    except (Py4JError, OSError):
        pass                        # Spark's own process has ended before this one
