"""Small helpers for jobs over the corpus tables."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(key: str, folds: int = 5) -> Column:
    """A stable fold number of a row: CRC-32 of the key's text (null as empty), modulo ``folds``."""
    text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def in_batches(frame: pd.DataFrame, rows: int = 10_000) -> Iterator[pd.DataFrame]:
    """``frame`` in pieces of the size in which Spark exchanges rows with Python."""
    for i in range(0, len(frame), rows):
        yield frame.iloc[i:i + rows]
