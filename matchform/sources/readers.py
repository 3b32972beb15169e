"""Scans of the delivered feeds.

A feed folder holds one Parquet dataset per feed, named ``<feed>.parquet``
(a file or a directory of part files). Every reader uses the declared
schema, so the plan never infers types and column pruning reaches the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.sources import schemas


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@dataclass(frozen=True)
class Feeds:
    """The five feeds of one landing folder."""

    spark: SparkSession
    data_dir: str

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_parquet(self.spark, feed_path(self.data_dir, name), schema)

    def fixture_feed(self) -> DataFrame:
        return self._read("fixture_feed", schemas.FIXTURE_FEED)

    def player_match_stats(self) -> DataFrame:
        return self._read("player_match_stats", schemas.PLAYER_MATCH_STATS)

    def results_feed(self, schema: T.StructType | None = None) -> DataFrame:
        return self._read("results_feed", schema or schemas.RESULTS_FEED)

    def team_aliases(self) -> DataFrame:
        return self._read("team_aliases", schemas.TEAM_ALIASES)

    def venues(self) -> DataFrame:
        return self._read("venues", schemas.VENUES)


def seasons(df: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Rows of the seasons ``first_year..last_year`` (inclusive; open ends allowed)."""
    if first_year is not None:
        df = df.where(F.col("year") >= first_year)
    if last_year is not None:
        df = df.where(F.col("year") <= last_year)
    return df
