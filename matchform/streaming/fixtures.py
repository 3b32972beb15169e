"""Streaming fixture jobs: the current-match table and live standings.

The fixture feed arrives as versions of matches, late and repeated. Each batch
adds its versions to a versioned table, which has one row per match: the
version with the greatest ``updated``. The standings job also looks up the
versions that a batch replaces, and adds to the standings what changed: the new
version's result less the old one's. Both changes become visible together. A
batch that runs again after a stop finds its own versions and changes nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators.dedup import latest_per_key
from matchform.operators.selection import matching
from matchform.plans.standings import season_ladder, with_percentage
from matchform.sources import schemas
from matchform.sources.storage import stream_checkpoint, table_path, temporary_table
from matchform.sources.versioned import VersionedTables
from matchform.streaming.common import read_feed_stream, run_until_caught_up

SEASON_TEAM = ("comp_id", "year", "team")
SUMS = ("played", "wins", "draws", "losses", "points_for", "points_against")


def _current(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["id"], "updated")


def _summed(changes: DataFrame) -> DataFrame:
    """The sums per team season; teams that nothing is left of drop out."""
    sums = changes.groupBy(*SEASON_TEAM).agg(*[F.sum(c).alias(c) for c in SUMS])
    return sums.where(reduce(or_, [F.col(c) != 0 for c in SUMS]))


def match_tables(spark: SparkSession, path: str) -> VersionedTables:
    """The current matches (``fixtures``) and the sums behind the standings (``ladder``)."""
    ladder = season_ladder(spark.createDataFrame([], schemas.FIXTURE_FEED)).select(*SEASON_TEAM, *SUMS).schema
    return VersionedTables(spark, path, {"fixtures": schemas.FIXTURE_FEED, "ladder": ladder}, {"fixtures": _current, "ladder": _summed})


def add_versions(batch: DataFrame, tables: VersionedTables) -> None:
    """Upserts a batch by match id; versions older than the stored one change nothing."""
    tables.change({"fixtures": _current(batch)})


def add_results(batch: DataFrame, tables: VersionedTables) -> None:
    """Upserts a batch and brings the standings up to date with it."""
    with temporary_table(_current(batch)) as arrived:
        low, high = arrived.agg(F.min("id"), F.max("id")).first()
        stored = tables.rows("fixtures").where(F.col("id").isNull() | F.col("id").between(low, high))     # prunes the scan
        replaced = _current(matching(stored, arrived, ["id"]))
        now = season_ladder(arrived.union(replaced.select(*arrived.columns)))
        before = season_ladder(replaced).select(*SEASON_TEAM, *[(-F.col(c)).alias(c) for c in SUMS])
        tables.change({"fixtures": arrived, "ladder": _summed(now.select(*SEASON_TEAM, *SUMS).union(before))})


def fixture_upsert(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Merge a fixture stream into the tables at ``target`` by match id; returns the current matches."""
    tables = match_tables(spark, target)
    run_until_caught_up(stream, lambda batch, _: add_versions(batch, tables), checkpoint)
    return tables.read("fixtures").select(*schemas.FIXTURE_COLUMNS)


def live_ladder(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Season standings kept current from a fixture stream in the tables at ``target``; returns the standings."""
    tables = match_tables(spark, target)
    run_until_caught_up(stream, lambda batch, _: add_results(batch, tables), checkpoint)
    return with_percentage(tables.read("ladder"))


# ---------------------------------------------------------------- jobs


def streaming_fixture_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = read_feed_stream(spark, data_dir, "fixture_feed", schemas.FIXTURE_FEED)
    target = table_path(spark, data_dir, "stream/matches")
    return fixture_upsert(spark, stream, target, stream_checkpoint(spark, target))


def live_ladder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = read_feed_stream(spark, data_dir, "fixture_feed", schemas.FIXTURE_FEED)
    target = table_path(spark, data_dir, "stream/standings")
    return live_ladder(spark, stream, target, stream_checkpoint(spark, target))
