"""Streaming player-statistics jobs: landing, team totals and form refresh.

Each batch is flattened and landed once (``land_distinct``: a row repeated
in any batch is stored once). The totals and form jobs then rebuild only
the competition seasons that received rows, from everything landed so far, and replace
those partitions of their table; other seasons stay untouched.
Since form never crosses seasons, the result equals a batch run over the
whole feed, whatever the batch split or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.plans.form import FORM_COLUMNS, form_maps, team_form_flat
from matchform.plans.players import FLAT_COLUMNS, TEAM_KEYS, flatten_player_stats, team_totals_from_flat
from matchform.sources import schemas
from matchform.sources.readers import Feeds
from matchform.sources.storage import read_table, stream_checkpoint, table_path
from matchform.streaming.common import (
    land_distinct, read_feed_stream, recompute_seasons, run_until_caught_up,
)


def _flat_schema(spark: SparkSession):
    empty = spark.createDataFrame([], schemas.PLAYER_MATCH_STATS)
    return flatten_player_stats(empty).schema


def player_stats_ingest(spark: SparkSession, stream: DataFrame, target: str,
                        checkpoint: str) -> DataFrame:
    """Land a player-statistics stream, flattened, each distinct row once; returns the table."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_distinct(flatten_player_stats(batch), target)

    run_until_caught_up(stream, on_batch, checkpoint)
    return spark.read.schema(_flat_schema(spark)).parquet(target).select(*FLAT_COLUMNS)


def _refresh(spark: SparkSession, stream: DataFrame, landed: str, target: str, checkpoint: str,
             build) -> None:
    flat_schema = _flat_schema(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_distinct(flatten_player_stats(batch), landed)
        recompute_seasons(spark.read.schema(flat_schema).parquet(landed), batch, build, target)

    run_until_caught_up(stream, on_batch, checkpoint)


def team_match_totals_stream(spark: SparkSession, stream: DataFrame, aliases: DataFrame,
                             landed: str, target: str, checkpoint: str) -> DataFrame:
    """Team-per-match totals kept current from a player stream; returns the stored table."""
    def build(rows: DataFrame) -> DataFrame:
        return team_totals_from_flat(rows, aliases, as_map=True)

    _refresh(spark, stream, landed, target, checkpoint, build)
    like = build(spark.createDataFrame([], _flat_schema(spark)))
    return read_table(spark, target, like).select(*TEAM_KEYS, "totals")


def form_refresh(spark: SparkSession, stream: DataFrame, aliases: DataFrame, landed: str,
                 target: str, checkpoint: str) -> DataFrame:
    """Team form kept current, recomputing only seasons that received rows; returns the table."""
    def build(rows: DataFrame) -> DataFrame:
        return form_maps(team_form_flat(team_totals_from_flat(rows, aliases)))

    _refresh(spark, stream, landed, target, checkpoint, build)
    like = build(spark.createDataFrame([], _flat_schema(spark)))
    return read_table(spark, target, like).select(*FORM_COLUMNS)


# ---------------------------------------------------------------- jobs


def _stream(spark, data_dir):
    return read_feed_stream(spark, data_dir, "player_match_stats", schemas.PLAYER_MATCH_STATS)


def streaming_player_stats_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = table_path(spark, data_dir, "stream/player_stats_flat")
    return player_stats_ingest(spark, _stream(spark, data_dir), target,
                               stream_checkpoint(spark, target))


def streaming_team_match_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = table_path(spark, data_dir, "stream/team_match_totals")
    return team_match_totals_stream(
        spark, _stream(spark, data_dir), Feeds(spark, data_dir).team_aliases(),
        table_path(spark, data_dir, "stream/totals_rows"), target, stream_checkpoint(spark, target))


def incremental_form_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    target = table_path(spark, data_dir, "stream/team_form")
    return form_refresh(
        spark, _stream(spark, data_dir), Feeds(spark, data_dir).team_aliases(),
        table_path(spark, data_dir, "stream/form_rows"), target, stream_checkpoint(spark, target))
