"""Streaming jobs: any batch split and order, stop and restart, give the batch result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from matchform.plans import fixtures, form, players, standings
from matchform.sources import schemas
from matchform.sources.readers import Feeds
from matchform.sources.storage import stream_checkpoint
from matchform.sources.versioned import VersionedTables
from matchform.streaming import fixtures as SF
from matchform.streaming import players as SP
from matchform.streaming.common import read_feed_stream
from tests.league import write_league


def split_feed(spark, source_dir, feed, schema, out_dir, parts, with_repeats=False):
    """Writes the feed as ``parts`` files of shuffled rows (optionally with repeats across files)."""
    df = spark.read.schema(schema).parquet(f"{source_dir}/{feed}.parquet")
    if with_repeats:
        df = df.unionByName(df.sample(fraction=0.05, seed=3))
    shuffled = df.withColumn("_part", (F.rand(seed=11) * parts).cast("int"))
    folder = os.path.join(out_dir, f"{feed}.parquet")
    for p in range(parts):
        (shuffled.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(out_dir, "staged", feed, f"p{p}")))
    return folder


def land(out_dir, feed, parts):
    """Moves staged files ``parts`` into the streamed folder, one file per part."""
    import glob
    import shutil

    folder = os.path.join(out_dir, f"{feed}.parquet")
    os.makedirs(folder, exist_ok=True)
    for p in parts:
        for f in glob.glob(os.path.join(out_dir, "staged", feed, f"p{p}", "*.parquet")):
            shutil.copy(f, os.path.join(folder, f"part-{p:03d}.parquet"))


def same_rows(a, b):
    a = a.select(*b.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def stream_dir(scratch, request):
    path = os.path.join(scratch, "streams", request.node.name)
    os.makedirs(path, exist_ok=True)
    return path


def test_fixture_upsert_equals_current_state_after_restart(spark, sf001, stream_dir):
    split_feed(spark, sf001, "fixture_feed", schemas.FIXTURE_FEED, stream_dir, 6)
    target = os.path.join(stream_dir, "current")
    ckpt = stream_checkpoint(spark, target)
    land(stream_dir, "fixture_feed", [3, 0, 5])
    stream = read_feed_stream(spark, stream_dir, "fixture_feed", schemas.FIXTURE_FEED, 1)
    SF.fixture_upsert(spark, stream, target, ckpt)           # stops after three batches
    land(stream_dir, "fixture_feed", [1, 4, 2])
    stream = read_feed_stream(spark, stream_dir, "fixture_feed", schemas.FIXTURE_FEED, 2)
    out = SF.fixture_upsert(spark, stream, target, ckpt)     # restarts from the checkpoint
    expected = fixtures.current_fixture(Feeds(spark, sf001).fixture_feed())
    assert out.count() == expected.count()
    assert same_rows(out, expected)


def test_live_ladder_equals_season_ladder(spark, sf001, stream_dir):
    split_feed(spark, sf001, "fixture_feed", schemas.FIXTURE_FEED, stream_dir, 10)
    tables = os.path.join(stream_dir, "tables")
    ckpt = stream_checkpoint(spark, tables)
    land(stream_dir, "fixture_feed", [2, 0])
    SF.live_ladder(spark, read_feed_stream(spark, stream_dir, "fixture_feed", schemas.FIXTURE_FEED, 1), tables, ckpt)
    land(stream_dir, "fixture_feed", [3, 1, 4, 9, 8, 7, 6, 5])           # enough batches to merge segments
    out = SF.live_ladder(spark, read_feed_stream(spark, stream_dir, "fixture_feed", schemas.FIXTURE_FEED, 1), tables, ckpt)
    assert same_rows(out, standings.season_ladder(Feeds(spark, sf001).fixture_feed()))


def test_player_ingest_stores_each_distinct_row_once(spark, sf001, stream_dir):
    split_feed(spark, sf001, "player_match_stats", schemas.PLAYER_MATCH_STATS, stream_dir, 4,
               with_repeats=True)
    target = os.path.join(stream_dir, "flat")
    ckpt = stream_checkpoint(spark, target)
    land(stream_dir, "player_match_stats", [1, 3])
    SP.player_stats_ingest(spark, read_feed_stream(spark, stream_dir, "player_match_stats",
                                                   schemas.PLAYER_MATCH_STATS, 1), target, ckpt)
    land(stream_dir, "player_match_stats", [0, 2])
    out = SP.player_stats_ingest(spark, read_feed_stream(spark, stream_dir, "player_match_stats",
                                                         schemas.PLAYER_MATCH_STATS, 1), target, ckpt)
    raw = Feeds(spark, sf001).player_match_stats()
    expected = players.flatten_player_stats(raw.dropDuplicates())
    # Grouping turns -0.0 into 0.0 on the expected side; the stream keeps values unchanged.
    zeros = F.transform_values("metrics", lambda k, v: v + F.lit(0.0)).alias("metrics")
    as_text = [F.to_json(F.struct(*out.columns[:-1], zeros)).alias("row")]
    assert out.count() == expected.count()
    assert same_rows(out.select(*as_text), expected.select(*as_text))


def test_form_refresh_equals_batch_form(spark, sf001, stream_dir):
    split_feed(spark, sf001, "player_match_stats", schemas.PLAYER_MATCH_STATS, stream_dir, 3,
               with_repeats=True)
    aliases = Feeds(spark, sf001).team_aliases()
    landed, target = os.path.join(stream_dir, "rows"), os.path.join(stream_dir, "form")
    ckpt = stream_checkpoint(spark, target)
    land(stream_dir, "player_match_stats", [2])
    form_stream = read_feed_stream(spark, stream_dir, "player_match_stats", schemas.PLAYER_MATCH_STATS, 1)
    SP.form_refresh(spark, form_stream, aliases, landed, target, ckpt)
    land(stream_dir, "player_match_stats", [0, 1])
    form_stream = read_feed_stream(spark, stream_dir, "player_match_stats", schemas.PLAYER_MATCH_STATS, 1)
    out = SP.form_refresh(spark, form_stream, aliases, landed, target, ckpt)
    raw = Feeds(spark, sf001).player_match_stats()
    expected = form.team_form(raw, aliases)
    keys = list(players.TEAM_KEYS)
    joined = out.alias("a").join(expected.alias("b"), keys, "full")
    assert joined.where(F.col("a.prev").isNull() | F.col("b.prev").isNull()).count() == 0
    diffs = joined.select(F.explode(F.map_entries("a.cum")).alias("e"), F.col("b.cum").alias("bc"),
                          F.col("a.prev").alias("ap"), F.col("b.prev").alias("bp")).select(
        F.abs(F.col("e.value") - F.col("bc")[F.col("e.key")]).alias("d_cum"),
        F.abs(F.col("ap")[F.col("e.key")] - F.col("bp")[F.col("e.key")]).alias("d_prev"))
    worst = diffs.agg(F.max("d_cum"), F.max("d_prev")).first()
    assert worst[0] < 1e-6 and worst[1] < 1e-6


def test_a_stop_at_any_step_loses_no_match(spark, sf001, stream_dir, monkeypatch):
    split_feed(spark, sf001, "fixture_feed", schemas.FIXTURE_FEED, stream_dir, 3)
    target = os.path.join(stream_dir, "tables")
    tables, ckpt = SF.match_tables(spark, target), stream_checkpoint(spark, target)
    publish = VersionedTables._publish

    def run():
        stream = read_feed_stream(spark, stream_dir, "fixture_feed", schemas.FIXTURE_FEED, 1)
        return SF.live_ladder(spark, stream, target, ckpt)

    def stopped_before(*args):
        raise OSError("stopped after writing the rows and before the pointer")

    def stopped_after(*args):
        publish(*args)
        raise OSError("stopped after the pointer and before the batch was recorded as done")

    land(stream_dir, "fixture_feed", [0])
    before = run().toPandas().sort_values(["comp_id", "year", "team"]).reset_index(drop=True)
    for part, stopped in ((1, stopped_before), (2, stopped_after)):
        land(stream_dir, "fixture_feed", [part])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTables, "_publish", stopped)
            run()
        if part == 1:                                          # a reader still sees the whole state before the batch
            seen = standings.with_percentage(tables.read("ladder")).toPandas().sort_values(["comp_id", "year", "team"])
            assert seen.reset_index(drop=True).equals(before)
            run()
    out = run()
    feed = Feeds(spark, sf001).fixture_feed()
    assert same_rows(out, standings.season_ladder(feed))
    assert same_rows(tables.read("fixtures"), fixtures.current_fixture(feed))


def test_new_rows_leave_other_competitions_files_alone(spark, scratch, stream_dir):
    league = write_league(spark, os.path.join(scratch, "league_for_streams"))
    rows = Feeds(spark, league).player_match_stats()
    aliases = Feeds(spark, league).team_aliases()
    landed, target = os.path.join(stream_dir, "rows"), os.path.join(stream_dir, "totals")

    def arrive(comp_id):
        batch = rows.withColumn("comp_id", F.lit(comp_id).cast("long"))
        batch.coalesce(1).write.mode("append").parquet(os.path.join(stream_dir, "player_match_stats.parquet"))
        out = SP.team_match_totals_stream(
            spark, read_feed_stream(spark, stream_dir, "player_match_stats", schemas.PLAYER_MATCH_STATS),
            aliases, landed, target, stream_checkpoint(spark, target))
        return out, {f for f in out.inputFiles() if "comp_id=1/" in f}

    _, before = arrive(1)
    out, after = arrive(2)
    assert before and after == before
    assert {r["comp_id"]: r["count"] for r in out.groupBy("comp_id").count().collect()} == {1: 10, 2: 10}


def version(spark, *given):
    """Versions of invented matches: (id, year, day of the update, home score)."""
    rows = [dict.fromkeys(schemas.FIXTURE_COLUMNS) | {
        "id": i, "year": year, "updated": dt.datetime(2012, 1, day), "comp_id": 1, "hteam": "A", "ateam": "B", "hscore": score,
        "ascore": 50, "complete": 100, "is_final": 0} for i, year, day, score in given]
    return spark.createDataFrame([tuple(r.values()) for r in rows], schemas.FIXTURE_FEED)


def test_corrections_moves_and_missing_keys(spark, stream_dir):
    tables = SF.match_tables(spark, os.path.join(stream_dir, "tables"))
    stored = lambda: sorted(((r["id"], r["year"]) for r in tables.read("fixtures").collect()), key=str)
    wins = lambda: {(r["year"], r["team"]): (r["played"], r["wins"]) for r in tables.read("ladder").collect()}
    SF.add_results(version(spark, (1, None, 1, 60), (None, 2020, 1, 60), (2, 2020, 1, 60)), tables)
    assert stored() == [(1, None), (2, 2020), (None, 2020)]
    assert wins() == {(None, "A"): (1, 1), (None, "B"): (1, 0), (2020, "A"): (2, 2), (2020, "B"): (2, 0)}
    SF.add_results(version(spark, (1, 2021, 2, 60), (2, 2020, 3, 40)), tables)            # a match moves, a score is corrected
    SF.add_results(version(spark, (1, None, 1, 60), (2, 2020, 2, 70)), tables)            # late versions change nothing
    assert stored() == [(1, 2021), (2, 2020), (None, 2020)]
    assert wins() == {(2021, "A"): (1, 1), (2021, "B"): (1, 0), (2020, "A"): (2, 1), (2020, "B"): (2, 1)}


def test_a_batch_writes_its_own_rows_only(spark, stream_dir):
    path = os.path.join(stream_dir, "tables")
    tables = SF.match_tables(spark, path)
    SF.add_versions(version(spark, *[(i, 2020, 1, 60) for i in range(500)]), tables)
    before = set(tables.rows("fixtures").inputFiles())
    opened = tables.read("fixtures")
    SF.add_versions(version(spark, (7, 2020, 2, 61)), tables)
    new = set(tables.rows("fixtures").inputFiles()) - before
    assert before < before | new and spark.read.parquet(*new).count() == 1
    assert opened.where("hscore = 61").count() == 0 and tables.read("fixtures").where("hscore = 61").count() == 1
