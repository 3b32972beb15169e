"""The stored index of training words, searched for two benchmarks, against a plain scan of the texts."""

from __future__ import annotations

import gc
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from matchform.llm import decontamination
from matchform.sources.storage import checkpointed


def _plain(text: str | None, benchmark: list[tuple[str | None, str | None]], width: int) -> tuple[int, list[str]]:
    own = (text or "").lower().split()
    hit, items = set(), set()
    for item, passage in benchmark:
        wanted = (passage or "").lower().split()
        size = min(width, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                items |= {item} - {None}
    return len(hit), sorted(items)


def test_one_index_serves_several_benchmarks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 300)       # many shards, and many blocks of windows
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 20)
    rng = np.random.default_rng(8)
    prose = lambda n: " ".join(rng.choice(["a", "b", "c", "Été", "x9"], n))
    docs = [(i, prose(int(rng.integers(0, 60)))) for i in range(120)] + [(7, "a b c"), (None, "a b c a"), (500, None), (501, ""), (502, "a " * 900)]
    index = checkpointed(decontamination.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3)))
    assert index.count() > 5
    first = [(f"i{i}", prose(12)) for i in range(30)] + [("short", "x9 a"), (None, "b b b"), ("none", None), ("i0", "c c c c c")]
    second = [("z", "a a a a a a"), ("never", "not here")]
    for benchmark in (first, second):
        found = decontamination.search_index(index, spark.createDataFrame(benchmark, "item_id string, text string"), width=5).collect()
        expected = [(i, len((t or "").split()), *_plain(t, benchmark, 5)) for i, t in docs]
        order = lambda r: (r[0] or -1, *r[1:])
        assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found), key=order) == sorted(expected, key=order)


def test_shards_are_stored_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 20_000)
    rng = np.random.default_rng(3)
    docs = [(i, " ".join(map(str, rng.integers(0, 5_000, 20_000)))) for i in range(12)]
    index = decontamination.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1))
    stored = checkpointed(index, decontamination.STORED | {"parquet.block.size": 1 << 16})
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in stored.inputFiles()]
    assert stored.count() == 12
    assert max(f.metadata.row_group(i).num_rows for f in files for i in range(f.metadata.num_row_groups)) <= 3


def test_a_finished_shard_leaves_memory_at_once():
    gc.collect()
    gc.disable()
    try:
        shard = decontamination._Shard()
        shard.add(1, 2, "onlyhere twice onlyhere")
        assert list(shard.row(0)["counts"][0]) == [2, 1]
        del shard
        assert not [d for d in gc.get_objects() if isinstance(d, defaultdict) and b"onlyhere" in d]
    finally:
        gc.enable()


def test_shards_are_searched_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 10)
    search = decontamination._search

    def alone(shards, spread):
        assert len(shards) == 1
        return search(shards, spread)

    monkeypatch.setattr(decontamination, "_search", alone)
    docs = spark.createDataFrame([(i, "a b c d e f g h i j k") for i in range(20)], "doc_id long, text string").coalesce(1)
    index = checkpointed(decontamination.build_index(docs))
    assert index.count() == 20
    found = decontamination.search_index(index, spark.createDataFrame([("x", "b c d")], "item_id string, text string"))
    assert [r["n_hit"] for r in found.collect()] == [3] * 20
