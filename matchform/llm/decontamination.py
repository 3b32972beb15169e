"""Benchmark passages in training documents, found through a positional inverted index.

The index holds every word of the documents. Each batch of documents is one
shard: for each of its terms, the sorted positions at which the documents use
it. Building it reads each text once and shuffles nothing, and any number of
benchmarks can be searched in the stored index.

A search cuts the benchmark into windows of consecutive words. Each window is
joined with the shards that hold its rarest term. There the position lists of
its terms, each shifted by the term's offset, are intersected, from the rarest
term on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.tables import in_batches, read
from matchform.sources.storage import checkpointed

# Lower-cases A-Z and turns every byte outside words into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
SHARD_WORDS = 1 << 20         # a shard closes at the document that passes this many positions
# A shard takes about 10 MB. Parquet would hold a hundred of them in memory before it looks at their size.
STORED = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size": 16 << 20}
GAP = 16                      # empty positions between documents, wider than any loose match
BLOCK_WINDOWS = 100_000       # windows that meet a shard at a time, about

INDEX_SCHEMA = ("shard long, doc_ids array<long>, text_hashes array<long>, n_words array<long>, "
                "terms array<string>, counts array<int>, positions binary")
MATCH_SCHEMA = "shard long, doc int, ranges array<array<long>>, exact array<string>, near array<string>"


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, ASCII letters in lower case, and other characters."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def _packed(positions: np.ndarray) -> bytes:
    """Steps from one position to the next, all their lowest bytes first: the others are mostly equal and compress well."""
    return np.diff(positions, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view("<i8").ravel().cumsum()


class _Shard:
    """Documents on their way into one row of the index.

    Positions count the words of the whole shard, with ``GAP`` empty ones after each document.
    """

    def __init__(self):
        self.rows, self.found, self.size = [], [], 0
        # Its own length as the next number would tie the dictionary to itself, and keep finished shards in memory.
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)

    def add(self, doc_id: int | None, text_hash: int, text: str | None) -> None:
        own = [self.numbers[w] for w in words(text)]
        self.rows.append((doc_id, text_hash, len(own)))
        self.found.append(np.array(own + [-1] * GAP, dtype=np.int32))
        self.size += len(own) + GAP

    def row(self, number: int) -> pd.DataFrame:
        term = np.concatenate(self.found)
        where = np.flatnonzero(term >= 0)
        order = np.argsort(term[where], kind="stable")
        ids, hashes, sizes = zip(*self.rows)
        return pd.DataFrame([{
            "shard": number, "doc_ids": list(ids), "text_hashes": list(hashes), "n_words": list(sizes),
            "terms": [t.decode() for t in self.numbers], "counts": np.bincount(term[where], minlength=len(self.numbers)).astype(np.int32),
            "positions": _packed(where[order])}])


def build_index(docs: DataFrame) -> DataFrame:
    """Positions of all words of ``docs`` (columns ``doc_id, text``), by shard. Store it before searching."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, shard = TaskContext.get().partitionId() << 32, _Shard()
        for batch in batches:
            for doc_id, text, text_hash in zip(batch["doc_id"], batch["text"], batch["text_hash"]):
                shard.add(None if pd.isna(doc_id) else int(doc_id), text_hash, text)
                if shard.size >= SHARD_WORDS:
                    yield shard.row(number)
                    number, shard = number + 1, _Shard()
        if shard.rows:
            yield shard.row(number)

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    return keyed.mapInPandas(run, INDEX_SCHEMA)


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``item_id, window``: every run of ``width`` words of each text, or all its words if there are fewer."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                own = words(text)
                found = {b" ".join(own[i:i + width]).decode() for i in range(max(1, len(own) - width + 1) if own else 0)}
                yield from in_batches(pd.DataFrame({"item_id": item, "window": [*found]}, dtype=object))

    return benchmark.select(F.col("item_id").cast("string"), "text").mapInPandas(run, "item_id string, window string")


def _intersect(lists: list[np.ndarray], rarest: int, spread: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of exact matches, and positions of the rarest term in loose ones.

    In a loose match all terms stand, in any order, within ``spread`` words of the rarest one.
    """
    exact, loose = lists[rarest] - rarest, lists[rarest]
    for offset in sorted({*range(len(lists))} - {rarest}, key=lambda i: len(lists[i])):
        positions = lists[offset]
        if len(exact):
            at = np.searchsorted(positions, exact + offset)
            exact = exact[positions[np.minimum(at, len(positions) - 1)] == exact + offset]
        at = np.searchsorted(positions, loose - spread)
        loose = loose[(at < len(positions)) & (positions[np.minimum(at, len(positions) - 1)] <= loose + spread)]
        if not len(exact) and not len(loose):
            break
    return exact, loose


def _search(shards: pd.DataFrame, spread: int) -> pd.DataFrame:
    """Matches in every document that has any, for rows of a shard and the windows to look for there."""
    matches = []
    for shard in shards.itertuples():
        begins = np.r_[0, np.cumsum(np.asarray(shard.n_words, dtype=np.int64) + GAP)]
        positions = _unpacked(shard.positions)
        wanted = {t for window in shard.window for t in window.split(" ")}
        lists = {t: positions[end - n:end] for t, n, end in zip(shard.terms, shard.counts, np.cumsum(shard.counts)) if t in wanted}
        covered = np.zeros(begins[-1] + 1, dtype=np.int64)
        found = defaultdict(lambda: ([], [], []))
        document = lambda at: np.searchsorted(begins, at, "right") - 1
        for window, rarest in zip(shard.window, shard.at):
            own = [lists.get(t) for t in window.split(" ")]
            if any(positions is None for positions in own):
                continue
            exact, loose = _intersect(own, rarest, spread)
            np.add.at(covered, exact, 1)
            np.add.at(covered, exact + len(own), -1)
            for d in np.unique(document(exact)):
                found[d][1].append(window)
            for d in np.unique(document(loose)):
                found[d][2].append(window)
        edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False)).reshape(-1, 2)
        for d, edge in zip(document(edges[:, 0]), edges.tolist()):
            found[d][0].append(edge)
        matches += [(shard.shard, d, *lists) for d, lists in found.items()]
    return pd.DataFrame(matches, columns=["shard", "doc", "ranges", "exact", "near"])


def search_index(index: DataFrame, benchmark: DataFrame, width: int = 10, spread: int = 15) -> DataFrame:
    """Matches of ``benchmark`` (``item_id, text``) for every document of a stored index.

    Columns: ``doc_id, text_hash, n_words, n_hit`` (words inside exact matches), ``items`` with exact
    matches and ``near_items``, whose terms stand close together in any order.
    """
    if spread >= GAP:
        raise ValueError(f"spread must be below {GAP}")
    windows = checkpointed(benchmark_windows(benchmark, width))
    terms = windows.select("window").distinct().select("window", F.posexplode(F.split("window", " ")).alias("at", "term"))
    shards = index.select("shard", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select(
        "shard", F.col("t.terms").alias("term"), F.col("t.counts").alias("n"))
    shards = checkpointed(shards.join(terms.select("term").distinct(), "term"))
    uses = shards.groupBy("term").agg(F.sum("n").alias("n"))
    rarest = terms.join(uses, "term", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term")).alias("r")).where("r.n > 0").select("window", "r.at", "r.term")
    block = F.pmod(F.xxhash64("window"), F.lit(1 + windows.count() // BLOCK_WINDOWS))
    wanted = shards.join(rarest, "term").groupBy("shard", block.alias("block")).agg(
        F.collect_list(F.struct("window", "at")).alias("w")).select("shard", "block", "w.window", "w.at")
    # As groups, shards reach Python one by one. A batch of rows would hold all shards of a task.
    matches = checkpointed(index.drop("doc_ids", "text_hashes").join(wanted, "shard").groupBy("shard", "block").applyInPandas(
        lambda shards: _search(shards, spread), MATCH_SCHEMA))

    # Ranges of different blocks may overlap: each adds the words after the end of those before it.
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    add = lambda had, r: F.struct((had["n"] + F.greatest(F.lit(0), r[1] - F.greatest(r[0], had["end"]))).alias("n"),
                                  F.greatest(had["end"], r[1]).alias("end"))
    hits = matches.groupBy("shard", "doc").agg(
        F.aggregate(F.array_sort(F.flatten(F.collect_list("ranges"))), start, add, lambda had: had["n"]).alias("n_hit"))
    seen = matches.select("shard", "doc", F.explode("exact").alias("window"), F.lit(True).alias("exact")).union(
        matches.select("shard", "doc", F.explode("near"), F.lit(False)))
    items = seen.join(windows, "window").groupBy("shard", "doc", "item_id").agg(F.max("exact").alias("exact")).groupBy("shard", "doc").agg(
        F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.sort_array(F.collect_list(F.when(~F.col("exact"), F.col("item_id")))).alias("near_items"))
    docs = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "text_hashes", "n_words")).alias("doc", "d"))
    none = F.array().cast("array<string>")
    return docs.join(hits.join(items, ["shard", "doc"]), ["shard", "doc"], "left").select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.text_hashes").alias("text_hash"), "d.n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``search_index`` over a stored index of ``docs``.

    Every row of ``docs`` gives one row. Null and empty texts have no words and no matches, null ids
    are kept, and other columns are not read. A benchmark text of fewer than ``width`` words is one
    window; one without words matches nothing. Passages of a text without an id count as hits, but
    ``items`` doesn't list it.
    """
    return search_index(checkpointed(build_index(docs), STORED), benchmark, width)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; all columns are kept."""
    found = benchmark_matches(docs, benchmark, width).where("n_hit > 0").select(
        F.struct("doc_id", "text_hash").alias("row")).distinct()
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    return docs.select(key.alias("row"), F.struct("*").alias("doc")).join(found, "row", "left_anti").select("doc.*")


def benchmark_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in all documents.

    ``doc_id, n_words, n_hit, n_items, items_sha256`` (digest of the matched item ids, comma-joined),
    ``contaminated`` and ``near_items``.
    """
    found = benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "near_items")
