"""Near-duplicate detection by SimHash fingerprints.

A fingerprint is the bitwise majority over the hashes of a text's word
shingles. Texts whose fingerprints differ in few bits are linked, and linked
texts form groups.

Links are found by an inverted index over the eight bytes of a fingerprint and
their positions. Two fingerprints at most four bits apart agree in at least
four of the eight positions. Every choice of four positions contains one of 20
fixed triples, so each fingerprint is filed under the values of those triples
instead of single bytes, which keeps the lists short. Pairs that meet in a list
are tallied: the number of equal bytes must reach the guaranteed minimum, and
the bit distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.components import connected_components
from matchform.llm.tables import read
from matchform.sources.storage import checkpointed

BYTES = 8
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SHINGLES_AT_ONCE = 1 << 20
# A longer list is linked through shared middle points instead of pair by pair.
LONG_LIST = 8192


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The 64-bit SimHash of ``text``; 0 for a text without words or a null one."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(words_per_shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1].tolist()
    stops = ends[width - 1:].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(i, i + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[part], stops[part])], dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """The fingerprint of each text as a (signed) long."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        out = np.array([fingerprint(t, words_per_shingle) for t in texts], dtype=np.uint64)
        return pd.Series(out.view(np.int64))
    return run(text)


def covering_triples() -> list[tuple[int, int, int]]:
    """20 triples of byte positions such that any four positions contain one of them."""
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    return [t for t in combinations(range(BYTES), 3)
            if len({group[i] for i in t}) == 1
            or any(sorted(group[i] for i in t) == sorted((g, g, (g + 1) % 3)) for g in range(3))]


def _list_keys(fp: Column) -> Column:
    """The index lists of a fingerprint: a triple's number and the bytes at its positions."""
    byte = lambda i: F.shiftrightunsigned(fp, 8 * i).bitwiseAND(255)
    return F.array(*[F.lit(n << 24) + byte(a) * 65536 + byte(b) * 256 + byte(c)
                     for n, (a, b, c) in enumerate(covering_triples())])


def _merge_pairs(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of ``a[i]`` and ``b[i]`` in ``root``, which maps each row to its group's first row."""
    while len(a):
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]


def _links(key: np.ndarray, fp: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links between the members of each list; rows are sorted by list.

    Every member is linked at most once, to the first one of its group within the list, so the
    links never outnumber the rows.
    """
    root = np.arange(len(key))
    rows, step = np.arange(len(key) - 1), 1
    while len(rows := rows[rows + step < len(key)]) and len(rows := rows[key[rows] == key[rows + step]]):
        differ = fp[rows] ^ fp[rows + step]
        shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        near = (shared >= BYTES - max_bits) & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)
        _merge_pairs(root, rows[near], rows[near] + step)
        step += 1
    linked = np.flatnonzero(root != np.arange(len(key)))
    return pd.DataFrame({"a": fp[linked], "b": fp[root[linked]]})


def _link_lists(batches: Iterator[pd.DataFrame], max_bits: int, long_list: int) -> Iterator[pd.DataFrame]:
    """Links inside every list of a partition sorted by list, holding one open list at a time.

    Members of a list that outgrows ``long_list`` are not compared; they are reported as links to
    themselves.
    """
    open_list, crowded = None, None
    for batch in batches:
        rows = batch if open_list is None else pd.concat([open_list, batch], ignore_index=True)
        key, fp = rows["key"].to_numpy(), rows["fp"].to_numpy()
        begin = int(np.searchsorted(key, key[-1]))
        if len(key) - begin > long_list:
            crowded = key[-1]
        long_rows = fp[key == crowded]
        yield pd.DataFrame({"a": long_rows, "b": long_rows})
        closed = key[:begin] != crowded
        yield _links(key[:begin][closed], fp[:begin][closed], max_bits)
        open_list = rows.iloc[begin:] if key[-1] != crowded else None
    if open_list is not None:
        yield _links(open_list["key"].to_numpy(), open_list["fp"].to_numpy(), max_bits)


def _links_by_middle(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links among ``fp`` values that crowd a list, without comparing pairs.

    Two values at most ``max_bits`` apart share a point within half that distance of both, and
    values that share such a point are at most ``max_bits`` apart. All values around a point are
    linked to the smallest of them.
    """
    masks = [sum(1 << i for i in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])
    around = crowded.select("fp", F.explode(masks).alias("mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("point"))
    lowest = around.groupBy("point").agg(F.min("fp").alias("b"))
    return around.join(lowest, "point").where("fp <> b").select(F.col("fp").alias("a"), "b").distinct()


def near_links(values: DataFrame, max_bits: int = 4, long_list: int = LONG_LIST) -> DataFrame:
    """Links ``a, b`` that connect the distinct ``fp`` values at most ``max_bits`` (0, 2 or 4) apart.

    The links have the same connected components as all such pairs, without listing every pair.
    """
    if max_bits not in (0, 2, 4):
        raise ValueError("max_bits must be 0, 2 or 4")
    lists = values.select("fp", F.explode(_list_keys(F.col("fp"))).alias("key"))
    links = checkpointed(lists.repartition("key").sortWithinPartitions("key", "fp").mapInPandas(
        lambda batches: _link_lists(batches, max_bits, long_list), "a long, b long").distinct())
    crowded = links.where("a = b").select(F.col("a").alias("fp"))
    if crowded.isEmpty():
        return links
    return links.where("a <> b").union(_links_by_middle(crowded, max_bits))


def _grouped(docs: DataFrame, words_per_shingle: int, max_bits: int) -> DataFrame:
    """``doc_id, fp``, the group's smallest fingerprint ``component`` and its smallest id ``component_id``, for every row."""
    prints = checkpointed(docs.select("doc_id", fingerprints(F.col("text"), words_per_shingle).alias("fp")))
    values = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(values.select("fp"), max_bits))
    labelled = checkpointed(values.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(labelled.join(firsts, "component").select("fp", "component", "component_id"), "fp")


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (columns ``doc_id, text``).

    ``fingerprint`` has 16 hexadecimal digits; texts without words and null texts have fingerprint
    zero, which is linked like any other. ``component_id`` is the smallest ``doc_id`` of the group;
    null ids do not count, and a group without other ids has a null one. Repeated rows stay
    repeated. Other columns are not read.
    """
    return _grouped(docs, words_per_shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    All columns are kept. A row without an id stays only if its group has no other. Groups are told
    apart by their fingerprints, so ids may be missing or stand on several texts.
    """
    keepers = _grouped(docs, words_per_shingle, max_bits).where("doc_id <=> component_id").groupBy("component").agg(
        F.min(F.struct("doc_id", "fp")).alias("row")).select("row")
    bits = fingerprints(F.col("text"), words_per_shingle)
    whole = docs.select(F.struct(F.col("doc_id"), bits.alias("fp")).alias("row"), F.struct("*").alias("doc"))
    # Equal rows agree on the key as well; the join has already brought them together.
    one = Window.partitionBy("row").orderBy(F.xxhash64("row"))
    return whole.join(keepers, "row").withColumn("n", F.row_number().over(one)).where("n = 1").select("doc.*")


def near_duplicate_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))
