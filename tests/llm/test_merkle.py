"""Merkle proofs against a plain tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from matchform.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """The root, and each leaf's proof as (slot, siblings) from the bottom up."""
    proofs, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for k, proof in enumerate(proofs):
            run = digests[at[k] // 16 * 16:at[k] // 16 * 16 + 16]
            slot = at[k] % 16
            proof.append((slot, "".join(run[:slot] + run[slot + 1:])))
            at[k] //= 16
        digests = [sha("".join(digests[i:i + 16])) for i in range(0, len(digests), 16)]
    return digests[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1}, {"a": 300, "b": 1, "": 16, "é": 17, None: 33},
                                   {f"s{i:02}": 2 for i in range(20)}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(s, i, sha(f"{s} {i}"), "extra") for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows[::-1], "source string, doc_id long, leaf string, root string").withColumn(
        "position", F.lit(1)).withColumn("size", F.lit("x"))
    got = {(r["source"], r["doc_id"]): r for r in merkle.prove(table).withColumn("again", merkle.folded("leaf", "proof")).collect()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    groups = [plain_tree([sha(f"{s} {i}") for i in range(sizes[s])]) for s in order]
    root, upper = plain_tree([g[0] for g in groups])
    assert len(got) == len(rows)
    for source, (subroot, proofs), above in zip(order, groups, upper):
        for i, proof in enumerate(proofs):
            r = got[source, i]
            assert (r["subroot"], r["root"], r["again"], r["position"], r["size"]) == (subroot, root, root, 1, "x")
            assert [tuple(step) for step in r["proof"]] == proof + above


def test_a_changed_row_does_not_lead_to_the_root(spark):
    table = spark.createDataFrame([("a", i, f"text {i}") for i in range(40)], "source string, doc_id long, text string")
    digests = table.select("source", "doc_id", merkle.row_digest(["doc_id", "text"]).alias("leaf"),
                           merkle.row_digest(["doc_id", F.concat("text", F.when(F.col("doc_id") == 7, "!").otherwise(""))]).alias("now"))
    out = merkle.prove(digests).where(merkle.folded("now", "proof") != F.col("root")).collect()
    assert [r["doc_id"] for r in out] == [7]


def test_fields_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "abc"), ("-", "abc"), ("", "abc"), ("é", None)], "x string, y string")
    got = [r[0] for r in rows.select(merkle.row_digest(["x", "y"])).collect()]
    assert got == [sha(t) for t in ("1:a2:bc", "2:ab1:c", "-3:abc", "1:-3:abc", "0:3:abc", "2:é-")]


def test_repeated_and_missing_rows(spark):
    same = [("a", 1, sha("x"))] * 20 + [("a", None, sha("y"))]
    table = spark.createDataFrame(same, "source string, doc_id long, leaf string")
    assert {r[0] for r in merkle.prove(table).select(merkle.folded("leaf", "proof") == F.col("root")).collect()} == {True}
    assert merkle.prove(table.limit(0)).count() == 0
