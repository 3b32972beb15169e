"""A Merkle tree over a dataset, with a proof for every row.

The rows of each group are hashed in order, sixteen at a time, level by level
into one digest, and the digests of the groups in the same way into the root.
Whoever holds the root can check any single row with the digests beside its
path: the proof.

Proofs come from pointer jumping. Every inner node starts with the segment to
its parent; a self-join then appends the segment that the ancestor holds and
takes over its ancestor, which doubles the distance. The rows themselves, far
more than the inner nodes, only join once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.operators.numbering import numbered
from matchform.sources.storage import checkpointed

FAN = 16
HEX = 64                       # letters of a digest
PROOF = "array<struct<slot:int,others:string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the columns' values, each as its UTF-8 length, a colon and the text, or ``-`` for null."""
    def field(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def _node(level: int, position: Column, grouped: bool = True) -> Column:
    """The name of an inner node, either of a group's tree (column ``tree``) or of the tree over the groups."""
    group = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("-")) if grouped else F.lit("")
    return F.concat_ws(":", F.lit(level), position.cast("string"), group)


def _above(position: str = "position") -> Column:
    return F.floor(F.col(position) / FAN)


def _levels(nodes: DataFrame, keys: Sequence[str] = ()) -> list[DataFrame]:
    """The inner nodes by level, from ``nodes`` with ``position, size, digest`` within each of ``keys``.

    ``single`` marks a node over a group of one, which is that one's digest itself.
    """
    most = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while most > 1 or (most and not levels):
        below = nodes if not levels else levels[-1].where("size > 1")
        slot = F.struct((F.col("position") % FAN).alias("slot"), "digest")
        run = F.array_join(F.transform(F.array_sort(F.collect_list(slot)), lambda x: x["digest"]), "").alias("children")
        level = below.groupBy(*keys, _above().alias("position"), "size").agg(run)
        levels.append(checkpointed(level.select(
            *keys, "position", F.ceil(F.col("size") / FAN).alias("size"), "children", (F.col("size") == 1).alias("single"),
            F.when(F.col("size") == 1, F.col("children")).otherwise(F.sha2("children", 256)).alias("digest"))))
        most = -(-most // FAN)
    return levels


def _step(slot: Column, children: Column, single: Column) -> Column:
    """The proof's part for one level: the place among the siblings, and their digests in order."""
    others = F.concat(F.substr(children, F.lit(1), slot * HEX), F.substr(children, (slot + 1) * HEX + 1))
    return F.when(single, F.array().cast(PROOF)).otherwise(
        F.array(F.struct(slot.cast("int").alias("slot"), others.alias("others"))).cast(PROOF))


def prove(rows: DataFrame, digest: str = "leaf", group: str = "source", order: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``rows`` with ``subroot`` (of the row's group), ``root`` and ``proof``, which replace columns of these names.

    Rows of a group stand in the given order, nulls first, and groups in the order of their UTF-8
    bytes. Equal rows are separate leaves. An empty table gives an empty result. ``digest`` names the
    column with the rows' own digests; all other columns are carried along.
    """
    sorted_by = [f"by{i}" for i in range(len(order))]
    leaves = rows.select(F.struct(*rows.columns).alias("row"), F.col(digest).alias("digest"), F.col(group).alias("tree"),
                         *[F.col(c).alias(name) for c, name in zip(order, sorted_by)])
    leaves = checkpointed(numbered(leaves, ["tree"], [*sorted_by, "digest"]).drop(*sorted_by))
    levels = _levels(leaves, ["tree"])
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    if not levels:
        return leaves.select(*kept, *[F.lit("").alias(c) for c in ("subroot", "root")], F.array().cast(PROOF).alias("proof"))
    joined = lambda tables: reduce(DataFrame.union, tables)
    subroots = joined([t.where("size = 1").select("tree", "digest", _node(i, F.col("position")).alias("node"))
                       for i, t in enumerate(levels, 1)])
    subroots = checkpointed(numbered(subroots, [], ["tree"]))
    upper = _levels(subroots)
    root = upper[-1].where("size = 1").first()["digest"]

    # Every inner node with its own name, its parent's, and its place there.
    nodes = [(i, t, grouped) for own, grouped in ((levels, True), (upper, False)) for i, t in enumerate(own, 1)]
    slot = (F.col("position") % FAN).alias("slot")
    links = [t.where("size > 1").select(_node(i, F.col("position"), grouped).alias("node"), _node(i + 1, _above(), grouped).alias("up"),
                                        slot, F.lit(None).cast("string").alias("subroot")) for i, t, grouped in nodes]
    links.append(subroots.select("node", _node(1, _above(), False).alias("up"), slot, F.col("digest").alias("subroot")))
    parents = joined([t.select(_node(i, F.col("position"), grouped).alias("up"), "children", "single") for i, t, grouped in nodes])
    paths = joined(links).join(parents, "up").select(
        "node", "up", "subroot", _step(F.col("slot"), F.col("children"), F.col("single")).alias("proof"))

    distance = 1
    while distance < len(nodes):
        paths = checkpointed(paths)
        ahead = paths.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("subroot").alias("later"), F.col("proof").alias("rest"))
        paths = paths.join(ahead, "up", "left").select(
            "node", F.col("next").alias("up"), F.coalesce("subroot", "later").alias("subroot"),
            F.concat("proof", F.coalesce("rest", F.array().cast(PROOF))).alias("proof"))
        distance *= 2

    homes = levels[0].select(_node(1, F.col("position")).alias("node"), "children", "single").join(paths, "node")
    own = _step(F.col("position") % FAN, F.col("children"), F.col("single"))
    return leaves.withColumn("node", _node(1, _above())).join(homes, "node").select(
        *kept, "subroot", F.lit(root).alias("root"), F.concat(own, "proof").alias("proof"))


def folded(digest: str | Column, proof: str | Column) -> Column:
    """The root that a row's digest leads to along its proof: the dataset's own if the row is unchanged."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, digest, lambda below, s: F.sha2(F.concat(
        F.substr(s["others"], F.lit(1), s["slot"] * HEX), below, F.substr(s["others"], s["slot"] * HEX + 1)), 256))


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the row to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: s["others"]), ""), 256)
