"""Version reduction and exact de-duplication."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Per key, the row with the greatest ``order_by`` (rows tied on it must be identical).

    Planned as ``row_number() = 1`` over the key, which Spark turns into a
    per-task group limit before the shuffle, so only one candidate per key
    and task crosses the network even when one key holds many versions.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A SHA-256 digest of the named columns (all by default): a row's content identity.

    Field names are part of the digested text, so nulls in different
    positions never collide; NaN is written as ``NaN``. Used where the digest
    alone identifies a row (landing streamed rows exactly once).
    """
    cols = list(columns) if columns is not None else df.columns
    body = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.unhex(F.sha2(body, 256))


def _leaves(dtype: T.DataType, col: Column) -> list[Column]:
    if isinstance(dtype, T.StructType):
        return [x for f in dtype.fields for x in _leaves(f.dataType, col.getField(f.name))]
    return [col]


def fast_fingerprint(df: DataFrame, columns: Sequence[str]) -> Column:
    """A 96-bit hash of the named columns, leaf by leaf with null markers.

    Cheaper than ``row_fingerprint`` (no text is built). It is only used next
    to kept columns as a de-duplication key, so two different rows could only
    be merged if they agreed on every kept value and collided in 96 bits.
    """
    args = []
    for c in columns:
        for leaf in _leaves(df.schema[c].dataType, F.col(c)):
            args += [leaf, leaf.isNull()]
    return F.struct(F.xxhash64(*args).alias("h1"), F.hash(*args).alias("h2"))


def content_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """A 128-bit hash of the named columns and of which leaves are null: a row's identity by itself.

    Hashing skips nulls, so a fixed mark follows each plain column and shows where a value is missing.
    Structs are hashed whole, with the null markers of their leaves as one array. Naming every leaf apart
    gives code so long for wide rows that the JVM never compiles it.
    """
    structs = [c for c in columns if isinstance(df.schema[c].dataType, T.StructType)]
    parts = [x for c in columns if c not in structs for x in (F.col(c), F.lit(_mark(c)))]
    nulls = [leaf.isNull() for c in structs for leaf in _leaves(df.schema[c].dataType, F.col(c))]
    parts += [*structs, F.array(*nulls)] if structs else []
    return F.struct(F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("second"), *parts).alias("h2"))


def _mark(name: str) -> int:
    """A 64-bit number drawn from a column's name, which delivered values don't equal by chance."""
    return int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "big", signed=True)


def one_per_digest(df: DataFrame, season: str, match: str, digest: str = "_digest") -> DataFrame:
    """One row of each ``digest``; equal rows must have the same ``season`` and ``match``.

    The rows cross the network once, unsorted, and arrive dealt for a table that is partitioned by
    season: each season in a few tasks. The rows of a match stay together, so their texts compress well.
    """
    tasks = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(match), F.lit(tasks))).repartition(season, "_part")
    return dealt.dropDuplicates([season, "_part", digest]).drop("_part")


def distinct_rows(df: DataFrame, keep: Mapping[str, str] | Sequence[str], together: Sequence[str] = ()) -> DataFrame:
    """A projection of the distinct rows of ``df``.

    ``keep`` maps output names to column paths (``"round": "round.roundNumber"``)
    or lists top-level names. Rows count as repeats only when every column of
    ``df`` is equal, yet only the kept values and a 96-bit hash of the
    top-level columns not kept whole cross the shuffle, which keeps wide text
    (names, URLs) out of the exchange. The de-duplication is a hash
    aggregate on those values, with partial aggregation before the shuffle.

    With ``together``, names of kept values, rows that agree on them end up in the same task, so
    grouping by them next needs no second shuffle of all rows. Nothing is aggregated before the
    shuffle then: few rows are repeats, and a table of all wide rows of a task would not fit in memory.
    Repeats are told by a 128-bit hash of all columns, as comparing wide rows value by value takes far longer.
    """
    if not isinstance(keep, Mapping):
        keep = {c: c for c in keep}
    if together:
        rows = df.select(*[F.col(path).alias(name) for name, path in keep.items()],
                         content_digest(df, df.columns).alias("_row_digest"))
        return rows.repartition(*together).dropDuplicates([*together, "_row_digest"]).drop("_row_digest")
    whole = {path for path in keep.values() if "." not in path}
    rest = [c for c in df.columns if c not in whole]
    cols = [F.col(path).alias(name) for name, path in keep.items()]
    if rest:
        cols.append(fast_fingerprint(df, rest).alias("_row_digest"))
    out = df.select(*cols).distinct()
    return out.drop("_row_digest") if rest else out
