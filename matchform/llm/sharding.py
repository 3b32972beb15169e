"""Dealing documents to shards by a consistent-hash ring with bounded loads.

The ring is cut into equal cells, and each shard owns the cells that follow
its virtual nodes. A document hashes to a cell and belongs to the shard that
owns it. Shards have room for an equal share of the rows; rows that find their
shard full continue clockwise to the next virtual node whose shard has room.
Row counts of two shards therefore differ by at most one, and a row moves only
when its own shard overflows.

Documents are counted per cell, so the walk round the ring works on a table of
fixed size, whatever the number of documents. Everything is a DataFrame
expression; no step brings the rows of a shard together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.tables import read
from matchform.sources.storage import checkpointed

CELLS = 1 << 16           # positions on the ring: bounds every table that is broadcast here
RUN = 10_000              # equal rows are written out in runs of this length


def ring(spark: SparkSession, shards: int, nodes_per_shard: int) -> DataFrame:
    """``cell, node, shard``: the owner of every cell, going clockwise from each virtual node."""
    nodes = spark.range(shards * nodes_per_shard).select(
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(CELLS)).alias("cell"),
        (F.col("id") % shards).cast("int").alias("shard"))
    nodes = nodes.groupBy("cell").agg(F.min("shard").alias("shard"))     # one node per cell
    ends = nodes.withColumn("next", F.lead("cell").over(Window.orderBy("cell")))
    first = nodes.agg(F.min_by("shard", F.struct("cell")).alias("shard"),
                      F.min("cell").alias("next"), F.max_by("shard", F.struct("cell")).alias("last"))
    spans = ends.select(F.col("cell").alias("node"), "shard", "cell",
                        F.coalesce("next", F.lit(CELLS)).alias("next"))
    # The cells before the first node belong to the last one.
    wrap = first.select(F.lit(-1).cast("long").alias("node"), F.col("last").alias("shard"),
                        F.lit(0).cast("long").alias("cell"), "next").where("next > 0")
    return spans.union(wrap).select(
        "node", "shard", F.explode(F.sequence("cell", F.col("next") - 1)).alias("cell"))


def _walk(nodes: DataFrame, room: DataFrame) -> DataFrame:
    """Overflow of the virtual nodes, carried clockwise: ``begin, count, shard, slot`` pieces.

    ``nodes`` has ``node, shard, over`` and ``room`` has ``shard, free, used`` for shards 0, 1, ...
    The rows waiting to be placed form a queue, numbered in ring order; each piece takes ``count``
    of them from number ``begin``. Two rounds place everything, as the second one passes every
    shard and adds nothing to the queue.
    """
    laps = nodes.groupBy().agg(F.array_sort(F.collect_list(F.struct("node", "shard", "over"))).alias("n"))
    rooms = room.groupBy().agg(F.array_sort(F.collect_list(F.struct("shard", "free", "used"))).alias("r"))
    both = laps.join(F.broadcast(rooms)).select(
        F.concat("n", F.transform("n", lambda x: x.withField("over", F.lit(0).cast("long")))).alias("steps"),
        F.transform("r", lambda x: x["free"]).alias("free"), F.transform("r", lambda x: x["used"]).alias("used"))
    piece = "array<struct<begin:bigint,count:bigint,shard:int,slot:bigint>>"
    zero = F.struct(F.lit(0).cast("long").alias("waiting"), F.lit(0).cast("long").alias("placed"),
                    F.col("free").alias("free"), F.col("used").alias("used"), F.array().cast(piece).alias("out"))

    def step(s, x):
        waiting = s["waiting"] + x["over"]
        take = F.least(waiting, F.element_at(s["free"], x["shard"] + 1))
        change = lambda values, by: F.transform(values, lambda v, i: F.when(i == x["shard"], v + by).otherwise(v))
        moved = F.struct(s["placed"].alias("begin"), take.alias("count"), x["shard"].alias("shard"),
                         F.element_at(s["used"], x["shard"] + 1).alias("slot"))
        full = F.struct((waiting - take).alias("waiting"), (s["placed"] + take).alias("placed"),
                        change(s["free"], -take).alias("free"), change(s["used"], take).alias("used"),
                        F.concat(s["out"], F.array(moved)).alias("out"))
        idle = F.struct(waiting.alias("waiting"), s["placed"].alias("placed"), s["free"].alias("free"),
                        s["used"].alias("used"), s["out"].alias("out"))
        return F.when(take > 0, full).otherwise(idle)

    return both.select(F.inline(F.aggregate("steps", zero, step, lambda s: s["out"])))


def shard_rows(docs: DataFrame, shards: int, nodes_per_shard: int = 64) -> DataFrame:
    """Every row of ``docs`` with its shard: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 8 and ``text_crc32`` the checksum of those bytes; a
    null text has no bytes. ``slot`` numbers the rows of a shard from 0 without gaps. ``law`` is
    ``rows``: shards hold equal numbers of rows, give or take one, so ``grown_shard`` is null.
    Repeated rows are separate rows, and null ids are allowed. Other columns are not read; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    # Equal rows travel as one row and a count, so a row repeated very often stays small.
    rows = checkpointed(rows.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("n")).withColumn(
        "cell", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(CELLS))))

    cells = checkpointed(rows.groupBy("cell").agg(F.sum("n").alias("n")).join(
        F.broadcast(ring(spark, shards, nodes_per_shard)), "cell"))
    total = cells.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    quota = F.lit(total // shards) + F.when(F.col("shard") < total % shards, 1).otherwise(0)
    home = Window.partitionBy("shard").orderBy("cell")
    cells = cells.withColumn("start", F.sum("n").over(home) - F.col("n")).withColumn(
        "kept", F.greatest(F.lit(0), F.least("n", quota - F.col("start")))).withColumn(
        "over", F.col("n") - F.col("kept"))
    in_node = Window.partitionBy("node").orderBy("cell")
    cells = cells.withColumn("before", F.sum("over").over(in_node) - F.col("over"))

    room = spark.range(shards).select(F.col("id").cast("int").alias("shard")).join(
        cells.groupBy("shard").agg(F.sum("kept").alias("kept")), "shard", "left").select(
        "shard", (quota - F.coalesce("kept", F.lit(0))).alias("free"), F.coalesce("kept", F.lit(0)).alias("used"))
    nodes = cells.groupBy("node", "shard").agg(F.sum("over").alias("over"))
    # A node of its own for each shard, so that the walk also passes shards no document hashed to.
    spare = spark.range(shards).select((F.col("id") + CELLS).alias("node"), F.col("id").cast("int").alias("shard"),
                                       F.lit(0).cast("long").alias("over"))
    pieces = _walk(nodes.union(spare), room)

    # Queue numbers of each cell's overflow, split where a new piece begins.
    queue = Window.orderBy("node")
    first = nodes.select("node", (F.sum("over").over(queue) - F.col("over")).alias("queued"))
    spilled = cells.where("over > 0").join(F.broadcast(first), "node").select(
        "cell", "kept", (F.col("queued") + F.col("before")).alias("begin"), "over")
    marks = spilled.select("begin", "cell", "kept", F.col("begin").alias("from"), *_nulls("shard int", "slot long", "at long")).union(
        pieces.select("begin", *_nulls("cell long", "kept long", "from long"), "shard", "slot", F.col("begin").alias("at")))
    order = Window.orderBy("begin").rangeBetween(Window.unboundedPreceding, 0)
    last = lambda c: F.last(c, ignorenulls=True).over(order).alias(c)
    parts = marks.select("begin", *[last(c) for c in ("cell", "kept", "from", "shard", "slot", "at")]).distinct()
    moved = parts.select("cell", (F.col("kept") + F.col("begin") - F.col("from")).alias("low"), "shard",
                         (F.col("slot") + F.col("begin") - F.col("at")).alias("slot"))
    stay = cells.where("kept > 0").select("cell", F.lit(0).cast("long").alias("low"), "shard", F.col("start").alias("slot"))
    by_low = Window.partitionBy("cell").orderBy("low")
    places = stay.union(moved).withColumn("high", F.coalesce(F.lead("low").over(by_low), F.lit(2 ** 62)))

    # Rows of a cell are numbered in a fixed order and take the cell's places in turn.
    in_cell = Window.partitionBy("cell").orderBy("doc_id", "size", "text_crc32")
    numbered = rows.withColumn("first", F.sum("n").over(in_cell) - F.col("n"))
    runs = numbered.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / RUN))))
    single = runs.withColumn("number", F.explode(F.sequence(
        F.col("first") + F.col("run") * RUN,
        F.col("first") + F.least(F.col("n"), (F.col("run") + 1) * RUN) - 1)))
    return single.join(places, "cell").where("number >= low and number < high").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("slot") + F.col("number") - F.col("low")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def _nulls(*columns: str):
    return [F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns]


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 24 shards."""
    return shard_rows(read(spark, data_dir, "documents"), 24)
