"""Token ids of a corpus in packed binary segments, and reading them back.

A store is a Parquet table, so any storage that Spark writes to will do and a
lost task leaves no trace. Documents stand in the order of their ids. A row is a
segment: some whole documents, with their ids packed in 64-bit words behind a
short header. A segment knows how many ids its part of the store holds before
it, so a small sum over the parts gives every document its place in the corpus.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm import simple8b
from matchform.llm.tables import read
from matchform.sources.storage import table_path

SEGMENT_IDS = 1 << 17            # a segment is closed when it holds so many ids
REMEMBERED, LONGEST = 1_000_000, 32      # pieces that a process remembers: about 150 MB, and their letters
SEPARATORS = re.compile("[\x1c-\x1f]")    # white space to Python, but not to the tokenizer
SEGMENTS = "part int, segment int, before long, n_ids long, doc_ids array<long>, lengths array<long>, packed binary"


def pack(ids: np.ndarray) -> bytes:
    """A header (numbers of ids and blocks), the blocks' word offsets, and the words, all as 64-bit integers."""
    words, offsets = simple8b.encode(ids)
    return b"".join(x.astype("<u8").tobytes() for x in (np.array([len(ids), len(offsets)]), offsets, words))


def unpack(packed: bytes) -> np.ndarray:
    values = np.frombuffer(packed, dtype="<u8")
    n, blocks = map(int, values[:2])
    return simple8b.decode(values[2 + blocks:], values[2:2 + blocks].astype(np.int64), n).astype("<u4")


class PieceEncoder:
    """Encodes texts with the tokenizers library, asking it for each piece between white space once.

    The tokenizer never joins letters across white space, so a text's ids are those of its pieces.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"          # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}

    def _encode(self, pieces: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def ids(self, text: str) -> np.ndarray:
        """The text's ids as 32-bit integers."""
        pieces = [text] if SEPARATORS.search(text) else text.split()
        found = list(map(self.known.get, pieces))
        new = list({p for p, ids in zip(pieces, found) if ids is None})
        if new:
            own = dict(zip(new, self._encode(new)))
            found = [own[p] if ids is None else ids for p, ids in zip(pieces, found)]
            if len(self.known) < REMEMBERED:
                self.known.update((p, ids) for p, ids in own.items() if len(p) <= LONGEST)
        return np.frombuffer(b"".join(found), dtype=np.uint32)


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: str) -> PieceEncoder:
    """One encoder for all tasks of a Python process, so that later ones know the earlier pieces."""
    return PieceEncoder(vocabulary)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Writes the ids of all texts, each followed by ``end_id``, to a new store at ``path``.

    A null text counts as empty. Null ids come first, and documents that share an id stand together
    in any order. Other columns are not read, and an empty table gives an empty store.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())        # a few megabytes

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(vocabulary.value)
        part, segment, before, held, docs_held = TaskContext.get().partitionId(), 0, 0, [], []

        def closed() -> pd.DataFrame:
            ids = np.concatenate(held)
            return pd.DataFrame([(part, segment, before, len(ids), docs_held, [len(x) for x in held], pack(ids))],
                                columns=["part", "segment", "before", "n_ids", "doc_ids", "lengths", "packed"])

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                held.append(np.append(encoder.ids(text or ""), np.uint32(end_id)))
                docs_held.append(doc_id)
                size += len(held[-1])
                if size >= SEGMENT_IDS:
                    yield closed()
                    segment, before, size, held, docs_held = segment + 1, before + size, 0, [], []
        if held:
            yield closed()

    in_order = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInPandas(encode, SEGMENTS).write.mode("overwrite").option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document of a store.

    ``start`` counts the ids of all documents before it, and ``ids`` are little-endian 32-bit integers.
    """
    segments = spark.read.schema(SEGMENTS).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, doc_ids, lengths, packed in zip(batch["first"], batch["doc_ids"], batch["lengths"], batch["packed"]):
                ids, ends = unpack(packed), np.cumsum(lengths)
                begin = ends - lengths
                yield pd.DataFrame({"doc_id": pd.array(doc_ids, dtype="Int64") if None in list(doc_ids) else doc_ids, "start": first + begin,
                                    "ids": [ids[a:b].tobytes() for a, b in zip(begin, ends)]})

    placed = segments.join(F.broadcast(parts), "part").select((F.col("first") + F.col("before")).alias("first"), "doc_ids", "lengths", "packed")
    return placed.mapInPandas(decode, "doc_id long, start long, ids binary")


def stored_token_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' ids with the vocabulary in ``$TOKENIZER_DIR`` and describes what was stored."""
    path = table_path(spark, data_dir, "token_files")
    write_token_files(read(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
