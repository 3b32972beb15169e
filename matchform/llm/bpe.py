"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

A word starts as single letters. Each leaf of the tree holds the rank of the
pair that begins at its position, and the root gives the leftmost pair of the
lowest rank. Merging it changes at most three leaves, so a word of n letters
takes n log n steps however long it is.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.tables import read

WORD_END = "</w>"
# The tokenizer's split pattern: contractions, letter runs, single digits, runs of other signs.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACE = regex.compile(r"\p{White_Space}+")
CONTROLS = regex.compile(r"[\x1c-\x1f]")          # Python counts these as white space, Unicode doesn't
NO_PAIR = 1 << 62
MEMO_PIECES, MEMO_LETTERS = 400_000, 64


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in the vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256))
    return [chr(b) if b in plain else chr(256 + next(others)) for b in range(256)]


def merge_pairs(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """``symbols`` after all merges, always the leftmost pair of the lowest rank first."""
    n = len(symbols)
    if n < 2:
        return symbols
    leaves, rank = n - 1, ranks.get
    # A leaf is rank * n + position, so that the smallest one is leftmost among equal ranks.
    tree = [NO_PAIR] * leaves
    tree += [NO_PAIR if (r := rank(pair)) is None else r * n + i
             for i, pair in enumerate(zip(symbols, symbols[1:]))]
    for k in range(leaves - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    symbols = list(symbols)
    while (lowest := tree[1]) != NO_PAIR:
        i = lowest % n
        j = after[i]
        symbols[i] += symbols[j]
        symbols[j] = None
        after[i] = end = after[j]
        changed = [(j, NO_PAIR)] if j < leaves else []
        r = None
        if end < n:
            before[end] = i
            r = rank((symbols[i], symbols[end]))
        changed.append((i, NO_PAIR if r is None else r * n + i))
        h = before[i]
        if h >= 0:
            r = rank((symbols[h], symbols[i]))
            changed.append((h, NO_PAIR if r is None else r * n + h))
        for leaf, value in changed:
            k = leaves + leaf
            while tree[k] != value:
                tree[k] = value
                if k == 1:
                    break
                other = tree[k ^ 1]
                if other < value:
                    value = other
                k >>= 1
    return [s for s in symbols if s is not None]


class _Pieces(dict):
    """Encoded pieces, worked out when first asked for; the first ones to come are remembered."""

    def __init__(self, tokenizer: WordBpe):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> tuple[bytes, str]:
        found = self.tokenizer.encode_piece(piece)
        if len(piece) <= MEMO_LETTERS and len(self) < MEMO_PIECES:
            self[piece] = found
        return found


class WordBpe:
    """Encoder and decoder for a vocabulary file with word ends (lower case, white space dropped)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocab: dict[str, int] = spec["model"]["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.letters = byte_letters()
        self._pieces = _Pieces(self)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_pieces"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._pieces = _Pieces(self)

    def encode_word(self, word: str) -> list[int]:
        letters = [self.letters[b] for b in word.encode("utf-8", "replace")]
        letters[-1] += WORD_END
        return [self.vocab[s] for s in merge_pairs(letters, self.ranks)]

    def decode(self, ids: list[int]) -> str:
        return " ".join(self.tokens[i] for i in ids)

    def encode_piece(self, piece: str) -> tuple[bytes, str]:
        """Packed ids and decoded text of a piece without white space."""
        ids = [i for word in WORDS.findall(piece) for i in self.encode_word(word)]
        return struct.pack(f"<{len(ids)}I", *ids), self.decode(ids)

    def encode(self, text: str | None) -> tuple[bytes, str]:
        """The ids of ``text``, packed as little-endian 32-bit integers, and the text they decode to.

        Strings of special tokens become those tokens. A null text counts as empty.
        """
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text or "")
        found = []
        for part in parts:
            if part in self.special:
                found.append((struct.pack("<I", self.special[part]), part))
            elif part:
                lower = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += map(self._pieces.__getitem__, SPACE.split(lower) if CONTROLS.search(lower) else lower.split())
        return b"".join([f[0] for f in found]), " ".join([f[1] for f in found if f[1]])


def tokenise(text: Column, tokenizer: WordBpe, spark: SparkSession) -> Column:
    """A struct of ``ids`` (packed little-endian 32-bit integers) and ``decoded`` for each text."""
    shared = spark.sparkContext.broadcast(tokenizer)        # a vocabulary file: a few megabytes

    @F.pandas_udf("ids binary, decoded string")
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.encode(t) for t in texts], columns=["ids", "decoded"])
    return run(text)


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of ``docs``.

    Null and empty texts have no tokens. Repeated rows stay repeated, null ids are kept, and other
    columns are not read.
    """
    coded = docs.select("doc_id", tokenise(F.col("text"), WordBpe(tokenizer_path), docs.sparkSession).alias("t"))
    return coded.select("doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("t.ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, with the vocabulary in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(read(spark, data_dir, "documents"), path)
