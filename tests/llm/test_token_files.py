"""The packed token store against the tokenizers library and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest

from matchform.llm import simple8b, token_files


@pytest.mark.parametrize("n", [0, 1, 59, 60, 61, 1023, 1024, 1025, 5000])
def test_numbers_survive_packing(n):
    rng = np.random.default_rng(n)
    for numbers in (rng.integers(0, 2, n), rng.integers(0, 50_000, n), rng.integers(0, 2 ** 60, n) >> rng.integers(0, 60, n),
                    np.full(n, 2 ** 60 - 1)):
        words, offsets = simple8b.encode(numbers)
        assert (simple8b.decode(words, offsets, n) == numbers.astype(np.uint64)).all()
        for block in range(len(offsets)):
            alone = simple8b.decode_block(words, offsets, n, block)
            assert (alone == numbers[block * simple8b.BLOCK:(block + 1) * simple8b.BLOCK].astype(np.uint64)).all()


def test_small_numbers_share_words():
    words, _ = simple8b.encode(np.ones(1020))
    assert len(words) == 17
    assert len(simple8b.encode(np.full(10, 2 ** 40))[0]) == 10              # escapes stand alone


TEXTS = [(5, "Some words, 12 of them: don't split"), (3, None), (4, ""), (9, "naïve ΣΑΣ Ⅻ   x\x1cy ab<|endoftext|>cd"),
         (5, "Another text under the same id"), (None, "no id"), (7, "long " * 30_000), (8, "x" * 3000)]


def test_documents_read_back_as_the_library_encodes_them(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SEGMENT_IDS", 100)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in TEXTS], "doc_id long, text string, start int, ids string")
    path = os.path.join(scratch, "token_store")
    token_files.write_token_files(docs, path, vocabulary, end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    ids = [np.frombuffer(r["ids"], dtype="<u4").tolist() for r in rows]
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in TEXTS]
    assert sorted(zip([r["doc_id"] or -1 for r in rows], ids)) == sorted((i or -1, x) for i, x in expected)
    assert [r["doc_id"] for r in rows] == [None, 3, 4, 5, 5, 7, 8, 9]
    assert [r["start"] for r in rows] == [0, *np.cumsum([len(x) for x in ids])[:-1]]


def test_an_empty_table_gives_an_empty_store(spark, scratch):
    path = os.path.join(scratch, "empty_token_store")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, vocabulary, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0
