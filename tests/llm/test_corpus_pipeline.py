"""All stages on a small corpus made up for the test, odd rows included."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te", "zo") for b in ("ban", "der", "fin", "gol", "mur", "pex", "sit", "vam")]


def test_each_stage_takes_effect(spark, scratch):
    rng = np.random.default_rng(4)
    prose = lambda n: " ".join(rng.choice(WORDS, n))
    texts = {i: prose(60) + (" vile scum filth" if i % 2 else "") for i in range(200)}
    labels = [(i, 1, i % 2) for i in range(200)]
    original, passage = prose(80), prose(12)
    texts |= {300: original, 301: original, 302: original.replace(original.split()[40], "changed", 1), 303: prose(20) + " " + passage + " " + prose(20),
              304: prose(30) + " password: x9Kp2vQz7mLw4 " + prose(5), 305: None, 306: "", 307: prose(50) + " vile scum filth vile scum filth"}
    folder = os.path.join(scratch, "small_corpus")
    docs = [(i, t, "en", "s", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", passage), (None, "never seen")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")

    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i for i in out if i < 200} == set(range(0, 200, 2))             # toxic texts go, others stay
    assert len({300, 301} & set(out)) == 1 and 303 not in out and 307 not in out
    assert len({305, 306} & set(out)) == 1                                  # texts without words are alike
    assert "x9kp2vqz7mlw4" not in out[304]["decoded"].replace("</w>", "").replace(" ", "") and out[304]["n_tokens"] > 0
    assert out[0]["n_tokens"] * 4 == len(out[0]["ids"])
