"""From raw documents to token ids: the stages that turn a corpus into training data.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with all their
columns; the last one returns token ids. Between stages the rows are stored, so a lost executor
repeats one stage's work at most.

Repeated rows are near duplicates, of which one stays. So are all texts without words, null and empty
ones alike. A null text has no passages, no secrets and no tokens, and stays null until it is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import bpe, decontamination, secret_scan, simhash, toxicity
from matchform.llm.tables import fold, read
from matchform.sources.storage import checkpointed


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.train(docs, read(spark, data_dir, "labels").where(fold("doc_id") != 0))
    return docs.where(toxicity.toxicity(F.col("text"), model, spark) < 0.5)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=4, max_bits=4)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark text."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secret_scan.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, packed token ``ids``, their number, and the text that they decode to."""
    tokenizer = bpe.WordBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return docs.select("doc_id", bpe.tokenise(F.col("text"), tokenizer, spark).alias("t")).select(
        "doc_id", "t.ids", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"), "t.decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scan", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir))
    return docs
