"""Log-probabilities of texts under a neural language model of the corpus.

Every token of the training texts is counted. The frequent words, whose number
grows with the corpus, are the vocabulary of a log-bilinear model. The others,
mostly too rare to learn anything about, share one entry; inside it a word's
smoothed count gives its probability, so that the probabilities of all words add
up to one. Each task trains the model on its part of the corpus, and the average
of these models is used, in which a word counts as often as a task has seen it.

The vocabulary travels to every task. The other words of a text, which have no
bound, are joined with the table of counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.log_bilinear import FIRST_SLOPE, LogBilinear
from matchform.llm.tables import fold, in_batches, read
from matchform.sources.storage import checkpointed

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
END = ""                      # the token after the last word
FREQUENT = 100_000            # words in the vocabulary, at most, unless the corpus is large:
FREQUENT_BY_ROOT = 4          # then so many times the square root of its tokens
FREQUENT_LENGTH = 64          # and their length in letters
COUNTED_AT_ONCE = 400_000     # distinct words in a task's memory while it counts
BLOCK = 64                    # rows of a model that travel together


def tokens(text: str | None) -> list[str]:
    """The words of ``text``, with A-Z in lower case, and the end token."""
    raw = (text or "").encode("utf-8", "replace").translate(LOWER)
    return [*b" ".join(raw.split()).decode().split(" "), END] if raw.strip() else [END]


def count_tokens(docs: DataFrame, split: Callable[[str | None], list[str]] = tokens) -> DataFrame:
    """``token, n`` over all texts of ``docs``, cut by ``split``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(split(text))
                if len(counts) > COUNTED_AT_ONCE:
                    yield from in_batches(pd.DataFrame(counts.items(), columns=["token", "n"]))
                    counts.clear()
        yield from in_batches(pd.DataFrame(counts.items(), columns=["token", "n"]))

    return docs.select("text").mapInPandas(run, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))


def frequent_tokens(counts: DataFrame, most: int = FREQUENT) -> dict[str, int]:
    """Counts of the most frequent tokens, at most ``most``, most frequent first."""
    level = F.floor(F.log2("n") * 16)
    short = counts.where(F.length("token") <= FREQUENT_LENGTH)
    total, lowest = 0, math.inf
    for at, n in sorted(short.groupBy(level).count().collect(), reverse=True):     # a row for each power of 2^(1/16)
        total += n
        if total > most:
            break
        lowest = at
    found = [tuple(r) for r in short.where(level >= lowest).select("token", "n").collect()] if lowest < math.inf else []
    return dict(sorted(found, key=lambda r: (-r[1], r[0])))


class Vocabulary:
    """Frequent tokens, numbered from the most frequent one on; all others have the number after the last."""

    def __init__(self, counts: dict[str, int], n: int, distinct: int):
        self.numbers = {t: i for i, t in enumerate(counts)}
        self.counts = np.array([*counts.values(), 0])           # the last one is for other tokens
        self.other, self.start = len(counts), len(counts) + 1
        self.other_total = float(n - self.counts.sum() + 0.5 * (distinct - self.other + 1))
        self.shares = np.array([*self.counts[:-1], self.other_total]) / (self.counts.sum() + self.other_total)

    def number(self, found: list[str]) -> np.ndarray:
        """The number of each token."""
        get, other = self.numbers.get, self.other
        return np.fromiter((get(t, other) for t in found), dtype=np.int64, count=len(found))

    def context(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token of numbered texts the one before it, the one before that, and itself."""
        padded = [np.concatenate([[self.start, self.start], t]) for t in texts]
        return tuple(np.concatenate([p[a:len(p) - 2 + a] for p in padded]) for a in (1, 0, 2))


def fit(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """The average of the models that the tasks train on their parts of ``docs``.

    A word's row counts as often as the task has seen the word, other rows by the task's tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = shared.value
        model = LogBilinear(vocabulary.shares)
        memory, seen = np.full_like(model.values, FIRST_SLOPE), np.zeros(len(model.values))
        for batch in batches:
            for part in in_batches(batch, 256):
                one, two, word = vocabulary.context([vocabulary.number(tokens(t)) for t in part["text"]])
                model.train(one, two, word, memory, int(seen[-1]))
                seen += np.bincount(word, minlength=len(seen))
                seen[vocabulary.start:] += len(word)
        summed = np.column_stack([model.values * seen[:, None], seen])
        blocks = [i for i in range(0, len(seen), BLOCK) if seen[i:i + BLOCK].any()]
        yield from in_batches(pd.DataFrame({"at": blocks, "sums": [summed[i:i + BLOCK].tobytes() for i in blocks]}), 1000)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, sums in zip(batch["at"], batch["sums"]):
                total[at] = total.get(at, 0) + np.frombuffer(sums)
        yield pd.DataFrame({"at": [*total], "sums": [t.tobytes() for t in total.values()]})

    schema = "at int, sums binary"
    model = LogBilinear(vocabulary.shares)
    for at, sums in docs.select("text").mapInPandas(run, schema).repartition("at").mapInPandas(add, schema).collect():
        rows = np.frombuffer(sums).reshape(-1, model.values.shape[1] + 1)
        seen = rows[:, -1] > 0
        model.values[at:at + len(rows)][seen] = rows[seen, :-1] / rows[seen, -1:]
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Base-10 log-probabilities of every text of ``docs``, learnt from ``training`` (column ``text``).

    Adds ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``, ``base_score`` (smoothed
    counts alone) and ``score`` (the neural model) to ``docs`` without its ``text``. Null and empty
    texts have the end token only; repeated rows stay repeated. Without training texts every token is
    equally unlikely.
    """
    counts = checkpointed(count_tokens(training))
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = Vocabulary(frequent_tokens(counts, max(FREQUENT, int(FREQUENT_BY_ROOT * math.sqrt(n)))), n, distinct)
    model = fit(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model.values))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, values = shared.value
        model, other = LogBilinear(vocabulary.shares, values), vocabulary.other
        log_count = np.where(np.arange(other + 1) < other, np.log10(vocabulary.counts + 0.5), 0)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in in_batches(batch, 256):
                found = [tokens(t) for t in part["text"]]
                numbers = [vocabulary.number(f) for f in found]
                starts = np.cumsum([0, *map(len, found)])[:-1]
                logs = np.add.reduceat(model.log_probabilities(*vocabulary.context(numbers)), starts) / math.log(10)
                others = [[f[i] for i in np.flatnonzero(n == other).tolist()] for f, n in zip(found, numbers)]
                yield part.drop(columns="text").assign(
                    _row=np.arange(row, row + len(part)), _n=[*map(len, found)], _known=[len(f) - len(o) for f, o in zip(found, others)],
                    _base=[log_count[n].sum() for n in numbers], _model=logs, _others=others)
                row += len(part)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    partial = checkpointed(docs.mapInPandas(run, schema + ", _row long, _n long, _known long, _base double, "
                                            "_model double, _others array<string>"))
    others = partial.select("_row", F.explode("_others").alias("token")).join(counts, "token", "left").groupBy("_row").agg(
        F.count("n").alias("_found"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_logs"))
    logs, found = F.coalesce("_logs", F.lit(0.0)), F.coalesce("_found", F.lit(0))
    return partial.join(others, "_row", "left").select(
        *[c for c in docs.columns if c != "text"], F.col("_n").alias("n_tokens"), (F.col("_known") + found).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("_base") + logs - F.col("_n") * math.log10(n + 0.5 * (distinct + 1))).alias("base_score"),
        (F.col("_model") + logs - F.size("_others") * math.log10(vocabulary.other_total)).alias("score"))


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learnt from four fifths of them, chosen by the checksum of their id."""
    docs = read(spark, data_dir, "documents")
    held_out: Column = fold("doc_id") == 1
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out))
