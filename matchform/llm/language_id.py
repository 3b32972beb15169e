"""The language of web pages, from several kinds of evidence.

Letter models give the likelihood of a page's text in each language. Summed over
pages, these first beliefs tell how often each declared markup language and each
address suffix goes with a language, and which languages a host serves. Host
counts are smoothed towards those of the registered domain, and these towards
all pages. Bayes' rule then combines the text with the other evidence.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.kneser_ney import count_grams
from matchform.llm.tables import in_batches, read
from matchform.llm.url_filter import host_of
from matchform.sources.storage import checkpointed

LETTERS = re.compile(r"[^\W\d_]+")
HIDDEN = re.compile(r"<(?:(script|style|nav|footer)\b|!--)", re.I)
ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "nav", "footer")} | {"": re.compile("-->")}
DECLARED = r'(?i)\blang\s*=\s*["\']?([a-z]+)'
ORDER = 3
TRAINING_ROWS = 8000           # labelled documents that the letter models read at most
SMOOTHING = 5.0                # pages' worth of weight that the wider level has in a narrower one
SURPRISE = 1e-3                # share of any evidence that says nothing


class TextModel:
    """Smoothed letter-window frequencies of each language."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.languages = sorted(counts)
        grams = {g for c in counts.values() for g in c}
        totals = {lang: sum(c.values()) + 0.5 * (len(grams) + 1) for lang, c in counts.items()}
        self.unseen = np.array([math.log(0.5 / totals[lang]) for lang in self.languages])
        self.logs = {g: np.array([math.log((counts[lang].get(g, 0) + 0.5) / totals[lang]) for lang in self.languages]) for g in grams}

    def beliefs(self, text: str) -> list[float]:
        """The probability of each language from the text alone; equal without letters."""
        counts = count_grams(Counter(LETTERS.findall(text.lower())).items(), ORDER)
        # Windows overlap, so each letter's evidence counts once, not once for every window.
        x = sum((n * self.logs.get(g, self.unseen) for g, n in counts.items()), np.zeros(len(self.languages))) / ORDER
        p = np.exp(np.maximum(x - x.max(), -30))
        return (p / p.sum()).tolist()


def train_text_model(docs: DataFrame, rows: int = TRAINING_ROWS) -> TextModel:
    """Letter models of the languages in ``docs`` (``doc_id, text, lang``), from at most ``rows`` of them.

    The rows are chosen by a hash of their id; those without an id or a language are left out.
    """
    spark = docs.sparkSession
    labelled = docs.where("doc_id is not null and lang is not null")
    ids = [tuple(r) for r in labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect()]
    if not ids:
        return TextModel({"und": {}})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words.setdefault(lang, Counter()).update(LETTERS.findall((text or "").lower()))
        for lang, counts in words.items():
            grams = count_grams(counts.items(), ORDER)
            yield from in_batches(pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())}))

    chosen = labelled.select("doc_id", "lang", "text").join(F.broadcast(spark.createDataFrame(ids, "doc_id long")), "doc_id")
    counts: dict[str, dict[str, int]] = {}
    for lang, gram, n in chosen.mapInPandas(run, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n")).collect():
        counts.setdefault(lang, {})[gram] = n
    return TextModel(counts or {"und": {}})


def visible_text(page: str | None) -> str:
    """The text of a page without markup, scripts, styles, menus and footers.

    One scan forwards: what has no end once has none later on either, and is not looked for again.
    """
    page = page or ""
    seen, at, endless = [], 0, set()
    while (start := page.find("<", at)) >= 0:
        end, hidden = None, HIDDEN.match(page, start)
        if hidden and (name := (hidden[1] or "").lower()) not in endless:
            end = ENDS[name].search(page, hidden.end())
            endless |= set() if end else {name}
        stop = end.end() if end else page.find(">", start) + 1
        if not stop:
            break
        seen += [page[at:start], " "]
        at = stop
    return html.unescape("".join(seen) + page[at:])


def declared_language(page: Column) -> Column:
    """The language that the first ``<html>`` tag names, in lower case; empty if it names none."""
    page = F.coalesce(page, F.lit(""))
    at = F.instr(F.lower(page), "<html")
    tag = F.when(at > 0, F.substring_index(F.substring(page, at, F.length(page)), ">", 1)).otherwise("")
    return F.lower(F.regexp_extract(tag, DECLARED, 1))


def _sums(pages: DataFrame, key: str, size: int) -> DataFrame:
    """Summed beliefs for each value of ``key``."""
    return pages.groupBy(key).agg(F.array(*[F.sum(F.col("text")[i]) for i in range(size)]).alias(f"{key}_sums"))


def page_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """``page_id, lang, probability, text_lang, declared, host`` for every row of ``pages``.

    ``pages`` has ``page_id, url, html``. ``text_lang`` is the best language by the text alone. Null or
    empty pages are judged by the other evidence, and a null URL has an empty host. Ties go to the
    first language by name; repeated rows stay repeated.
    """
    languages, size = model.languages, len(model.languages)
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def beliefs(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.beliefs(visible_text(t)) for t in texts])

    host = host_of(F.col("url"))
    seen = checkpointed(pages.select(
        "page_id", host.alias("host"), F.regexp_extract(host, r"[^.]*\.?[^.]*$", 0).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        declared_language(F.col("html")).alias("declared"), beliefs("html").alias("text")))
    total = np.array([x or 0.0 for x in seen.agg(*[F.sum(F.col("text")[i]) for i in range(size)]).first()])

    def others(sums: str | Column) -> Column:
        """Sums over all pages but the one that is judged, whose text counts as evidence of its own."""
        return F.zip_with(sums, "text", lambda n, own: F.greatest(n - own, F.lit(0.0)))

    all_pages = F.transform(others(F.array(*[F.lit(float(v)) for v in total])), lambda n: n + 1)
    shares = F.transform(all_pages, lambda n: n / (float(total.sum()) - 1 + size))

    def smoothed(sums: str, wider: Column) -> Column:
        weight = F.aggregate(others(sums), F.lit(SMOOTHING), lambda s, x: s + x)
        return F.zip_with(others(sums), wider, lambda n, p: (n + SMOOTHING * p) / weight)

    def likelihood(sums: str) -> Column:
        return F.zip_with(others(sums), all_pages, lambda n, every: n / every + SURPRISE)

    joined = seen
    for key in ("host", "domain", "suffix", "declared"):
        joined = joined.join(_sums(seen, key, size), key)
    prior = smoothed("host_sums", smoothed("domain_sums", shares))
    evidence = [F.transform("text", lambda p: p + 1e-9), likelihood("suffix_sums"), likelihood("declared_sums")]
    for part in evidence:
        prior = F.zip_with(prior, part, lambda a, b: a * b)
    names = F.array(*[F.lit(x) for x in languages])
    best = lambda values: F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))
    return joined.withColumn("p", prior).select(
        "page_id", best(F.col("p")).alias("lang"),
        (F.array_max("p") / F.aggregate("p", F.lit(0.0), lambda s, x: s + x)).alias("probability"),
        best(F.col("text")).alias("text_lang"), "declared", "host")


def page_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all pages, with letter models from the labelled documents."""
    return page_languages(read(spark, data_dir, "pages"), train_text_model(read(spark, data_dir, "documents")))
