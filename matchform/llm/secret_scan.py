"""Secrets in texts: credentials of known shape, and values that are hard to guess.

Three patterns find assigned credentials, access keys and long hexadecimal
runs. Values in other credential contexts (``pwd: ...``, ``login is ...``) count
as secrets when their guess cost is high, which leaves out placeholders, dates
and words, also those that are frequent in the texts themselves.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.guess_cost import LONGEST, RANKS, SHORTEST, AnyWord, guess_cost, possible_words
from matchform.llm.language_model import count_tokens
from matchform.llm.tables import in_batches, read
from matchform.sources.storage import checkpointed

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# The keyword may stand anywhere in a name, as in DB_PASSWORD or AWS_SECRET_ACCESS_KEY.
CONTEXT = re.compile(
    r"""(?<![\w-])(?=[\w-]*?(?:pass(?:word|wd|phrase|code)|pwd|secret|token|login|credential|(?:api|access|private)[_-]?key)"""
    r"""|(?:[\w-]*[_-])?pass(?![^\W_]))[\w-]++["']?\x20{0,4}(?:[:=]|is\b)\x20{0,4}["']?([^\s"'<>]+)""", re.A | re.I)
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "login", "credential", "key")
HARD_TO_GUESS = 7.0           # ten million guesses; nearly all passwords of eight random characters need more
WORD = re.compile(r"(?<![^\W_])[^\W\d_]{%d,%d}(?![^\W_])" % (SHORTEST, LONGEST))
SPANS = "array<struct<start:int,kind:int,end:int>>"           # kind: position in KINDS
Span = tuple[int, int, str]


def _assigned(text: str) -> list[Span]:
    return [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]


def _worth(text: str) -> bool:
    lower = text.lower()
    return any(w in lower for w in CONTEXT_WORDS)


def words(text: str | None) -> list[str]:
    """The lower-case words of ``text`` outside the values of credential contexts."""
    text = text or ""
    if _worth(text):
        text = CONTEXT.sub(" ", text)
    return WORD.findall(text.lower())


def _shaped(text: str) -> list[Span]:
    """Secrets of known shape."""
    spans = _assigned(text) if _worth(text) else []
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return spans + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _values(text: str, shaped: list[Span]) -> Iterator[tuple[int, int]]:
    """Values in credential contexts that no secret of known shape covers."""
    for m in CONTEXT.finditer(text) if _worth(text) else ():
        start, end = m.start(1), m.start(1) + len(m[1].rstrip(".,;:!?)]}"))
        if not any(a <= start and end <= b for a, b, _ in shaped):
            yield start, end


def secret_spans(text: str | None, ranks: Mapping[str, int] = RANKS) -> list[Span]:
    """``start, end, kind`` of every secret in ``text``, by start and then kind.

    A ``guess`` span may overlap others, but none of them covers it. A null text counts as empty.
    """
    text = text or ""
    spans = _shaped(text)
    spans += [(a, b, "guess") for a, b in _values(text, spans) if guess_cost(text[a:b], ranks) >= HARD_TO_GUESS]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def mask_spans(text: str, spans: Iterable[tuple[int, int]], mask: str = "[secret]") -> str:
    """``text`` with ``spans``, sorted by start, replaced by ``mask``; spans that overlap become one."""
    out, at = [], 0
    for start, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact(text: str, ranks: Mapping[str, int] = RANKS) -> str:
    """``text`` with every secret masked."""
    return mask_spans(text, [(a, b) for a, b, _ in secret_spans(text, ranks)])


def scan(text: Column) -> Column:
    """The secrets of each text, and the values that are secrets unless they consist of words of the corpus."""
    @F.pandas_udf(f"struct<spans:{SPANS},doubtful:array<struct<start:int,end:int,value:string>>>")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            certain, doubtful = [], []
            for start, end, kind in secret_spans(text):
                if kind == "guess" and guess_cost(text[start:end], AnyWord()) < HARD_TO_GUESS:
                    doubtful.append({"start": start, "end": end, "value": text[start:end]})
                else:
                    certain.append({"start": start, "kind": KINDS.index(kind), "end": end})
            rows.append((certain, doubtful))
        return pd.DataFrame(rows, columns=["spans", "doubtful"])
    return run(text)


def hard_values(values: DataFrame, counts: DataFrame) -> DataFrame:
    """The distinct rows of ``values`` (column ``value``) that are hard to guess with the words of a corpus.

    ``counts`` has the number ``n`` of each ``token``. An attacker tries the common password words first,
    then all others from the most frequent one on. Words whose counts differ by less than a twentieth
    share a rank. Only the words inside the values are looked up.
    """
    level = F.floor(F.log2("n") * 16).cast("int")
    rank, ranks = len(RANKS), {}
    for at, n in sorted(counts.groupBy(level).count().collect(), reverse=True):      # a row for each power of 2^(1/16)
        ranks[at], rank = rank + 1, rank + n

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value in batch["value"]:
                yield from in_batches(pd.DataFrame({"value": value, "token": [*(possible_words(value) - RANKS.keys())]}, dtype=object))

    @F.pandas_udf("boolean")
    def hard(values: pd.Series, tokens: pd.Series, levels: pd.Series) -> pd.Series:
        return pd.Series([guess_cost(v, RANKS | {t: ranks[a] for t, a in zip(ts, at)}) >= HARD_TO_GUESS
                          for v, ts, at in zip(values, tokens, levels)], dtype=bool)

    values = checkpointed(values.select("value").distinct())
    words = values.mapInPandas(cut, "value string, token string").join(counts, "token").groupBy("value").agg(
        F.collect_list(F.struct("token", level.alias("level"))).alias("w"))
    none = F.array().cast("array<struct<token:string,level:int>>")
    known = values.join(words, "value", "left").select("value", F.coalesce("w", none).alias("w"))
    return known.where(hard("value", "w.token", "w.level")).select("value")


def find_secrets(docs: DataFrame, kept: Collection[str]) -> DataFrame:
    """The columns ``kept`` of every row of ``docs`` as ``doc``, and the ``spans`` of its secrets.

    Only rows with doubtful values, which are few, are shuffled.
    """
    rows = checkpointed(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*kept).alias("doc"), scan("text").alias("s")))
    values = rows.select("row", F.explode("s.doubtful").alias("v")).select("row", "v.*")
    hard = hard_values(values, checkpointed(count_tokens(docs, words)))
    guessed = values.join(hard, "value").groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(KINDS.index("guess")).alias("kind"), "end")).alias("guessed"))
    doubtful = F.size("s.doubtful") > 0
    return rows.where(~doubtful).select("doc", "s.spans").union(rows.where(doubtful).join(guessed, "row", "left").select(
        "doc", F.sort_array(F.concat("s.spans", F.coalesce("guessed", F.array().cast(SPANS)))).alias("spans")))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked, and ``n_chars``, if there, counted anew.

    Null texts stay null, and every row and column is kept.
    """
    @F.pandas_udf("string")
    def masked(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else mask_spans(t, zip(a, b)) for t, a, b in zip(texts, starts, ends)], dtype=object)

    text = masked("doc.text", "spans.start", "spans.end").alias("text")
    out = find_secrets(docs, docs.columns).select(*[text if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (columns ``doc_id, text``).

    ``doc_id``, counts of the three shapes, ``base_sha256`` (digest of their ``kind:start:end`` list)
    and ``spans``, the list with hard-to-guess values as well. Other columns are not read.
    """
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != KINDS.index("guess"))
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{KINDS[i]}")
    return find_secrets(docs, ["doc_id"]).select("doc.doc_id", *[count(i) for i in range(3)],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secret_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(read(spark, data_dir, "documents"))
