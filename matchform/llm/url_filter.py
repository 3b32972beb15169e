"""Block and allow decisions for URLs, shared by all addresses of one page.

Rules name a host and a path prefix. A URL without a rule of its own takes the
decision of its aliases: addresses that redirect to each other or declare the
same canonical address. Aliases are the connected components of these links. An
allowed alias outweighs any number of blocked ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.components import connected_components
from matchform.llm.tables import read

# Verdict and rule: a host (with its subdomains) and the beginning of a path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

START = re.compile(r"<!--|<(?:link|meta|base)\b", re.I)
TAG = re.compile(r"""<(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
# Parameters of an address that tell where a reader came from, not what the page shows.
TRACKING = r"(?i)^(utm_\w+|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|$)"
REFRESH = re.compile(r"""url\s*=\s*(?:"([^"]*)|'([^']*)|([^"'\s]\S*))""", re.I)


class _Declared(HTMLParser):
    """Collects the canonical and refresh targets of a page, and the address that relative ones start from."""

    def __init__(self) -> None:
        super().__init__()
        self.base, self.targets = "", []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        found = {name: value or "" for name, value in reversed(attrs)}        # the first of equal names counts
        if tag == "base":
            self.base = self.base or found.get("href", "")
        elif tag == "link" and "canonical" in found.get("rel", "").lower().split():
            self.targets.append(found.get("href", ""))
        elif tag == "meta" and found.get("http-equiv", "").strip().lower() == "refresh":
            self.targets += ["".join(m.groups("")) for m in [REFRESH.search(found.get("content", ""))] if m]


def link_tags(page: str) -> Iterator[str]:
    """The link, meta and base tags of a page outside comments, in one scan forwards.

    Quotes may hold a ``>``. Once a quote stays open to the end of the page, tags end at the next ``>``.
    """
    at, quotes, comments = 0, True, True
    while found := START.search(page, at):
        if found[0] == "<!--":
            end = page.find("-->", found.end()) if comments else -1
            comments = end >= 0
            at = end + 3 if comments else found.end()
            continue
        tag = TAG.match(page, found.start()) if quotes else None
        quotes = tag is not None
        at = tag.end() if tag else page.find(">", found.end()) + 1
        if not at:
            return
        yield page[found.start():at]


def declared_links(url: str, html: str) -> list[str]:
    """The addresses that the markup of the page at ``url`` names as canonical or sends readers to."""
    page, out = _Declared(), []
    page.feed("".join(link_tags(html)))
    for target in filter(None, map(str.strip, page.targets)):
        try:
            out.append(target if "://" in target.split("?")[0] else urljoin(urljoin(url, page.base.strip()), target))
        except ValueError:                                                    # not an address
            continue
    return out


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """The lower-case host of ``url``; empty for null and for text without ``://``."""
    return F.coalesce(_lower_ascii(F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*", 0)), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of ``url`` up to its query or fragment; empty like ``host_of``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``verdict`` and ``rule``; null if none does."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + prefix))
        out = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(out)
    return out


def canonical_address(url: Column) -> Column:
    """The address that a site's usual redirects lead to.

    Scheme, a leading ``www.`` or ``m.``, tracking parameters, fragment, a final slash and ``.html``
    fall away. Other parameters stay, as they choose the page.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.filter(query, lambda p: (p != "") & ~p.rlike(TRACKING)), "&")
    return F.concat(host, F.regexp_replace(path_of(url), r"(/|\.html)$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Links ``a, b`` between addresses: usual redirects, and those that the markup declares."""
    own = canonical_address(F.col("url"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(u, b) for u, h in zip(batch["url"], batch["html"]) for b in declared_links(u, h)], columns=["a", "b"])

    declaring = pages.select("url", "html").where(F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh"))
    markup = declaring.mapInPandas(run, "a string, b string").where("instr(b, '://') > 0")
    return pages.select(F.col("url").alias("a"), own.alias("b")).where("instr(a, '://') > 0").union(markup).union(
        markup.select(F.col("b").alias("a"), canonical_address(F.col("b")).alias("b"))).distinct()


def url_verdicts(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (columns ``page_id, url``).

    ``rule`` is the longest one that fits the URL, else null. Without a rule the page is allowed if an
    alias is, else blocked if an alias is, else allowed. ``links`` has two columns of addresses.
    Null URLs have no aliases; repeated rows stay repeated.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"),
                          matching_rule(host, path, rules).alias("own"))
    groups = connected_components(links)
    allowed = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["verdict"] == "allow"
    decided = groups.groupBy("component").agg(F.max(allowed).alias("allowed"))    # null without any rule
    aliases = groups.join(decided, "component").select(F.col("node").alias("url"), "allowed")
    return judged.join(aliases, "url", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(~F.col("allowed"), "block"), F.lit("allow")).alias("verdict"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all pages."""
    pages = read(spark, data_dir, "pages")
    return url_verdicts(pages, page_links(pages))
