"""Filter pages by their address: site rules first, then a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ephysflow.llm.text import UPPER
from ephysflow.sources.tables import read_table

LOWER_CASE = str.maketrans(UPPER, UPPER.lower())

# A strict term rejects an address by itself.
STRICT_TERMS = ("casino", "hentai", "malware", "phishing", "porn", "viagra", "xxx")
# Soft terms are harmless alone; several different ones reject an address.
SOFT_TERMS = ("adult", "ads", "bet", "bets", "bonus", "cheap", "crack", "download", "farm", "free", "gambling",
              "jackpot", "keygen", "loan", "pills", "poker", "sex", "slots", "spam", "torrent", "track", "warez",
              "win")


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER_CASE), slash + path


def longest_rule(host: str, path: str, by_host: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule, host and path together, that fits; of equals the longer host."""
    fits, rest = [], host
    while rest:
        fits += [r for r in by_host.get(rest, ()) if path.startswith(r.path)]
        rest = rest.partition(".")[2]
    return max(fits, key=lambda r: (len(r.host + r.path), len(r.host)), default=None)


def term_hits(url: str, terms: ahocorasick.Automaton) -> tuple[set[str], set[str]]:
    """The strict and the soft terms that stand in ``url`` between non-alphanumerics."""
    hits: tuple[set[str], set[str]] = (set(), set())
    for last, (term, strict) in terms.iter(url):
        before, after = last - len(term), last + 1
        if not (before >= 0 and url[before].isalnum()) and not (after < len(url) and url[after].isalnum()):
            hits[0 if strict else 1].add(term)
    return hits


JUDGED = {"host": pa.string(), "path": pa.string(), "rule": pa.string(), "verdict": pa.string(),
          "strict_terms": pa.list_(pa.string()), "soft_terms": pa.list_(pa.string())}


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, strict: tuple[str, ...] = STRICT_TERMS,
                soft: tuple[str, ...] = SOFT_TERMS, soft_limit: int = 2) -> DataFrame:
    """Allow or block every page by its url.

    The longest fitting rule decides.  Without one, an Aho-Corasick automaton
    finds all vocabulary terms in one pass over the url, and one strict term or
    ``soft_limit`` different soft terms block it.

    Returns page_id, host, path, rule, verdict, strict_terms and soft_terms, one
    row for each row of ``pages``.  A null or malformed url has an empty host
    and path; a null or empty one is allowed.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = ahocorasick.Automaton()
        for term in (*soft, *strict):
            terms.add_word(term, (term, term in strict))
        terms.make_automaton()
        for batch in batches:
            judged: dict[str, list] = {name: [] for name in JUDGED}
            for url in batch.column("url").to_pylist():
                host, path = split_url(url)
                rule = longest_rule(host, path, by_host)
                hard, mild = term_hits((url or "").translate(LOWER_CASE), terms)
                verdict = rule.verdict if rule else "block" if hard or len(mild) >= soft_limit else "allow"
                for name, value in zip(JUDGED, (host, path, rule and rule.host + rule.path, verdict, sorted(hard), sorted(mild)),
                                       strict=True):
                    judged[name].append(value)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *(pa.array(judged[n], kind) for n, kind in JUDGED.items())],
                                             ["page_id", *JUDGED])

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        judge, f"page_id {key}, host string, path string, rule string, verdict string, "
               "strict_terms array<string>, soft_terms array<string>")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page is allowed by its address, and the rule or terms that decided."""
    return filter_urls(read_table(spark, root, "pages"))
