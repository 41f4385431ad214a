"""Ranked lexical search against plain scoring of every document."""

import math
import re
from collections import Counter

import pytest

from ephysflow.llm import lexical_search
from ephysflow.llm.lexical_search import best_documents, benchmark_sources


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                      "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs, items, k=10):
    """(item, rank, doc, score) rows, each document scored for each item."""
    counts = [(i, Counter(terms)) for i, text in docs if (terms := plain_terms(text))]
    n, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    rows = set()
    for item in {i for i, _ in items}:
        terms = {term for i, text in items if i == item for term in plain_terms(text)}
        scores = []
        for doc, c in counts:
            m = 100 - 90 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                        * (1000000000 * c[term] // (1000 * c[term] + 8 * m)) for term in terms if term in c)
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("width", [lexical_search.WIDTH, 2])
def test_ranking_matches_plain_scoring(spark, data_dir, monkeypatch, width):
    monkeypatch.setattr(lexical_search, "WIDTH", width)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").collect()]
    got = {tuple(r) for r in benchmark_sources(spark, f"{data_dir}/sf0.001").collect()}
    assert got == plain_ranking(docs, items)


def test_odd_texts_ties_and_repeated_items(spark):
    # Made-up texts: equal ones, none, a very long one, and words that only some share.
    docs = [(i, t) for i, t in enumerate(
        [None, "", "?!", "red fox", "RED fox!", "red fox", "a red-fox", "Зима", "зима red", "fox " * 30_000, "the end",
         *["same words here"] * 40])]
    items = [(1, "Red fox"), (1, "fox зима"), (2, "same"), (3, None), (4, ""), (5, "nowhere"), (None, "the end")]
    documents = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = plain_ranking(docs, items)
    for batch in (20_000, 2):
        got = best_documents(documents, benchmark, batch=batch)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert {tuple(r) for r in got.collect()} == want
    assert {r[2] for r in want if r[0] == 2} == set(range(11, 21))
    assert best_documents(documents.limit(0), benchmark).count() == 0
    assert best_documents(documents, benchmark.limit(0)).count() == 0
