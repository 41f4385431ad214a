"""Find the documents that fit a query text best, by the weights of shared terms."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ephysflow.llm.decontamination import byte_words
from ephysflow.llm.text import stored, words
from ephysflow.sources.tables import read_table

# So many documents are indexed at once, and so many intervals are split at once.
BLOCK = 1 << 13
WIDTH = 128


class Query(NamedTuple):
    """The terms of a query as numbers, in order, and their weights."""

    terms: np.ndarray
    weights: np.ndarray


def count_terms(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """doc_id, n_words, and which of ``terms`` each document holds how often; documents without words are left out."""
    known = documents.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lengths, found, counts = [], [], [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                if text := byte_words(text.as_py()):
                    held = Counter(map(known.value.get, text))
                    held.pop(None, None)
                    kept.append(i)
                    lengths.append(len(text))
                    found.append(list(held))
                    counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(kept, pa.int64())), pa.array(lengths, pa.int64()),
                 pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))],
                ["doc_id", "n_words", "terms", "counts"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {key}, n_words long, terms array<int>, counts array<int>")


class Postings:
    """The posting lists of a block of documents, with a table of range maxima over each.

    A posting is a term, a place in the block and an impact: what the term adds
    to the document's score before its weight.  Row ``k`` of the table holds,
    for each posting, where the highest impact among it and the next
    ``2 ** k - 1`` postings stands.
    """

    def __init__(self, block: pa.RecordBatch, n_documents: int, n_words: int) -> None:
        self.size = len(block)
        lengths = block.column("n_words").to_numpy()
        of_document = np.repeat(np.arange(self.size), block.column("terms").value_lengths().to_numpy())
        terms, counts = (block.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        places = terms * self.size + of_document
        order = np.argsort(places)
        self.places, counts = places[order], counts[order]
        length_share = 10 + 90 * lengths * n_documents // n_words
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 8 * length_share[of_document[order]])
        longest = int(np.bincount(terms).max()) if len(terms) else 0
        self.highest = np.zeros((max(longest.bit_length(), 1), len(terms)), np.int32)
        self.highest[0] = np.arange(len(terms))
        for k in range(1, len(self.highest)):
            half, end = 1 << k - 1, len(terms) - (1 << k) + 1
            left, right = self.highest[k - 1, :end], self.highest[k - 1, half:half + end]
            self.highest[k, :end] = np.where(self.impacts[left] >= self.impacts[right], left, right)

    def find(self, terms: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Where each term's list goes on from each document: a row for each document."""
        return np.searchsorted(self.places, terms * self.size + documents[:, None])

    def maxima(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest impact in each range of postings, and where it stands; an empty range has 0."""
        some = end > first
        if not len(self.impacts):
            return np.zeros(first.shape, np.int64), np.zeros(first.shape, np.int64)
        level = np.frexp(np.maximum(end - first, 1))[1] - 1
        left = self.highest[level, np.where(some, first, 0)]
        right = self.highest[level, np.where(some, end - (1 << level), 0)]
        at = np.where(self.impacts[left] >= self.impacts[right], left, right)
        return np.where(some, self.impacts[at], 0), at

    def search(self, query: Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents of the block with the highest scores, and these.

        Of equal scores, the documents that stand first are taken.  Documents
        that score less than ``least`` may be missing.

        An interval of documents can't hold a higher score than its terms'
        highest impacts together.  The most promising intervals are split
        first, at the document with the highest single impact, whose score is
        worked out.  Intervals that can't reach the ``k``-th score are dropped.
        """
        best, scores, worst, last = np.zeros(0, np.int64), np.zeros(0, np.int64), max(least, 1), self.size
        low, high = np.array([0]), np.array([self.size])
        first, end = self.find(query.terms, low), self.find(query.terms, high)
        impacts, at = self.maxima(first, end)
        bounds = impacts @ query.weights
        while True:
            # Where the bound equals the k-th score, only documents before the k-th count.
            open_ = (bounds > worst) | (bounds == worst) & (low < last)
            if not open_.any():
                return best, scores
            low, high, first, end, impacts, at, bounds = (x[open_] for x in (low, high, first, end, impacts, at, bounds))
            order = np.argsort(-bounds, kind="stable")
            now, later = order[:WIDTH], order[WIDTH:]
            top = np.argmax(impacts[now] * query.weights, axis=1)
            split = self.places[at[now, top]] % self.size
            cut = self.find(query.terms, split)
            inside = np.minimum(cut, len(self.places) - 1)
            holds = self.places[inside] == query.terms * self.size + split[:, None]
            best = np.concatenate([best, split])
            scores = np.concatenate([scores, np.where(holds, self.impacts[inside], 0) @ query.weights])
            kept = np.lexsort((best, -scores))[:k]
            best, scores = best[kept], scores[kept]
            if len(best) == k and scores[-1] >= worst:
                worst, last = scores[-1], best[-1]
            new_first, new_end = np.concatenate([first[now], cut + holds]), np.concatenate([cut, end[now]])
            new_impacts, new_at = self.maxima(new_first, new_end)
            low, high = np.concatenate([low[later], low[now], split + 1]), np.concatenate([high[later], split, high[now]])
            first, end = np.concatenate([first[later], new_first]), np.concatenate([end[later], new_end])
            impacts, at = np.concatenate([impacts[later], new_impacts]), np.concatenate([at[later], new_at])
            bounds = np.concatenate([bounds[later], new_impacts @ query.weights])


def search_batch(documents: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """For each of ``items`` (item_id and terms), the best ``k`` documents of every indexed block, or more."""
    terms = sorted({term for some in items["terms"].to_pylist() for term in some})
    numbers = {term: i for i, term in enumerate(terms)}
    counted = stored(count_terms(documents, [term.encode() for term in terms]), "term-counts")
    n_documents, n_words = counted.agg(F.count("*"), F.sum("n_words")).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held.get(i, 0) + 1)))
                        for i in range(len(terms))], np.int64)
    queries = []
    for some in items["terms"].to_pylist():
        own = np.array(sorted(numbers[term] for term in some if numbers[term] in held), np.int64)
        queries.append(Query(own, weights[own]))
    known = documents.sparkSession.sparkContext.broadcast((items["item_id"].combine_chunks(), queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, queries = known.value
        reached = [np.zeros(0, np.int64)] * len(queries)
        for batch in batches:
            for start in range(0, len(batch) if queries else 0, BLOCK):
                block = batch.slice(start, BLOCK)
                block = block.take(pa.compute.sort_indices(block.column("doc_id")))
                postings = Postings(block, n_documents, n_words)
                at, of, scores = [], [], []
                for i, query in enumerate(queries):
                    # A document of this task that k others beat can't be among the best.
                    least = int(reached[i][0]) if len(reached[i]) == k else 0
                    found, scored = postings.search(query, k, least)
                    reached[i] = np.sort(np.concatenate([reached[i], scored]))[-k:]
                    at.append(found)
                    of.append(np.full(len(found), i))
                    scores.append(scored)
                at, of, scores = map(np.concatenate, (at, of, scores))
                yield pa.RecordBatch.from_arrays(
                    [item_ids.take(pa.array(of)), block.column("doc_id").take(pa.array(at)), pa.array(scores)],
                    ["item_id", "doc_id", "score"])

    item_key, key = (pa_type.simpleString() for pa_type in (
        documents.sparkSession.createDataFrame(items.slice(0, 0)).schema["item_id"].dataType,
        documents.schema["doc_id"].dataType))
    return counted.mapInArrow(search, f"item_id {item_key}, doc_id {key}, score long").where("score > 0")


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10, batch: int = 20_000) -> DataFrame:
    """The ``k`` documents that score highest for each item, with their rank from 1.

    A term counts the more, the fewer documents hold it, and the more often the
    document has it for its length.  Equal scores are ranked by doc_id.  All
    documents are searched, in blocks that each have their own index.  An item
    that shares no term with any document has no rows.

    Items are taken in batches of about ``batch``, which bounds what the driver
    and each worker hold.  Rows equal in item_id are one item with the terms of
    all.  Each row of ``documents`` counts as a document, and one without words
    doesn't count.
    """
    terms = (items.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list(words(F.col("text"))))).alias("terms"))
             .where(F.size("terms") > 0))
    n_batches = max(1, -(-terms.count() // batch))
    found = None
    for i in range(n_batches):
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(n_batches)) == i).toArrow()
        part = search_batch(documents, part, k)
        found = part if found is None else found.union(part)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
