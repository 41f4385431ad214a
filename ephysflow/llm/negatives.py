"""Mine hard negatives: rows of another label that are nearly as similar to an anchor as its positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ephysflow.llm.text import stored

# How far into its windows a query looks in each pass, as a share of their width.
DEPTHS = (0.25, 0.375, 0.5, 1.0)
# Vectors and queries compared at once: few enough for their products to stay in a CPU's cache.
ROWS, QUERIES = 1024, 512


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector, each component times ``scale`` and rounded down.

    Rows without an id or a label, and vectors that are null or have a null or
    infinite component, are left out.  Of rows equal in vec_id, the one with
    the smallest label stays, then the smallest vector.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    return (vectors.where(usable).select("vec_id", F.struct("label", vector.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros, and what is beyond ``width`` is left out."""
    lengths = vectors.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix, inside = np.zeros((len(vectors), width), np.int64), column < width
    matrix[row[inside], column[inside]] = vectors.flatten().to_numpy()[inside]
    return matrix


def norms_before(matrix: np.ndarray) -> np.ndarray:
    """The norm of each row's first 0, 1, 2 ... components, a little rounded up."""
    norms = np.sqrt(np.cumsum(matrix.astype(float) ** 2, axis=1))
    return np.pad(norms, ((0, 0), (1, 0))) * (1 + 1e-9)


def similar_pairs(queries: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a query and a row whose inner product reaches the query's ``least``: their places and product.

    The first components of a row stay out of the index as long as their norm
    can't reach any query's threshold by itself.  Products are added up over
    the other components, but for the first quarter.  A row is dropped if the
    norms of what is left can't lift any of its sums to the threshold, and the
    products of the others are completed.
    """
    size = queries.shape[1]
    query_norms, row_norms = norms_before(queries), norms_before(rows)
    if np.abs(queries).max(initial=0) * float(np.abs(rows).max(initial=0)) * size < 2 ** 53:
        # Whole numbers of this size are exact as floating point, which multiplies many times faster.
        queries, rows = queries.astype(float), rows.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        reach = np.where(least[:, None] > 0, least[:, None] / query_norms, 0).min(axis=0)
    left_out = (row_norms[:, 1:] < reach[1:]).cumprod(axis=1).sum(axis=1)
    left = np.maximum(size // 4, left_out)
    indexed = np.arange(size) >= left[:, None]
    sums = (rows * indexed) @ queries.T
    most_left = row_norms[np.arange(len(rows)), left][:, None] * query_norms[:, left.max(initial=0)]
    going_on = np.flatnonzero((left_out < size) & (sums + most_left >= least).any(axis=1))
    products = sums[going_on] + (rows * ~indexed)[going_on] @ queries.T
    row, query = np.nonzero(products >= least)
    return query, going_on[row], products[row, query].astype(np.int64)


def first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, equal ones by id."""
    order = np.lexsort((ids, -scores, groups))
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


def search_rows(batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The first ``k`` rows of these batches in each window of each query, as far as they reach its threshold."""
    query_ids, query_labels, least = (queries[c].to_numpy() for c in ("vec_id", "label", "least"))
    size = pa.compute.max(pa.compute.list_value_length(queries["vector"])).as_py()
    vectors = as_matrix(queries["vector"].combine_chunks(), size)
    windows = queries["windows"].to_pylist()
    # A query without a window has one that nothing fits.
    most = max(map(len, windows))
    low, high = (np.array([[w[end] for w in some] + [none] * (most - len(some)) for some in windows])
                 for end, none in (("low", 1), ("high", 0)))
    # The best so far, for each block of queries by itself.
    kept = {first: tuple(np.zeros(0, np.int64) for _ in range(3)) for first in range(0, len(vectors), QUERIES)}
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            row_ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
            rows = as_matrix(part.column("vector"), size)
            for first, best in kept.items():
                query, row, score = similar_pairs(vectors[first:first + QUERIES], rows, least[first:first + QUERIES])
                query += first
                fits = ((query_labels[query] == labels[row]) == same_label) & (query_ids[query] != row_ids[row])
                query, row, score = query[fits], row[fits], score[fits]
                pair, window = np.nonzero((low[query] <= score[:, None]) & (score[:, None] <= high[query]))
                new = query[pair] * low.shape[1] + window, score[pair], row_ids[row[pair]]
                groups, scores, ids = map(np.concatenate, zip(best, new, strict=True))
                places = first_of_each(groups, scores, ids, k)
                kept[first] = groups[places], scores[places], ids[places]
    groups, scores, ids = map(np.concatenate, zip(*kept.values(), strict=True))
    yield pa.RecordBatch.from_arrays(
        [pa.array(query_ids[groups // low.shape[1]]), pa.array((groups % low.shape[1]).astype(np.int32)), pa.array(ids),
         pa.array(scores)], ["query_id", "window", "vec_id", "score"])


def search_windows(rows: DataFrame, queries: DataFrame, k: int, same_label: bool, block: int) -> DataFrame:
    """The first ``k`` rows in each score window of each query: the highest scores, equal ones by vec_id.

    ``queries`` has vec_id, label, vector and windows, an array of low and high
    (both included).  Only rows of the query's label count, or only those of
    others.  Returns query_id, window (its place in the array, from 0), vec_id,
    score and rank (from 1).

    A threshold join finds all rows that score at least so much.  Thresholds
    begin high in the windows.  They are lowered for the queries with windows
    that aren't full, until all are full or searched to their lower end.

    Queries go out in blocks of about ``block``, which bounds what the driver
    and each worker hold.
    """
    best_first = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
    results = None
    for depth in DEPTHS:
        least = F.array_min(F.transform("windows", lambda w: w.high - F.ceil(depth * (w.high - w.low))))
        n_blocks = max(1, -(-queries.count() // block))
        found = None
        for i in range(n_blocks):
            some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == i).withColumn("least", least).toArrow()
            known = rows.sparkSession.sparkContext.broadcast(some)

            def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
                return search_rows(batches, known.value, k, same_label) if len(known.value) else iter(())

            part = rows.mapInArrow(search, "query_id long, window int, vec_id long, score long")
            found = part if found is None else found.union(part)
        found = stored(found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k), "in-windows")
        full = found.where(F.col("rank") == k).groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("full"))
        if depth < 1:
            queries = stored(queries.join(full, "vec_id", "left").where(F.coalesce("full", F.lit(0)) < F.size("windows"))
                             .drop("full"), "queries")
            found = found.join(queries.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti")
        results = found if results is None else results.union(found)
        if depth < 1 and queries.isEmpty():
            break
    return results


def hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256,
                   block: int = 20_000) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has vec_id (a whole number), label and embedding.  Rows for
    which the condition ``anchors`` holds are anchors.  A row's score is its
    inner product with the anchor, in whole numbers (see
    :func:`whole_vectors`).  An anchor's positives are the ``n_positives``
    other rows of its label with the highest scores.  The negatives of a
    positive are the ``n_negatives`` highest rows of other labels that score
    between ``least_percent`` and ``most_percent`` of the positive, both
    included.  Equal scores go by vec_id.  All rows are searched.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  A positive without negatives has no rows.
    """
    rows = stored(whole_vectors(vectors, scale), "whole-vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    longest = rows.agg(F.max(norm)).first()[0] or 0.0
    # No score is beyond the product of two norms.
    limit = F.ceil(norm * (longest + 1)) + 1
    queries = rows.where(anchors)
    anywhere = F.array(F.struct((-limit).alias("low"), limit.alias("high")))
    positives = search_windows(rows, queries.withColumn("windows", anywhere), n_positives, True, block)
    low, high = (F.ceil(F.col("score") * least_percent / 100), F.floor(F.col("score") * most_percent / 100))
    windows = (positives.select(F.col("query_id").alias("vec_id"), F.struct(
        "rank", low.alias("low"), high.alias("high"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score")).alias("window")).where("window.low <= window.high")
        .groupBy("vec_id").agg(F.sort_array(F.collect_list("window")).alias("windows")))
    queries = stored(queries.join(windows, "vec_id"), "positives")
    negatives = search_windows(rows, queries, n_negatives, False, block)
    return (negatives.withColumnRenamed("vec_id", "negative_id")
            .join(queries.select(F.col("vec_id").alias("query_id"), F.posexplode("windows").alias("window", "positive")),
                  ["query_id", "window"])
            .select(F.col("query_id").alias("anchor_id"), "positive.positive_id", "rank", "negative_id",
                    "positive.positive_score", F.col("score").alias("negative_score")))
