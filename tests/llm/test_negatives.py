"""Hard negatives against comparing every anchor with every row."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ephysflow.llm import negatives
from ephysflow.llm.negatives import hard_negatives, search_rows, similar_pairs


def plain_negatives(rows, step):
    """All (anchor, positive, rank, negative, positive score, negative score)."""
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, label, v in usable:
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other) for i, other, w in usable if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(n, i) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(inside, 1)}
    return found


def test_negatives_match_plain_search(spark, data_dir):
    vectors = spark.read.parquet(f"{data_dir}/sf0.001/embeddings.parquet")
    rows = [(r.vec_id, r.label, r.embedding) for r in vectors.select("vec_id", "label", "embedding").collect()]
    want = plain_negatives(rows, 20)
    assert len(want) > 100
    for block in (20_000, 9):
        got = hard_negatives(vectors, F.col("vec_id") % 20 == 0, block=block).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_odd_vectors_ties_and_repeats(spark):
    # Made-up vectors: equal ones, zeros, opposite ones, and components that are no numbers.
    random = np.random.default_rng(3)
    rows = [(i, int(random.integers(3)), [float(x) for x in random.integers(-2, 3, 5) / 4]) for i in range(120)]
    rows += [(i, i % 2, [0.5, 0.5, 0.0, 0.0, 0.0]) for i in range(200, 260)]
    rows += [(300, 1, None), (301, None, [1.0] * 5), (302, 1, [None] * 5), (303, 1, [math.nan] * 5), (304, 0, [math.inf] * 5),
             (305, 0, []), (306, 1, [0.0] * 5), (310, 1, [-1.0] * 5), (320, 7, [1.0] * 5), (330, 1, [0.9])]
    columns = "vec_id long, label int, embedding array<float>"
    want = plain_negatives(rows, 10)
    vectors = spark.createDataFrame(rows + rows[:40], columns).withColumn("vector", F.lit("x")).withColumn("score", F.lit(1))
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(vectors, F.lit(False)).count() == 0


@pytest.mark.parametrize("size", [100, 10 ** 9])
def test_threshold_join_finds_every_pair(size):
    random = np.random.default_rng(5)
    queries, rows = random.integers(-size, size, (40, 37)), random.integers(-size, size, (300, 37))
    rows[:50] //= 10
    products = queries @ rows.T
    for share in (-1.0, 0.0, 0.5, 0.8, 0.99):
        least = np.quantile(products, max(share, 0), axis=1).astype(np.int64) if share >= 0 else products.min(axis=1)
        query, row, product = similar_pairs(queries, rows, least)
        assert set(zip(query.tolist(), row.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(
            products >= least[:, None])), strict=True))
        assert (products[query, row] == product).all()


def test_results_are_ranked_by_block_of_queries(monkeypatch):
    random = np.random.default_rng(6)
    vectors = random.integers(-9, 9, (60, 8))
    table = pa.table({"vec_id": np.arange(60), "label": np.zeros(60, np.int64), "vector": pa.array(vectors.tolist(), pa.list_(pa.int64()))})
    queries = (table.slice(0, 20).append_column("least", pa.array([-10_000] * 20))
               .append_column("windows", pa.array([[{"low": -10_000, "high": 10_000}] * (1 + i % 2) for i in range(20)])))
    ranked = []

    def first_of_each(groups, scores, ids, k, plain=negatives.first_of_each):
        ranked.append(len(np.unique(groups)))
        return plain(groups, scores, ids, k)

    monkeypatch.setattr(negatives, "QUERIES", 4)
    monkeypatch.setattr(negatives, "first_of_each", first_of_each)
    found = {tuple(r.values()) for batch in search_rows(iter(table.to_batches(max_chunksize=25)), queries, 3, True) for r in batch.to_pylist()}
    # Four queries have six windows, however many other queries there are.
    assert max(ranked) == 6
    products = vectors @ vectors.T
    assert found == {(q, w, i, products[q, i]) for q in range(20) for w in range(1 + q % 2)
                     for i in sorted(set(range(60)) - {q}, key=lambda i: (-products[q, i], i))[:3]}
