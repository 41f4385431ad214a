"""Rank documents by quality with a Bradley-Terry model learned from pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ephysflow.llm.text import stored
from ephysflow.sources.tables import read_table

LETTERS = [b for b in range(256) if chr(b).isalpha() and b < 128]
CAPITALS = list(range(65, 91))
MARKS = [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?!"]
ENDINGS = [ord(c) for c in "!?"]
N_FEATURES = 8
KEEP_SCORE = 0.7


def features(text: str | None) -> list[float]:
    """What a whole text looks like, in shares: marks, capitals, repeated words, word length."""
    raw = (text or "").encode("utf-8", "replace")
    bytes_of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    n = max(len(words), 1)
    return [
        min(bytes_of[MARKS].sum() / n, 1), min(bytes_of[ENDINGS].sum() / n, 1),
        bytes_of[CAPITALS].sum() / max(bytes_of[LETTERS].sum(), 1),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(zip(words, words[1:], strict=False))) / n,
        min(len(raw) / n / 20, 1), min(n, 50) / 50, bytes_of[48:58].sum() / max(len(raw), 1),
    ]


class QualityModel(NamedTuple):
    """Weights of the features, and the score from which a document counts as good."""

    weights: list[float]
    threshold: float


def learn_ranking(rows: np.ndarray, good: np.ndarray, pairs: int = 100_000, penalty: float = 1e-3) -> QualityModel:
    """Fit the weights with which good documents outrank bad ones.

    Each pair has a good and a bad document.  Newton steps lessen the logistic
    loss of their feature differences.  The threshold is the score quantile
    that has as many documents below it as there are bad ones.  Without both
    kinds there is nothing to rank, and every document counts as good.
    """
    best, worst = rows[good], rows[~good]
    weights = np.zeros(rows.shape[1] if rows.ndim == 2 else N_FEATURES)
    if not len(best) or not len(worst):
        return QualityModel(weights.tolist(), 0.0)
    pick = np.random.default_rng(0)
    n = min(pairs, len(best) * len(worst))
    apart = best[pick.integers(len(best), size=n)] - worst[pick.integers(len(worst), size=n)]
    for _ in range(25):
        wrong = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))
        slope = penalty * weights - apart.T @ wrong / n
        curve = (apart.T * (wrong * (1 - wrong))) @ apart / n + penalty * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return QualityModel(weights.tolist(), float(np.quantile(rows @ weights, len(worst) / len(rows))))


def held_out(doc_id: Column) -> Column:
    """Every fourth document or so, by a checksum of its id, is never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def good_from(ranks: DataFrame, most: int = 10_000) -> float:
    """The quantile of ``rank`` that has as many rows below it as there are bad ones, as numpy works it out.

    Approximate quantiles close in on it until at most ``most`` different
    values lie between them.  Only those are gathered.
    """
    n, bad = ranks.agg(F.count("*"), F.count_if(F.col("quality") != 1)).first()
    place = (n - 1) * bad / n
    near, inside, below = ranks, n, 0
    while True:
        around = [max((place - below) / inside - 0.002, 0.0), min((place - below + 2) / inside + 0.002, 1.0)]
        low, high = near.agg(F.percentile_approx("rank", around, 10_000)).first()[0]
        less, inside = near.agg(F.count_if(F.col("rank") < low), F.count_if(F.col("rank").between(low, high))).first()
        below, near = below + less, near.where(F.col("rank").between(low, high))
        values = near.groupBy("rank").count().limit(most + 1).toPandas().sort_values("rank")
        if len(values) <= most:
            break
    upto = below + values["count"].to_numpy().cumsum()
    first, second = values["rank"].to_numpy()[np.searchsorted(upto, [int(place), min(int(place) + 1, n - 1)], "right")]
    return float(first + (second - first) * (place - int(place)))


def train_quality(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> QualityModel:
    """Learn weights from at most ``sample`` labelled documents, and the threshold from all.

    The sample is picked by a hash of the id.
    """
    usable = (labels.select("doc_id", "quality").where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .distinct())
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    describe = F.udf(features, "array<double>", useArrow=True)
    rows = (documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select(describe("text").alias("features"), "quality").limit(2 * sample).toPandas())
    model = learn_ranking(np.array(rows.features.tolist(), float), rows.quality.to_numpy() == 1)
    if not any(model.weights):
        return model

    @F.pandas_udf("double")
    def rank(texts: pd.Series) -> pd.Series:
        return pd.Series([np.dot(features(t), model.weights) for t in texts], dtype=float)

    ranks = documents.select("doc_id", rank("text").alias("rank")).join(usable, "doc_id").select("rank", "quality")
    return model._replace(threshold=good_from(stored(ranks, "label-ranks")))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The score of each text: 0 to 1, and ``KEEP_SCORE`` at the model's threshold."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rank = np.array([np.dot(features(t), model.weights) for t in texts], float) - model.threshold
        return pd.Series(1 / (1 + (1 / KEEP_SCORE - 1) * np.exp(np.clip(-rank, -30, 30))))

    return score(text)


def rank_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with a quality score and whether it reaches ``KEEP_SCORE``.

    Scores come from the text alone.  A null text is scored as an empty one.
    Every row stays, with all its columns; ``score`` and ``predicted`` are
    replaced if there.  Without usable labels every document is predicted good.
    """
    model = train_quality(documents, labels)
    return (documents.withColumn("score", quality_score(F.col("text"), model))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its quality score, the verdict, and whether its label was held out."""
    ranked = rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return ranked.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         "score", "predicted")
