"""Weigh document quality rules by how far they can be trusted."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ephysflow.llm.text import stored, tokens
from ephysflow.sources.tables import read_table

SYMBOLS = "#*$%&|<>"


def repeated_words(n_words: Column, grams: str) -> Column:
    """Words in 3-word windows that occur at least twice; ``grams`` holds the windows' sorted hashes and places."""
    g = F.col(grams)
    twice = F.filter(g, lambda x, i: (F.get(g, i - 1).h == x.h) | (F.get(g, i + 1).h == x.h))
    inside = F.flatten(F.transform(twice, lambda x: F.array(x.i, x.i + 1, x.i + 2)))
    return F.when(n_words >= 3, F.size(F.array_distinct(inside))).otherwise(0)


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over each whole text, one row for each document; a null text is empty.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_exclaims and n_lines (lines with a word), all long.  3-word windows are
    compared by a 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.struct(
        F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (documents.select("doc_id", text.alias("text"), tokens(F.col("text")).alias("words"))
               .select("doc_id", F.size("words").alias("n_words"),
                       F.length(F.array_join("words", "")).alias("word_chars"),
                       (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
                       (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).alias("n_exclaims"),
                       lines.alias("lines"),
                       F.when(F.size("words") >= 3, F.sort_array(hashes)).alias("grams")))
    return counted.select(
        "doc_id",
        *(c.cast("long").alias(name) for name, c in {
            "n_words": F.col("n_words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": repeated_words(F.col("n_words"), "grams"),
            "n_exclaims": F.col("n_exclaims"), "n_lines": F.size("lines"),
        }.items()))


def votes() -> dict[str, Column]:
    """Each rule's vote on a row of statistics: 1 good, 0 bad, -1 no opinion."""
    words = F.greatest("n_words", F.lit(1))

    def vote(value: Column, good: float, bad: float) -> Column:
        return F.when(value <= good, 1).when(value >= bad, 0).otherwise(-1)

    return {
        "short": vote(-F.col("n_words"), -100, -50),
        "symbols": vote(F.col("n_symbols") / words, 0.05, 0.2),
        "exclaims": vote(F.col("n_exclaims") / words, 0.05, 0.3),
        # Marks of any sort; it seconds the two rules before it, which each know one sort only.
        "marks": vote((F.col("n_symbols") + F.col("n_exclaims")) / words, 0.1, 0.4),
        "repeats": vote(F.col("n_repeat_words") / words, 0.2, 0.5),
        "lines": vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.1, 0.5),
        "word_length": vote(F.abs(F.col("word_chars") / words - 6), 3, 6),
    }


def fit_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a document is good, for each pattern of votes.

    Expectation-maximisation over (votes, number of documents).  Each rule has
    one accuracy for good and one for bad documents, and its silence says
    nothing.  The start says that good documents pass nearly every rule, while
    each rule knows only some kinds of bad ones.  Accuracy for good documents
    stays at 0.5 or more, so that the two classes can't change places.
    """
    n_rules = len(patterns[0][0]) if patterns else 0
    prior, right = 0.8, [[0.3, 0.97] for _ in range(n_rules)]  # right[rule][class]
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for pattern, _ in patterns:
            odds = math.log(prior / (1 - prior))
            for vote, (bad, good) in zip(pattern, right, strict=True):
                odds += {1: math.log(good / (1 - bad)), 0: math.log((1 - good) / bad), -1: 0.0}[vote]
            posterior[pattern] = 1 / (1 + math.exp(-odds))
        total = sum(n for _, n in patterns)
        prior = min(0.99, max(0.01, sum(n * posterior[p] for p, n in patterns) / max(total, 1)))
        for rule in range(n_rules):
            for kind in (0, 1):
                weight = [(p[rule], n * (posterior[p] if kind else 1 - posterior[p])) for p, n in patterns]
                agree = sum(w for v, w in weight if v == kind)
                voted = sum(w for v, w in weight if v >= 0)
                right[rule][kind] = min(0.995, max(0.5 if kind else 0.05, (agree + 0.8) / (voted + 1)))
    return posterior


def weigh_quality(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Statistics of each document, its probability of being good, and whether to keep it.

    Rules vote or abstain.  How far each is right is estimated from how they
    agree over all documents, without labels.  Votes have at most 3 to the
    power of 7 patterns, so only their counts leave the executors.

    Returns the columns of :func:`text_statistics`, probability (0 to 1),
    base_failed (under 50 words, or over half of them repeated) and kept, one
    row for each document.  Null and empty texts fail.
    """
    rules = votes()
    stats = stored(text_statistics(documents), "text-statistics").withColumns(rules)
    patterns = [(tuple(row[:-1]), row[-1]) for row in stats.groupBy(*rules).count().collect()]
    fitted = documents.sparkSession.createDataFrame(
        [(*pattern, p) for pattern, p in fit_accuracies(patterns).items()],
        ", ".join(f"{name} int" for name in rules) + ", probability double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (stats.join(F.broadcast(fitted), list(rules)).drop(*rules)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold)))


def quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, text statistics, the probability of good quality, and whether it is kept."""
    return weigh_quality(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "probability")
