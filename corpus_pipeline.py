"""Turn raw documents into clean, encoded training data, stage by stage.

Each stage takes the documents that the one before kept, and the folder of
tables.  All but the last return documents with the same columns.  Null and
empty texts are texts without words, and an empty table stays empty.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ephysflow.llm.credentials import redact_secrets
from ephysflow.llm.decontamination import benchmark_passages
from ephysflow.llm.pieces import default_model, encode, read_pieces
from ephysflow.llm.quality_ranking import KEEP_SCORE, quality_score, train_quality
from ephysflow.llm.simhash import near_duplicates
from ephysflow.session import new_work_dir, scratch, temporary_dir
from ephysflow.sources.tables import read_table

# Ids may be missing or repeat, so a document is known by its id and a hash of its text.
# As fields of one column, missing ids equal each other in a join.
KNOWN_BY = "_known_by"


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KNOWN_BY, F.struct("doc_id", F.xxhash64("text").alias("text_hash")))


def texts(docs: DataFrame) -> DataFrame:
    """The texts, with the key in place of the id."""
    return keyed(docs).select(F.col(KNOWN_BY).alias("doc_id"), "text")


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs``, with their keys, but for those in ``found``, whose ids are such keys."""
    return keyed(docs).join(found.select(F.col("doc_id").alias(KNOWN_BY)).distinct(), KNOWN_BY, "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= KEEP_SCORE)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    copies = near_duplicates(texts(docs)).where("doc_id <> component_id")
    return without(docs, copies).dropDuplicates([KNOWN_BY]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = benchmark_passages(texts(docs), read_table(spark, sf_dir, "benchmark")).where(F.size("spans") > 0)
    return without(docs, found).select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return encode(docs, read_pieces(default_model())).select("doc_id", "lang", "source", "pieces")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", hide_secrets),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written before the next stage reads it.

    What a stage leaves behind is deleted once the next has been written, so
    only the last result stays in the shared folder.
    """
    docs, before = read_table(spark, sf_dir, "documents"), ExitStack()
    try:
        for i, (name, stage) in enumerate(STAGES, 1):
            now, name = ExitStack(), name.replace(" ", "-")
            folder = new_work_dir(spark, name) if i == len(STAGES) else now.enter_context(temporary_dir(spark, name))
            with scratch(spark):
                result = stage(spark, docs, sf_dir)
                result.write.parquet(f"{folder}/documents")
            before.close()
            docs, before = spark.read.schema(result.schema).parquet(f"{folder}/documents"), now
    finally:
        before.close()
    return docs
