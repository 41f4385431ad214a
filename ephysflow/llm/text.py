"""Word splitting and intermediate tables, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ephysflow.session import new_work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What separates words: every ASCII character but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """Lower-case words of letters and digits, any non-ASCII character included.

    Splitting between words is many times faster in the JVM than extracting
    every match, and leaves an empty string at most at either end.
    """
    return F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), "")


def tokens(text: Column) -> Column:
    """Pieces of ``text`` between ASCII white space, case and punctuation kept."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def strings(values: list[str]) -> Column:
    """A constant array of strings."""
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def joined(values: Column) -> Column:
    """The distinct strings of an array, sorted and comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Unlike ``checkpoint()``, this computes the rows a single time.  The copy
    survives lost executors, and every later use reads the same rows.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
