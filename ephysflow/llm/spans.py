"""Places of regular-expression matches in texts, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, end: int, text: string>>"


def match_spans(text: Column, pattern: str | Column) -> Column:
    """Start, end and text of all leftmost matches of ``pattern``, in order.

    Splitting at the matches gives the text between them.  Its lengths and
    those of the matches add up to the places, in code points.  A text without
    a match is only searched once.
    """
    pattern = F.lit(pattern)
    pieces = F.arrays_zip(F.split(text, pattern).alias("gap"),
                          F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    placed = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda done, p: F.struct(
            (done.at + F.length(p.gap) + F.coalesce(F.length(p.match), F.lit(0))).alias("at"),
            F.when(p.match.isNull(), done.spans).otherwise(F.concat(done.spans, F.array(F.struct(
                (done.at + F.length(p.gap)).alias("start"),
                (done.at + F.length(p.gap) + F.length(p.match)).alias("end"), p.match.alias("text")))))
            .alias("spans")),
        lambda done: done.spans)
    return F.when(F.rlike(text, pattern), placed).otherwise(F.array().cast(SPANS))


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span (start, end, new) replaced by its ``new`` text.

    Spans are in order of their start.  One that overlaps the span before it
    takes away the rest of its own text without a second replacement.
    """
    done = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.when(s.start >= done.at, F.struct(
            s.end.alias("at"),
            F.concat(done.parts, F.array(text.substr(done.at + 1, s.start - done.at), s.new)).alias("parts")))
        .otherwise(F.struct(F.greatest(done.at, s.end).alias("at"), done.parts.alias("parts"))),
        lambda done: F.concat(F.array_join(done.parts, ""), text.substr(done.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def replace_in_texts(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with parts of their texts replaced.

    ``spans`` has, once for each text to change, row_key (``xxhash64`` of
    doc_id and text) and spans as for :func:`replace_spans`.
    """
    text, new = F.col("d.text"), F.col("s.spans")
    changed = F.when(new.isNull(), text).otherwise(replace_spans(text, new)).alias("text")
    return (documents.alias("d")
            .join(spans.alias("s"), F.xxhash64("d.doc_id", "d.text") == F.col("s.row_key"), "left")
            .select(*(changed if c == "text" else F.col(f"d.`{c}`") for c in documents.columns)))
