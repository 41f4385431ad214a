"""Join points in time with the spans that hold them, long or short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The shortest blocks of time take about 18 minutes, those of each further level 16 times as long.
SHORTEST_US = 1 << 30
FACTOR = 16
LEVELS = 5


def _key(block: Column, level: int) -> Column:
    return (block * LEVELS + level).cast("long")


def point_keys(at: Column) -> Column:
    """The block of each level that holds a timestamp."""
    return F.array(*(_key(F.floor(F.unix_micros(at) / (SHORTEST_US * FACTOR ** level)), level) for level in range(LEVELS)))


def span_keys(start: Column, end: Column) -> Column:
    """The fewest blocks that cover a span, long ones in its middle and short ones at its ends.

    Each moment of the span lies in exactly one of them.  Their number grows
    with the logarithm of the span's length.
    """
    first, beyond = F.floor(F.unix_micros(start) / SHORTEST_US), F.floor(F.unix_micros(end) / SHORTEST_US) + 1

    def counted(low: Column, high: Column, level: int) -> Column:
        keys = F.transform(F.sequence(low, F.greatest(high - 1, low)), lambda block: _key(block, level))
        return F.when(low < high, keys).otherwise(F.array().cast("array<bigint>"))

    parts = []
    for level in range(LEVELS):
        low, high = F.ceil(first / FACTOR ** level), F.floor(beyond / FACTOR ** level)
        longer_low, longer_high = F.ceil(first / FACTOR ** (level + 1)), F.floor(beyond / FACTOR ** (level + 1))
        if level == LEVELS - 1:
            parts.append(counted(low, high, level))
            break
        ends = F.concat(counted(low, longer_low * FACTOR, level), counted(longer_high * FACTOR, high, level))
        parts.append(F.when(longer_low < longer_high, ends).otherwise(counted(low, high, level)))
    return F.concat(*parts)


def join_spans(points: DataFrame, at: str, spans: DataFrame, start: str = "start", end: str = "end",
               also_on: tuple[str, ...] = ()) -> DataFrame:
    """Each row of ``points`` beside every row of ``spans`` that holds its time, both ends included.

    Both rows also agree in the columns ``also_on``.
    Rows meet on blocks of time.  A busy day is many short blocks, and a span of
    years still is a few dozen rows.
    """
    dealt = spans.where(F.col(end) >= F.col(start)).withColumn("_block", F.explode(span_keys(F.col(start), F.col(end))))
    return (points.withColumn("_block", F.explode(point_keys(F.col(at)))).join(dealt, ["_block", *also_on])
            .where(F.col(at).between(F.col(start), F.col(end))).drop("_block"))
