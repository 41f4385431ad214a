"""Running totals in one global order, spread over many tasks.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
task.  Here the rows are range-partitioned on the order keys instead, and the
total is built in three steps:

1. a running sum inside each range partition (one task per partition);
2. the sum of each partition, one row per partition;
3. for each partition, the sum of all partitions before it (an offset),
   computed over those few rows and broadcast back.  Its size is bounded by
   the partition count, not by the data.

The partition id of each row must be the same in all three steps, so the
range-partitioned rows are checkpointed once, to the shared checkpoint folder.
That pins the assignment, and it also cuts the lineage: after an executor is
lost, the job rereads the checkpoint instead of redoing the upstream work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ephysflow.session import shared_root

PART = "_range_part"


def running_total(df: DataFrame, order: list[Column], value: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add column ``out``: the sum of ``value`` over all rows up to and including this one.

    ``order`` must be a total order (ties broken by a unique key), as with a
    ``rowsBetween(unboundedPreceding, currentRow)`` window.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn(PART, F.spark_partition_id())
              .checkpoint())
    in_part = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(PART).agg(F.sum(value).alias("_part_total"))
               .select(PART, F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset")))
    return (ranged.withColumn("_local", F.sum(value).over(in_part))
            .join(F.broadcast(offsets), PART)
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop(PART, "_offset", "_local"))
