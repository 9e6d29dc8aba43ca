"""Global positions over a sorted DataFrame without a single-partition window.

``with_positions`` range-partitions and sorts the rows (a distributed sort) and
writes them with the partition they fell into to the checkpoint folder.  Both the
row counts of the partitions and the numbered rows are read from that one copy, so
they agree however later stages are planned.  The counts have one row for each
partition and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.session import checkpoint_dir


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds ``name``: 1-based position of each row in the total order ``order``.

    ``order`` must end in a unique column so the order is total.
    """
    checkpoint_dir(df.sparkSession)
    s = (df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id()).checkpoint())
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (s.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("long"))
            .drop("_pid", "_mid", "_first", "_off"))
