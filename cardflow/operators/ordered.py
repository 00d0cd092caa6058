"""Neighbour lookups in a global order, computed without a global sort.

A window ordered over a whole table runs in one task.  These helpers order
rows only within fixed-width buckets of the ordering value, then bridge bucket
boundaries through a per-bucket table of one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    df: DataFrame,
    order_col: str,
    bucket: Column,
    partition_cols: tuple[str, ...] = (),
    out: str = "next_value",
) -> DataFrame:
    """Add ``out``: the next larger ``order_col`` within ``partition_cols``.

    ``bucket`` must be non-decreasing in ``order_col``; values of
    ``order_col`` should be distinct within a partition.  The last row of a
    partition gets NULL.
    """
    d = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*partition_cols, "_bucket").orderBy(order_col)
    d = d.withColumn(out, F.lead(order_col).over(w))
    firsts = d.groupBy(*partition_cols, "_bucket").agg(F.min(order_col).alias("_first"))
    wb = Window.partitionBy(*partition_cols).orderBy("_bucket")
    bridge = firsts.select(
        *partition_cols, "_bucket", F.lead("_first").over(wb).alias("_bridge")
    )
    d = d.join(bridge, [*partition_cols, "_bucket"], "left")
    return d.withColumn(out, F.coalesce(F.col(out), F.col("_bridge"))).drop("_bucket", "_bridge")


def with_previous(
    df: DataFrame,
    order_col: str,
    value_col: str,
    bucket: Column,
    partition_cols: tuple[str, ...] = (),
    out: str = "prev_value",
) -> DataFrame:
    """Add ``out``: ``value_col`` of the row with the next smaller
    ``order_col`` within ``partition_cols``; NULL for the first row."""
    d = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*partition_cols, "_bucket").orderBy(order_col)
    d = d.withColumn(out, F.lag(value_col).over(w))
    lasts = d.groupBy(*partition_cols, "_bucket").agg(
        F.max_by(value_col, order_col).alias("_last")
    )
    wb = Window.partitionBy(*partition_cols).orderBy("_bucket")
    bridge = lasts.select(*partition_cols, "_bucket", F.lag("_last").over(wb).alias("_bridge"))
    d = d.join(bridge, [*partition_cols, "_bucket"], "left")
    first_in_bucket = F.row_number().over(w) == 1
    d = d.withColumn(out, F.when(first_in_bucket, F.col("_bridge")).otherwise(F.col(out)))
    return d.drop("_bucket", "_bridge")
