"""Running totals over long ordered groups without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS_PER_BLOCK = 1024


def running_total(df: DataFrame, value: str, group: list[str], segment: Column, order: list[str],
                  into: str) -> DataFrame:
    """Add ``into``: the sum of value up to and including each row of its group.

    ``segment`` cuts a group into consecutive ranges of the order: it must not
    fall as the order rises.  Rows are added up within their own range only, the
    ranges' sums within blocks of ranges, and only the blocks' sums over a whole
    group, so no task holds a group.
    """
    ranged = df.withColumn("_segment", segment)
    keys = [*group, "_segment"]
    sums = ranged.groupBy(*keys).agg(F.sum(value).alias("_sum")).withColumn("_block", F.floor(F.col("_segment") / SEGMENTS_PER_BLOCK))
    earlier = lambda parts, order: F.coalesce(F.sum("_sum").over(
        Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = sums.groupBy(*group, "_block").agg(F.sum("_sum").alias("_sum")).select(
        *group, "_block", earlier(group, "_block").alias("_block_start"))
    starts = sums.withColumn("_start", earlier([*group, "_block"], "_segment")).join(blocks, [*group, "_block"]).select(
        *keys, (F.col("_start") + F.col("_block_start")).alias("_start"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(starts, keys).withColumn(into, F.col("_start") + F.sum(value).over(within))
            .drop("_segment", "_start"))
