"""Running sums that never put one whole group into a single task.

A window running sum over ``partitionBy(group)`` sorts every row of a group in
one task; one hot group then becomes one huge task. Here each group is cut into
blocks of consecutive order values: block totals are summed first (an
aggregate that combines map-side), a running sum over the small table of block
totals gives each block's offset, and the running sum inside a block only ever
holds one block. The result equals the plain window sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blocked_running_sum(
    df: DataFrame,
    group: Sequence[str],
    block: Column,
    order: Sequence[str],
    value: Column,
    name: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same group up to this one.

    ``block`` must be a non-decreasing function of the order, so that every row
    of an earlier block comes before every row of a later one. With
    ``include_current=False`` the row's own value is left out.
    """
    group = list(group)
    with_block = df.withColumn("_block", block).withColumn("_value", value)
    totals = with_block.groupBy(*group, "_block").agg(F.sum("_value").alias("_block_total"))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_block", F.coalesce(F.sum("_block_total").over(before), F.lit(0)).alias("_offset"))
    frame_end = 0 if include_current else -1
    inside = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    local = with_block.withColumn("_local", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    joined = local.join(offsets, [*group, "_block"])
    total = (F.col("_offset") + F.col("_local")).cast(df.select(value).schema.fields[0].dataType)
    return joined.withColumn(name, total).drop("_block", "_value", "_local", "_offset")
