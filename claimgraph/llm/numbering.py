"""Gapless numbers within groups, without bringing any group to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a task numbers together, on average.
BLOCK_ROWS = 200_000


def number_within(df: DataFrame, group: Column, order: Sequence[str], name: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each value of ``group``.

    Groups are dealt out to blocks by a hash of the ``order`` columns. A block's
    numbers start after those of the blocks before it, which the counts of rows
    by group and block tell. Rows alike in all ``order`` columns share a block.
    """
    blocks = math.ceil(df.count() / block_rows) or 1
    dealt = df.withColumn("_group", group).withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    counts = dealt.groupBy("_group", "_block").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_group", "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    own = F.row_number().over(Window.partitionBy("_group", "_block").orderBy(*order)) - 1
    numbered = dealt.withColumn("_own", own).join(offsets, ["_group", "_block"])
    return numbered.withColumn(name, F.col("_offset") + F.col("_own")).drop("_group", "_block", "_own", "_offset")
