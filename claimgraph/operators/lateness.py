"""Claim rows that arrive late, judged by the month order their file has reached.

A row's running month is the latest month among all rows stored before it in its
file. It only grows where a month appears for the first time, so the first position
of each month in a file says everything: one small aggregate replaces an ordered
pass over the rows, and it does not matter how a file is split for reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.functions.joins import broadcast_if_bounded
from claimgraph.operators.profile import MONTH_PATTERN
from claimgraph.sources.claims import conformed_columns, positional
from claimgraph.workspace import materialize

#: Calendar months that a row may lie behind without being late.
WINDOW_MONTHS = 3


def late_claim_rows(raw: DataFrame, window_months: int = WINDOW_MONTHS) -> DataFrame:
    """The conformed rows of ``raw`` that lie more than ``window_months`` behind their running month.

    ``raw`` must be read straight from Parquet files. Months that are NULL or not
    written ``yyyy-MM`` are never late and never move the running month.
    """
    month = positional(raw, 3)
    number = F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    dated = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"), month.alias("_month"))
    dated = dated.where(month.rlike(MONTH_PATTERN)).withColumn("_number", number)
    firsts = materialize(dated.groupBy("_file", "_month", "_number").agg(F.min("_row").alias("first")))

    # A month is late behind the first row of any month that lies far enough ahead.
    ahead = Window.partitionBy("_file").orderBy("_number").rangeBetween(window_months + 1, Window.unboundedFollowing)
    limits = firsts.select("_file", "_month", F.min("first").over(ahead).alias("late_from")).where("late_from IS NOT NULL")
    late = dated.join(broadcast_if_bounded(limits), ["_file", "_month"]).where("_row > late_from")

    months = firsts.groupBy("_file").agg(F.collect_list(F.struct(F.col("_number").alias("number"), F.col("_month").alias("month"), "first")).alias("months"))
    earlier = F.filter("months", lambda m: m["first"] < F.col("_row"))
    running = late.join(broadcast_if_bounded(months), "_file").withColumn("_running", F.array_max(earlier))
    return running.select(
        *conformed_columns(raw),
        F.col("_running.month").alias("running_month"),
        (F.col("_running.number") - F.col("_number")).cast("int").alias("months_late"),
    )
