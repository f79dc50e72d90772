"""Join helpers: a broadcast that is only taken behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows a lookup side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap on a huge
    input: the limit stops the scan early.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven small.

    Beyond the bound the side is returned as it is, and the join falls back to
    a shuffle (sort-merge) join, which adaptive execution may still convert at
    run time or split for skew.
    """
    if bounded_rows(df, max_rows):
        return F.broadcast(df)
    return df
