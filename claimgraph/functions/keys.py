"""Key predicates shared by the graph and the claim filters.

A key is valid when it is neither NULL nor the empty string. Nothing is trimmed
or case-folded, so ``' '`` is a valid key and ``'J1234'`` / ``'j1234'`` differ.
The predicates are plain column comparisons, so Catalyst can push them into
the Parquet scan as ``IsNotNull`` / ``Not(EqualTo)`` filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_key(c: str | Column) -> Column:
    """True when the key is neither NULL nor ''; NULL never counts as valid."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def valid_key(c: str | Column) -> Column:
    """The key itself when valid, otherwise NULL."""
    c = _col(c)
    return F.when(is_valid_key(c), c)


def valid_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the rows where every named key is valid."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_valid_key(c)
    return df.where(cond)


def distinct_valid_pair(a: str | Column, b: str | Column) -> Column:
    """Both keys valid and different as exact text (the referral rule).

    This is deliberately the plain ``!=`` and not the null-safe comparison:
    NULLs have already been excluded by the validity tests.
    """
    a, b = _col(a), _col(b)
    return is_valid_key(a) & is_valid_key(b) & (a != b)
