"""Numeric column expressions: strict narrowing, money, and exact rounding.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

#: Decimal type for edge payments. The source column is an unbounded numeric;
#: 18 digits with 2 decimals holds any payment below 10^16.
MONEY_TYPE = "decimal(18,2)"
#: Decimal type for sums of payments.
MONEY_SUM_TYPE = "decimal(38,2)"

# Veltkamp splitting constant, 2^27 + 1, for the error-free product below.
_SPLIT = 134217729.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def to_int32(c: str | Column, what: str) -> Column:
    """Narrow a 64-bit count to 32 bits, failing the job on overflow.

    The check is explicit so it does not depend on ``spark.sql.ansi.enabled``.
    """
    c = _col(c)
    fits = c.isNull() | c.between(INT32_MIN, INT32_MAX)
    return F.when(fits, c.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not fit a 32-bit integer: "), c.cast("string")))
    ).cast("int")


def to_money(c: str | Column) -> Column:
    """Payment as ``decimal(18,2)``; a cast rounds half away from zero to cents."""
    return _col(c).cast(MONEY_TYPE)


def _two_product_error(a: Column, b: float) -> Column:
    """Exact rounding error of the double product ``a * b`` (Dekker's TwoProduct).

    ``a * b`` (rounded) plus this error equals the real product exactly, for
    values far from overflow and underflow.
    """
    ca = a * F.lit(_SPLIT)
    a_hi = ca - (ca - a)
    a_lo = a - a_hi
    cb = b * _SPLIT
    b_hi = cb - (cb - b)
    b_lo = b - b_hi
    p = a * F.lit(b)
    return ((a_hi * F.lit(b_hi) - p) + a_hi * F.lit(b_lo) + a_lo * F.lit(b_hi)) + a_lo * F.lit(b_lo)


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on its exact binary value.

    This is what Python's ``round(x, n)`` does, and it differs from Spark's
    ``bround``, which rounds the shortest decimal rendering: 2.675 is stored as
    2.67499999..., so this gives 2.67 where ``bround`` gives 2.68.

    The scaled value ``x * 10^digits`` is computed together with its exact
    rounding error. Only when the rounded product is exactly halfway between two
    integers can the error change the outcome; its sign then decides the side.
    """
    x = _col(c).cast("double")
    scale = float(10**digits)
    p = x * F.lit(scale)
    err = _two_product_error(x, scale)
    lower = F.floor(p).cast("double")
    halfway = (p - lower) == F.lit(0.5)
    rounded = (
        F.when(halfway & (err > 0), lower + F.lit(1.0))
        .when(halfway & (err < 0), lower)
        .otherwise(F.rint(p))
    )
    result = rounded / F.lit(scale) if digits else rounded
    # NaN and infinities pass through unchanged, as with Python's round().
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), x).otherwise(result)


def exact_double_sum(c: str | Column) -> Column:
    """Aggregate: sum doubles exactly as decimals, then return the nearest double.

    A plain double sum depends on the order rows arrive in; summing the decimal
    renderings makes totals independent of partitioning.
    """
    return F.sum(_col(c).cast("decimal(38,9)")).cast("double")


def thousands(c: str | Column) -> Column:
    """Integer text with a comma between groups of three digits ('227,083,361')."""
    return F.format_number(_col(c).cast("bigint"), 0)


def round_half_even_sql(expr: str, digits: int = 0) -> str:
    """The same exact half-even rounding as :func:`round_half_even`, as SQL text.

    Used by the reference SQL of the reports, for engines whose own ``round``
    rounds ties away from zero.
    """
    scale = float(10**digits)
    x = f"CAST(({expr}) AS DOUBLE)"
    p = f"({x} * {scale!r})"
    ca = f"({x} * {_SPLIT!r})"
    a_hi = f"({ca} - ({ca} - {x}))"
    a_lo = f"({x} - {a_hi})"
    cb = scale * _SPLIT
    b_hi = cb - (cb - scale)
    b_lo = scale - b_hi
    err = f"((({a_hi} * {b_hi!r} - {p}) + {a_hi} * {b_lo!r} + {a_lo} * {b_hi!r}) + {a_lo} * {b_lo!r})"
    lower = f"floor({p})"
    halfway = f"({p} - {lower} = 0.5)"
    rounded = (
        f"(CASE WHEN {halfway} AND {err} > 0 THEN {lower} + 1.0 "
        f"WHEN {halfway} AND {err} < 0 THEN {lower} ELSE round_even({p}, 0) END)"
    )
    return f"CAST({rounded} / {scale!r} AS DOUBLE)" if digits else f"CAST({rounded} AS DOUBLE)"
