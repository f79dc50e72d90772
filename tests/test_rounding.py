"""Exact half-even rounding: the Spark and SQL forms agree with Python's round()."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from claimgraph.functions.numeric import round_half_even, round_half_even_sql

# Values whose shortest decimal form is a tie but whose binary value is not,
# and true binary ties, where the rounding rules differ.
TRICKY = [2.675, 1.005, 0.15, 0.25, 2.5, -2.5, 0.5, 1.5, 843.181, 11576.748, 19615.5, 1e-9, 123456.785]

finite = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)


def _spark_round(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r[0] for r in df.select(round_half_even("x", digits)).collect()]


def test_tricky_values_match_python(spark):
    for digits in (0, 1, 2, 3):
        assert _spark_round(spark, TRICKY, digits) == [round(v, digits) for v in TRICKY]


@settings(max_examples=25, deadline=None)
@given(st.lists(finite, min_size=1, max_size=40), st.sampled_from([0, 1, 2, 3]))
def test_random_values_match_python(spark, values, digits):
    assert _spark_round(spark, values, digits) == [float(round(v, digits)) for v in values]


@settings(max_examples=50, deadline=None)
@given(st.lists(finite, min_size=1, max_size=20), st.sampled_from([0, 1, 2, 3]))
def test_sql_form_matches_python(values, digits):
    sql = "SELECT " + ", ".join(round_half_even_sql(repr(v), digits) for v in values)
    assert list(duckdb.sql(sql).fetchall()[0]) == [float(round(v, digits)) for v in values]
