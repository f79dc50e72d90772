"""Bulk-load text: the tab-separated format relational databases copy from.

One line per row, values in column order joined by single tabs, no header, no
quoting. NULL is written as a backslash followed by N, the empty string as
nothing, text exactly as it stands, integers in plain digits and doubles in
their shortest text form, which reads back to the same double. Doubles have no
exponent unless 28 digits before the point and 10 after it cannot hold them. A value that
would need escaping (tab, newline, carriage return, backslash or quote) fails
the job instead of being escaped, since CSV readers and COPY escape it in
different ways.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from claimgraph.operators.graph import CLAIMS_CTE

NULL_TEXT = "\\N"
#: Characters a value may not hold: tab, newline, carriage return, backslash, quote.
FORBIDDEN_PATTERN = "[\\t\\n\\r\\\\\"]"


def _field(c: Column, name: str, dtype: T.DataType) -> Column:
    text = c.cast("string")
    if isinstance(dtype, T.StringType):
        text = F.when(
            c.rlike(FORBIDDEN_PATTERN),
            F.raise_error(F.concat(F.lit(f"{name} holds a character that needs escaping: "), c)),
        ).otherwise(c)
    elif isinstance(dtype, T.DoubleType):
        plain = F.regexp_replace(text.try_cast("decimal(38,10)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
        text = F.when(text.contains("E") & (plain.try_cast("double") == c), plain).otherwise(text)
    return F.coalesce(text, F.lit(NULL_TEXT))


def copy_lines(df: DataFrame) -> DataFrame:
    """One ``line`` per row in bulk-load text form."""
    fields = [_field(F.col(f"`{f.name}`"), f.name, f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def export_copy_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as bulk-load text files into the folder ``path``."""
    copy_lines(df).write.mode("errorifexists").text(path)


def read_copy_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written lines, one row each."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def parse_copy_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Parse bulk-load lines back into typed columns by the same rules."""
    parts = F.split(F.col("line"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = parts.getItem(i)
        value = F.when(raw != F.lit(NULL_TEXT), raw)
        cols.append(value.cast(f.dataType).alias(f.name))
    return lines.select(*cols)


# Reference SQL over the raw claims: the lines the export writes.

EXPORT_COPY_TEXT_SQL = f"""WITH {CLAIMS_CTE}
SELECT concat_ws(chr(9),
  coalesce(billing_provider_npi_num, '\\N'), coalesce(servicing_provider_npi_num, '\\N'),
  coalesce(hcpcs_code, '\\N'), coalesce(claim_from_month, '\\N'),
  coalesce(CAST(total_unique_beneficiaries AS VARCHAR), '\\N'), coalesce(CAST(total_claims AS VARCHAR), '\\N'),
  coalesce(CAST(total_paid AS VARCHAR), '\\N')) AS line
FROM claims"""
