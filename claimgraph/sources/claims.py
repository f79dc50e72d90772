"""Reading, renaming and conforming the raw claims file.

The raw file has seven columns with upper-case names. The relational claims
table binds them **by position** to the names below, so a file whose columns are
named differently still loads, and a file with the wrong number of columns is
rejected before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimgraph.functions.numeric import nan_to_null

#: Claims columns in file order: billing and servicing provider numbers, the
#: procedure code, the service month, then beneficiaries, claims and payment.
CLAIMS_COLUMNS = [
    "billing_provider_npi_num",
    "servicing_provider_npi_num",
    "hcpcs_code",
    "claim_from_month",
    "total_unique_beneficiaries",
    "total_claims",
    "total_paid",
]
TEXT_COLUMNS = CLAIMS_COLUMNS[:4]
COUNT_COLUMNS = CLAIMS_COLUMNS[4:6]
PAID_COLUMN = CLAIMS_COLUMNS[6]

#: Longest text value the claims table accepts.
MAX_TEXT_LENGTH = 10

CLAIMS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    + [T.StructField(PAID_COLUMN, T.DoubleType())]
)

#: The raw file's own names: the claims names in upper case.
RAW_COLUMNS = [c.upper() for c in CLAIMS_COLUMNS]
RAW_SCHEMA = T.StructType([T.StructField(n, f.dataType) for n, f in zip(RAW_COLUMNS, CLAIMS_SCHEMA.fields)])


class ClaimsFormatError(ValueError):
    """The raw file does not have the shape the claims table needs."""


def scan_claims(spark: SparkSession, path: str) -> DataFrame:
    """Every row and column of a Parquet file or folder, schema from the files."""
    return spark.read.parquet(path)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; values and order are untouched."""
    return df.toDF(*[c.lower() for c in df.columns])


def _checked_text(c: Column, name: str) -> Column:
    too_long = F.length(c) > MAX_TEXT_LENGTH
    return F.when(
        too_long,
        F.raise_error(F.concat(F.lit(f"{name} longer than {MAX_TEXT_LENGTH} characters: "), c)),
    ).otherwise(c)


def _strict_cast(c: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast, failing on a value that does not convert instead of making it NULL."""
    if source == target:
        return c
    converted = c.try_cast(target)
    unfit = converted.isNull()
    if isinstance(target, T.IntegralType) and isinstance(source, (T.FractionalType, T.DecimalType)):
        unfit = unfit | (converted.cast(source) != c)
    return F.when(
        c.isNotNull() & unfit,
        F.raise_error(F.concat(F.lit(f"{name} value does not fit {target.simpleString()}: "), c.cast("string"))),
    ).otherwise(converted)


def conformed_columns(df: DataFrame, by: str = "position") -> list[Column]:
    """The seven columns of ``df`` under the claims names and types.

    ``by="position"`` takes the columns in file order whatever they are called;
    ``by="name"`` matches them case-insensitively by name instead. The job fails
    (when it runs) on text over 10 characters and on values that do not convert;
    rows are never dropped or repaired. A NaN payment becomes NULL.
    """
    if len(df.columns) != len(CLAIMS_COLUMNS):
        raise ClaimsFormatError(
            f"claims need exactly {len(CLAIMS_COLUMNS)} columns, the input has {len(df.columns)}: {df.columns}"
        )
    if by == "name":
        lookup = {c.lower(): c for c in df.columns}
        missing = [c for c in CLAIMS_COLUMNS if c not in lookup]
        if missing:
            raise ClaimsFormatError(f"claims columns not found by name: {missing}")
        ordered = [lookup[c] for c in CLAIMS_COLUMNS]
    elif by == "position":
        ordered = list(df.columns)
    else:
        raise ValueError(f"by must be 'position' or 'name', not {by!r}")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for src, target in zip(ordered, CLAIMS_SCHEMA.fields):
        c = _strict_cast(F.col(f"`{src}`"), types[src], target.dataType, target.name)
        if target.name in TEXT_COLUMNS:
            c = _checked_text(c, target.name)
        elif target.name == PAID_COLUMN:
            c = nan_to_null(c)
        out.append(c.cast(target.dataType).alias(target.name))
    return out


def conform_claims(df: DataFrame, by: str = "position") -> DataFrame:
    """The claims with their names and types, as :func:`conformed_columns` binds them."""
    return df.select(*conformed_columns(df, by))


def claims_view(df: DataFrame) -> DataFrame:
    """Rename the seven columns by position and read NaN payments as NULL.

    The light-weight reading used by queries over an already validated file:
    keys are plain column references, so key filters still reach the scan.
    """
    if len(df.columns) != len(CLAIMS_COLUMNS):
        raise ClaimsFormatError(
            f"claims need exactly {len(CLAIMS_COLUMNS)} columns, the input has {len(df.columns)}: {df.columns}"
        )
    renamed = df.toDF(*CLAIMS_COLUMNS)
    return renamed.withColumn(PAID_COLUMN, nan_to_null(PAID_COLUMN))


def positional(df: DataFrame, index: int) -> Column:
    """The column at ``index`` of a claims-shaped frame, whatever it is named.

    Filters written on positional raw columns reach the Parquet scan; the same
    filters on conformed columns would sit above the length checks.
    """
    return F.col(f"`{df.columns[index]}`")
