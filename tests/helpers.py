"""Helpers shared by the tests: building small input folders and comparing rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

#: The raw claims file's columns and Arrow types.
RAW_CLAIMS_SCHEMA = pa.schema(
    [
        ("BILLING_PROVIDER_NPI_NUM", pa.string()),
        ("SERVICING_PROVIDER_NPI_NUM", pa.string()),
        ("HCPCS_CODE", pa.string()),
        ("CLAIM_FROM_MONTH", pa.string()),
        ("TOTAL_UNIQUE_BENEFICIARIES", pa.int64()),
        ("TOTAL_CLAIMS", pa.int64()),
        ("TOTAL_PAID", pa.float64()),
    ]
)

TABLES = ["provider_claims", "run_records", "load_batches", "source_files", "file_manifest", "watchlist"]


def write_claims(folder: str, rows: list[tuple], schema: pa.Schema = RAW_CLAIMS_SCHEMA, name: str = "provider_claims") -> str:
    """Write claim rows as ``<folder>/<name>.parquet`` and return the folder."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def write_table(folder: str, name: str, table: pa.Table) -> str:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each table of ``data_dir`` present as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def _order(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def as_bag(rows) -> list[tuple]:
    """Rows normalised for comparison, in a fixed order (a multiset)."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_order)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
