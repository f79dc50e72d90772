"""Adding columns that numpy code computes from whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimgraph.workspace import fresh_dir


def arrow_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One Arrow array from the arrays of a batch's slices."""
    return pa.array(np.concatenate(parts) if parts else [], type=kind)


def add_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], added: str) -> DataFrame:
    """Append the columns that ``compute`` makes of each batch of rows.

    ``added`` lists their names and types. A column of the input with one of
    those names is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in df.columns if c not in new.names]
    positions = [df.columns.index(c) for c in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch)
            columns = [batch.column(i) for i in positions] + [made[n] for n in new.names]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *new.names])

    return df.mapInArrow(run, StructType([df.schema[i] for i in positions] + new.fields))


def add_text_columns(df: DataFrame, compute: Callable[[pa.Array], dict[str, pa.Array]], added: str) -> DataFrame:
    """Append the columns that ``compute`` makes of the column ``text``."""
    at = df.columns.index("text")
    return add_columns(df, lambda batch: compute(batch.column(at)), added)


def broadcast_if_small(df: DataFrame, row_bytes: Column, max_bytes: int = 64 << 20) -> DataFrame:
    """Mark a materialized table for broadcast if its rows sum up to ``max_bytes`` at most.

    Otherwise it comes back as it is, and a join with it shuffles both sides.
    """
    total = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df


def plainly_named(documents: DataFrame) -> DataFrame:
    """The texts with names for all other columns that no operator uses itself."""
    return documents.toDF(*(c if c in ("doc_id", "text") else f"_column_{n}" for n, c in enumerate(documents.columns)))


def stored(df: DataFrame) -> DataFrame:
    """Cut the lineage of a large intermediate table by writing it, compressed, to the shared folder."""
    path = fresh_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
