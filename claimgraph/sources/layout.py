"""Table layouts that let a key lookup read only a small part of a table.

Parquet tables take no indexes. Instead, rows that lie close together in all lookup
keys at once are stored in the same file. Each key is cut into ranges that hold
about equally many rows, and the bits of the range numbers are interleaved, so the
files follow a curve through all keys and none of them comes first. A file thus
covers a narrow range of every key, which its min/max statistics show, and a rare
value stands in few files, which their Bloom filters show. A hot value of one key is
spread over many files by the others.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from claimgraph.functions.joins import broadcast_if_bounded

#: Rows of a file, about 128 MB of claims, so that a file is one row group; and the fewest files of a table.
FILE_ROWS, LEAST_FILES = 4_000_000, 32
#: Rows drawn to find the ranges of the keys. They only decide where rows are stored.
SAMPLE_ROWS = 20_000
#: Share of the files without a value that its Bloom filters let through.
FALSE_POSITIVES = 0.01


def _range_number(key: Column, borders: list, first: int = 0) -> Column:
    """How many of the sorted ``borders`` are not above ``key``, found by halving; NULL counts as the lowest value."""
    if not borders:
        return F.lit(first)
    half = len(borders) // 2
    above = _range_number(key, borders[half + 1 :], first + half + 1)
    return F.when(key >= F.lit(borders[half]), above).otherwise(_range_number(key, borders[:half], first))


def interleaved(drawn: pd.DataFrame, bits: int) -> Column:
    """The place of a row on the curve through all keys, each cut into ``2**bits`` ranges.

    ``drawn`` has the keys of some rows, from which the ranges are found.
    """
    place = F.lit(0).cast("long")
    for at, name in enumerate(drawn.columns):
        values = sorted(drawn[name].dropna())
        borders = sorted({values[len(values) * n // 2**bits] for n in range(1, 2**bits)}) if values else []
        number = _range_number(F.col(f"`{name}`"), borders).cast("long")
        for bit in range(bits):
            here = F.shiftright(number, bit).bitwiseAND(F.lit(1).cast("long"))
            place = place.bitwiseOR(F.shiftleft(here, bit * len(drawn.columns) + at))
    return place


def write_for_lookups(df: DataFrame, path: str, keys: Sequence[str], about_rows: int | None = None, least_files: int = LEAST_FILES) -> int:
    """Write ``df`` to ``path`` so that a lookup by any of ``keys`` reads few of its files; returns the rows written.

    The layout changes where rows are stored, never which rows there are. A known
    size, ``about_rows``, saves counting the rows first.
    """
    rows, columns = df.count() if about_rows is None else about_rows, [F.col(f"`{k}`") for k in keys]
    files = max(least_files, math.ceil(rows / FILE_ROWS))
    drawn = df.select(columns).sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=1).toPandas()
    place = interleaved(drawn, bits=math.ceil(math.log2(files) / len(keys)) + 1)
    written = Observation(f"lookup_rows_{uuid.uuid4().hex}")
    laid_out = df.withColumn("_place", place).repartitionByRange(files, "_place", *columns).sortWithinPartitions("_place", *columns)
    writer = laid_out.drop("_place").observe(written, F.count(F.lit(1)).alias("rows")).write
    writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true")
    for k in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{k}", "true")
    writer.parquet(path)
    return int(written.get["rows"])


def lookup_shares(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What lookups by each key read of a table stored in Parquet: one row per ``lookup_column``.

    A lookup of a value reads the files that hold it, and a few more that its Bloom
    filters let through. ``read_share`` is their share of the table's rows, averaged
    over all values of the key; ``keys`` is the number of values, NULL left out.
    """
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))
    total = files.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("table_rows"))
    pairs = F.explode(F.array(*(F.struct(F.lit(k).alias("lookup_column"), F.col(f"`{k}`").alias("value")) for k in keys)))
    held = stored.select(F.col("_metadata.file_path").alias("file"), pairs.alias("pair")).select("file", "pair.*")
    held = held.where("value IS NOT NULL").distinct().join(broadcast_if_bounded(files), "file")
    by_value = held.groupBy("lookup_column", "value").agg(F.sum("rows").alias("rows"))
    by_key = by_value.groupBy("lookup_column").agg(F.count("*").alias("keys"), F.avg("rows").alias("read"))
    every = reduce(DataFrame.unionByName, [total.withColumn("lookup_column", F.lit(k)) for k in keys]).join(F.broadcast(by_key), "lookup_column", "left")
    held_share = F.col("read") / F.col("table_rows")
    share = held_share + (1 - held_share) * FALSE_POSITIVES
    return every.select("lookup_column", "table_rows", F.coalesce("keys", F.lit(0)).alias("keys"), F.coalesce(share, F.lit(0.0)).alias("read_share"))
