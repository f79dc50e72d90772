"""Shards of nearly equal bytes by histogram sort.

Texts are ordered by a 62-bit key: half of it hashes the text, so that copies
stand together, half the id, so that no group of copies is too large to divide.
Shards are ranges of this order. Their borders are found without sorting: the
exact bytes below candidate borders are counted over all partitions, the cells
that hold a border are cut more finely, and this goes on until every border is
within the tolerance. Only these counts reach the driver, a few thousand numbers
a round. Then every row knows its shard, and one exchange takes it there.

A NULL text has no bytes; each row weighs its text's UTF-8 bytes and a fixed
overhead. Rows alike in id and text have one key and stay together. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.llm.numbering import number_within
from claimgraph.workspace import materialize

#: Bytes that a row weighs beyond its text.
ROW_OVERHEAD = 16
#: Part of a shard by which a border may be off.
TOLERANCE = 0.001

_KEY_BITS, _FIRST_BITS, _NEXT_BITS = 62, 12, 8


def row_size(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def sort_key(text: str = "text", row_id: str = "doc_id") -> Column:
    """The order of rows: by text hash, then by id hash."""
    half = _KEY_BITS // 2
    high, low = (F.shiftrightunsigned(F.xxhash64(*c), 64 - half) for c in ((text,), (row_id, text)))
    return F.shiftleft(high, half).bitwiseOR(low)


def find_borders(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """Keys at which shards 1, 2 ... begin, from rows of ``key`` and ``size``."""
    shift, step = _KEY_BITS - _FIRST_BITS, 0
    cell = F.shiftright("key", shift).alias("cell")
    counts = sizes.groupBy(cell).agg(F.sum("size").alias("bytes")).collect()
    total = sum(r["bytes"] for r in counts)
    slack = tolerance * total / shards
    # Of each border still open: the bytes wanted below it, counted from the start of its cell.
    wanted = {s: total * s / shards for s in range(1, shards)}
    inside: dict[int, int | None] = dict.fromkeys(wanted)
    borders: dict[int, int] = {}
    while wanted:
        by_parent: dict[int | None, list[tuple[int, int]]] = {}
        for r in sorted(counts, key=lambda r: r["cell"]):
            parent = r["cell"] >> step if step else None
            by_parent.setdefault(parent, []).append((r["cell"], r["bytes"]))
        for s in list(wanted):
            for number, size in by_parent.get(inside[s], []):
                if wanted[s] <= size:
                    break
                wanted[s] -= size
            else:
                number, size = 1 << (_KEY_BITS - shift), 0
            if min(wanted[s], size - wanted[s]) <= slack or not shift:
                borders[s] = (number + (wanted[s] > size / 2)) << shift
                del wanted[s]
            else:
                inside[s] = number
        if wanted:
            open_cells = sorted({inside[s] for s in wanted})
            part = sizes.where(F.shiftright("key", shift).isin(open_cells))
            step = min(_NEXT_BITS, shift)
            shift -= step
            counts = part.groupBy(F.shiftright("key", shift).alias("cell")).agg(F.sum("size").alias("bytes")).collect()
    return [borders[s] for s in sorted(borders)]


def shard_by_bytes(documents: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot`` (from 0, gapless in each shard) to every row."""
    keyed = documents.withColumn("size", row_size()).withColumn("_key", sort_key())
    sizes = materialize(keyed.select(F.col("_key").alias("key"), "size"))
    shard = sum((F.col("_key") >= border).cast("int") for border in find_borders(sizes, shards, tolerance))
    placed = keyed.withColumn("shard", shard + F.lit(0))
    return number_within(placed, F.col("shard"), ["_key"], "slot").drop("_key")
