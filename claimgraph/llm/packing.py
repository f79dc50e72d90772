"""Packs tokenized documents into as few sequences of a fixed length as possible.

A document longer than a sequence is cut into full pieces; what is left over
stands first. How many pieces there are of each length says all that packing
needs, and there are only as many lengths as a sequence has tokens. So this small
table is packed by itself, in four steps:

1. Dominance reduction: while some length has a partner or pair of partners that
   no other choice can beat (it fills the sequence exactly, or is the largest that
   fits where no more fit), all such sequences are fixed at once and leave the
   instance.
2. What remains is packed best-fit, longest first, again all equal pieces at once.
3. Pieces get numbers within their length, in blocks.
4. A table of number ranges takes each piece to its sequence and offset.

Texts are tokenized where they lie and never moved. A NULL or empty text is a
document of one end token. Equal rows are packed each on its own. An empty table
gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.llm.numbering import number_within
from claimgraph.llm.tokens import share_tokenizer, shared_encoder
from claimgraph.workspace import materialize, ship_package

#: Tokens of a sequence, and the id that ends a document.
CAPACITY, END_ID = 1024, 2

#: Sequences filled alike: how many, and (length, pieces) of their content.
Pattern = tuple[int, tuple[tuple[int, int], ...]]


def reduce_by_dominance(counts: list[int]) -> list[Pattern]:
    """Fix sequences that no other packing can beat; takes their pieces out of ``counts``.

    ``counts[n]`` is the number of pieces of length ``n``; the last index is the capacity.
    """
    capacity = len(counts) - 1
    fixed: list[Pattern] = []

    def take(*lengths: int) -> None:
        content = tuple((n, lengths.count(n)) for n in dict.fromkeys(lengths))
        times = min(counts[n] // k for n, k in content)
        for n, k in content:
            counts[n] -= times * k
        fixed.append((times, content))

    for length in range(capacity, 0, -1):
        while counts[length]:
            room = capacity - length
            counts[length] -= 1
            partner = next((n for n in range(room, 0, -1) if counts[n]), 0)
            smallest: list[int] = []
            for n in range(1, room + 1):
                smallest += [n] * min(counts[n], 3 - len(smallest))
                if len(smallest) == 3:
                    break
            fits_two, fits_three = (len(smallest) >= k and sum(smallest[:k]) <= room for k in (2, 3))
            best_two = 0
            if partner and partner != room and fits_two and not fits_three:
                present = [n for n in range(1, room) if counts[n]]
                best_two = max((a + b for a in present for b in present if a + b <= room and (a != b or counts[a] > 1)), default=0)
            counts[length] += 1
            if not partner:
                take(length)
            elif partner == room or not fits_two or (not fits_three and partner >= best_two):
                take(length, partner)
            else:
                break
    return fixed


def best_fit(counts: list[int]) -> list[Pattern]:
    """Pack the longest pieces first, each into the fullest sequence that still takes it."""
    capacity = len(counts) - 1
    by_room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left = counts[length]
        while left:
            room = next((r for r in range(length, capacity + 1) if by_room[r]), capacity)
            times, content = by_room[room].pop() if by_room[room] else (left, ())
            each = min(room // length, left)
            filled = min(times, left // each)
            if times > filled and content:
                by_room[room].append((times - filled, content))
            by_room[room - each * length].append((filled, (*content, (length, each))))
            left -= filled * each
    return [p for patterns in by_room for p in patterns]


def placement(patterns: list[Pattern]) -> list[tuple[int, int, int, int, int, int]]:
    """Ranges of piece numbers: length, first, past the last, pieces a sequence, first sequence, offset there."""
    rows, sequence, used = [], 0, {}
    for times, content in patterns:
        offset = 0
        for length, each in content:
            first = used.get(length, 0)
            used[length] = first + times * each
            rows.append((length, first, used[length], each, sequence, offset))
            offset += length * each
        sequence += times
    return rows


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of each document: ``piece``, ``start``, ``length`` and the checksum of its ids."""
    definition = share_tokenizer(documents.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for row, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                size = len(ids) // 4
                borders = [0, *range(size % capacity or capacity, size + 1, capacity)]
                rows += [(row, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for k, (a, b) in enumerate(zip(borders, borders[1:]))]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            made = [pa.array(c, k) for c, k in zip(columns[1:], kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(columns[0], pa.int64())), *made], ["doc_id", "piece", "start", "length", "ids_crc32"])
        encoder.forget()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece with its ``sequence_id`` and its ``offset`` there."""
    spark = documents.sparkSession
    ship_package(spark)
    pieces = materialize(cut_documents(documents, tokenizer, capacity, end_id))
    counts = [0] * (capacity + 1)
    for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect():
        counts[row["length"]] = row["n"]
    rows = placement([*reduce_by_dominance(counts), *best_fit(counts)])
    ranges = spark.createDataFrame(rows, "length long, _first long, _end long, _each long, _sequence long, _offset long")
    numbered = number_within(pieces, F.col("length"), ["doc_id", "piece", "ids_crc32"], "_number")
    placed = numbered.join(F.broadcast(ranges), "length").where("_number >= _first AND _number < _end")
    within = F.col("_number") - F.col("_first")
    return placed.select(
        *pieces.columns,
        (F.col("_sequence") + F.floor(within / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + within % F.col("_each") * F.col("length")).alias("offset"),
    )
