"""Finds benchmark items inside training texts by a prefix-filtered set join.

An item is cut into windows of ``window`` consecutive words (a shorter item is
one window) and each window into shingles of a few words. A text contains a
window only if it contains every one of its shingles, so one necessary shingle
is enough to find candidates: the rarest, counted over the whole corpus. A text
position that holds a window's rarest shingle is checked against the bounds of
the text, and then the whole window is compared word by word hash.

Texts are read twice (to count and to search) and never moved. What tasks get
is bounded: a fixed-size bitmap for the count, and for the search blocks of at
most ``block_windows`` windows, one after another, whatever the size of the
benchmark.

Only ASCII letters are lower-cased; words are runs of digits, letters and
non-ASCII characters. NULL and empty texts and items have no words and match
nothing. Items that share an id count as one; an item without an id marks words
but is not listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.llm import textbytes as tb
from claimgraph.llm.frames import add_text_columns
from claimgraph.workspace import materialize, ship_package

#: Consecutive item words that make a window, and words of a shingle.
WINDOW_WORDS, SHINGLE_WORDS = 13, 4
#: Most windows that a task holds at a time.
BLOCK_WINDOWS = 500_000

_BITMAP_BITS = 23


def _bit(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)


def _hashed_words(s: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
    lowered = tb.LOWER[s.data]
    words = tb.find_words(lowered, s.offsets, tb.LETTERS)
    return tb.range_hashes(lowered, words.starts, words.ends), words.first


def _runs(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and whether each lies inside one text."""
    runs = tb.sequence_hashes(hashes, width)
    last = np.repeat(first[1:], np.diff(first))
    return runs, np.arange(len(runs)) + width <= last[: len(runs)]


def item_windows(benchmark: DataFrame, window: int, shingle: int) -> DataFrame:
    """One row per window of each item, with its hash, length and shingles."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("item_id").to_pylist()
            rows = []
            for s in tb.slices(batch.column("text")):
                hashes, first = _hashed_words(s)
                for t in range(s.last - s.first):
                    words = hashes[first[t] : first[t + 1]]
                    length = min(window, len(words))
                    if not length:
                        continue
                    width = min(shingle, length)
                    wholes, parts = tb.sequence_hashes(words, length).view(np.int64), tb.sequence_hashes(words, width).view(np.int64)
                    for at, whole in enumerate(wholes):
                        rows.append((ids[s.first + t], int(whole), length, width, parts[at : at + length - width + 1].tolist()))
            names = ["item_id", "whole", "length", "width", "shingles"]
            kinds = [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
            columns = list(zip(*rows)) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    return items.mapInArrow(cut, "item_id string, whole long, length int, width int, shingles array<long>")


def shingle_frequencies(documents: DataFrame, bitmap: np.ndarray, widths: list[int]) -> DataFrame:
    """How often each shingle that the bitmap admits occurs in all texts."""
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for s in tb.slices(batch.column("text")):
                hashes, first = _hashed_words(s)
                for width in widths:
                    runs, inside = _runs(hashes, first, width)
                    found.append(runs[shared.value[_bit(runs)] & inside])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts, pa.int64())], ["shingle", "n"])

    return documents.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


@dataclass
class WindowBlock:
    """Windows sorted by their rarest shingle, with the ids of the items that hold them."""

    rarest: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    width: np.ndarray
    whole: np.ndarray
    items: list[list[str]]
    bitmap: np.ndarray

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences, and the window of each."""
        starts, windows = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for width in np.unique(self.width):
            runs, inside = _runs(hashes, first, int(width))
            at = np.flatnonzero(self.bitmap[_bit(runs)] & inside)
            low, high = np.searchsorted(self.rarest, runs[at], "left"), np.searchsorted(self.rarest, runs[at], "right")
            n = high - low
            window = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum()) if len(n) else np.empty(0, np.int64)
            at = np.repeat(at, n)
            start, text = at - self.offset[window], text_of[at]
            fits = (self.width[window] == width) & (start >= first[text]) & (start + self.length[window] <= first[text + 1])
            start, window = start[fits], window[fits]
            for length in np.unique(self.length[window]):
                some = np.flatnonzero(self.length[window] == length)
                total = hashes[start[some]].copy()
                for k in range(1, length):
                    total = total * np.uint64(tb.BASE) + hashes[start[some] + k]
                same = some[tb.mix(total) == self.whole[window[some]]]
                starts.append(start[same])
                windows.append(window[same])
        return np.concatenate(starts), np.concatenate(windows)


def build_blocks(documents: DataFrame, benchmark: DataFrame, window: int, shingle: int, block_windows: int) -> list[WindowBlock]:
    """Order each window's shingles by rarity and pack the windows into bounded blocks."""
    windows = materialize(item_windows(benchmark, window, shingle))
    bits = windows.select(F.explode("shingles").alias("s")).select(F.shiftrightunsigned("s", 64 - _BITMAP_BITS).alias("bit")).distinct()
    bitmap = np.zeros(1 << _BITMAP_BITS, bool)
    bitmap[bits.toPandas()["bit"].to_numpy(np.int64)] = True
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect())
    frequencies = shingle_frequencies(documents, bitmap, widths)
    distinct = windows.groupBy("whole", "length", "width", "shingles").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    parts = distinct.select("*", F.posexplode("shingles").alias("offset", "shingle")).join(frequencies, "shingle")
    rarest = parts.groupBy("whole", "length", "width").agg(
        F.min(F.struct("n", "shingle", "offset")).alias("first"), F.first("items").alias("items"), F.count("*").alias("present")
    )
    # A window with a shingle that no text holds cannot occur.
    possible = materialize(rarest.where(F.col("present") == F.col("length") - F.col("width") + 1))
    count = math.ceil(possible.count() / block_windows)
    blocks = []
    for b in range(count):
        rows = possible.where(F.pmod("whole", F.lit(count)) == b).select("whole", "length", "width", "first.shingle", "first.offset", "items").toPandas()
        key = rows["shingle"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(key, kind="stable")
        rows, key = rows.iloc[order], key[order]
        own = np.zeros(1 << _BITMAP_BITS, bool)
        own[_bit(key)] = True
        blocks.append(
            WindowBlock(
                key, *(rows[c].to_numpy(np.int64) for c in ("offset", "length", "width")),
                rows["whole"].to_numpy(np.int64).view(np.uint64), [list(i) for i in rows["items"]], own,
            )
        )
    return blocks


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Add to each text ``n_words``, ``n_hit`` (words inside any window) and ``items`` (sorted ids found)."""
    spark = documents.sparkSession
    ship_package(spark)
    blocks = [spark.sparkContext.broadcast(b) for b in build_blocks(documents, benchmark, window, shingle, block_windows)]

    def search(texts: pa.Array) -> dict[str, pa.Array]:
        n_words, n_hit, items = [], [], []
        for s in tb.slices(texts):
            hashes, first = _hashed_words(s)
            edges = np.zeros(len(hashes) + 1, np.int64)
            found: dict[int, set[str]] = {}
            for shared in blocks:
                block = shared.value
                starts, windows = block.search(hashes, first)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + block.length[windows], -1)
                texts_hit = np.searchsorted(first, starts, "right") - 1
                for t, w in set(zip(texts_hit.tolist(), windows.tolist())):
                    found.setdefault(t, set()).update(block.items[w])
            hits = np.concatenate(([0], np.cumsum(np.cumsum(edges[:-1]) > 0)))
            n_words.append(np.diff(first))
            n_hit.append(np.diff(hits[first]))
            items.extend(sorted(found.get(t, ())) for t in range(s.last - s.first))
        joined = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (n_words, n_hit)]
        return {"n_words": pa.array(joined[0], pa.int64()), "n_hit": pa.array(joined[1], pa.int64()), "items": pa.array(items, pa.list_(pa.string()))}

    return add_text_columns(documents, search, "n_words long, n_hit long, items array<string>")


def is_contaminated(one_in: int = 20) -> Column:
    """True where at least one in so many of a text's words, and at least one, lies in benchmark windows."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
