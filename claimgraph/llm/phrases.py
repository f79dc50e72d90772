"""Fingerprints of texts from locally consistent parsing.

A text's bytes are grouped into phrases, the phrases into longer ones, and so on up
to a single one. Where a phrase starts depends on a few symbols to each side only:
repeats of a symbol are joined first; then deterministic coin tossing (each symbol
keeps the place and value of the lowest bit in which it differs from the one before)
shrinks the symbols to a few labels, and phrases start at labels larger than both
neighbours. A phrase is named by a hash of what it holds. Equal passages thus get
the same names inside, wherever they stand; only names at their ends may differ.

A fingerprint keeps, of the names from the second level up (about a word and more),
the smallest in each of 64 bins. The share of bins in which two fingerprints agree
estimates how much the two sets of names have in common.

NULL texts count as empty; an empty text has an empty fingerprint, like only to
itself. Equal texts have equal fingerprints. Texts are handled where they lie, each
as a whole; repeated rows give equal results, and an empty table an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.llm import textbytes as tb
from claimgraph.llm.frames import add_columns
from claimgraph.workspace import ship_package

#: Bins of a fingerprint, and the first level of phrases that it describes.
BINS, FIRST_LEVEL = 64, 2


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which a symbol differs from the one before, plus its value there."""
    one = symbols.dtype.type(1)
    differing = symbols.copy()
    differing[1:] ^= symbols[:-1]
    differing[first] = one
    lowest = differing & (~differing + one)
    return (2 * np.bitwise_count(lowest - one) + ((symbols & lowest) != 0)).astype(np.uint8)


def _labels(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A label from 0 to 2 for each symbol, different from its neighbours' in the same text."""
    labels = _toss(symbols, first)
    for _ in range(3):
        labels = _toss(labels, first)
    none = 3
    left = np.full(len(labels), none, np.uint8)
    right = left.copy()
    for high in (5, 4, 3):
        left[1:], right[:-1] = labels[:-1], labels[1:]
        left[first] = right[first - 1] = none
        at = np.flatnonzero(labels == high)
        a, b = left[at], right[at]
        labels[at] = np.where((a != 0) & (b != 0), 0, np.where((a != 1) & (b != 1), 1, 2))
    return labels


def _next_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the phrases that the symbols form, and where the texts start among them."""
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[first] = True
    run = np.flatnonzero(new)
    length = np.diff(run, append=len(symbols))
    symbols, first = symbols[run], np.searchsorted(run, first)
    labels = _labels(symbols, first)
    starts = np.zeros(len(symbols), bool)
    starts[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # The last symbol of a text never stands alone, so every level is shorter.
    starts[first - 1] = False
    starts[first] = True
    start = np.flatnonzero(starts)
    size = np.diff(start, append=len(symbols))

    symbols = symbols.astype(np.uint64)
    repeated = np.flatnonzero(length > 1)
    symbols[repeated] = tb.mix(symbols[repeated] + length[repeated].astype(np.uint64) * np.uint64(tb.BASE))
    names = symbols[start]
    for k in range(1, int(size.max())):
        longer = np.flatnonzero(size > k)
        names[longer] = tb.mix(names[longer] * np.uint64(tb.BASE) + symbols[start[longer] + k])
    return names, np.searchsorted(start, first)


def phrase_names(data: np.ndarray, offsets: np.ndarray, first_level: int = FIRST_LEVEL) -> tuple[np.ndarray, np.ndarray]:
    """The names of all phrases from a level up, and the text that each belongs to.

    A text that is a single phrase before that level gives this one.
    """
    filled = np.flatnonzero(np.diff(offsets))
    first = offsets[:-1][filled]
    symbols, level = data, 0
    names, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    while len(filled) and (level < first_level or len(symbols) > len(filled)):
        symbols, first = _next_level(symbols, first)
        level += 1
        if level >= first_level:
            names.append(symbols)
            owners.append(np.repeat(filled, np.diff(first, append=len(symbols))))
            # Texts that are one phrase now are done.
            open_ = np.diff(first, append=len(symbols)) > 1
            kept = np.repeat(open_, np.diff(first, append=len(symbols)))
            symbols, filled = symbols[kept], filled[open_]
            first = np.concatenate(([0], np.cumsum(np.diff(first, append=len(kept))[open_])[:-1])).astype(np.int64) if len(filled) else first[:0]
    return np.concatenate(names), np.concatenate(owners)


def fingerprints(texts: pa.Array, bins: int = BINS) -> np.ndarray:
    """Per text, the smallest name of each bin as a number from 1 to 65,535; 0 for an empty bin."""
    out = np.zeros((len(texts), bins), np.int32)
    for s in tb.slices(texts):
        names, owners = phrase_names(s.data, s.offsets)
        names = tb.mix(names)
        place = (owners + s.first) * bins + (names % np.uint64(bins)).astype(np.int64)
        value = names >> np.uint64(16)
        order = np.lexsort((value, place))
        least = order[np.flatnonzero(np.diff(place[order], prepend=-1))]
        out.reshape(-1)[place[least]] = value[least] % np.uint64(65535) + np.uint64(1)
    return out


def add_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each named text column, under the name given for it.

    A column of the input that has one of the new names is replaced.
    """
    ship_package(df.sparkSession)
    places = {new: df.columns.index(old) for old, new in columns.items()}

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        made = {}
        for new, at in places.items():
            values = fingerprints(batch.column(at))
            made[new] = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, BINS), pa.int32()), pa.array(values.reshape(-1)))
        return made

    return add_columns(df, compute, ", ".join(f"{new} array<int>" for new in columns.values()))


def likeness(a: str, b: str) -> Column:
    """The share of bins in which two fingerprints agree, of those that either fills; 1 for two empty ones."""
    pairs = F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b"))
    same = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] > 0)))
    used = F.size(F.filter(pairs, lambda p: (p["a"] > 0) | (p["b"] > 0)))
    return F.when(used == 0, 1.0).otherwise(same / used)


def as_text(fingerprint: str | Column) -> Column:
    """A fingerprint as hexadecimal digits, four for each bin."""
    values: str | Column | Sequence = fingerprint
    return F.array_join(F.transform(values, lambda x: F.lpad(F.hex(x), 4, "0")), "")
