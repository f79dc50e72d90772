"""Whole texts as byte arrays: words, word hashes and shingles of an Arrow column.

Texts are handled a few megabytes at a time with numpy, so that a task's memory
depends on its longest text and not on how many rows a batch holds. A NULL text
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 19
_STEP = 1 << 10

_MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15 | 1

_codes = np.arange(256)
#: Folds A-Z to a-z and leaves every other byte alone.
LOWER = np.where((_codes >= 0x41) & (_codes <= 0x5A), _codes + 32, _codes).astype(np.uint8)
#: Words are runs of anything but ASCII white space.
NOT_SPACE = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
#: Words are runs of digits, lower-case ASCII letters and all non-ASCII bytes.
LETTERS = ((_codes >= 0x30) & (_codes <= 0x39)) | ((_codes >= 0x61) & (_codes <= 0x7A)) | (_codes >= 0x80)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that similar inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch and their bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of a slice: byte ranges, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of rows of about ``max_bytes`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Slice(row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Byte ranges of the maximal runs of word bytes; no word crosses two texts."""
    inside = is_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[edges] = inside[edges]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[lasts] = inside[lasts]
    begin = np.flatnonzero(starts)
    return Words(begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets))


def _power_steps(base: int, step: int, n: int) -> np.ndarray:
    """Powers 0, ``step``, 2 * ``step`` ... of a base, ``n`` of them."""
    steps = np.full(n, pow(base, step, 1 << 64), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
    # Every power is the product of one from a table of large steps and one of small steps.
    wide = len(data) // _STEP + 1
    power = np.multiply.outer(_power_steps(BASE, _STEP, wide), _power_steps(BASE, 1, _STEP)).ravel()[: len(data)]
    sums = np.zeros(len(data) + 1, np.uint64)
    power *= _BYTE_VALUES[data]
    np.cumsum(power, out=sums[1:])
    del power
    inverse = pow(BASE, -1, 1 << 64)
    large, small = np.divmod(starts, _STEP)
    hashes = sums[ends]
    hashes -= sums[starts]
    hashes *= _power_steps(inverse, _STEP, wide + 1)[large]
    hashes *= _power_steps(inverse, 1, _STEP)[small]
    return mix(hashes + (ends - starts).astype(np.uint64))


def sequence_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive items, one per first item."""
    n = len(items) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = items[:n].copy()
    for k in range(1, width):
        total *= np.uint64(BASE)
        total += items[k : k + n]
    return mix(total)


class Shingles(NamedTuple):
    """Shingle hashes text by text; ``first`` has each text's first one and the end."""

    values: np.ndarray
    first: np.ndarray


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> Shingles:
    """Every run of ``width`` words; a text with fewer words, but not none, gives one run of all."""
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(sizes)))
    texts = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(begin[-1]) - begin[texts] + first[texts]
    runs = sequence_hashes(hashes, width)
    values = runs[np.minimum(at, len(runs) - 1)] if len(runs) else np.zeros(len(at), np.uint64)
    for t in np.flatnonzero((counts > 0) & (counts < width)):
        values[begin[t]] = sequence_hashes(hashes[first[t] : first[t + 1]], int(counts[t]))[0] ^ np.uint64(counts[t])
    return Shingles(values, begin)
