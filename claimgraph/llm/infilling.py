"""Rearranges texts so that a model learns to fill in their middle.

A text is cut at two token boundaries into prefix, middle and suffix, and the
middle goes last, behind markers. A token is a run of other characters with the
white space before it, or white space at the end.

The boundaries of a text form a compressed set of integers: one container for each
65,536 positions, stored as an array, a bitmap or runs, whichever is smallest, with
the number of boundaries up to each container. The n-th boundary is found by a
search among these numbers and a selection within one container, so a long text
costs little more than its boundaries take.

Form and cuts follow from a seed and the document's id, so they stay the same in
every run. Empty and NULL texts, and texts that hold a marker, stay plain. Rows with
a NULL id are cut alike; repeated rows give equal results, and an empty table an
empty one. Of the input's columns only ``doc_id`` is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.llm import textbytes as tb
from claimgraph.workspace import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Forms of a text: unchanged, prefix first, suffix first.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_SPAN = 1 << 16


class _Runs:
    """Stretches of consecutive integers by their first one and length."""

    def __init__(self, low: np.ndarray, starts: np.ndarray):
        self.first = low[starts]
        self.before = starts

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, "right")) - 1
        return int(self.first[run]) + n - int(self.before[run])


class _Bitmap:
    """One bit for each position, with the number of bits set up to each word."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(_SPAN, bool)
        bits[low] = True
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.upto = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, n: int) -> int:
        word = int(np.searchsorted(self.upto, n, "right"))
        inside = n - (int(self.upto[word - 1]) if word else 0)
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[inside])


class _Array:
    """The positions themselves, in order."""

    def __init__(self, low: np.ndarray):
        self.low = low

    def select(self, n: int) -> int:
        return int(self.low[n])


def _container(low: np.ndarray) -> _Runs | _Bitmap | _Array:
    starts = np.flatnonzero(np.diff(low.astype(np.int32), prepend=-2) != 1)
    sizes = {4 * len(starts): _Runs, _SPAN // 8: _Bitmap, 2 * len(low): _Array}
    kind = sizes[min(sizes)]
    return _Runs(low, starts) if kind is _Runs else kind(low)


class BoundarySet:
    """A set of integers from 0 on, made from a sorted array, that finds its n-th member."""

    def __init__(self, positions: np.ndarray):
        high = positions >> 16
        first = np.flatnonzero(np.diff(high, prepend=-1))
        self.keys = high[first]
        self.containers = [_container(part.astype(np.uint16)) for part in np.split(positions, first[1:])] if len(positions) else []
        self.upto = np.append(first[1:], len(positions))

    def __len__(self) -> int:
        return int(self.upto[-1])

    def select(self, n: int) -> int:
        """The member with ``n`` smaller ones."""
        at = int(np.searchsorted(self.upto, n, "right"))
        before = int(self.upto[at - 1]) if at else 0
        return (int(self.keys[at]) << 16) + self.containers[at].select(n - before)


def token_ends(s: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens of a slice end, and the index of each text's first token."""
    words = tb.find_words(s.data, s.offsets, tb.NOT_SPACE)
    last = s.offsets[1:][np.diff(s.offsets) > 0]
    ends = np.union1d(words.ends, last)
    return ends, np.searchsorted(ends, s.offsets, "right")


def draws(seed: int, key: str) -> list[Column]:
    """Four numbers below 2**32 that a seed and a key decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def _arrange(text: bytes, cuts: tuple[int, int], form: str) -> bytes:
    prefix, middle, suffix = text[: cuts[0]], text[cuts[0] : cuts[1]], text[cuts[1] :]
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if form == PREFIX_FIRST:
        return b"".join((p, prefix, s, suffix, m, middle))
    return b"".join((s, suffix, p, prefix, m, middle))


def _characters(text: bytes) -> int:
    return len(text.decode())


def fill_in_middle(documents: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """The ``output`` of every text, with its number of ``tokens``, its ``form`` and the sizes of the first two parts.

    Of 100 texts, ``share`` are rearranged, and of 100 of these ``suffix_first`` start
    with their suffix. ``prefix_chars`` and ``middle_chars`` are NULL for plain texts.
    """
    ship_package(documents.sparkSession)
    first, second, chance, order = draws(seed, "doc_id")
    form = F.when(chance % 100 >= share, PLAIN).when(order % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two, forms = batch.column("_first").to_pylist(), batch.column("_second").to_pylist(), batch.column("_form").to_pylist()
            for s in tb.slices(batch.column("text")):
                ends, starts = token_ends(s)
                rows = []
                for k, row in enumerate(range(s.first, s.last)):
                    text, n, kind = s.data[s.offsets[k] : s.offsets[k + 1]].tobytes(), int(starts[k + 1] - starts[k]), forms[row]
                    if kind == PLAIN or not text or any(m in text for m in markers):
                        rows.append((n, PLAIN, None, None, text))
                        continue
                    boundaries = BoundarySet(np.append(0, ends[starts[k] : starts[k + 1]] - s.offsets[k]))
                    a, b = sorted(boundaries.select(draw % (n + 1)) for draw in (one[row], two[row]))
                    rows.append((n, kind, _characters(text[:a]), _characters(text[a:b]), _arrange(text, (a, b), kind)))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(s.first, s.last - s.first), *columns], names)

    names = ["doc_id", "tokens", "form", "prefix_chars", "middle_chars", "output"]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    drawn = documents.select("doc_id", "text", first.alias("_first"), second.alias("_second"), form.alias("_form"))
    return drawn.mapInArrow(rearrange, f"doc_id {id_type}, tokens long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of an output."""
    prefix_first = F.split(F.substring(output, len(PREFIX) + 1, 2**31 - 1), f"{SUFFIX}|{MIDDLE}")
    suffix_first = F.split(F.substring(output, len(SUFFIX) + 1, 2**31 - 1), f"{PREFIX}|{MIDDLE}")
    return (
        F.when(form == PREFIX_FIRST, F.concat(prefix_first[0], prefix_first[2], prefix_first[1]))
        .when(form == SUFFIX_FIRST, F.concat(suffix_first[1], suffix_first[2], suffix_first[0]))
        .otherwise(output)
    )
