"""Maximal repeats of a byte buffer from an enhanced suffix array.

The array holds the chosen suffixes in order and the length of each one's common
prefix with the one before. Suffixes that share a prefix stand together, so the
intervals of the common-prefix values form a tree; a scan with a stack visits it
bottom-up. An interval whose suffixes are preceded by different bytes cannot be
extended to the left, nor, being a node of the tree, to the right: it is a
maximal repeat, and its suffixes are all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Stands for different bytes, or none, before the suffixes of an interval.
_DIVERSE = 256


def _dense(keys: np.ndarray) -> np.ndarray:
    """The rank of every key, in half the memory of the keys."""
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


def _ranks(data: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """The order of all positions by their first 8, 16, 32 ... bytes, up to ``longest`` at least."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    first = np.lib.stride_tricks.sliding_window_view(padded, 8)
    length, ranks = 8, {8: _dense(np.ascontiguousarray(first).view(">u8").ravel().astype(np.uint64))}
    while length < longest:
        half = ranks[length]
        pairs = half * (np.int64(half.max()) + 1)
        pairs[:-length] += half[length:]
        length *= 2
        ranks[length] = _dense(pairs)
    return ranks


def suffix_array(data: np.ndarray, suffixes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, each ending at its own ``ends``.

    Returns the sorted suffixes and each one's common prefix with the one before.
    """
    ranks = _ranks(data, int((ends - suffixes).max()))
    order = np.argsort(ranks[max(ranks)][suffixes], kind="stable")
    suffixes, ends = suffixes[order], ends[order]
    a, b, room = suffixes[:-1], suffixes[1:], np.minimum(ends[:-1] - suffixes[:-1], ends[1:] - suffixes[1:])
    length = np.zeros(len(a), np.int64)
    for step in sorted(ranks, reverse=True):
        length += step * (ranks[step][np.minimum(a + length, len(data))] == ranks[step][np.minimum(b + length, len(data))])
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    same = np.ones(len(a), bool)
    for _ in range(7):
        same &= padded[np.minimum(a + length, len(data))] == padded[np.minimum(b + length, len(data))]
        length += same
    return suffixes, np.concatenate(([0], np.minimum(length, room)))


def maximal_intervals(common: np.ndarray, before: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals ``(length, first, last)`` of common prefixes of ``least`` bytes or more that are left-diverse.

    ``before`` has the byte before each sorted suffix, or 256 where there is none.
    """
    deep = common >= least
    starts = np.flatnonzero(deep & ~np.concatenate(([False], deep[:-1])))
    stops = np.flatnonzero(deep & ~np.concatenate((deep[1:], [False]))) + 1
    # Most intervals are pairs that go on to the left; they need no stack.
    worth = (stops - starts > 1) | (before[starts - 1] != before[starts]) | (before[starts] == _DIVERSE)
    for start, stop in zip(starts[worth].tolist(), stops[worth].tolist()):
        first = start - 1
        lengths, lefts = common[start:stop].tolist(), before[first:stop].tolist()
        lengths.append(0)
        stack: list[list[int]] = []
        for i, (length, left) in enumerate(zip(lengths, lefts), first):
            begin = i
            while stack and stack[-1][0] > length:
                depth, begin, inner = stack.pop()
                left = left if inner == left else _DIVERSE
                if left == _DIVERSE:
                    yield depth, begin, i
            if stack and stack[-1][0] == length:
                if stack[-1][2] != left:
                    stack[-1][2] = _DIVERSE
            elif length:
                stack.append([length, begin, left])


def _terminated(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces with a different end mark after each, and the new place of every byte.

    Marks start with 0xFF, which no UTF-8 text holds, so that a piece that ends
    never sorts between two others that go on alike.
    """
    n = len(offsets) - 1
    places = np.arange(len(data)) + 5 * np.repeat(np.arange(n), np.diff(offsets))
    out = np.empty(len(data) + 5 * n, np.uint8)
    out[places] = data
    marks = offsets[1:] + 5 * np.arange(n)
    out[marks] = 0xFF
    out[marks[:, None] + np.arange(1, 5)] = np.arange(n, dtype=">u4")[:, None].view(np.uint8)
    return out, places


def covered_by_repeats(data: np.ndarray, offsets: np.ndarray, least: int) -> np.ndarray:
    """Marks the bytes that lie in a repeat of ``least`` bytes or more inside or between pieces.

    ``offsets`` are the pieces' borders; no repeat crosses them.
    """
    sizes = np.diff(offsets)
    owned = np.maximum(sizes - least + 1, 0)
    if owned.sum() < 2:
        return np.zeros(len(data), bool)
    marked, places = _terminated(data, offsets)
    piece = np.repeat(np.arange(len(sizes)), owned)
    inside = np.arange(owned.sum()) - np.repeat(np.cumsum(owned) - owned, owned)
    suffixes = places[inside + offsets[piece]]
    before = np.full(len(marked), _DIVERSE, np.int16)
    before[suffixes[inside > 0]] = marked[suffixes[inside > 0] - 1]
    suffixes, common = suffix_array(marked, suffixes, places[offsets[piece + 1] - 1] + 1)
    edges = np.zeros(len(marked) + 1, np.int64)
    for length, first, last in maximal_intervals(common, before[suffixes], least):
        edges[suffixes[first : last + 1]] += 1
        np.subtract.at(edges, suffixes[first : last + 1] + length, 1)
    return np.cumsum(edges[:-1])[places] > 0
