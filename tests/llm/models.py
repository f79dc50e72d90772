"""Plain Python versions of the corpus operators, for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def overlap(documents: dict, benchmark: list[tuple]) -> dict:
    """Words, words in 13-word item windows, and ids of the items found."""
    windows = defaultdict(set)
    for item, text in benchmark:
        words = LETTERS.findall(lower(text))
        n = min(13, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k : k + n])].add(str(item))
    out = {}
    for doc, text in documents.items():
        words, hit, items = LETTERS.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    items |= found
        out[doc] = (len(words), len(hit), sorted(items))
    return out


def groups(documents: dict) -> dict:
    """Size of the shingle set and smallest linked id, from comparing all pairs."""
    sets = {}
    for doc, text in documents.items():
        words = SPACED.findall(lower(text))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


def without_repeats(documents: dict, span: int) -> dict:
    """The bytes of each text outside strings of ``span`` bytes that start in several places."""
    texts = {doc: (text or "").encode() for doc, text in documents.items()}
    starts = Counter(t[k : k + span] for t in texts.values() for k in range(len(t) - span + 1))
    out = {}
    for doc, t in texts.items():
        gone = {b for k in range(len(t) - span + 1) if starts[t[k : k + span]] > 1 for b in range(k, k + span)}
        out[doc] = bytes(b for k, b in enumerate(t) if k not in gone)
    return out
