"""Fingerprints of equal, similar and unrelated texts, all made up here."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from claimgraph.llm import phrases

SCHEMA = "doc_id long, text string, own int"


def _text(pick: random.Random, words: int) -> str:
    return " ".join("".join(pick.choices("aeioukrstlnmé", k=pick.randint(2, 9))) for _ in range(words))


def _names(text: str, level: int = phrases.FIRST_LEVEL) -> set[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return set(phrases.phrase_names(data, np.array([0, len(data)]), level)[0].tolist())


def test_equal_passages_share_their_inner_names():
    pick = random.Random(4)
    for _ in range(30):
        passage = _text(pick, 300)
        one, other = _names(_text(pick, pick.randrange(1, 50)) + passage), _names(passage + _text(pick, pick.randrange(1, 50)))
        alone = _names(passage)
        # Only names near the passage's ends and above its longest phrases may differ.
        assert len(alone & one & other) > 0.9 * len(alone)


def test_neighbouring_labels_differ():
    pick = np.random.default_rng(2)
    for top in (3, 256):
        symbols = pick.integers(0, top, 5000).astype(np.uint64)
        symbols = symbols[np.flatnonzero(np.diff(symbols, prepend=np.uint64(top)))]
        labels = phrases._labels(symbols, np.array([0, 7, 8]))
        inside = np.setdiff1d(np.arange(1, len(labels)), [7, 8])
        assert labels.max() <= 2 and (labels[inside] != labels[inside - 1]).all()


def test_likeness_follows_what_texts_share(spark):
    pick = random.Random(9)
    texts = [_text(pick, 400) for _ in range(40)]
    rows = [(k, t, 1) for k, t in enumerate(texts)] + [(40 + k, t[: len(t) * 2 // 3] + _text(pick, 130), 1) for k, t in enumerate(texts)]
    rows += [(80, None, 1), (81, "", 1), (82, "a", 1), (83, "ab" * 30_000, 1), (84, "ab" * 30_000, 1), (84, "ab" * 30_000, 1), (85, "x" * 50_000, 1), (86, "x" * 50_001, 1)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    made = phrases.add_fingerprints(documents, {"text": "own"})
    assert made.columns == ["doc_id", "text", "own"]
    a, b = made.selectExpr("doc_id a", "own x"), made.selectExpr("doc_id b", "own y")
    pairs = a.join(b, (a["a"] < 40) & (b["b"] == a["a"] + 40) | (a["a"] < 39) & (b["b"] == a["a"] + 1) | (a["a"] >= 80) & (b["b"] >= 80))
    near = {(r["a"], r["b"]): r["near"] for r in pairs.select("a", "b", phrases.likeness("x", "y").alias("near")).collect()}
    assert all(0.25 < near[k, 40 + k] < 0.8 and near[k, k + 1] < 0.15 for k in range(39))
    assert near[80, 81] == near[83, 84] == 1 and near[82, 81] == near[85, 86] == 0
    digits = {r["doc_id"]: r["digits"] for r in made.select("doc_id", phrases.as_text("own").alias("digits")).collect()}
    assert digits[83] == digits[84] != digits[85] and len(digits[1]) == 4 * phrases.BINS
    assert phrases.add_fingerprints(documents.limit(0), {"text": "own"}).count() == 0


def test_fingerprints_do_not_depend_on_neighbours():
    pick = random.Random(6)
    texts = [_text(pick, pick.choice((0, 1, 3, 200))) for _ in range(60)] + ["zzz", "", "aab"]
    together = phrases.fingerprints(pa.array(texts))
    assert all((phrases.fingerprints(pa.array([t]))[0] == row).all() for t, row in zip(texts, together))
