"""Text quality by nearest-neighbour voting among labelled latent-semantic vectors.

Every text becomes a vector of term counts. The terms describe how a text is
written, in any language: pairs of neighbouring character classes (lower and
upper case, digits, white space, each punctuation mark, other scripts), words
and word pairs that repeat, and text length. Weighted by rarity and reduced by a
singular value decomposition of the labelled texts, these counts give short
vectors in which texts with the same habits lie close together.

A text's score is the share of good labels among its nearest labelled texts by
exact cosine similarity, weighted by that similarity. At most ``max_labelled``
labelled texts are used, those with the smallest id hash; that bound is what
makes the labelled vectors safe to send to every task. All texts are scored, and
none is moved between executors.

NULL and empty texts are scored like any other (they are as similar to every
labelled text as to any, so they get the share of good labels). Rows with a NULL
or repeated label id are left out of the labelled texts or count once. With no
usable label at all, every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.llm import textbytes as tb
from claimgraph.llm.frames import add_text_columns, arrow_column
from claimgraph.workspace import ship_package

#: Most labelled texts that vote.
MAX_LABELLED = 6000
#: Length of the latent vectors, and the number of neighbours that vote.
DIMENSIONS, NEIGHBOURS = 64, 15
#: Texts compared with all labelled ones at once.
BLOCK_TEXTS = 256
#: Bytes of text whose terms are counted at once; short texts take many times their size.
COUNTED_BYTES = 1 << 17

_PUNCTUATION = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_CLASS = np.full(256, 6, np.int64)
_CLASS[[b for b in range(128) if chr(b).islower()]] = 0
_CLASS[[b for b in range(128) if chr(b).isupper()]] = 1
_CLASS[[b for b in range(128) if chr(b).isdigit()]] = 2
_CLASS[0x20], _CLASS[0x0A], _CLASS[0x80:] = 3, 4, 5
_CLASS[_PUNCTUATION] = np.arange(7, 7 + len(_PUNCTUATION))
_CLASSES = int(_CLASS.max()) + 1
_PAIRS = _CLASSES * _CLASSES
#: After the class pairs: repeats of words at distance 1 and 2, repeated words, repeated word pairs, and lengths.
_REPEATS, _LENGTHS = 4, 24
TERMS = _PAIRS + _REPEATS * 10 + _LENGTHS
#: A term that occurs in a text. Few do, so labelled texts are gathered in this form.
_OCCURRING = np.dtype([("place", "<u2"), ("weight", "<f4")])


def _in_text_repeats(texts: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Per text, the share of values that occurred before in the same text."""
    keys = tb.mix(texts.astype(np.uint64)) ^ values
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    total = np.bincount(texts, minlength=n)
    distinct = np.bincount(texts[order][new], minlength=n)
    return 1 - distinct / np.maximum(total, 1)


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of term weights for a string column, a slice of texts at a time."""
    for s in tb.slices(texts, COUNTED_BYTES):
        n = s.last - s.first
        sizes = np.diff(s.offsets)
        out = np.zeros((n, TERMS), np.float32)
        text_of = np.repeat(np.arange(n), sizes)
        classes = _CLASS[s.data]
        if len(classes) > 1:
            same = text_of[1:] == text_of[:-1]
            codes = (text_of[1:] * _PAIRS + classes[:-1] * _CLASSES + classes[1:])[same]
            pairs = np.bincount(codes, minlength=n * _PAIRS).reshape(n, _PAIRS)
            out[:, :_PAIRS] = np.sqrt(pairs / np.maximum(sizes, 1)[:, None])
        words = tb.find_words(s.data, s.offsets, tb.NOT_SPACE)
        hashes = tb.range_hashes(s.data, words.starts, words.ends)
        counts = np.diff(words.first)
        owner = np.repeat(np.arange(n), counts)
        shares = []
        for gap in (1, 2):
            again = (hashes[gap:] == hashes[:-gap]) & (owner[gap:] == owner[:-gap])
            shares.append(np.bincount(owner[gap:][again], minlength=n) / np.maximum(counts, 1))
        shares.append(_in_text_repeats(owner, hashes, n))
        couples = tb.sequence_hashes(hashes, 2)
        inside = owner[1:] == owner[:-1]
        shares.append(_in_text_repeats(owner[1:][inside], couples[inside], n))
        rows = np.arange(n)
        for k, share in enumerate(shares):
            out[rows, _PAIRS + 10 * k + np.minimum((share * 10).astype(int), 9)] = 0.5
        out[rows, _PAIRS + 10 * _REPEATS + np.minimum(np.log2(sizes + 1).astype(int), _LENGTHS - 1)] = 0.25
        yield out


def _pack(row: np.ndarray) -> bytes:
    """The terms of one text that occur."""
    places = np.flatnonzero(row)
    packed = np.empty(len(places), _OCCURRING)
    packed["place"], packed["weight"] = places, row[places]
    return packed.tobytes()


def _unpack(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Term weights with a row for each text, and the places of their columns: the terms that occur in any text."""
    packed = np.frombuffer(b"".join(texts), _OCCURRING)
    places, column = np.unique(packed["place"], return_inverse=True)
    terms = np.zeros((len(texts), len(places)), np.float32)
    terms[np.repeat(np.arange(len(texts)), [len(t) // _OCCURRING.itemsize for t in texts]), column] = packed["weight"]
    return terms, places


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """Labelled vectors and the projection that takes term weights to the same space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def vector(self, terms: np.ndarray) -> np.ndarray:
        return _unit(terms @ self.projection)

    def score(self, terms: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of good labels among the nearest labelled texts."""
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        if len(terms) > BLOCK_TEXTS:
            return np.concatenate([self.score(terms[n : n + BLOCK_TEXTS]) for n in range(0, len(terms), BLOCK_TEXTS)])
        similar = self.vector(terms) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(similar, near, 1), 1e-6).astype(np.float64) ** 8
        return (weight * self.labels[near]).sum(1) / weight.sum(1)


def fit(terms: np.ndarray, places: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS, neighbours: int = NEIGHBOURS) -> QualityModel:
    """Reduce the labelled texts' term weights to latent vectors; the columns of ``terms`` are the terms at ``places``."""
    if not len(labels):
        return QualityModel(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0), neighbours)
    rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(0))) + 0.2
    weighted = terms * rarity
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    latent = (rarity[:, None] * vectors[:, ::-1][:, :dimensions]).astype(np.float32)
    projection = np.zeros((TERMS, latent.shape[1]), np.float32)
    projection[places] = latent
    return QualityModel(projection, _unit(terms @ latent), labels.astype(np.float64), neighbours)


def train_quality(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit a model on labelled texts.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). The labelled texts with
    the smallest id hash are used, at most ``max_labelled``.
    """
    ship_package(documents.sparkSession)
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [_pack(row) for rows in term_counts(batch.column("text")) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label").cast(pa.int32()), pa.array(terms, pa.binary())], ["doc_id", "label", "terms"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInArrow(count, f"doc_id {id_type}, label int, terms binary").toPandas()
    rows = rows.sort_values(["doc_id", "label"], kind="stable")
    return fit(*_unpack(rows["terms"].tolist()), rows["label"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """Add each text's score from 0 (poor) to 1 (good); all columns are kept."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> dict[str, pa.Array]:
        scores = [shared.value.score(rows) for rows in term_counts(texts)]
        return {name: arrow_column(scores, pa.float64())}

    return add_text_columns(documents, score, f"{name} double")
