"""Toxicity scores from two word models that share their backoff counts.

One Kneser-Ney model describes toxic texts, one ordinary texts. Each discounts
the counts it has of a word and gives the mass it gains to a backoff
distribution, which both share: how often the word follows different words,
summed over all texts of the corpus. A rare expression thus gets nearly the same
probability from both models, and only words with solid evidence tell them apart.
The discount grows with the root of the count, which leaves a lower confidence
bound of it.

A text is judged by the difference of its two log-likelihoods per word: over the
whole text and over its most toxic word and run of four words, since a few toxic
words in a long text vanish in its mean. A logistic curve, fitted on labelled
texts that neither model has counted, turns these into a score from 0 to 1.

Words are counted by 64-bit hash, each by itself. Only those with evidence left
after the discount have a ratio of their own; all others share one. The ratios go
to the tasks in blocks of bounded size, of which a task opens one at a time, so a
growing vocabulary makes more blocks but no larger ones. NULL and empty texts have
no evidence and get the score that this means. Without labelled texts, every
score is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.joins import broadcast_if_bounded
from claimgraph.llm import textbytes as tb
from claimgraph.llm.frames import add_text_columns, arrow_column
from claimgraph.workspace import materialize, ship_package

#: Words of a block of ratios, about.
BLOCK_WORDS = 1 << 20
#: Standard deviations taken off a count, and the least that is taken off.
CONFIDENCE, LEAST_DISCOUNT = 1.5, 0.7
#: Most labelled texts that the logistic curve is fitted on.
MAX_CALIBRATION = 20_000
#: Lengths in words of the passages that are judged by themselves.
PASSAGES = (1, 4)

_ORDINARY, _TOXIC = 0, 1


@dataclass
class WordRatios:
    """Log-likelihood ratios: sorted word hashes with theirs, in blocks by low bits, and that of all other words."""

    blocks: list[Broadcast]
    unseen: float

    def of(self, hashes: np.ndarray) -> np.ndarray:
        out = np.full(len(hashes), self.unseen)
        for k, block in enumerate(self.blocks):
            words, ratios = block.value
            if len(self.blocks) > 1 and getattr(block, "_path", None):
                del block._value  # Read again from its file when next needed.
            mine = np.flatnonzero(hashes & np.uint64(len(self.blocks) - 1) == k)
            if len(words):
                at = np.minimum(np.searchsorted(words, hashes[mine]), len(words) - 1)
                known = words[at] == hashes[mine]
                out[mine[known]] = ratios[at[known]]
        return out


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of words, and the logistic curve's weights."""

    ratios: WordRatios
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        if not len(self.weights):
            return np.zeros(len(features))
        z = (features - self.centre) / self.spread @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _word_hashes(s: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
    """The slice's words as 64-bit hashes, and the index of each text's first word."""
    lowered = tb.LOWER[s.data]
    words = tb.find_words(lowered, s.offsets, tb.LETTERS)
    return tb.range_hashes(lowered, words.starts, words.ends), words.first


def _first_contexts(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where each distinct pair of a word and the word before it stands first in its text."""
    before = np.concatenate((np.zeros(1, np.uint64), hashes[:-1]))[: len(hashes)]
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = 0
    return np.unique(tb.mix(tb.mix(before ^ tb.mix(owner.astype(np.uint64))) + hashes), return_index=True)[1]


def _summed(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word once, with the sums of its rows of counts."""
    distinct, at = np.unique(words, return_inverse=True)
    return distinct, np.stack([np.bincount(at, c, len(distinct)) for c in counts.T], 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column("label").fill_null(-1).to_numpy(zero_copy_only=False)
        parts = []
        for s in tb.slices(batch.column("text")):
            hashes, first = _word_hashes(s)
            owner = np.repeat(np.arange(s.first, s.last), np.diff(first))
            first_time = np.zeros(len(owner), bool)
            first_time[np.unique(tb.mix(tb.mix(owner.astype(np.uint64)) + hashes), return_index=True)[1]] = True
            counts = np.stack([first_time & (label[owner] == _ORDINARY), first_time & (label[owner] == _TOXIC), np.zeros(len(owner), bool)], 1)
            counts[_first_contexts(hashes, owner), 2] = True
            parts.append(_summed(hashes, counts))
        if not parts:
            continue
        words, counts = _summed(*(np.concatenate(p) for p in zip(*parts)))
        columns = [pa.array(words.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts.T)]
        yield pa.RecordBatch.from_arrays(columns, ["word", "ordinary", "toxic", "shared"])


def word_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per word hash: the ordinary and the toxic texts that have it, and its contexts in all texts.

    A word counts once for each text, so one that a single text repeats is no evidence.
    """
    labelled = documents.select("doc_id", "text").join(broadcast_if_bounded(labels), "doc_id", "left")
    counts = labelled.select("text", "label").mapInArrow(_count_words, "word long, ordinary long, toxic long, shared long")
    return counts.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("ordinary", "toxic", "shared")))


def likelihood_ratios(counts: DataFrame, block_words: int = BLOCK_WORDS) -> WordRatios:
    """Log of each word's probability in toxic texts over that in ordinary ones.

    A word whose counts are discounted whole, or that neither class has seen, gets
    the ratio of the two backoff masses.
    """

    def discount(c: str) -> Column:
        return F.least(F.col(c), F.greatest(CONFIDENCE * F.sqrt(c), F.lit(LEAST_DISCOUNT)))

    counts = materialize(counts)
    classes = ("ordinary", "toxic")
    sums = counts.agg(*(F.sum(c).alias(c) for c in (*classes, "shared")), *(F.sum(discount(c)).alias(f"{c}_mass") for c in classes)).first()
    if not sums["ordinary"] or not sums["toxic"]:
        return WordRatios([], 0.0)
    probability = {c: (F.col(c) - discount(c) + sums[f"{c}_mass"] / sums["shared"] * F.col("shared")) / sums[c] for c in classes}
    telling = counts.where((F.col("ordinary") > discount("ordinary")) | (F.col("toxic") > discount("toxic")))
    telling = materialize(telling.select("word", F.log(probability["toxic"] / probability["ordinary"]).cast("float").alias("ratio")))
    unseen = np.log(sums["toxic_mass"] / sums["toxic"]) - np.log(sums["ordinary_mass"] / sums["ordinary"])
    # A power of two, so that the low bits of a hash name its block.
    n_blocks = 1 << max(0, math.ceil(math.log2(max(1, telling.count()) / block_words)))
    blocks = []
    for k in range(n_blocks):
        rows = telling.where(F.col("word").bitwiseAND(F.lit(n_blocks - 1)) == k).toPandas()
        words = rows["word"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(words)
        blocks.append(counts.sparkSession.sparkContext.broadcast((words[order], rows["ratio"].to_numpy(np.float32)[order])))
    return WordRatios(blocks, float(unseen))


def text_features(texts: pa.Array, ratios: WordRatios) -> Iterator[np.ndarray]:
    """Mean log-likelihood difference, log length, and the most toxic passage's mean per length."""
    for s in tb.slices(texts):
        hashes, first = _word_hashes(s)
        counts = np.diff(first)
        values = ratios.of(hashes)
        sums = np.concatenate(([0.0], np.cumsum(values)))
        out = np.zeros((len(counts), 2 + len(PASSAGES)))
        out[:, 0] = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(counts, 1)
        out[:, 1] = np.log(np.maximum(counts, 1))
        filled = counts > 0
        last = np.repeat(first[1:], counts)
        for k, width in enumerate(PASSAGES, 2):
            if filled.any():
                passages = (sums[np.minimum(np.arange(len(values)) + width, last)] - sums[:-1]) / width
                out[filled, k] = np.maximum.reduceat(passages, first[:-1][filled])
        yield out


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, spread and weights (the constant last) of a logistic curve."""
    centre, spread = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack(((features - centre) / spread, np.ones(len(features))))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.clip(np.linalg.solve(curvature, x.T @ (p - labels) + ridge * w), -2, 2)
    return centre, spread, w


def train_toxicity(documents: DataFrame, labels: DataFrame, max_calibration: int = MAX_CALIBRATION, block_words: int = BLOCK_WORDS) -> ToxicityModel:
    """Count words in all texts and fit the curve.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). A fifth of the labelled
    texts, chosen by id hash, is kept from the class counts to fit the curve;
    of these at most ``max_calibration`` are used.
    """
    ship_package(documents.sparkSession)
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    kept_back = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    ratios = likelihood_ratios(word_counts(documents, known.where(~kept_back)), block_words)

    def features(texts: pa.Array) -> dict[str, pa.Array]:
        return {"features": pa.array([list(row) for rows in text_features(texts, ratios) for row in rows], pa.list_(pa.float64()))}

    sample = known.where(kept_back).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_calibration)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
    rows = add_text_columns(texts, features, "features array<double>").select("label", "features").toPandas()
    if not len(rows):
        return ToxicityModel(ratios, np.zeros(0), np.zeros(0), np.zeros(0))
    return ToxicityModel(ratios, *fit_logistic(np.array(rows["features"].tolist()), rows["label"].to_numpy()))


def score_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "toxicity_score") -> DataFrame:
    """Add each text's score from 0 (ordinary) to 1 (toxic); all columns are kept."""
    ship_package(documents.sparkSession)

    def score(texts: pa.Array) -> dict[str, pa.Array]:
        scores = [model.score(rows) for rows in text_features(texts, model.ratios)]
        return {name: arrow_column(scores, pa.float64())}

    return add_text_columns(documents, score, f"{name} double")
