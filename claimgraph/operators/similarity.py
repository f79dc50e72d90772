"""Providers that bill the most similar mix of procedures.

A provider's profile holds its claims per procedure code, as a vector of length 1;
similarity is the cosine of two profiles. The providers in question are a stated
set, so their profiles go to all tasks in blocks of bounded size, and every other
profile is compared where it lies. A task keeps the best few per source only. Codes
are put into buckets, and the lengths of two profiles within each bucket bound their
cosine from above, so a cosine is worked out only if it may be among the best. No pair
of providers is ever shuffled, however many of them bill a common code.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.functions.joins import broadcast_if_bounded
from claimgraph.workspace import materialize, ship_package

#: Sources sent to the tasks together.
BLOCK_SOURCES = 4096
#: Buckets of codes: half of them hold one code each, those that weigh most.
_BUCKETS = 256
#: Profiles that a task compares at once, and about how many of their entries it multiplies at once.
_PROFILES, _ENTRIES = 1024, 500_000
#: More than the bounds lose by single precision and similarities by rounding.
_MARGIN = 1e-5


def billing_profiles(billed_for: DataFrame) -> DataFrame:
    """Each provider's ``codes`` with claims above 0, and their ``weights`` in a vector of length 1.

    There are only as many codes as procedures exist, so a profile is always small.
    """
    sums = billed_for.groupBy("provider_npi", "hcpcs_code").agg(F.sum("claims").cast("double").alias("claims"))
    entries = F.sort_array(F.collect_list(F.struct("hcpcs_code", "claims")))
    squares = F.sum(F.col("claims") * F.col("claims"))
    rows = sums.where("claims > 0").groupBy(F.col("provider_npi").alias("npi")).agg(entries.alias("entries"), squares.alias("squares"))
    weights = F.transform("entries", lambda e: e["claims"] / F.sqrt("squares"))
    return rows.select("npi", F.col("entries.hcpcs_code").alias("codes"), weights.alias("weights"))


class _Sources:
    """The profiles of some sources, and the best matches found for them so far."""

    def __init__(self, names: list[str], codes: list[list[str]], weights: list[list[float]], k: int):
        self.names, self.k = names, k
        column, values = np.repeat(np.arange(len(names)), [len(own) for own in codes]), np.concatenate([*weights, []])
        flat = pa.array([c for own in codes for c in own], pa.string())
        self.codes = flat.unique()
        at = pc.index_in(flat, value_set=self.codes).to_numpy()
        self.matrix = np.zeros((len(names), len(self.codes)))
        self.matrix[column, at] = values
        rank = np.argsort(np.argsort(-np.bincount(at, values**2, len(self.codes))))
        self.bucket = np.where(rank < _BUCKETS // 2, rank, _BUCKETS // 2 + rank % (_BUCKETS // 2))
        self.lengths = self._lengths(column, at, values, len(names)).T
        self.best: list[list[tuple[float, str]]] = [[] for _ in names]
        self.least = np.zeros(len(names))

    def _lengths(self, owner: np.ndarray, at: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """The length of each of ``n`` profiles within each bucket."""
        squares = np.bincount(owner * _BUCKETS + self.bucket[at], weights**2, n * _BUCKETS)
        return np.sqrt(squares).astype(np.float32).reshape(n, _BUCKETS)

    def _may_match(self, bounds: np.ndarray) -> np.ndarray:
        return bounds >= np.maximum(self.least - _MARGIN, np.finfo(np.float32).tiny).astype(np.float32)

    def compare(self, npis: np.ndarray, owner: np.ndarray, at: np.ndarray, weights: np.ndarray) -> None:
        """Take up the providers ``npis``; ``owner`` says whose the codes (their places ``at``) and weights are."""
        bounds = self._lengths(owner, at, weights, len(npis)) @ self.lengths
        sizes = np.bincount(owner, minlength=len(npis))
        profiles = (npis, np.cumsum(sizes) - sizes, sizes, at, weights)
        crowded = np.flatnonzero(self._may_match(bounds).sum(0) > 8 * self.k)
        if len(crowded) and len(npis) > 2 * self.k:
            # The likeliest come first: they raise what the others must reach.
            rows = np.argpartition(-bounds[:, crowded].T, 2 * self.k, axis=1)[:, : 2 * self.k]
            columns = np.broadcast_to(crowded[:, None], rows.shape)
            likely = bounds[rows, columns] > 0
            self._take(rows[likely], columns[likely], *profiles)
            bounds[rows, columns] = -1
        columns, rows = np.nonzero(self._may_match(bounds).T)
        self._take(rows, columns, *profiles)

    def _take(
        self, rows: np.ndarray, columns: np.ndarray, npis: np.ndarray, first: np.ndarray, sizes: np.ndarray, at: np.ndarray, weights: np.ndarray
    ) -> None:
        """Work out the cosines of pairs of a profile and a source, and keep the best; pairs of one source stand together."""
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes[rows]) // _ENTRIES)) + 1
        for row, column in zip(np.split(rows, cuts), np.split(columns, cuts)) if len(rows) else ():
            ends = np.cumsum(sizes[row])
            begins = ends - sizes[row]
            entry = np.arange(ends[-1]) + np.repeat(first[row] - begins, sizes[row])
            cosines = np.add.reduceat(self.matrix[np.repeat(column, sizes[row]), at[entry]] * weights[entry], begins)
            rounded = np.round(cosines, 6)
            good = np.flatnonzero((cosines > 0) & (rounded >= self.least[column]))
            found = defaultdict(list)
            for c, s, n in zip(column[good].tolist(), rounded[good].tolist(), npis[row[good]].tolist()):
                if n != self.names[c]:
                    found[c].append((-s, n))
            for c, matches in found.items():
                self.best[c] = sorted(self.best[c] + matches)[: self.k]
                if len(self.best[c]) == self.k:
                    self.least[c] = -self.best[c][-1][0]


def _best_of_task(profiles: DataFrame, sources: DataFrame, k: int) -> DataFrame:
    """The ``k`` best matches of each source among the profiles of every task."""
    shared = profiles.sparkSession.sparkContext.broadcast(sources.orderBy("npi").toArrow().to_pydict())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = _Sources(*(shared.value[c] for c in ("npi", "codes", "weights")), k)
        for batch in batches:
            for start in range(0, batch.num_rows, _PROFILES):
                part = batch.slice(start, _PROFILES)
                npis, lists = np.array(part.column("npi").to_pylist(), object), part.column("codes")
                owner = np.repeat(np.arange(len(npis)), pc.list_value_length(lists).to_numpy())
                at = pc.index_in(lists.flatten(), value_set=asked.codes)
                known = at.is_valid().to_numpy(zero_copy_only=False)
                asked.compare(npis, owner[known], at.drop_null().to_numpy(), part.column("weights").flatten().to_numpy()[known])
        rows = [(name, npi, -s) for name, best in zip(asked.names, asked.best) for s, npi in best]
        columns = list(zip(*rows)) or [(), (), ()]
        kinds = (pa.string(), pa.string(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["source", "npi", "similarity"])

    return profiles.mapInArrow(search, "source string, npi string, similarity double")


def similar_billers(billed_for: DataFrame, sources: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` other providers most similar to each source that has a profile, ranked from 1.

    Similarities are rounded to 6 decimals; equal ones go by provider number.
    Providers that share no code with a source are never listed for it.
    """
    ship_package(billed_for.sparkSession)
    profiles = materialize(billing_profiles(billed_for))
    asked = materialize(profiles.join(broadcast_if_bounded(sources.select(F.col("source").alias("npi"))), "npi", "left_semi"))
    n_blocks = max(1, math.ceil(asked.count() / BLOCK_SOURCES))
    blocks = [asked.where(F.pmod(F.xxhash64("npi"), F.lit(n_blocks)) == n) for n in range(n_blocks)]
    found = reduce(DataFrame.unionByName, [_best_of_task(profiles, block, k) for block in blocks])
    rank = F.row_number().over(Window.partitionBy("source").orderBy(F.desc("similarity"), "npi"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("source", "rank", "npi", "similarity")
