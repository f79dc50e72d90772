"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A vector becomes a code of its signs, one bit per dimension, in 64-bit words that are
cut into segments of 16 bits. If two codes of ``s`` segments differ in at most
``s * (r + 1) - 1`` bits, some segment differs in at most ``r``.
So the search opens the buckets whose segment differs from the query's in 0, 1, 2 ...
bits, and a query is done once its k-th nearest verified code is no farther than
what these buckets have covered for certain.

Every distinct code is stored and searched once, with the smallest ids that have it,
however many vectors share it. Codes are dealt over blocks of bounded size; each
block answers all queries, which reach it in small groups, and the blocks' nearest
codes are merged.

Rows without an id or a vector are left out. A vector is not its own neighbour;
equal distances are ordered by id. With fewer than k others, all are returned.
Where vectors differ in length, the missing dimensions count as not positive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.workspace import materialize, ship_package

#: Most codes of a block, and queries that are answered together.
BLOCK_CODES, GROUP_QUERIES = 1 << 17, 256

_WORD, _WIDTH = 64, 16
_SALTS = 64


def sign_code(vector: str, words: int) -> Column:
    """One bit per dimension, set where it is positive, in ``words`` 64-bit integers."""

    def word(first: int) -> Column:
        part = F.slice(vector, first + 1, _WORD)
        bits = F.transform(part, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))

    return F.array(*(word(first) for first in range(0, words * _WORD, _WORD)))


def _words(codes: pa.Array | pa.ChunkedArray, words: int) -> np.ndarray:
    """The codes with one row per word and one column per code."""
    return np.ascontiguousarray(pc.list_flatten(codes).to_numpy().view(np.uint64).reshape(-1, words).T)


def _code_lists(codes: np.ndarray) -> pa.Array:
    flat = pa.array(codes.T.ravel().view(np.int64))
    return pa.FixedSizeListArray.from_arrays(flat, len(codes)).cast(pa.list_(pa.int64()))


class SegmentIndex:
    """Buckets of codes by the value of each segment; codes stand in columns, their words in rows."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.segments = []
        for word, shift in np.ndindex(len(codes), _WORD // _WIDTH):
            values = self._segment(codes[word], shift * _WIDTH)
            order = np.argsort(values, kind="stable")
            buckets, starts, sizes = np.unique(values[order], return_index=True, return_counts=True)
            self.segments.append((word, shift * _WIDTH, order, buckets, starts, sizes))

    @staticmethod
    def _segment(codes: np.ndarray, shift: int) -> np.ndarray:
        return (codes >> np.uint64(shift)).astype(np.uint16)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, code (both by position) and distance of each query's ``k`` nearest codes; of equals, the first ones."""
        apart = [np.bitwise_count(self._segment(queries[word], shift)[:, None] ^ buckets) for word, shift, _, buckets, _, _ in self.segments]
        n_queries, n_codes = queries.shape[1], self.codes.shape[1]
        is_open = np.ones(n_queries, bool)
        seen = np.empty(0, np.int64)
        for radius in range(_WIDTH + 1):
            met = [seen]
            for distance, (_, _, order, _, starts, sizes) in zip(apart, self.segments):
                query, bucket = np.nonzero((distance == radius) & is_open[:, None])
                size = sizes[bucket]
                inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                met.append(np.repeat(query, size) * n_codes + order[np.repeat(starts[bucket], size) + inside])
            seen = np.unique(np.concatenate(met))
            query, code = np.divmod(seen, n_codes)
            distance = np.zeros(len(query), np.int32)
            for asked, stored in zip(queries, self.codes):
                distance += np.bitwise_count(asked[query] ^ stored[code])
            sure = np.bincount(query[distance < len(self.segments) * (radius + 1)], minlength=n_queries)
            is_open = sure < min(k, n_codes)
            if not is_open.any():
                break
        best = np.lexsort((code, distance, query))
        query, code, distance = query[best], code[best], distance[best]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return query[place < k], code[place < k], distance[place < k]


def _first_rows(df: DataFrame, group: list[str], order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group; large groups are cut down in parts first."""
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(_SALTS)))
    for keys in ([*group, "_salt"], group):
        salted = salted.withColumn("_row", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("_row") <= k)
    return salted.drop("_salt", "_row")


def _search_blocks(codes: DataFrame, queries: DataFrame, words: int, k: int) -> DataFrame:
    """The ``k`` nearest of every block's ``codes`` for each query: ``query``, ``code``, ``least_id``, ``distance``."""
    blocks = max(2 * codes.sparkSession.sparkContext.defaultParallelism, math.ceil(codes.count() / BLOCK_CODES))
    groups = math.ceil(queries.count() / GROUP_QUERIES)
    stored = codes.select(F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int").alias("block"), "least_id", "code", F.lit(None).cast("array<array<long>>").alias("queries"))
    asked = queries.groupBy(F.pmod(F.xxhash64("query"), F.lit(max(groups, 1)))).agg(F.collect_list("query").alias("queries"))
    asked = asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(None).alias("least_id"), F.lit(None).alias("code"), "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        index = ids = None
        for batch in batches:
            count = batch.num_rows - batch.column("code").null_count
            waiting.append(batch.slice(0, count).select(["code", "least_id"]))
            for asked in batch.column("queries")[count:]:
                if index is None:
                    table = pa.Table.from_batches(waiting).combine_chunks()
                    index, ids = SegmentIndex(_words(table["code"], words)), table["least_id"]
                if not len(ids):
                    return
                wanted = _words(asked.values, words)
                query, code, distance = index.nearest(wanted, k)
                columns = [_code_lists(wanted[:, query]), _code_lists(index.codes[:, code])]
                columns += [ids.take(pa.array(code)).combine_chunks(), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["query", "code", "least_id", "distance"])

    # Codes come before queries, in the order of their ids.
    rows = stored.unionByName(asked).repartitionById(blocks, "block").sortWithinPartitions(F.col("code").isNull(), "least_id")
    id_type = codes.schema["least_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"query array<long>, code array<long>, least_id {id_type}, distance int")


def nearest_codes(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``queries`` selects: ``query_id``, ``rank``, ``vec_id``, ``distance``."""
    ship_package(vectors.sparkSession)
    known = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    words = math.ceil((known.agg(F.max(F.size("embedding"))).first()[0] or 1) / _WORD)
    coded = materialize(known.select("vec_id", sign_code("embedding", words).alias("code")))
    holders = materialize(_first_rows(coded, ["code"], ["vec_id"], k + 1))
    codes = materialize(holders.groupBy("code").agg(F.min("vec_id").alias("least_id")))
    wanted = coded.where(queries).select("vec_id", F.col("code").alias("query")).distinct()
    found = materialize(_search_blocks(codes, materialize(wanted.select("query").distinct()), words, k + 1))
    near = _first_rows(found, ["query"], ["distance", "least_id"], k + 1).join(holders, "code").select("query", "distance", "vec_id")
    near = materialize(_first_rows(near, ["query"], ["distance", "vec_id"], k + 1))
    pairs = wanted.withColumnRenamed("vec_id", "query_id").join(near, "query").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
