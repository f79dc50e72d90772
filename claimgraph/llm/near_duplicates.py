"""Groups of near-duplicate texts by b-bit MinHash, confirmed on full shingle sets.

A text's set holds its distinct runs of ``width`` words (white space parts
words, A-Z are lower-cased; a text with fewer words is one run). Texts with a
Jaccard similarity of at least ``percent`` per cent are linked.

1. Texts with equal sets collapse into one class, so copies cost nothing more.
2. Each class gets 128 minima. Hashes of four at a time make 32 band keys; a
   pair at the threshold misses all of them with a chance of 5 in a million. Of
   every minimum two low bits are kept, packed into four integers.
3. In each bucket of a band key every class is compared with the most central
   one, which shares most buckets with others. This merges large groups of near
   copies in one step, without all pairs. Then only classes outside the bucket's
   largest group are compared with the members of other groups, so every pair of
   a bucket that is not yet connected gets its comparison, once.
4. A comparison first counts equal bits. Corrected for chance agreement, these
   estimate the similarity; estimates far below the threshold end there. The
   second comparisons use sixteen times as many minima, taken for the classes left.
   All other pairs are decided on their full sets.

Texts are read where they lie; sets are rebuilt only for the classes of
surviving pairs. NULL and empty texts have no shingles and no links. A row
without an id is not linked and is its own group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.joins import broadcast_if_bounded
from claimgraph.llm import textbytes as tb
from claimgraph.llm.components import connected_components
from claimgraph.workspace import materialize, ship_package

#: Words in a shingle, and the least similarity of linked texts in per cent.
SHINGLE_WORDS, PERCENT = 5, 75
#: Band keys per text and minima per band key.
BANDS, ROWS = 32, 4
#: Low bits kept of each minimum.
BITS = 2
#: Standard errors that an estimate may lie below the threshold before a pair is dropped.
SLACK = 4
#: Times the minima that the second comparisons use.
FINE = 16

_MINIMA = BANDS * ROWS
_FACTORS = tb.mix(np.arange(1, FINE * _MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_PER_WORD = 64 // BITS


def _distinct_shingles(s: tb.Slice, width: int) -> tb.Shingles:
    """The slice's shingles, each once per text."""
    lowered = tb.LOWER[s.data]
    words = tb.find_words(lowered, s.offsets, tb.NOT_SPACE)
    every = tb.shingles(tb.range_hashes(lowered, words.starts, words.ends), words.first, width)
    owner = np.repeat(np.arange(len(every.first) - 1), np.diff(every.first))
    order = np.lexsort((every.values, owner))
    values = every.values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    counts = np.bincount(owner[new], minlength=len(every.first) - 1)
    return tb.Shingles(values[new], np.concatenate(([0], np.cumsum(counts))))


def _minima(sets: tb.Shingles, count: int) -> np.ndarray:
    """The least value of each set under ``count`` hash functions, one function a row."""
    filled = np.diff(sets.first) > 0
    out = np.zeros((count, len(filled)), np.uint64)
    if filled.any():
        for k, factor in enumerate(_FACTORS[:count]):
            out[k, filled] = np.minimum.reduceat(sets.values * factor, sets.first[:-1][filled])
    return out


def _low_bits(minima: np.ndarray) -> np.ndarray:
    """The low bits of each set's minima, packed into 64-bit integers."""
    low = tb.mix(minima) & np.uint64((1 << BITS) - 1)
    shifts = (np.arange(_PER_WORD, dtype=np.uint64) * np.uint64(BITS))[:, None]
    return np.stack([(low[k : k + _PER_WORD] << shifts).sum(0, dtype=np.uint64) for k in range(0, len(low), _PER_WORD)], 1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(rows.ravel().view(np.int64), rows.shape[1]).cast(pa.list_(pa.int64()))


def _set_hash(sets: tb.Shingles, salt: int) -> np.ndarray:
    """An order-free 64-bit hash of each set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tb.mix(sets.values ^ np.uint64(salt)))))
    return (sums[sets.first[1:]] - sums[sets.first[:-1]]).view(np.int64)


def signatures(documents: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: ``doc_id``, set size, a 128-bit hash of the set, band keys and packed low bits."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in tb.slices(batch.column("text")):
                sets = _distinct_shingles(s, width)
                minima = _minima(sets, _MINIMA)
                bands = np.stack([tb.sequence_hashes(minima[k : k + ROWS], ROWS)[0] for k in range(0, _MINIMA, ROWS)], 1)
                columns = {
                    "doc_id": batch.column("doc_id").slice(s.first, s.last - s.first),
                    "n_shingles": pa.array(np.diff(sets.first), pa.int64()),
                    "hash_1": pa.array(_set_hash(sets, 0)),
                    "hash_2": pa.array(_set_hash(sets, tb.BASE)),
                    "bands": _lists(bands),
                    "bits": _lists(_low_bits(minima)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles long, hash_1 long, hash_2 long, bands array<long>, bits array<long>"
    return documents.select("doc_id", "text").mapInArrow(sign, schema)


def _unequal(a: Column, b: Column) -> Column:
    """How many of the minima packed into two integers have different low bits."""
    differ = a.bitwiseXOR(b)
    return F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(sum(1 << k for k in range(0, 63, BITS)))))


def may_be_linked(percent: int, minima: int) -> Column:
    """True unless sizes or low bits of the sides ``_a`` and ``_b`` rule a link out.

    Beyond 512 minima, the first 512 are tried before all.
    """
    chance, similar = 1 / (1 << BITS), percent / 100
    agree = similar + (1 - similar) * chance

    def close(unequal: Column, count: int) -> Column:
        error = (agree * (1 - agree) / count) ** 0.5
        return unequal <= count * (1 - agree + SLACK * error)

    first = min(minima, 512)
    sizes = F.least("n_shingles_a", "n_shingles_b") * 100 >= percent * F.greatest("n_shingles_a", "n_shingles_b")
    out = sizes & close(sum(_unequal(F.col("bits_a")[k], F.col("bits_b")[k]) for k in range(first // _PER_WORD)), first)
    if minima > first:
        out = out & close(F.aggregate(F.zip_with("bits_a", "bits_b", _unequal), F.lit(0), lambda total, n: total + n), minima)
    return out


def texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose id is among the ``node`` values of ``ids``."""
    return documents.select("doc_id", "text").join(broadcast_if_bounded(ids.select(F.col("node").alias("doc_id"))), "doc_id", "left_semi")


def fine_bits(documents: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Packed low bits of many more minima, for the texts whose id is in ``ids``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in tb.slices(batch.column("text")):
                bits = _low_bits(_minima(_distinct_shingles(s, width), FINE * _MINIMA))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(s.first, s.last - s.first), _lists(bits)], ["node", "bits"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts_of(documents, ids).mapInArrow(sign, f"node {id_type}, bits array<long>").dropDuplicates(["node"])


def shingle_sets(documents: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The sorted shingle set of each text whose id is in ``ids``, one per id."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in tb.slices(batch.column("text")):
                sets = _distinct_shingles(s, width)
                lists = pa.ListArray.from_arrays(pa.array(sets.first, pa.int32()), pa.array(sets.values.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(s.first, s.last - s.first), lists], ["node", "shingles"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return texts_of(documents, ids).mapInArrow(build, f"node {id_type}, shingles array<long>").dropDuplicates(["node"])


def confirm(documents: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the pairs whose full sets are similar enough."""
    pairs = materialize(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = materialize(shingle_sets(documents, ids, width))
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(common * 100 >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _side(facts: DataFrame, side: str) -> DataFrame:
    """The classes' facts, named for one side of a pair."""
    return facts.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in facts.columns if c != "node"))


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links lead to; ``kept`` marks it.
    """
    ship_package(documents.sparkSession)
    signed = materialize(signatures(documents, width))
    same_set = ["n_shingles", "hash_1", "hash_2"]
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(
        F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"), F.min_by("bits", "doc_id").alias("bits")
    )
    classes = materialize(classes)
    bucket = ["band", "key"]
    members = classes.select("node", F.posexplode("bands").alias("band", "key"))
    sizes = members.groupBy(bucket).agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(members.join(sizes, bucket))
    central = shared.groupBy("node").agg(F.sum("size").alias("central"))
    hubs = shared.join(central, "node").groupBy(bucket).agg(F.max_by("node", F.struct("central", "node")).alias("hub"))
    shared = materialize(shared.drop("size").join(hubs, bucket))

    spokes = shared.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    facts = classes.select("node", "n_shingles", "bits")
    near = spokes.join(_side(facts, "a"), "a").join(_side(facts, "b"), "b").where(may_be_linked(percent, _MINIMA))
    links = materialize(confirm(documents, near.select("a", "b"), width, percent))
    roots = connected_components(links)

    grouped = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = grouped.groupBy(*bucket, "root").agg(F.count("*").alias("size"))
    largest = groups.groupBy(bucket).agg(F.max_by("root", F.struct("size", "root")).alias("largest"), F.count("*").alias("groups"))
    # The most central class has been compared with all others.
    left = materialize(grouped.where("node != hub").join(largest.where("groups > 1"), bucket).select(*bucket, "node", "root", "largest"))
    outside = left.where("root != largest").select(bucket).distinct()
    left = left.join(outside, bucket, "left_semi")
    facts = classes.select("node", "n_shingles", "bands").join(fine_bits(documents, left.select("node").distinct(), width), "node")
    left = left.join(facts, "node")
    a_side, b_side = (left.select(*bucket, *(F.col(c).alias(f"{c}_{s}") for c in left.columns if c not in bucket)) for s in "ab")
    # Two classes outside the largest group meet on both sides; one order is enough. So is the first bucket they share.
    once = (F.col("root_a") != F.col("root_b")) & ((F.col("root_b") == F.col("largest_b")) | (F.col("node_a") < F.col("node_b")))
    for k in range(BANDS - 1):
        once = once & ((F.col("band") <= k) | (F.col("bands_a")[k] != F.col("bands_b")[k]))
    rest = a_side.where("root_a != largest_a").join(b_side, bucket).where(once & may_be_linked(percent, FINE * _MINIMA))
    rest = rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    late = confirm(documents, rest, width, percent)
    roots = connected_components(links.unionByName(late))

    components = classes.join(roots, "node", "left").select(*same_set, F.coalesce("root", "node").alias("component_id"))
    found = signed.select("doc_id", *same_set).join(components, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    return found.select("doc_id", "n_shingles", component, F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The texts with one row, one of the smallest id, left of each near-duplicate group.

    Texts are told apart by content, so rows without an id, repeated rows and
    different texts of one id are each judged by themselves. Texts without words stay.
    """
    keyed = documents.withColumn("_content", F.xxhash64("text"))
    contents = keyed.select(F.col("_content").alias("doc_id"), "text")
    groups = near_duplicates(contents, width, percent).where("n_shingles > 0").groupBy(F.col("doc_id").alias("_content"))
    groups = groups.agg(F.min("component_id").alias("component"), F.count("*").alias("copies"))
    # A NULL id comes after all others.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id")).alias("least")
    groups = materialize(groups.join(keyed.groupBy("_content").agg(least), "_content"))
    best = groups.groupBy("component").agg(F.min(F.struct("least", "_content")).alias("best"), F.sum("copies").alias("rows")).where("rows > 1")
    best = materialize(best)
    crowded = materialize(groups.join(best.select("component"), "component", "left_semi").select("_content"))
    alone = keyed.join(broadcast_if_bounded(crowded), "_content", "left_anti")
    chosen = best.select(F.col("best._content").alias("_content"), F.col("best.least.doc_id").alias("_least"))
    one = keyed.join(broadcast_if_bounded(chosen), "_content").where(F.col("doc_id").eqNullSafe(F.col("_least"))).dropDuplicates(["_content"])
    return alone.select(documents.columns).unionByName(one.select(documents.columns))
