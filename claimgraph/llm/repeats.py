"""Removes long strings that stand more than once in a corpus, exact to the byte.

Every byte goes that lies in a string of ``span`` bytes which also starts
anywhere else, in the same text or another; strings are judged on the input.

1. Every string of ``span`` bytes is named after the smallest hash among its
   32-byte pieces. Neighbouring strings mostly share that name, so a text falls
   into runs of strings with one name, about one per 85 bytes. Equal strings have
   equal names, wherever they stand.
2. Runs that occur whole more than once are repeats, found by counting. Most
   other runs have a name to themselves and are done as well.
3. The rest, at the borders of repeats, goes to an enhanced suffix array by name:
   the interval tree of its common prefixes gives the maximal repeats with all
   their occurrences.
4. A name with more than ``max_group`` different runs (a common line in ever
   other surroundings) would fill one task. Its strings are hashed one by one and
   counted instead, which combines before the shuffle.

NULL and empty texts have no bytes. Texts are told apart by id and content, so
repeated rows count as copies of each other. Cut texts may lose part of a
character at a border; such remains are left out when the bytes are read as text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.llm import textbytes as tb
from claimgraph.llm.frames import add_columns, broadcast_if_small, plainly_named, stored
from claimgraph.llm.suffixes import covered_by_repeats
from claimgraph.workspace import materialize, ship_package

#: Bytes of a repeat.
SPAN = 200
#: Most different runs of one name that go to a suffix array.
MAX_GROUP = 5000
#: Bytes of runs sorted at a time, which takes about a hundred times as much memory; a larger name is sorted alone.
SORT_BYTES = 1 << 19

_PIECE = 32


def _windowed(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    out, step = values, 1
    while step * 2 <= width:
        out = pick(out[:-step], out[step:])
        step *= 2
    return pick(out[: len(out) - (width - step)], out[width - step :]) if width > step else out


def name_runs(data: np.ndarray, offsets: np.ndarray, span: int) -> dict[str, np.ndarray]:
    """Runs of strings with one name: text, first and last start, name, content hash, and whether it may repeat itself."""
    empty = np.empty(0, np.int64)
    if len(data) < span:
        return dict.fromkeys(("text", "first", "last", "name", "content", "inner"), empty)
    starts = np.arange(len(data) - _PIECE + 1)
    pieces = tb.range_hashes(data, starts, starts + _PIECE)
    width = span - _PIECE + 1
    names = _windowed(pieces, width, np.minimum)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(names)]
    valid = np.arange(len(names)) + span <= offsets[text + 1]
    change = np.ones(len(names) + 1, bool)
    change[1:-1] = (names[1:] != names[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])
    first, last = np.flatnonzero(change[:-1]), np.flatnonzero(change[1:])
    kept = valid[first]
    # A run can hold the same string twice only if its name's piece stands in it twice.
    padded = np.concatenate((np.zeros(width - 1, np.uint64), np.where(valid, names, np.uint64(0)), np.zeros(width - 1, np.uint64)))
    named = np.flatnonzero(pieces == _windowed(padded, width, np.maximum))
    twice = np.flatnonzero((pieces[named[1:]] == pieces[named[:-1]]) & (named[1:] - named[:-1] <= width))
    inside = np.maximum(named[twice + 1] - width + 1, offsets[np.searchsorted(offsets, named[twice], "right") - 1])
    inner = np.zeros(len(first), bool)
    inner[np.searchsorted(first, inside, "right") - 1] = True
    first, last = first[kept], last[kept]
    return {
        "text": text[first], "first": first, "last": last, "name": names[first].view(np.int64),
        "content": tb.range_hashes(data, first, last + span).view(np.int64), "inner": inner[kept],
    }


def _runs(documents: DataFrame, span: int) -> DataFrame:
    """The runs of all texts, by ``doc_id`` and ``_version``; ``at`` and ``until`` are bytes of the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in tb.slices(batch.column("text")):
                runs = name_runs(s.data, s.offsets, span)
                rows, base = pa.array(runs["text"] + s.first), s.offsets[runs["text"]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(rows), batch.column("_version").take(rows),
                        pa.array(runs["first"] - base, pa.int64()), pa.array(runs["last"] + span - base, pa.int64()),
                        pa.array(runs["name"]), pa.array(runs["content"]), pa.array(runs["inner"], pa.bool_()),
                    ],
                    ["doc_id", "_version", "at", "until", "name", "content", "inner"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(cut, f"doc_id {id_type}, _version int, at long, until long, name long, content long, inner boolean")


def _per_text(spans: DataFrame, name: str, *fields: str) -> DataFrame:
    """One row per text with the list of its spans, sent to all tasks only if small."""
    lists = spans.groupBy("doc_id", "_version").agg(F.collect_list(F.struct(*fields)).alias(name))
    if fields == ("at", "until"):
        lists = lists.mapInArrow(_merge_lists, lists.schema)
    return broadcast_if_small(materialize(lists), F.size(name) * 16 * len(fields) + 64)


def _merge_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching ranges of each list."""
    for batch in batches:
        spans = [[{"at": a, "until": b} for a, b in merged(s)] for s in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, batch.schema[2].type)], schema=batch.schema)


def _with_spans(documents: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Join texts with their spans; a NULL id equals a NULL id."""
    lists = lists.withColumnsRenamed({"doc_id": "_their_id", "_version": "_their_version"})
    same = F.col("doc_id").eqNullSafe(F.col("_their_id")) & (F.col("_version") == F.col("_their_version"))
    return documents.join(lists, same, how).drop("_their_id", "_their_version")


def _cut_bytes(texts: DataFrame) -> DataFrame:
    """The bytes of each listed run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (text, listed) in enumerate(zip(batch.column("text"), batch.column("runs"))):
                data, runs = text.as_buffer(), listed.as_py()
                rows = pa.array([row] * len(runs))
                columns = [batch.column("doc_id").take(rows), batch.column("_version").take(rows)]
                columns += [pa.array([r[c] for r in runs], pa.int64()) for c in ("at", "name", "variants")]
                columns.append(pa.array([data[r["at"] : r["until"]].to_pybytes() for r in runs], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "_version", "at", "name", "variants", "bytes"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {id_type}, _version int, at long, name long, variants long, bytes binary")


def _sorted_repeats(runs: DataFrame, span: int) -> DataFrame:
    """Repeats among runs of equal names, from suffix arrays over whole names."""

    def search(table: pa.Table) -> pa.RecordBatch:
        sizes = np.array([len(b.as_buffer()) for b in table["bytes"]], np.int64)
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        covered = covered_by_repeats(np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8), offsets, span)
        begins, ends = covered.copy(), covered.copy()
        begins[1:] &= ~covered[:-1]
        ends[:-1] &= ~covered[1:]
        # Ranges are cut at the runs' borders.
        begins[offsets[:-1]], ends[offsets[1:] - 1] = covered[offsets[:-1]], covered[offsets[1:] - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        run = np.searchsorted(offsets, first, "right") - 1
        at = table["at"].to_numpy()[run] - offsets[run]
        rows = table.take(pa.array(run)).combine_chunks()
        columns = [rows["doc_id"].combine_chunks(), rows["_version"].combine_chunks(), pa.array(first + at), pa.array(last + at)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "_version", "at", "until"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            names = batch.column("name").to_numpy()
            for part in np.split(np.arange(len(names)), np.flatnonzero(names[1:] != names[:-1]) + 1):
                if not len(part):
                    continue
                rows = batch.slice(part[0], len(part))
                more = rows.column("bytes").nbytes
                if waiting and size + more > SORT_BYTES and waiting[-1].column("name")[-1].as_py() != names[part[0]]:
                    yield search(pa.Table.from_batches(waiting))
                    waiting, size = [], 0
                waiting.append(rows)
                size += more
        if waiting:
            yield search(pa.Table.from_batches(waiting))

    id_type = runs.schema["doc_id"].dataType.simpleString()
    runs = runs.repartition("name").sortWithinPartitions("name")
    return runs.mapInArrow(scan, f"doc_id {id_type}, _version int, at long, until long")


def _counted_repeats(runs: DataFrame, span: int) -> DataFrame:
    """Repeats among runs of very common names, from one hash per string."""

    def hash_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in tb.slices(batch.column("bytes").cast(pa.large_binary())):
                owned = np.diff(s.offsets) - span + 1
                run = np.repeat(np.arange(len(owned)), owned)
                inside = np.arange(owned.sum()) - np.repeat(np.cumsum(owned) - owned, owned)
                start = inside + s.offsets[run]
                rows = pa.array(run + s.first)
                one, two = tb.range_hashes(s.data, start, start + span), tb.range_hashes(~s.data, start, start + span)
                at = batch.column("at").to_numpy()[run + s.first] + inside
                columns = [batch.column("doc_id").take(rows), batch.column("_version").take(rows), pa.array(at)]
                columns += [pa.array(one.view(np.int64)), pa.array(two.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "_version", "at", "hash_1", "hash_2"])

    id_type = runs.schema["doc_id"].dataType.simpleString()
    strings = materialize(runs.mapInArrow(hash_strings, f"doc_id {id_type}, _version int, at long, hash_1 long, hash_2 long"))
    again = strings.groupBy("hash_1", "hash_2").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return strings.join(again, ["hash_1", "hash_2"]).select("doc_id", "_version", "at", (F.col("at") + span).alias("until"))


def repeated_spans(documents: DataFrame, span: int = SPAN, max_group: int = MAX_GROUP) -> DataFrame:
    """Byte ranges covered by repeats, overlapping ones included, by ``doc_id`` and ``_version``."""
    runs = stored(_runs(documents, span))
    same = ["name", "content"]
    place = F.min(F.struct("doc_id", "_version", "at", "until")).alias("place")
    contents = runs.groupBy(same).agg(F.count("*").alias("copies"), F.max("inner").alias("inner"), place)
    names = contents.groupBy("name").agg(F.count("*").alias("variants"), F.max("inner").alias("inner"), F.max("copies").alias("copies"))
    names = names.where("variants > 1 OR inner OR copies > 1").select("name", "variants", (F.col("inner") | (F.col("variants") > 1)).alias("open"))
    contents = stored(contents.drop("inner").join(names, "name"))
    whole = runs.join(contents.where("copies > 1").select(same), same).select("doc_id", "_version", "at", "until")

    # One run of each content is enough: its copies are repeats already.
    rest = contents.where("open").select("place.*", "name", "variants")
    listed = _with_spans(documents, _per_text(rest, "runs", "at", "until", "name", "variants"), "inner")
    rest = stored(_cut_bytes(listed))
    few = F.col("variants") <= max_group
    return whole.unionByName(_sorted_repeats(rest.where(few), span)).unionByName(_counted_repeats(rest.where(~few), span))


def remove_repeats(documents: DataFrame, span: int = SPAN, max_group: int = MAX_GROUP, as_text: bool = False) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed stretches) to every text.

    With ``as_text``, ``kept`` is text.
    """
    ship_package(documents.sparkSession)
    texts = documents.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_version", F.hash("text"))
    spans = repeated_spans(texts.select("doc_id", "_version", "text"), span, max_group)
    marked = _with_spans(texts, _per_text(spans, "_spans", "at", "until"), "left")
    text_at, spans_at = marked.columns.index("text"), marked.columns.index("_spans")

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        kept, counts = [], []
        for text, spans in zip(batch.column(text_at), batch.column(spans_at)):
            data = text.as_buffer()
            ranges = merged(spans)
            borders = [0, *(b for r in ranges for b in r), data.size]
            parts = [data[a:b].to_pybytes() for a, b in zip(borders[::2], borders[1::2])]
            kept.append(b"".join(parts))
            counts.append((data.size, data.size - len(kept[-1]), len(ranges)))
        columns = list(zip(*counts)) or [(), (), ()]
        left = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
        return {"kept": left, **{n: pa.array(c, pa.int64()) for n, c in zip(("n_bytes", "n_removed", "n_spans"), columns)}}

    return add_columns(marked, cut, f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long").drop("_spans", "_version")


def cut_repeats(documents: DataFrame, span: int = SPAN, max_group: int = MAX_GROUP) -> DataFrame:
    """The texts without repeated strings; all other columns stay."""
    plain = plainly_named(documents)
    cut = remove_repeats(plain, span, max_group, as_text=True).withColumn("text", F.col("kept"))
    return cut.select(plain.columns).toDF(*documents.columns)


def merged(spans: pa.Scalar) -> list[tuple[int, int]]:
    """Sorted ranges without overlap or contact."""
    out: list[tuple[int, int]] = []
    for span in sorted((s["at"], s["until"]) for s in spans.as_py() or ()):
        if out and span[0] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span[1]))
        else:
            out.append(span)
    return out
