"""Corpus operators against plain Python versions, on small texts made up here."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimgraph.llm import decontamination, edited_tokens, hamming, licenses, near_duplicates, packing, quality, repeats, sharding, tokens, toxicity
from claimgraph.llm.suffixes import covered_by_repeats
from tests.llm import models

SCHEMA = "doc_id long, text string, label string"


def _texts() -> dict[int, str | None]:
    """Made-up texts: copies, edited copies, shared passages, and odd ones."""
    pick = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "Ru", "é", "zu") for b in ("ra", "ne", "ti", "so", "pä")]
    base = [" ".join(pick.choices(words, k=pick.choice((60, 150, 400)))) for _ in range(12)]
    texts = list(base) + base[:3] + [base[0]] * 4
    for text in base[:6] * 3:
        edited = text.split()
        for _ in range(pick.choice((1, 3, 12))):
            edited[pick.randrange(len(edited))] = pick.choice(words)
        texts.append(" ".join(edited))
    texts += [base[7][:350] + " " + base[8], base[9] + "\n" + base[7][100:420]]
    texts += [None, "", " \n\t", "one", "One", "two words", "a" * 900, "ab " * 300, "日本語 " * 90]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, t, None) for k, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(documents, texts, empty):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(documents).collect()}
    assert found == models.groups(texts)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    pick = random.Random(6)
    a, b, c, d = (" ".join(str(pick.randrange(10**6)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a + " end"), (None, b), (None, b), (None, b + " end"), (3, c), (4, d), (4, c), (5, None), (5, None), (None, "")]
    documents = spark.createDataFrame([(k, t, "x") for k, t in rows], SCHEMA).repartition(3)
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert sum(t in (b, b + " end") and k is None for k, t in found) == 1
    assert sorted((r for r in found if r[1] not in (b, b + " end")), key=str) == sorted([(1, a), (3, c), (4, d), (5, None), (5, None), (None, "")], key=str)


@pytest.mark.parametrize("max_group", [5000, 1])
def test_repeats_match_every_string(documents, texts, max_group):
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(documents, 200, max_group).collect()}
    assert found == models.without_repeats(texts, 200)


def test_repeats_of_lines_of_any_length(spark):
    """Also lines as long as the distance at which one piece can name neighbouring strings."""
    pick = random.Random(8)
    texts = {n: ("".join(pick.choices("abcdefghij ", k=n)) + "\n") * 4 for n in range(165, 172)}
    lines = spark.createDataFrame([(k, t, None) for k, t in texts.items()], SCHEMA)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(lines).collect()} == models.without_repeats(texts, 200)


def test_repeats_keep_columns_and_empty_tables(documents, empty):
    assert repeats.cut_repeats(documents).columns == documents.columns
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("block", [500_000, 5])
def test_contamination_matches_every_window(spark, documents, texts, block):
    items = [(1, texts[1][40:300]), (2, "One"), (3, None), (4, " ".join((texts[2] or "").split()[5:12])), (1, texts[3][:90]), (5, "never seen here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_contamination(documents, benchmark, block_windows=block)
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == models.overlap(texts, items)


def test_contamination_without_items(spark, documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_contamination(documents, benchmark).agg(F.sum("n_hit")).first()[0] == 0


def test_packing_is_gapless_and_tight(documents, texts, empty):
    rows = packing.pack_documents(documents, tokens.default_tokenizer(), capacity=64).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 64) + 2
    with open(tokens.default_tokenizer()) as f:
        encoder = tokens.Encoder(f.read())
    for doc, text in texts.items():
        ids = encoder._encode(text or "") + (2).to_bytes(4, "little")
        for r in rows[rows["doc_id"] == doc].itertuples():
            assert zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32
    assert packing.pack_documents(empty, tokens.default_tokenizer()).count() == 0


def test_packing_loses_no_piece():
    pick = random.Random(3)
    for _ in range(100):
        counts = [0] + [pick.choice((0, 0, 1, 2, 5)) for _ in range(pick.choice((10, 33)))]
        left, used = list(counts), [0] * len(counts)
        for times, content in [*packing.reduce_by_dominance(left), *packing.best_fit(left)]:
            assert sum(n * k for n, k in content) < len(counts)
            for n, k in content:
                used[n] += times * k
        assert used == counts


def test_shards_hold_equal_bytes(spark, empty):
    # One text makes up a third of the rows.
    rows = [(k, "x" * 50 if k % 3 == 0 else "y" * (k % 97), None) for k in range(6000)]
    placed = sharding.shard_by_bytes(spark.createDataFrame(rows, SCHEMA), 7).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    assert sharding.shard_by_bytes(empty, 7).count() == 0


def test_license_places_and_templates(spark):
    rows = [(1, "MIT License, mit-license\nmore"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, "limit license"), (5, "the\nMIT\nLicense")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[1][c] for c in ("n_words", "n_base", "first_word", "last_word")] == [5, 2, 0, 2]
    assert found[2]["labels"] == ["cc-by-nc"] and found[2]["base_labels"] == []
    assert (found[3]["n_words"], found[3]["score"], found[4]["n_base"], found[5]["first_word"]) == (0, 0.0, 0, 1)


def test_license_statements_may_wrap(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    mit = "Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software and associated\n * documentation files"
    scattered = (" word" * 60).join(["released", "under", "the", "mit", "license"])
    rows = [(1, bsd), (2, mit), (3, "word " * 85 + bsd + "\nword" * 200), (4, scattered)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["labels"] for r in found.collect()} == {1: ["bsd"], 2: ["mit"], 3: ["bsd"], 4: []}


def test_license_statements_name_their_license(spark):
    expected = {
        "Released under the MIT License": ["mit"],
        "Released under the Apache License": ["apache"],
        "Released under the BSD License": [],
        "Licensed under the Mozilla License, Version 2.0": [],
        "Licensed under CC BY-SA 4.0": [],
        "This work is licensed under the GNU Free Documentation License, version 3": [],
        "This work is licensed under the GNU General Public License, version 3": ["gpl"],
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).collect()
    assert {text: r["labels"] for text, r in zip(expected, sorted(found, key=lambda r: r["doc_id"]))} == expected


@pytest.mark.parametrize("dimensions", [20, 64, 150])
def test_nearest_codes_match_brute_force(spark, dimensions):
    pick = np.random.default_rng(5)
    vectors = pick.normal(size=(300, dimensions)).round(3)
    vectors[100:180] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(None, vectors[0].tolist()), (999, None)]
    found = hamming.nearest_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, 5).toPandas()
    bits = vectors > 0
    assert found["query_id"].nunique() == 6
    for query in range(0, 300, 50):
        distance = (bits != bits[query]).sum(1)
        nearest = [k for k in np.lexsort((np.arange(300), distance)) if k != query][:5]
        assert found[found["query_id"] == query].sort_values("rank")["vec_id"].tolist() == nearest


def test_models_tell_held_out_texts_apart(spark, empty):
    pick = random.Random(1)
    rows, labels = [], []
    for k in range(600):
        words = [pick.choice("abcdefgh") + pick.choice("aeiou") * pick.randint(1, 4) for _ in range(60)]
        poor, toxic = k % 4 == 0, k % 5 == 0
        text = " ".join(w.upper() + "!!" if poor else w for w in words)
        rows.append((k, text + (" idiot" if toxic else ""), None))  # made-up insult
        if k < 450:
            labels.append((k, int(not poor), int(toxic)))
    documents = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good = quality.score_quality(documents, quality.train_quality(documents, marks)).where("doc_id >= 450").toPandas()
    assert ((good["quality_score"] >= 0.3) == (good["doc_id"] % 4 != 0)).mean() > 0.97
    bad = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, marks)).where("doc_id >= 450").toPandas()
    assert ((bad["toxicity_score"] >= 0.5) == (bad["doc_id"] % 5 == 0)).mean() > 0.97
    none = marks.limit(0)
    assert quality.score_quality(documents, quality.train_quality(empty, none)).first()["quality_score"] == 0.5
    assert toxicity.score_toxicity(documents, toxicity.train_toxicity(empty, none)).first()["toxicity_score"] == 0.0


def test_quality_training_gathers_only_terms_that_occur(spark):
    """Thousands of labelled texts, with made-up words, take little memory where the model is fitted."""
    pick = random.Random(3)
    rows = [(k, " ".join(pick.choices(["ka", "Lo", "mi,", "ru."], k=20)), None) for k in range(3000)]
    documents = spark.createDataFrame(rows, SCHEMA).cache()
    marks = spark.createDataFrame([(k, k % 2) for k in range(3000)], "doc_id long, quality int")
    documents.count()
    tracemalloc.start()
    try:
        model = quality.train_quality(documents, marks)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        documents.unpersist()
    assert len(model.vectors) == 3000 and most < 3000 * quality.TERMS * 4


def test_toxicity_keeps_words_apart(spark):
    """A harmless word whose hash begins like an insult's does not hide it, also with ratios in many blocks."""
    names = pa.array([f"w{k}" for k in range(3_000_000)] + ["idiot"])  # made-up words and insult
    first_bits = np.concatenate([toxicity.tb.range_hashes(s.data, s.offsets[:-1], s.offsets[1:]) for s in toxicity.tb.slices(names)]) >> np.uint64(44)
    twin = names[int(np.flatnonzero(first_bits[:-1] == first_bits[-1])[0])].as_py()
    pick = random.Random(2)
    rows = []
    for k in range(900):
        text = " ".join(pick.choice("abcdefgh") + pick.choice("aeiou") * pick.randint(1, 4) for _ in range(60))
        rows.append((k, text + (" idiot" if k % 5 == 0 else f" {twin}"), None))
    documents = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(600)], "doc_id long, toxic int")
    scores = []
    for options in ({}, {"block_words": 64}):
        scored = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, marks, **options)).where("doc_id >= 600").toPandas()
        assert ((scored["toxicity_score"] >= 0.5) == (scored["doc_id"] % 5 == 0)).mean() > 0.97
        scores.append(scored.sort_values("doc_id")["toxicity_score"].to_numpy())
    assert np.allclose(*scores)


def test_edited_counts_equal_whole_encodings(spark, documents, texts):
    path, pick = tokens.default_tokenizer(), random.Random(4)
    edits = [(k, n, pick.randrange(900), pick.choice((0, 5, 300)), pick.choice(("", " new words", "x\n"))) for k in texts for n in range(3)]
    frame = spark.createDataFrame(edits, "doc_id long, number int, at long, removed long, inserted string")
    with open(path) as f:
        encoder = tokens.Encoder(f.read())
    for r in edited_tokens.count_after_edits(edited_tokens.token_trees(documents, path), frame, path).collect():
        text = texts[r["doc_id"]] or ""
        assert r["tokens_before"] == len(encoder._encode(text)) // 4
        for _, _, at, removed, inserted in (e for e in edits if e[0] == r["doc_id"]):
            text = text[:at] + inserted + text[at + removed :]
        assert (r["text"], r["tokens_after"]) == (text, len(encoder._encode(text)) // 4)


def test_edits_go_on_from_earlier_ones(spark, documents, texts):
    """The second round of edits starts from the leaves that the first one left."""
    path, pick = tokens.default_tokenizer(), random.Random(12)
    schema = "doc_id long, number int, at long, removed long, inserted string"
    with open(path) as f:
        encoder = tokens.Encoder(f.read())
    edited, expected = documents, {doc: text or "" for doc, text in texts.items()}
    for _ in range(2):
        edits = [(k, n, pick.randrange(900), pick.choice((0, 40)), pick.choice(("", "added words. "))) for k in texts for n in range(2)]
        edited = edited_tokens.count_after_edits(edited, spark.createDataFrame(edits, schema), path)
        for doc, _, at, removed, inserted in edits:
            text = expected[doc]
            expected[doc] = text[:at] + inserted + text[at + removed :]
    found = {r["doc_id"]: (r["text"], r["tokens_after"]) for r in edited.collect()}
    assert found == {doc: (text, len(encoder._encode(text)) // 4) for doc, text in expected.items()}


def test_encoder_forgets_only_what_it_does_not_need(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_PIECES", 3)
    with open(tokens.default_tokenizer()) as f:
        encoder = tokens.Encoder(f.read())
    for text in ("one two three four five", "one six one seven", " eight nine ten one"):
        assert encoder.encode(text) == encoder._encode(text)
        assert len(encoder) <= 3 and len(encoder._older) <= 3


def test_encoder_cuts_words_like_the_tokenizer():
    """Words are told from marks before they are remembered, so "word," and "word." need one entry for the word."""
    with open(tokens.default_tokenizer()) as f:
        encoder = tokens.Encoder(f.read())
    parts = ["word", " caf\u00e9", "42", "\u00bd", "'ll", "'s", "'", ".", ", ", "  ", "\n", "\u00a0", "\u201c", "\u4e2d", "\u0301", "\u2003", "\u0663", "_"]
    pick = random.Random(7)
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=8))
        assert encoder.encode(text) == encoder._encode(text), text
    encoder.forget()
    assert not encoder and not encoder._older
    encoder.encode("word word, word. word; word! word? (word) word")
    assert sum("word" in piece for piece in encoder) == 2


def test_sorting_repeats_takes_bounded_memory():
    """A buffer of the size that is sorted at a time needs under 64 MB, and all of its bytes are repeats."""
    data = np.random.default_rng(1).integers(97, 123, repeats.SORT_BYTES // 2, np.uint8)
    data = np.concatenate((data, data))
    offsets = np.append(np.arange(0, len(data), 512), len(data))
    tracemalloc.start()
    covered = covered_by_repeats(data, offsets, repeats.SPAN)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert covered.all() and peak < 64 << 20


def test_a_repeated_harmless_word_is_not_toxic(spark):
    """One toxic text repeats a word hundreds of times; others that have it stay ordinary."""
    pick = random.Random(3)
    rows = []
    for k in range(900):
        text = " ".join(pick.choice("abcdefgh") + pick.choice("aeiou") * pick.randint(1, 4) for _ in range(60))
        rows.append((k, text + (" idiot" if k % 5 == 0 else " harmless" if k % 5 == 1 and k >= 600 else ""), None))  # made-up insult
    rows[5] = (5, rows[5][1] + " harmless" * 400, None)
    documents = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(600)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, marks)).where("doc_id >= 600").toPandas()
    assert ((scored["toxicity_score"] >= 0.5) == (scored["doc_id"] % 5 == 0)).mean() > 0.97


def test_columns_of_the_caller_stay(spark, documents):
    """Also those named like columns that the operators make or use themselves."""
    names = ["version", "n_bytes", "_version", "kept"]
    own = documents.select("doc_id", "text", *(F.lit(f"{n} of the caller").alias(n) for n in names))
    cut = repeats.cut_repeats(own)
    assert cut.columns == own.columns
    assert cut.select(names).distinct().collect() == own.select(names).distinct().collect()
