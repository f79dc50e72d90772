"""Finds license statements by an exact set-similarity join with templates.

A text block is a run of words, wherever lines break in it. Blocks overlap, so that
every statement lies whole in one. A block matches a template when at least
``containment`` of the template's distinct words stand close together in it, those that name the license among them. Template words are ordered by
how many blocks of the corpus hold them. A block that lacks all of a template's
rarest words (its prefix) cannot match, so only prefix words are joined; the
number of words and the place of the shared word in the common order drop more
pairs, and the rest is decided on the whole sets.

Licenses named in so many words ("mit license") are counted besides, wherever
the words stand in a row. Words are runs of digits, letters and non-ASCII
characters; only A-Z are lower-cased. NULL and empty texts have no words. All work
is done by SQL expressions; texts are read where they lie.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.workspace import materialize

#: Least part of a template's words that a block must hold.
CONTAINMENT = 0.8
#: A statement may be spread over so many times the template's number of words.
REACH = 2
#: Names of licenses, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening statements of common licenses, with their labels and the words that may not be missing.
TEMPLATES = [
    ("mit", "released under the mit license", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ""),
    ("apache", "licensed under the apache license version 2 0", "apache"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "general public"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ""),
]

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """The words of a text with one space before, between and after them."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.concat(F.lit(" "), F.regexp_replace(F.concat(lowered, F.lit(" ")), _SEPARATORS, " ")).alias("words")


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def phrase_places(documents: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Add ``n_words``, ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` (an array) to every text."""
    normal = F.regexp_replace(plain_words(F.col("text")), "^ +", " ")
    found = documents.withColumn("_words", normal)
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        needle = f" {phrase} "
        present = F.contains("_words", F.lit(needle))
        counts.append(F.when(present, F.regexp_count("_words", F.lit(f"(?={needle})"))).otherwise(0))
        before = F.substring_index("_words", needle, 1)
        after = F.substring_index("_words", needle, -1)
        firsts.append(F.when(present, _spaces(before)))
        lasts.append(F.when(present, F.col("n_words") - _spaces(F.concat(after, F.lit(""))) - len(phrase.split())))
        labels.append(F.when(present, F.lit(label)))
    return (
        found.withColumn("n_words", F.greatest(_spaces(F.col("_words")) - 1, F.lit(0)))
        .withColumn("n_base", sum(counts, F.lit(0)).cast("long"))
        .withColumn("first_word", F.least(*firsts))
        .withColumn("last_word", F.greatest(*lasts))
        .withColumn("base_labels", F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))))
        .drop("_words")
    )


def text_blocks(documents: DataFrame, length: int) -> DataFrame:
    """Runs of words by ``doc_id`` and ``_version``; any ``length`` neighbouring words of a text are whole in one."""
    words = documents.select("doc_id", "_version", F.split(F.trim(plain_words(F.col("text"))), " ").alias("words"))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(length))
    return words.select("doc_id", "_version", F.explode(F.transform(starts, lambda at: F.slice("words", at + 1, 2 * length))).alias("run"))


def matching_blocks(documents: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Blocks that match a template: ``doc_id``, ``_version``, ``label`` and ``share`` of the template's words."""
    spark = documents.sparkSession
    vocabulary = sorted({w for _, text, _ in templates for w in text.split()})
    runs = text_blocks(documents, REACH * max(len(text.split()) for _, text, _ in templates))
    least = min(math.ceil(containment * len(set(text.split()))) for _, text, _ in templates)
    blocks = runs.select("*", F.array_intersect("run", F.lit(vocabulary)).alias("tokens"))
    counts = blocks.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n")).collect()
    order = {r["token"]: r["n"] for r in counts}
    ranked = sorted(vocabulary, key=lambda w: (order.get(w, 0), w))
    rows = []
    for label, text, names in templates:
        words = sorted(set(text.split()), key=ranked.index)
        needed = math.ceil(containment * len(words))
        fixed = (label, words, names.split(), needed, REACH * len(text.split()))
        rows += [(w, place, *fixed) for place, w in enumerate(words[: len(words) - needed + 1])]
    prefixes = spark.createDataFrame(rows, "token string, place int, label string, words array<string>, names array<string>, needed int, reach int")
    prefix_words = F.array_intersect("tokens", F.lit(sorted({r[0] for r in rows})))
    probes = blocks.where(F.size("tokens") >= least).select("*", F.explode(prefix_words).alias("token"))
    pairs = probes.join(F.broadcast(prefixes), "token")
    # The shared word and all rarer ones must leave room for enough common words.
    pairs = pairs.where((F.size("tokens") >= F.col("needed")) & (F.size("words") - F.col("place") >= F.col("needed")))
    pairs = pairs.where((F.size(F.array_intersect("tokens", "words")) >= F.col("needed")) & (F.size(F.array_except("names", "tokens")) == 0))
    close = F.transform(F.sequence(F.lit(0), F.size("run") - 1), lambda at: F.array_intersect(F.slice("run", at + 1, F.col("reach")), "words"))
    common = F.array_max(F.transform(close, lambda held: F.when(F.size(F.array_except("names", held)) == 0, F.size(held)).otherwise(0)))
    return pairs.where(common >= F.col("needed")).select("doc_id", "_version", "label", (common / F.size("words")).alias("share"))


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Add the phrase columns, ``labels`` (of phrases and blocks) and ``score`` (the best match, 0 to 1) to every text."""
    texts = documents.withColumn("_version", F.hash("text"))
    blocks = matching_blocks(texts, templates, containment)
    found = materialize(blocks.groupBy("doc_id", "_version").agg(F.collect_set("label").alias("_labels"), F.max("share").alias("_share")))
    found = found.withColumnsRenamed({"doc_id": "_their_id", "_version": "_their_version"})
    same = F.col("doc_id").eqNullSafe(F.col("_their_id")) & (F.col("_version") == F.col("_their_version"))
    both = phrase_places(texts).drop(*({"text"} & set(documents.columns))).join(found, same, "left")
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("_labels", F.array().cast("array<string>"))))
    score = F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0)))
    return both.withColumn("labels", labels).withColumn("score", score).drop("_their_id", "_their_version", "_labels", "_share", "_version")
