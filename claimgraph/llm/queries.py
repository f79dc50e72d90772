"""The corpus operators applied to the tables of one data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns one
row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.llm import decontamination, hamming, infilling, licenses, near_duplicates, packing, quality, repeats, sharding, tokens, toxicity
from claimgraph.workspace import join


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{table}.parquet"))


def held_out() -> Column:
    """True for the fifth of the documents whose labels no model may learn."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: held_out, score, and predicted = 1 from a score of 0.3."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.train_quality(documents, labels.where(~held_out()))
    scored = quality.score_quality(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: held_out, score, and predicted = 1 from a score of 0.5."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = toxicity.train_toxicity(documents, labels.where(~held_out()))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: n_shingles, component_id and whether it is the one kept."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark windows, and a digest of the items found."""
    found = decontamination.find_contamination(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeat elsewhere, and a digest of what remains without them."""
    cut = repeats.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokens.default_tokenizer())


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 40 that hold nearly the same number of bytes."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    placed = sharding.shard_by_bytes(documents.withColumn("text_crc32", crc), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or states, and where the names stand."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by sign code, of every twentieth vector id."""
    return hamming.nearest_codes(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 10)


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged to have its middle filled in, with digests of the output and of what it restores to."""
    made = infilling.fill_in_middle(read(spark, data_dir, "documents"))
    original = infilling.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", F.col("tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"),
    )
