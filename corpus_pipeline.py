"""Turns raw documents into packed training sequences, stage by stage.

Poor texts go first, then all but one of each group of near duplicates, then long
strings that stand in several places, then texts that contain benchmark items.
What is left is tokenized and packed. Every stage is written as Parquet and read
again by the next, so a failed run can be followed up to the stage that failed.

Further columns of the documents pass unchanged, whatever their names. Rows without
an id or text are documents like any other, of repeated rows one stays, and no
documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.llm.decontamination import find_contamination, is_contaminated
from claimgraph.llm.frames import plainly_named
from claimgraph.llm.near_duplicates import drop_near_duplicates
from claimgraph.llm.packing import pack_documents
from claimgraph.llm.quality import score_quality, train_quality
from claimgraph.llm.queries import held_out, read
from claimgraph.llm.repeats import cut_repeats
from claimgraph.llm.tokens import default_tokenizer
from claimgraph.workspace import fresh_dir, join

#: Texts with a lower quality score are dropped.
LEAST_QUALITY = 0.3


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the texts that their nearest labelled texts call good."""
    texts = plainly_named(docs)
    model = train_quality(texts, read(spark, sf_dir, "labels").where(~held_out()))
    good = score_quality(texts, model, "_quality").where(F.col("_quality") >= LEAST_QUALITY)
    return good.select(texts.columns).toDF(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(plainly_named(docs)).toDF(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated strings and count the characters anew."""
    return cut_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts of which a twentieth or more stands in benchmark windows."""
    texts = plainly_named(docs)
    clean = find_contamination(texts, read(spark, sf_dir, "benchmark")).where(~is_contaminated())
    return clean.select(texts.columns).toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated string removal", cut_repeated_strings),
    ("benchmark decontamination", drop_benchmark_texts),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
