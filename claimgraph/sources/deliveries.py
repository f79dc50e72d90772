"""Claims from delivered files: only sound copies are loaded, and corrected files replace earlier ones.

A delivery is one copy of a file: ``file_id``, ``arrived_at``, ``expected_sha256``
and ``content``. Content holds lines of seven tab-separated values, each ended by
a newline; ``\\N`` is NULL. A copy is sound when its checksum is the expected one
and every line conforms. Others are set aside with the reason, before any row is
written.

Below the store's folder, ``lines`` only grows: each load adds the lines of the
copies it takes, under its own ``load_id``. ``loaded`` names these copies and is
written last, so lines of a load that broke off are never read. Readers take the
latest copy of each file. Loads may thus see deliveries in any order, together
or one by one, and see them again, and the claims come out the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimgraph.sources.claims import CLAIMS_SCHEMA
from claimgraph.workspace import join, materialize

#: Four texts of at most 10 characters, two counts and a payment.
LINE_PATTERN = r"^((\\N|[^\t\n]{0,10})\t){4}((\\N|-?[0-9]+)\t){2}(\\N|-?[0-9]+(\.[0-9]+)?)\z"

COPY_COLUMNS = "file_id bigint, arrived_at timestamp, sha256 string"
LOADED_SCHEMA = f"{COPY_COLUMNS}, load_id string"
REJECTED_SCHEMA = f"{COPY_COLUMNS}, expected_sha256 string, reason string"


def _parts() -> Column:
    """The content between newlines; the last part is what follows the last newline."""
    return F.split(F.col("content").cast("string"), "\n")


def _lines() -> Column:
    return F.slice(_parts(), 1, F.size(_parts()) - 1)


def _value(line: Column, at: int) -> Column:
    value = F.get(F.split(line, "\t"), F.lit(at))
    return F.when(value != r"\N", value)


def _values() -> list[Column]:
    """The claim columns of a ``line``."""
    return [_value(F.col("line"), at).cast(f.dataType).alias(f.name) for at, f in enumerate(CLAIMS_SCHEMA)]


def _conforms(line: Column) -> Column:
    fits = F.lit(True)
    for at in (4, 5):
        fits = fits & (_value(line, at).isNull() | _value(line, at).try_cast("bigint").isNotNull())
    return line.rlike(LINE_PATTERN) & fits


def check_copies(deliveries: DataFrame) -> DataFrame:
    """The checksum of every copy and the ``reason`` to reject it, NULL for a sound one."""
    sha256 = F.sha2("content", 256)
    reason = (
        F.when(F.col("expected_sha256").isNull(), "no checksum to compare")
        .when(F.col("content").isNull() | (sha256 != F.col("expected_sha256")), "checksum differs")
        .when(~F.is_valid_utf8(F.col("content").cast("string")), "not UTF-8")
        .when(F.element_at(_parts(), -1) != "", "last line has no end")
        .when(~F.forall(_lines(), _conforms), "a line does not conform")
    )
    return deliveries.select("file_id", "arrived_at", sha256.alias("sha256"), "expected_sha256", reason.alias("reason"))


def _stored(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """A table of the store, made empty if it is not there yet."""
    path = join(root, name)
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _lines_schema() -> str:
    return "file_id bigint, load_id string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLAIMS_SCHEMA)


def _latest(copies: DataFrame, *fields: str) -> DataFrame:
    """The copy of each file that arrived last."""
    return copies.groupBy("file_id").agg(F.max(F.struct("arrived_at", "sha256", *fields)).alias("copy")).select("file_id", "copy.*")


def load_deliveries(deliveries: DataFrame, root: str) -> None:
    """Add the sound copies among ``deliveries`` to the store at ``root``, if they are newer than what it holds."""
    spark = deliveries.sparkSession
    checked = materialize(check_copies(deliveries))
    rejected = checked.where("reason IS NOT NULL").select("file_id", "arrived_at", "sha256", "expected_sha256", "reason").distinct()
    known = _stored(spark, root, "rejected", REJECTED_SCHEMA)
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in known.columns]
    rejected = materialize(rejected.alias("new").join(known.alias("old"), same, "left_anti"))
    rejected.write.mode("append").parquet(join(root, "rejected"))

    load_id = uuid.uuid4().hex
    held = _latest(_stored(spark, root, "loaded", LOADED_SCHEMA)).select("file_id", F.struct("arrived_at", "sha256").alias("held"))
    taken = _latest(checked.where("reason IS NULL")).join(held, "file_id", "left")
    taken = materialize(taken.where(F.col("held").isNull() | (F.struct("arrived_at", "sha256") > F.col("held"))).drop("held"))

    key = ["file_id", "arrived_at", "sha256"]
    copies = deliveries.withColumn("sha256", F.sha2("content", 256)).join(taken, key, "left_semi").dropDuplicates(key)
    _stored(spark, root, "lines", _lines_schema())
    lines = copies.select("file_id", F.explode(_lines()).alias("line")).select("file_id", F.lit(load_id).alias("load_id"), *_values())
    lines.write.mode("append").parquet(join(root, "lines"))
    taken.select(*key, F.lit(load_id).alias("load_id")).write.mode("append").parquet(join(root, "loaded"))


def delivered_claims(spark: SparkSession, root: str) -> DataFrame:
    """The lines of the latest sound copy of every file, with its ``file_id``."""
    latest = _latest(_stored(spark, root, "loaded", LOADED_SCHEMA), "load_id")
    lines = _stored(spark, root, "lines", _lines_schema())
    return lines.join(latest, ["file_id", "load_id"], "left_semi").drop("load_id")


def rejected_copies(spark: SparkSession, root: str) -> DataFrame:
    """The copies set aside, each with its reason."""
    return _stored(spark, root, "rejected", REJECTED_SCHEMA)


def delivered_changes(deliveries: DataFrame) -> DataFrame:
    """What each sound copy changed against the file's sound copy before it, row by row.

    ``change`` is how many times more the row occurs than before, below 0 for removed
    rows. A copy's lines are read once: they count for the copy itself and against the
    next one of the file, and what adds up to 0 did not change. Copies without a file
    or a time of arrival are left out.
    """
    key = ["file_id", "arrived_at", "sha256"]
    sound = check_copies(deliveries).where("reason IS NULL AND file_id IS NOT NULL AND arrived_at IS NOT NULL").select(key).distinct()
    following = F.lead("arrived_at").over(Window.partitionBy("file_id").orderBy("arrived_at", "sha256"))
    sound = materialize(sound.withColumn("next_at", following))
    copies = deliveries.withColumn("sha256", F.sha2("content", 256)).join(sound, key).dropDuplicates(key)
    lines = copies.select("file_id", "arrived_at", "next_at", F.explode(_lines()).alias("line")).select("file_id", "arrived_at", "next_at", *_values())
    names = [f.name for f in CLAIMS_SCHEMA]
    counted = lines.groupBy("file_id", "arrived_at", "next_at", *names).agg(F.count("*").alias("n"))
    both = F.array(F.struct("arrived_at", F.col("n").alias("change")), F.struct(F.col("next_at").alias("arrived_at"), (-F.col("n")).alias("change")))
    signed = counted.select("file_id", *names, F.inline(both)).where("arrived_at IS NOT NULL")
    return signed.groupBy("file_id", "arrived_at", *names).agg(F.sum("change").alias("change")).where("change != 0")
