"""Bulk load into a table of an external relational database over JDBC.

The target keeps its declared schema: its rows are removed with TRUNCATE, and
the conformed claims are inserted in batches from every partition in parallel.
The database must be reachable from every executor.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

#: Rows per JDBC insert batch.
BATCH_ROWS = 10_000


class LoadCountMismatch(RuntimeError):
    """The target holds a different number of rows than the source."""


def load_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = BATCH_ROWS,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> int:
    """Replace the target table's rows with ``df`` and recount them.

    Returns the committed row count; raises when it differs from the source.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    obs = Observation("jdbc_source_rows")
    writer = (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
    )
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
    source_rows = int(obs.get["rows"])
    committed = read_jdbc(df.sparkSession, url, table, properties).count()
    if committed != source_rows:
        raise LoadCountMismatch(f"{table} holds {committed} rows, the source {source_rows}")
    return committed


def read_jdbc(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
