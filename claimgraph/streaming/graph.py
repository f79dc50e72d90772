"""Keep the graph tables current while claim rows arrive as a stream.

Edges are stateless: every micro-batch appends the billing and referral edges
of its rows, each into its own batch folder of the two edge tables. A replayed
batch (after a stop) rewrites its folders with the same rows, so no edge is
lost or repeated, while repeated claim rows still give repeated edges.

Nodes need state: a key seen in many batches is written once. The keys seen so
far are kept in Spark's state store, dealt out by key, so a batch looks up its own
keys only, however many nodes are stored. The state is saved with the stream's
checkpoint: a restart resumes at the first unfinished batch, with the keys as they
were before it. For very many nodes, choose the RocksDB state store in the session,
which keeps them on disk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.functions.keys import is_valid_key
from claimgraph.operators.graph import (
    BILLED_FOR_CTE,
    CLAIMS_CTE,
    PROCEDURES_CTE,
    PROVIDERS_CTE,
    REFERRED_TO_CTE,
    billed_for_edges,
    referred_to_edges,
)
from claimgraph.sources.claims import claims_view
from claimgraph.streaming.sources import parquet_stream
from claimgraph.workspace import join, ship_package

EDGE_COLUMNS = ["edge_type", "from_npi", "to_npi", "hcpcs_code", "month", "claims", "paid", "beneficiaries"]


def _tagged_billed(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.lit("billed_for").alias("edge_type"),
        F.col("provider_npi").alias("from_npi"),
        F.lit(None).cast("string").alias("to_npi"),
        "hcpcs_code",
        "month",
        "claims",
        "paid",
        "beneficiaries",
    )


def _tagged_referred(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.lit("referred_to").alias("edge_type"),
        "from_npi",
        "to_npi",
        "hcpcs_code",
        "month",
        "claims",
        "paid",
        F.lit(None).cast("int").alias("beneficiaries"),
    )


def run_edge_stream(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    after_commit: Callable[[int], None] | None = None,
) -> None:
    """Append each micro-batch's edges to ``billed_for`` and ``referred_to`` below ``output_path``.

    ``after_commit(batch_id)`` runs after a batch is written, before the stream
    marks it done.
    """
    claims = claims_view(parquet_stream(spark, source_path, max_files_per_trigger))

    def commit(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch={batch_id}"
        billed_for_edges(batch).write.mode("overwrite").parquet(join(output_path, "billed_for", folder))
        referred_to_edges(batch).write.mode("overwrite").parquet(join(output_path, "referred_to", folder))
        if after_commit:
            after_commit(batch_id)

    query = (
        claims.writeStream.foreachBatch(commit)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_edges(spark: SparkSession, output_path: str) -> DataFrame:
    """The edges written so far, as one table tagged by edge type."""
    billed = spark.read.parquet(join(output_path, "billed_for")).drop("batch")
    referred = spark.read.parquet(join(output_path, "referred_to")).drop("batch")
    return _tagged_billed(billed).unionByName(_tagged_referred(referred)).select(*EDGE_COLUMNS)


def node_keys(claims: DataFrame) -> DataFrame:
    """(node_type, node_key) for every valid provider number and code of each row."""
    kinds = F.array(
        F.struct(F.lit("provider").alias("node_type"), F.col("billing_provider_npi_num").alias("node_key")),
        F.struct(F.lit("provider").alias("node_type"), F.col("servicing_provider_npi_num").alias("node_key")),
        F.struct(F.lit("procedure").alias("node_type"), F.col("hcpcs_code").alias("node_key")),
    )
    keys = claims.select(F.explode(kinds).alias("k")).select("k.node_type", "k.node_key")
    return keys.where(is_valid_key("node_key"))


def _distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names).aggregate([]).to_batches()


def run_node_stream(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    after_commit: Callable[[int], None] | None = None,
) -> None:
    """Append each node key the first time it is seen to the node table at ``output_path``.

    A hot provider's rows are reduced to one key for each batch of rows read, before
    keys are dealt out. A replayed batch finds the same new keys and rewrites its
    folder, so no key is written twice.
    """
    ship_package(spark)
    keys = node_keys(claims_view(parquet_stream(spark, source_path, max_files_per_trigger)))
    fresh = keys.mapInArrow(_distinct_rows, keys.schema).dropDuplicates(["node_type", "node_key"])

    def commit(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join(output_path, f"batch={batch_id}"))
        if after_commit:
            after_commit(batch_id)

    query = (
        fresh.writeStream.foreachBatch(commit)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_nodes(spark: SparkSession, output_path: str) -> DataFrame:
    """The node keys written so far."""
    return spark.read.parquet(output_path).select("node_type", "node_key")


def stream_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw claims into the two edge tables and return the written edges."""
    from claimgraph.plans import inputs
    from claimgraph.workspace import fresh_dir

    root = fresh_dir(spark, "edge_stream")
    out = join(root, "edges")
    run_edge_stream(spark, inputs.table_path(data_dir, inputs.CLAIMS_TABLE), out, join(root, "checkpoint"))
    return streamed_edges(spark, out)


def stream_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw claims into the node table and return the written nodes."""
    from claimgraph.plans import inputs
    from claimgraph.workspace import fresh_dir

    root = fresh_dir(spark, "node_stream")
    out = join(root, "nodes")
    run_node_stream(spark, inputs.table_path(data_dir, inputs.CLAIMS_TABLE), out, join(root, "checkpoint"))
    return streamed_nodes(spark, out)


# Reference SQL over the raw claims: the tables the streams end with.

STREAM_GRAPH_EDGES_SQL = f"""WITH {CLAIMS_CTE},
{BILLED_FOR_CTE},
{REFERRED_TO_CTE}
SELECT 'billed_for' AS edge_type, provider_npi AS from_npi, CAST(NULL AS VARCHAR) AS to_npi, hcpcs_code, month,
       claims, paid, beneficiaries
FROM billed_for
UNION ALL
SELECT 'referred_to', from_npi, to_npi, hcpcs_code, month, claims, paid, CAST(NULL AS INTEGER)
FROM referred_to"""

STREAM_GRAPH_NODES_SQL = f"""WITH {CLAIMS_CTE},
{PROVIDERS_CTE},
{PROCEDURES_CTE}
SELECT 'provider' AS node_type, npi AS node_key FROM providers
UNION ALL
SELECT 'procedure', hcpcs_code FROM procedures"""
