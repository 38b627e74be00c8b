"""Streaming ingestion of archives as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.operators.dedupe import INSERTED, REJECTED
from stakebook.plans.ingest.loading import load_archives
from stakebook.session import new_scratch_path
from stakebook.sources.dataset import Dataset
from stakebook.sources.warehouse import Warehouse
from stakebook.streaming.replay import (
    BatchSize,
    process_available_batches,
    read_table_stream,
)


def ingest_archives(archives_df: DataFrame, state: str) -> Warehouse:
    """Load a stream of archives into ``state/warehouse`` using the batch loader.

    The streaming checkpoint, rather than the ledger, ensures that each archive is loaded exactly once. Two archives
    with the same zip name are therefore both loaded, regardless of arrival order.
    """
    warehouse_path = f"{state}/warehouse"
    process_available_batches(
        archives_df,
        state,
        lambda batch, tag: load_archives(
            Warehouse(batch.sparkSession, warehouse_path), batch, True, tag
        ),
    )
    return Warehouse(archives_df.sparkSession, warehouse_path)


def stream_archive_ingest(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    batch: BatchSize = BatchSize(),
) -> DataFrame:
    """Stream archives into the seven tables and return the stored row and delivery counts per table and filing."""
    state = state or new_scratch_path(spark, "archive-stream")
    warehouse = ingest_archives(
        read_table_stream(Dataset(spark, folder), "archives", batch), state
    )
    return (
        warehouse.outcomes()
        .where(F.col("outcome") != REJECTED)
        .groupBy("table_name", "accession_number")
        .agg(
            F.count_if(F.col("outcome") == INSERTED).alias("rows_stored"),
            F.count_distinct("archive_filename").alias("deliveries"),
        )
    )
