"""Hourly monitoring of model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.plans.assistant.answer_formats import (
    RECORDING,
    WEBDATA,
    with_parsed_answers,
)
from stakebook.session import new_scratch_path, scratch_table
from stakebook.sources.dataset import Dataset
from stakebook.sources.stored_table import StoredTable
from stakebook.streaming.replay import (
    ROCKSDB_STATE_CONF,
    BatchSize,
    process_available_batches,
    read_table_stream,
)

HOURLY_USAGE_SCHEMA = (
    "hour_start timestamp, provider string, model string, calls bigint, total_tokens bigint, max_seconds double,"
    " invalid_answers bigint"
)
_HOURLY_GROUP_KEYS = ["hour_start", "provider", "model"]


def monitor_usage(calls: DataFrame, state: str) -> DataFrame:
    """Update the ``state/usage`` table from a stream of model calls, and return it.

    There is no watermark, because each call must be counted exactly once however late it or a duplicate arrives. The
    deduplication state therefore holds one ID per call, which RocksDB keeps on disk. A batch upserts only the hours
    that it changed.
    """
    usage_table = StoredTable(calls.sparkSession, f"{state}/usage", HOURLY_USAGE_SCHEMA)
    hourly_usage = (
        with_parsed_answers(calls)
        .withColumn(
            "unusable",
            F.col("analysis_type").isin(WEBDATA, RECORDING) & ~F.col("is_valid"),
        )
        .select(
            "call_id",
            "created_at",
            "provider",
            "model",
            "total_tokens",
            "processing_time",
            "unusable",
        )
        .dropDuplicates(["call_id"])
        .groupBy(
            F.window("created_at", "1 hour")["start"].alias("hour_start"),
            "provider",
            "model",
        )
        .agg(
            F.count("*").alias("calls"),
            F.sum("total_tokens").alias("total_tokens"),
            F.max("processing_time").alias("max_seconds"),
            F.count_if("unusable").alias("invalid_answers"),
        )
    )

    def upsert(batch_df: DataFrame, batch_tag: str) -> None:
        # The batch tag is intentionally unused: a replayed batch must be recomputed for Spark to commit its state.
        batch_df = scratch_table(batch_df)
        usage_table.merge(batch_df.select(_HOURLY_GROUP_KEYS), batch_df)

    process_available_batches(
        hourly_usage, state, upsert, mode="update", settings=ROCKSDB_STATE_CONF
    )
    return usage_table.read()


def stream_model_usage(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    batch: BatchSize = BatchSize(),
) -> DataFrame:
    """Stream model calls and return the call count, tokens, max latency and invalid answers per UTC hour and model."""
    state = state or new_scratch_path(spark, "usage-stream")
    return monitor_usage(
        read_table_stream(Dataset(spark, folder), "model_calls", batch), state
    )
