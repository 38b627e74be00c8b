"""Cumulative data quality counters for the holdings stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.values import (
    any_sql,
    has_complete_key_sql,
    cast_raw_fields,
    unparseable_sql,
)
from stakebook.schemas import INFOTABLE
from stakebook.session import new_scratch_path
from stakebook.sources.dataset import Dataset
from stakebook.sources.stored_table import StoredTable
from stakebook.streaming.replay import (
    BatchSize,
    process_available_batches,
    read_table_stream,
)

ALERT_THRESHOLD_PERCENT = 2

_UNPARSEABLE_SQL = (
    f"{any_sql(map(unparseable_sql, INFOTABLE.parsed_fields))} AS unparseable"
)
_COUNTER_CONDITIONS = {
    "n_rows": "true",
    "null_keys": f"NOT ({has_complete_key_sql(INFOTABLE)})",
    "null_values": "value IS NULL",
    "unparseable_rows": "unparseable",
    "bad_cusips": "length(cusip) IS DISTINCT FROM 9",
}
BATCH_COUNTERS_SCHEMA = ", ".join(
    [
        "batch string",
        "zip_name string",
        *(f"{name} bigint" for name in _COUNTER_CONDITIONS),
    ]
)


def track_quality_counters(holdings: DataFrame, state: str) -> DataFrame:
    """Append each batch's per-archive counters to ``state/counters``, and return the totals with an ``alert`` flag."""
    counters_table = StoredTable(
        holdings.sparkSession, f"{state}/counters", BATCH_COUNTERS_SCHEMA
    )

    def append_counters(batch_df: DataFrame, batch_tag: str) -> None:
        typed_df = cast_raw_fields(batch_df, INFOTABLE, _UNPARSEABLE_SQL)
        batch_counts = typed_df.groupBy("zip_name").agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNTER_CONDITIONS.items()
            )
        )
        counters_table.append(
            batch_counts.withColumn("batch", F.lit(batch_tag)), batch_tag
        )

    process_available_batches(holdings, state, append_counters)
    totals = (
        counters_table.read()
        .groupBy("zip_name")
        .agg(*(F.sum(name).alias(name) for name in _COUNTER_CONDITIONS))
    )
    return totals.withColumn(
        "alert", 100 * F.col("null_values") > ALERT_THRESHOLD_PERCENT * F.col("n_rows")
    )


def stream_quality_counters(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    batch: BatchSize = BatchSize(),
) -> DataFrame:
    """Stream raw holdings and return invalid row counts per archive, with an alert if over 2% of values are null."""
    state = state or new_scratch_path(spark, "quality-stream")
    return track_quality_counters(
        read_table_stream(Dataset(spark, folder), INFOTABLE.name, batch), state
    )
