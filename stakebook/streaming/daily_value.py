"""Compute totals per filing date from two streams, where a holding may arrive before or after its submission.

A late record can replace a holding or move a filing to another date, and Spark's stream joins can't retract emitted
rows. Each batch is therefore converted to *deltas*, which propagate from holdings to filings to daily totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import load_order_key
from stakebook.functions.filings import EXACT_DECIMAL_TYPE, dollar_value, total
from stakebook.functions.values import has_complete_key_sql, cast_raw_fields
from stakebook.operators.joins import semi_join
from stakebook.schemas import INFOTABLE, SUBMISSION, Table
from stakebook.session import new_scratch_path
from stakebook.sources.dataset import Dataset
from stakebook.sources.indexed_table import SHARD, IndexedTable
from stakebook.sources.stored_table import StoredTable
from stakebook.streaming.replay import (
    BatchSize,
    process_available_batches,
    read_table_stream,
)

DAILY_TOTALS_SCHEMA = (
    f"filing_date date, filings bigint, holdings bigint, value_usd {EXACT_DECIMAL_TYPE}"
)

# Each event is a submission or a holding. Submissions have a null infotable_sk.
_EVENT_LOG_SCHEMA = (
    "accession_number string, infotable_sk bigint, position struct<window_day int, zip_name string, line_no bigint>,"
    " filing_date date, value bigint, batch string"
)

# Number of directories that the event log's batches remain partitioned across after compaction.
_NUM_SHARDS = 256

# One row per batch and changed filing: the holding count and value deltas, plus the winning submission if it changed.
_FILING_CHANGES_SCHEMA = (
    f"accession_number string, holdings bigint, value {EXACT_DECIMAL_TYPE}, batch string, submission struct<"
    "position struct<window_day int, zip_name string, line_no bigint>, filing_date date, value bigint>"
)


def _to_log_events(raw_df: DataFrame, table: Table, payload_col: str) -> DataFrame:
    typed_df = cast_raw_fields(raw_df, table).where(has_complete_key_sql(table))
    return typed_df.select(
        *table.key, load_order_key("line_no").alias("position"), payload_col
    )


def _get_affected_filing_events(
    log: DataFrame, new_rows: DataFrame, batch_tag: str
) -> DataFrame:
    """Return all log rows for the filings in ``new_rows``, flagging rows from earlier batches with ``is_old``."""
    return semi_join(log, new_rows.select("accession_number").distinct()).withColumn(
        "is_old", F.col("batch") != batch_tag
    )


def _compute_filing_changes(events: DataFrame) -> DataFrame:
    """Compute per-filing deltas by comparing each key's first event in load order with and without the new batch."""
    event_sql = "struct(position, filing_date, value)"
    is_holding = F.col("infotable_sk").isNotNull()
    return (
        events.groupBy(*INFOTABLE.key)
        .agg(
            F.expr(f"min(if(is_old, {event_sql}, NULL)) AS old"),
            F.expr(f"min({event_sql}) AS new"),
        )
        .where("old IS DISTINCT FROM new")
        .groupBy("accession_number")
        .agg(
            F.count_if(is_holding & F.isnull("old")).alias("holdings"),
            (total("new.value") - total("old.value")).alias("value"),
            F.min(F.when(~is_holding, F.col("new"))).alias("submission"),
        )
    )


def _compute_daily_deltas(changes: DataFrame) -> DataFrame:
    """Retract each changed filing's old totals from its previous date and add its new totals to its current date."""
    sign = F.col("sign")
    return (
        changes.withColumn(
            "sign", F.expr("explode(if(is_old, array(1, -1), array(1)))")
        )
        .groupBy("accession_number", "sign")
        .agg(
            F.min("submission")["filing_date"].alias("filing_date"),
            (sign * F.sum("holdings")).alias("holdings"),
            (sign * total("value")).alias("value"),
        )
        .where("filing_date IS NOT NULL")
        .select(
            "filing_date",
            sign.alias("filings"),
            "holdings",
            dollar_value().alias("value_usd"),
        )
    )


def track_daily_totals(
    submissions: DataFrame, holdings: DataFrame, state: str
) -> DataFrame:
    """Update the ``state/days`` table from streams of raw submissions and holdings, and return it.

    Holdings whose submission hasn't arrived are buffered, pre-aggregated, in ``state/filings``. The much larger event
    log is indexed by filing, so a batch reads only the earlier batches that contain rows for the same filings.
    """
    spark = submissions.sparkSession
    event_log = IndexedTable(
        spark, f"{state}/deliveries", _EVENT_LOG_SCHEMA, ["accession_number"]
    )
    filing_changes = StoredTable(spark, f"{state}/filings", _FILING_CHANGES_SCHEMA)
    daily_totals = StoredTable(spark, f"{state}/days", DAILY_TOTALS_SCHEMA)

    def update_totals(batch_df: DataFrame, batch_tag: str) -> None:
        new_events = batch_df.withColumn("batch", F.lit(batch_tag)).withColumn(
            SHARD, F.pmod(F.hash("batch"), F.lit(_NUM_SHARDS))
        )
        affected_events = event_log.matching(
            event_log.append(new_events, batch_tag)
            .select("accession_number")
            .distinct()
        )
        changes = _compute_filing_changes(
            affected_events.withColumn("is_old", F.col("batch") != batch_tag)
        )
        appended_changes = filing_changes.append(
            changes.withColumn("batch", F.lit(batch_tag)), batch_tag
        )
        totals = (
            daily_totals.read()
            .unionByName(
                _compute_daily_deltas(
                    _get_affected_filing_events(
                        filing_changes.read(), appended_changes, batch_tag
                    )
                )
            )
            .groupBy("filing_date")
            .agg(
                F.sum("filings").alias("filings"),
                F.sum("holdings").alias("holdings"),
                total("value_usd").alias("value_usd"),
            )
        )
        daily_totals.replace(totals.where("filings > 0"), batch_tag)

    events = _to_log_events(submissions, SUBMISSION, "filing_date").unionByName(
        _to_log_events(holdings, INFOTABLE, "value"), allowMissingColumns=True
    )
    process_available_batches(events, state, update_totals)
    return daily_totals.read()


def stream_daily_filed_value(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    batch: BatchSize = BatchSize(),
) -> DataFrame:
    """Stream submissions and holdings and return the filing count, holding count and USD value per filing date."""
    dataset = Dataset(spark, folder)
    state = state or new_scratch_path(spark, "value-stream")
    holdings = read_table_stream(dataset, INFOTABLE.name, batch)
    return track_daily_totals(
        read_table_stream(dataset, SUBMISSION.name, batch), holdings, state
    )
