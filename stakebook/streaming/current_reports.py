"""Maintain each manager's current report as filings and amendments arrive in any order.

A late record can replace a filing and move it to another manager or quarter. This requires state under two keys, so two
streaming aggregations are chained:

1. *By filing:* tracks the first submission and cover page in load order, and every report that any version of the
   filing has referenced. Each new row emits an update to all those reports, including any the filing has moved out of.
2. *By report:* collects the filing updates. The report's row is computed from these alone and merged into the table.

Both use Spark's state store. A batch reads only its own rows and the state of their keys, regardless of history size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import load_order_key
from stakebook.functions.filings import quarter_end
from stakebook.functions.values import has_complete_key_sql, cast_raw_fields
from stakebook.plans.holdings.amendments import (
    ADDITION,
    BASE,
    REPORT_KEY,
    SUPERSEDED,
    annotate_filings,
    is_holdings_filing,
    with_filing_roles,
)
from stakebook.schemas import COVERPAGE, SUBMISSION, Table
from stakebook.session import checkpoint, new_scratch_path, scratch_table
from stakebook.sources import files
from stakebook.sources.dataset import Dataset
from stakebook.sources.stored_table import StoredTable
from stakebook.streaming.replay import (
    ROCKSDB_STATE_CONF,
    BatchSize,
    process_available_batches,
    following,
    read_table_stream,
)

CURRENT_REPORTS_SCHEMA = "cik string, period date, base_accession string, additions array<string>, superseded bigint, last_filing_date date"
UNBOUNDED_BATCH_SIZE = BatchSize(size_bytes=1 << 62)


def _first_record_aggregates() -> list[Column]:
    """Return aggregates that select the first submission and cover page in load order.

    Each struct starts with its load position, so its minimum is unaffected by arrival order or duplicates.
    """
    return [F.min(col_name).alias(col_name) for col_name in ("submission", "cover")]


def _aggregate_by_filing(submissions: DataFrame, coverpages: DataFrame) -> DataFrame:
    def parse_records(raw_df: DataFrame, table: Table) -> DataFrame:
        return (
            cast_raw_fields(raw_df, table)
            .where(has_complete_key_sql(table))
            .withColumn("position", load_order_key("line_no"))
        )

    submission_records = parse_records(submissions, SUBMISSION).select(
        "accession_number",
        F.struct("position", *SUBMISSION.columns[1:]).alias("submission"),
        F.when(
            is_holdings_filing(),
            F.struct("cik", quarter_end("periodofreport").alias("period")),
        ).alias("report"),
    )
    cover_records = parse_records(coverpages, COVERPAGE).select(
        "accession_number",
        F.struct("position", "amendmentno", "amendmenttype").alias("cover"),
    )
    records = submission_records.unionByName(cover_records, allowMissingColumns=True)
    return records.groupBy("accession_number").agg(
        *_first_record_aggregates(), F.collect_set("report").alias("reports")
    )


def _explode_filing_reports(filings: DataFrame) -> DataFrame:
    return filings.selectExpr(
        "explode(reports) AS report",
        "struct(accession_number, submission, cover) AS filing",
    )


def _members(reports: DataFrame) -> DataFrame:
    """Return the filings that still belong to each report according to their latest update."""
    filing_updates = reports.select("report", F.inline("filings"))
    latest = filing_updates.groupBy("report", "accession_number").agg(
        *_first_record_aggregates()
    )
    flattened = latest.select(
        "report",
        "accession_number",
        "submission.*",
        "cover.amendmentno",
        "cover.amendmenttype",
    )
    return annotate_filings(flattened, "report").where(
        F.struct(*REPORT_KEY) == F.col("report")
    )


def _summarize_reports(annotated_filings: DataFrame) -> DataFrame:
    role = F.col("role")
    additions = F.sort_array(
        F.collect_list(F.when(role == ADDITION, F.col("sequence")))
    )
    return (
        with_filing_roles(annotated_filings)
        .groupBy(*REPORT_KEY)
        .agg(
            F.max(F.when(role == BASE, F.col("accession_number"))).alias(
                "base_accession"
            ),
            additions["accession_number"].alias("additions"),
            F.count_if(role == SUPERSEDED).alias("superseded"),
            F.max("filing_date").alias("last_filing_date"),
        )
    )


def track_reports(
    submissions: DataFrame, coverpages: DataFrame, state: str
) -> DataFrame:
    """Update the ``state/reports`` table from streams of raw submissions and cover pages, and return it.

    A batch completes only once the table reflects it. A restart may emit filing updates twice, but applying them is
    idempotent.
    """
    spark = submissions.sparkSession
    filings = _aggregate_by_filing(submissions, coverpages)
    updates_path = f"{state}/announcements"
    table = StoredTable(spark, f"{state}/reports", CURRENT_REPORTS_SCHEMA)
    filing_updates = spark.readStream.schema(
        _explode_filing_reports(filings).schema
    ).parquet(f"{files.escape_glob(updates_path)}/*.parquet")
    reports = filing_updates.groupBy("report").agg(
        F.collect_set("filing").alias("filings")
    )

    def merge_reports(batch_df: DataFrame, _: str) -> None:
        batch_df = scratch_table(batch_df)
        table.merge(
            batch_df.select("report.*"),
            _summarize_reports(checkpoint(_members(batch_df))),
        )

    with following(
        reports, f"{state}/by_report", merge_reports, "update", ROCKSDB_STATE_CONF
    ) as process_all_available:

        def publish_filing_updates(batch_df: DataFrame, _: str) -> None:
            _explode_filing_reports(batch_df).write.parquet(updates_path, mode="append")
            process_all_available()

        process_available_batches(
            filings,
            f"{state}/by_filing",
            publish_filing_updates,
            "update",
            ROCKSDB_STATE_CONF,
        )
    return table.read()


def stream_current_reports(
    spark: SparkSession,
    folder: str,
    state: str | None = None,
    batch: BatchSize = BatchSize(),
) -> DataFrame:
    """Stream submissions and return the base filing, additions and superseded count per manager and quarter.

    All existing cover pages are read in the first batch. Any added later are picked up by the next run.
    """
    dataset = Dataset(spark, folder)
    submissions = read_table_stream(dataset, SUBMISSION.name, batch)
    coverpages = read_table_stream(dataset, COVERPAGE.name, UNBOUNDED_BATCH_SIZE)
    return track_reports(
        submissions, coverpages, state or new_scratch_path(spark, "report-stream")
    )
