"""Per-table load reports: file counts, row counts, durations and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.functions.filings import safe_divide
from stakebook.operators.dedupe import IGNORED, INSERTED, REJECTED
from stakebook.sources.manifests import Manifest, write_documents
from stakebook.sources.warehouse import LoadResult

LOADED = "loaded"

# A report contains two lists, results and errors. Both are read from the same path.
LOAD_REPORT = Manifest(
    "load_results",
    "table_name string, files_total bigint, files_failed bigint, rows_read bigint, rows_rejected bigint,"
    " rows_ignored bigint, rows_loaded bigint, time_seconds double, rows_per_second double",
)
LOAD_ERRORS_REPORT = Manifest("errors", "table_name string, file string, error string")


def publish_load_report(
    load_result: LoadResult, files: DataFrame, total_seconds: float, path: str
) -> DataFrame:
    """Write and return a load report with one entry per table, plus a ``total`` entry.

    ``files`` provides each file's ``table_name``, ``status``, ``error`` and names. Tables are written in parallel, and
    each duration covers only that table's write. Each error is a separate entry in the report's error list, so the
    number of errors is not limited.
    """
    outcome = F.col("outcome")
    is_reported = F.col("table_name").isin(list(load_result.seconds))
    file_path = F.coalesce(
        "path", F.concat_ws("/", "archive_filename", "original_filename")
    )
    errors = files.where("error IS NOT NULL").select(
        "table_name", file_path.alias("file"), "error"
    )
    all_tables = files.sparkSession.range(1).select(
        F.explode(F.lit(list(load_result.seconds))).alias("table_name")
    )
    durations = {**load_result.seconds, "total": total_seconds}
    seconds = F.coalesce(
        *(
            F.when(F.col("table_name") == name, duration)
            for name, duration in durations.items()
        )
    )
    row_counts = {**load_result.rows, "total": sum(load_result.rows.values())}
    rows_read = F.coalesce(
        *(
            F.when(F.col("table_name") == name, count)
            for name, count in row_counts.items()
        )
    ).cast("bigint")
    # Only rejected and ignored rows need to be read back, since all other rows were loaded.
    skipped_rows = load_result.outcomes.where(outcome != INSERTED).select(
        "table_name", "outcome"
    )
    entries = (
        files.where(is_reported)
        .select("table_name", "status")
        .unionByName(skipped_rows, allowMissingColumns=True)
        .unionByName(all_tables, allowMissingColumns=True)
        .withColumn(
            "table_name",
            F.explode(
                F.array(F.when(is_reported, F.col("table_name")), F.lit("total"))
            ),
        )
        .where("table_name IS NOT NULL")
        .groupBy("table_name")
        .agg(
            F.count("status").alias("files_total"),
            F.count_if(F.col("status") != LOADED).alias("files_failed"),
            rows_read.alias("rows_read"),
            F.count_if(outcome == REJECTED).alias("rows_rejected"),
            F.count_if(outcome == IGNORED).alias("rows_ignored"),
            (rows_read - F.count(outcome)).alias("rows_loaded"),
        )
        .withColumns(
            {
                "time_seconds": seconds,
                "rows_per_second": safe_divide("rows_loaded", seconds),
            }
        )
    )
    report_lists = {
        LOAD_REPORT.list_name: entries,
        LOAD_ERRORS_REPORT.list_name: errors,
    }
    result_structs, error_structs = (
        rows.select(F.struct("*").alias(name)) for name, rows in report_lists.items()
    )
    write_documents(
        result_structs.unionByName(error_structs, allowMissingColumns=True),
        [F.array_compact(F.array(name)).alias(name) for name in report_lists],
        path,
        total_errors=F.count("errors"),
        **{
            f"total_{name}": F.max(f"load_results.{name}")
            for name in ("files_failed", "rows_loaded", "time_seconds")
        },
    )
    return LOAD_REPORT.read(files.sparkSession, path)
