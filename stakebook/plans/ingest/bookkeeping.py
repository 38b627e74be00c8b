"""Import ledger reports and reconciliation against the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import filing_window, zip_name_from_filename
from stakebook.functions.tables import union_tables
from stakebook.operators.ranking import number_rows
from stakebook.schemas import SUBMISSION, TABLES
from stakebook.sources.dataset import Dataset
from stakebook.sources.warehouse import Warehouse


def list_imported(warehouse: Warehouse) -> DataFrame:
    """Return the ledger entries with a ``position`` row number, starting from the most recent import."""
    return number_rows(warehouse.ledger.read(), [], [F.desc("imported_at"), "zip_name"])


def ledger_state(
    spark: SparkSession, folder: str, warehouse_path: str | None = None
) -> DataFrame:
    """Upsert the import marks into the ledger, and list its archives with their import counts from those marks."""
    import_marks = Dataset(spark, folder).table("import_marks")
    warehouse = Warehouse(spark, warehouse_path)
    warehouse.ledger.mark(import_marks)
    import_counts = import_marks.groupBy("zip_name").agg(
        F.count_distinct("imported_at").alias("imports")
    )
    ledger_entries = list_imported(warehouse).join(import_counts, "zip_name", "left")
    return ledger_entries.select(
        "zip_name", "imported_at", F.zeroifnull("imports").alias("imports"), "position"
    )


def _count_rows_per_file(dataset: Dataset) -> DataFrame:
    rows = union_tables(
        TABLES, lambda table: dataset.table(table.name).select("zip_name")
    )
    return rows.groupBy("zip_name", "table_name").count()


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each known archive as ``imported``, ``pending`` or ``files_gone`` (imported, but files are missing)."""
    dataset = Dataset(spark, folder)
    zip_files = (
        dataset.table("archives")
        .select(zip_name_from_filename("filename").alias("zip_name"), "filename")
        .dropna()
    )
    status = (
        F.when(F.isnull("imported_at"), "pending")
        .when(F.expr("unpacked_rows + packed_files = 0"), "files_gone")
        .otherwise("imported")
    )
    return (
        _count_rows_per_file(dataset)
        .unionByName(zip_files, allowMissingColumns=True)
        .unionByName(dataset.table("import_marks"), allowMissingColumns=True)
        .groupBy("zip_name")
        .agg(
            F.sort_array(F.collect_set("table_name")).alias("unpacked_tables"),
            F.zeroifnull(F.sum("count")).alias("unpacked_rows"),
            F.count("filename").alias("packed_files"),
            F.max("imported_at").alias("imported_at"),
        )
        .withColumn("status", status)
    )


def archive_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Number archives chronologically and count filings before, within and after the date range in each name."""
    window_start, window_end = filing_window()
    conditions = {
        "filed_before": "filing_date < window_start",
        "filed_within": "filing_date BETWEEN window_start AND window_end",
        "filed_after": "filing_date >= window_start AND filing_date > window_end",
        "undecided": "filing_date IS NULL OR window_start IS NULL",
    }
    archives = (
        Dataset(spark, folder)
        .typed(SUBMISSION)
        .withColumns({"window_start": window_start, "window_end": window_end})
        .groupBy("zip_name", "window_start", "window_end")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(F.expr(sql)).alias(name) for name, sql in conditions.items()),
        )
    )
    numbered_archives = number_rows(
        archives, [], [F.asc_nulls_last("window_start"), "zip_name"]
    )
    return numbered_archives.select(
        "zip_name", "window_start", "window_end", "position", "n_rows", *conditions
    )


def delivery_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count source files and raw rows per table, per archive and in ``total``, to help size a load."""
    dataset = Dataset(spark, folder)
    level = "CASE WHEN table_name IS NOT NULL THEN 'table' WHEN zip_name IS NOT NULL THEN 'archive' ELSE 'total' END"
    return (
        _count_rows_per_file(dataset)
        .groupingSets([["table_name"], ["zip_name"], []], "table_name", "zip_name")
        .agg(
            F.count("*").alias("files"),
            F.sum("count").alias("n_rows"),
            F.max("count").alias("largest_file_rows"),
        )
        .selectExpr(
            f"{level} AS level",
            "coalesce(table_name, zip_name, '') AS name",
            "* EXCEPT (table_name, zip_name)",
        )
    )
