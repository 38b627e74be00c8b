"""Load raw tables and compressed archives into the warehouse.

Each load skips input already marked in the ledger, writes the rest, and only then marks it. Loads are idempotent:
one that fails between those steps can be rerun, because the warehouse deduplicates against the rows it already has.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import zip_name_from_filename
from stakebook.operators.dedupe import IGNORED, INSERTED, REJECTED
from stakebook.operators.joins import (
    materialize_matching_keys,
    one_to_one_join,
    skew_join,
)
from stakebook.plans.ingest.load_reports import LOADED, publish_load_report
from stakebook.plans.ingest.normalizing import parse_archive_rows
from stakebook.schemas import INFOTABLE, TABLES, Table
from stakebook.sources.archives import is_data_file, unpack, unreadable
from stakebook.sources.dataset import Dataset
from stakebook.sources.manifests import Manifest
from stakebook.sources.warehouse import Warehouse, count_per_table

ARCHIVE_LOAD_REPORT = Manifest(
    "load_results",
    "table_name string, rows_before bigint, rows_read bigint, rows_rejected bigint, rows_ignored bigint,"
    " rows_inserted bigint, rows_after bigint",
)

_FILE_KEY = ["table_name", "zip_name"]


def load_raw_tables(
    warehouse: Warehouse,
    dataset: Dataset,
    tables: Sequence[Table] = TABLES,
    force: bool = False,
) -> DataFrame:
    """Load a dataset's filing tables, and return each row's outcome. ``force`` skips the ledger check."""

    def get_pending_rows(table: Table) -> DataFrame:
        rows = dataset.delivered(table).withColumn("table_name", F.lit(table.name))
        return (
            rows if force else warehouse.ledger.unmarked(rows, few_names=True)
        ).drop("table_name")

    load_result = warehouse.insert({table: get_pending_rows(table) for table in tables})
    warehouse.ledger.mark(load_result.archives)
    return load_result.outcomes


def reimport(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Force a full load to backfill tables that were marked but never loaded, and return row counts per file."""
    marked_names = warehouse.ledger.read().selectExpr("zip_name", "true AS marked")
    return (
        load_raw_tables(warehouse, dataset, force=True)
        .groupBy(*_FILE_KEY)
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(F.col("outcome") == INSERTED).alias("rows_inserted"),
        )
        .join(marked_names, "zip_name", "left")
        .selectExpr(
            *_FILE_KEY, "marked IS TRUE AS was_marked", "rows_read", "rows_inserted"
        )
    )


def resume_load(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Resume an interrupted load. Return each file's stored row count and the run that marked it (1 earlier, 2 current)."""
    previous_marks = warehouse.ledger.marked_tables().withColumn(
        "marked_in_run", F.lit(1)
    )
    load_raw_tables(warehouse, dataset)
    marks = (
        warehouse.ledger.marked_tables()
        .join(previous_marks, _FILE_KEY, "left")
        .fillna({"marked_in_run": 2})
    )
    stored_counts = (
        warehouse.outcomes()
        .groupBy(*_FILE_KEY)
        .agg(F.count_if(F.col("outcome") == INSERTED).alias("rows_stored"))
    )
    return stored_counts.join(marks, _FILE_KEY)


def load_archives(
    warehouse: Warehouse,
    archives: DataFrame,
    force: bool = False,
    tag: str | None = None,
) -> DataFrame:
    """Load the data files in compressed archives, and return each row's outcome.

    Archives marked in the ledger are skipped before unpacking, unless ``force`` is set. The rest are unpacked once to
    Parquet, which the seven table loads read in parallel. Unreadable archives are recorded in
    ``warehouse.unreadable_archives`` and left unmarked. The load report is written to ``reports/load``.
    """
    start_time = time.monotonic()
    if not force:
        named_archives = archives.withColumn(
            "zip_name", zip_name_from_filename("filename")
        )
        archives = named_archives.join(
            warehouse.ledger.complete_archives(), "zip_name", "left_anti"
        )
    unpacked = unpack(archives)
    blocks = unpacked if force else warehouse.ledger.unmarked(unpacked)
    load_result = warehouse.insert(
        {table: parse_archive_rows(blocks, table) for table in TABLES}, tag
    )
    data_files = warehouse.data_files.append(
        blocks.where(is_data_file() & (F.col("first_line") == 1)), tag
    )
    failures = warehouse.unreadable_archives.append(unreadable(unpacked), tag)
    warehouse.ledger.mark(
        unpacked.where(is_data_file() & F.col("header").isNotNull()).select("zip_name")
    )

    files = data_files.withColumn("status", F.lit(LOADED)).unionByName(
        failures, allowMissingColumns=True
    )
    report_path = f"{warehouse.path}/reports/load"
    publish_load_report(
        load_result,
        files.withColumn("path", F.lit(None)),
        time.monotonic() - start_time,
        report_path,
    )
    return load_result.outcomes


def get_or_load_warehouse(
    dataset: Dataset, path: str | None, tables: Sequence[Table] = TABLES
) -> Warehouse:
    """Return the warehouse at ``path``, first loading the dataset's filing tables if it is new."""
    warehouse = Warehouse(dataset.spark, path)
    if not warehouse.ledger.exists():
        load_raw_tables(warehouse, dataset, tables)
    return warehouse


def get_or_seed_warehouse(
    dataset: Dataset, path: str | None, tables: Sequence[Table] = TABLES
) -> Warehouse:
    """Like ``get_or_load_warehouse``, but seed a new warehouse's ledger from the dataset's ``import_marks``."""
    warehouse = Warehouse(dataset.spark, path)
    if not warehouse.ledger.exists():
        warehouse.insert(
            {table: dataset.delivered(table) for table in tables}, tag="seed"
        )
        warehouse.ledger.mark(dataset.table("import_marks"))
    return warehouse


def load_holdings(
    spark: SparkSession, folder: str, warehouse_path: str | None = None
) -> DataFrame:
    """Load the holdings, keeping the first row for each key, and return them with their number of ``copies``."""
    warehouse = Warehouse(spark, warehouse_path)
    load_raw_tables(warehouse, Dataset(spark, folder), [INFOTABLE])
    duplicate_counts = (
        warehouse.quarantine(INFOTABLE)
        .where(F.col("outcome") == IGNORED)
        .groupBy(*INFOTABLE.key)
        .count()
    )
    stored = one_to_one_join(
        warehouse.loaded(INFOTABLE),
        duplicate_counts,
        INFOTABLE.key,
        "left",
        warehouse.size(),
    )
    return stored.selectExpr(
        *INFOTABLE.columns, "zip_name", "line_no", "1 + coalesce(count, 0) AS copies"
    )


def backfill_unmarked_holdings(
    spark: SparkSession, folder: str, warehouse_path: str | None = None
) -> DataFrame:
    """Merge holdings from unmarked archives into those from marked archives, and return the inserted rows."""
    dataset = Dataset(spark, folder)
    warehouse = get_or_seed_warehouse(
        dataset.restricted_to(dataset.marked_names(INFOTABLE)),
        warehouse_path,
        [INFOTABLE],
    )
    load_raw_tables(warehouse, dataset, [INFOTABLE])
    stored = warehouse.loaded(INFOTABLE)
    inserted = skew_join(
        stored,
        materialize_matching_keys(dataset.marked_names(), stored),
        "zip_name",
        "left_anti",
    )
    return inserted.select(*INFOTABLE.columns, "zip_name", "line_no")


def incremental_archive_load(
    spark: SparkSession, folder: str, warehouse_path: str | None = None
) -> DataFrame:
    """Load archives not yet imported into the seven tables. Return the report, also written to ``reports/archives``."""
    dataset = Dataset(spark, folder)
    warehouse = get_or_seed_warehouse(dataset, warehouse_path)
    counts_before = warehouse.row_counts("rows_before")
    outcome = F.col("outcome")
    outcome_counts = count_per_table(
        load_archives(warehouse, dataset.table("archives")),
        rows_read=outcome.isNotNull(),
        **{f"rows_{name}": outcome == name for name in (REJECTED, IGNORED, INSERTED)},
    )
    return ARCHIVE_LOAD_REPORT.write(
        counts_before.join(outcome_counts, "table_name").join(
            warehouse.row_counts("rows_after"), "table_name"
        ),
        f"{warehouse.path}/reports/archives",
        total_rows_read=F.sum("rows_read"),
        total_rows_loaded=F.sum("rows_inserted"),
    )
