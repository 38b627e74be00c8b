"""Warehouse maintenance: upserts, cascading deletes, full rebuilds and the change data feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import load_order, load_order_key
from stakebook.operators.dedupe import first_per_key
from stakebook.plans.holdings.amendments import (
    SUPERSEDED,
    get_holdings_filings,
    with_filing_roles,
)
from stakebook.plans.ingest.loading import (
    load_archives,
    load_raw_tables,
    get_or_load_warehouse,
    get_or_seed_warehouse,
)
from stakebook.schemas import INFOTABLE, Table
from stakebook.session import (
    scale_scan_partitions,
    scratch_table,
    scale_shuffle_partitions,
    scale_initial_shuffle_partitions,
)
from stakebook.sources.dataset import Dataset
from stakebook.sources.warehouse import Warehouse


def upsert_latest(
    warehouse: Warehouse, table: Table, typed_rows: DataFrame
) -> DataFrame:
    """Upsert the latest row for each key, and return the ``old`` and ``new`` rows.

    A row is skipped unless it comes after the stored row in load order, which makes the upsert idempotent.
    """

    def prepare_join_side(rows: DataFrame, alias: str) -> DataFrame:
        return rows.select(
            *table.key,
            F.struct("*").alias(alias),
            load_order_key("line_no").alias(f"{alias}_position"),
        )

    newest_first = [key.desc() for key in load_order("line_no")]
    latest = first_per_key(typed_rows, table.key, newest_first)
    stored = warehouse.loaded(table)
    incoming_count = typed_rows.count()
    with scale_scan_partitions(
        warehouse.spark, incoming_count
    ), scale_shuffle_partitions(warehouse.spark, incoming_count + stored.count()):
        changes = scratch_table(
            prepare_join_side(latest, "new")
            .join(prepare_join_side(stored, "old"), table.key, "left")
            .where("old IS NULL OR new_position > old_position")
            .select("old", "new")
        )
    if not changes.isEmpty():
        warehouse.upsert(table, changes.select("new.*"))
    return changes


def upsert_corrected_holdings(
    spark: SparkSession, folder: str, warehouse_path: str | None = None
) -> DataFrame:
    """Upsert redelivered holdings, and return those whose values changed, along with the changed column names."""
    dataset = Dataset(spark, folder)
    warehouse = get_or_load_warehouse(dataset, warehouse_path, [INFOTABLE])
    changes = upsert_latest(warehouse, INFOTABLE, dataset.delivered(INFOTABLE))
    changed_columns_sql = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in sorted(INFOTABLE.columns)
    )
    return (
        changes.where("old IS NOT NULL")
        .selectExpr(
            *(f"new.{column}" for column in INFOTABLE.key),
            f"array_compact(array({changed_columns_sql})) AS changed_columns",
            *(
                f"{side}.{column} AS {side}_{column}"
                for column in ["zip_name", "value", "sshprnamt"]
                for side in ["old", "new"]
            ),
        )
        .where(F.size("changed_columns") > 0)
    )


def cascade_delete_filings(
    spark: SparkSession,
    folder: str,
    warehouse_path: str | None = None,
    accession_numbers: DataFrame | None = None,
) -> DataFrame:
    """Delete filings (by default, the superseded ones) from all seven tables, and return deletion counts per table."""
    warehouse = get_or_load_warehouse(Dataset(spark, folder), warehouse_path)
    if accession_numbers is None:
        accession_numbers = with_filing_roles(get_holdings_filings(warehouse)).where(
            F.col("role") == SUPERSEDED
        )
    counts_before = warehouse.row_counts("rows_before")
    warehouse.delete_filings(
        scratch_table(accession_numbers.select("accession_number").distinct())
    )
    return counts_before.join(
        warehouse.row_counts("rows_after"), "table_name"
    ).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def rebuild_from_scratch(
    spark: SparkSession, folder: str, warehouse_path: str | None = None
) -> DataFrame:
    """Truncate the seven tables and the ledger, reload every readable archive, and return old and new row counts."""
    dataset = Dataset(spark, folder)
    warehouse = get_or_seed_warehouse(dataset, warehouse_path)
    counts_before = warehouse.row_counts("rows_removed")
    # Clear the ledger first, so a failure here can't leave ledger entries for rows that were deleted.
    removed_mark_count = warehouse.ledger.clear()
    warehouse.truncate()
    load_archives(warehouse, dataset.table("archives"), force=True)
    ledger_counts = warehouse.ledger.read().select(
        F.lit("ledger"), F.lit(removed_mark_count).cast("bigint"), F.count("*")
    )
    return counts_before.join(warehouse.row_counts("rows_after"), "table_name").union(
        ledger_counts
    )


def holding_change_feed(
    spark: SparkSession,
    folder: str,
    since_version: int = 0,
    warehouse_path: str | None = None,
) -> DataFrame:
    """Return the holdings inserted and deleted after ``since_version``, so a replica can sync without a full scan.

    ``change`` is ``insert`` or ``delete``, and an update produces one of each. If ``folder`` holds raw tables, a
    warehouse is first seeded with the marked archives. The feed then covers loading the remaining archives and
    upserting the latest row for each key.
    """
    if Warehouse.is_at(spark, folder):
        warehouse = Warehouse(spark, folder)
        start_state = {INFOTABLE.name: since_version}
    else:
        dataset = Dataset(spark, folder)
        marked_dataset = dataset.restricted_to(dataset.marked_names(INFOTABLE))
        warehouse = get_or_seed_warehouse(marked_dataset, warehouse_path, [INFOTABLE])
        start_state = warehouse.state()
        load_raw_tables(warehouse, dataset, [INFOTABLE])
        upsert_latest(warehouse, INFOTABLE, dataset.delivered(INFOTABLE))
    feed = warehouse.changes_since(INFOTABLE, start_state).select(
        "change", *INFOTABLE.columns, "zip_name", "line_no"
    )
    # Only deletes need a join, so only they are materialized here, where the join can get enough shuffle partitions.
    with scale_initial_shuffle_partitions(spark, warehouse.size()):
        deletes = scratch_table(feed.where("change = 'delete'"))
    return feed.where("change = 'insert'").union(deletes)
