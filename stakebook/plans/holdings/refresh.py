"""Incremental refresh of the materialized positions table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.tables import union_tables
from stakebook.operators.joins import semi_join, skew_join
from stakebook.plans.holdings.positions import (
    POSITION_KEY,
    POSITIONS_SCHEMA,
    SOURCE_TABLES,
    open_positions_table,
    get_source_versions,
    positions,
    compute_positions,
    reports_changed_since,
    get_report_keys,
)
from stakebook.schemas import SUBMISSION
from stakebook.session import new_scratch_path, scratch_table
from stakebook.sources.dataset import Dataset, Filings
from stakebook.sources.stored_table import StoredTable
from stakebook.sources.warehouse import Warehouse


def _reports_with_pending_rows(dataset: Dataset) -> DataFrame:
    """Return the report keys of filings that have rows in archives not yet marked as imported.

    All of a filing's submissions are considered, because a new one can move the filing to a different report.
    """
    rows = union_tables(
        SOURCE_TABLES,
        lambda table: dataset.typed(table).select("accession_number", "zip_name"),
    )
    pending = (
        skew_join(rows, dataset.marked_names(), "zip_name", "left_anti")
        .select("accession_number")
        .distinct()
    )
    return get_report_keys(semi_join(dataset.typed(SUBMISSION), pending))


def refresh_positions(
    positions_table: StoredTable,
    filings: Filings,
    report_keys: DataFrame | None,
    tag: str | None = None,
) -> DataFrame:
    """Recompute positions for ``report_keys`` (all if None), merge the changes into the table and return them.

    Only those reports' holdings are read. The changes and the ``tag`` are committed atomically.
    """
    old_df = semi_join(positions_table.read(), report_keys)
    new_df = compute_positions(filings, report_keys)
    amounts = F.struct("shares", "value_usd", "holdings")
    changes = scratch_table(
        old_df.select(*POSITION_KEY, amounts.alias("old"))
        .join(new_df.select(*POSITION_KEY, amounts.alias("new")), POSITION_KEY, "full")
        .where("old IS DISTINCT FROM new")
    )
    if tag or not changes.isEmpty():
        positions_table.merge(
            changes.select(*POSITION_KEY),
            changes.where("new IS NOT NULL").select(*POSITION_KEY, "new.*"),
            tag,
        )
    return changes.where(
        "NOT (old.shares <=> new.shares AND old.value_usd <=> new.value_usd)"
    ).selectExpr(
        *POSITION_KEY,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
        *(
            f"{side}.{amount} AS {side}_{amount}"
            for amount in ["shares", "value_usd"]
            for side in ["old", "new"]
        ),
    )


def refresh_warehouse_positions(
    warehouse: Warehouse, table_path: str | None = None
) -> DataFrame:
    """Refresh a warehouse's materialized positions, which the position queries read, and return the changes.

    The source tables' change feeds identify filings loaded, corrected or deleted since the last refresh. The ledger is
    not consulted, so rows from a load that stopped before writing its import mark are also included.
    """
    positions_table = open_positions_table(warehouse, table_path)
    state = warehouse.state()
    report_keys = (
        reports_changed_since(warehouse, versions)
        if (versions := get_source_versions(positions_table))
        else None
    )
    return refresh_positions(
        positions_table, warehouse, report_keys, tag=json.dumps(state)
    )


def refresh_positions_incrementally(
    spark: SparkSession, folder: str, table_path: str | None = None
) -> DataFrame:
    """Merge archives without an import mark into the positions table and return the positions that changed.

    A missing table is first bootstrapped from the archives marked as imported. If ``folder`` is a warehouse, its
    change feeds are used instead.
    """
    if Warehouse.is_at(spark, folder):
        return refresh_warehouse_positions(Warehouse(spark, folder), table_path)
    dataset = Dataset(spark, folder)
    positions_table = StoredTable(
        spark, table_path or new_scratch_path(spark, "positions"), POSITIONS_SCHEMA
    )
    if not positions_table.exists():
        positions_table.replace(
            positions(dataset.restricted_to(dataset.marked_names()))
        )
    return refresh_positions(
        positions_table, dataset, _reports_with_pending_rows(dataset)
    )
