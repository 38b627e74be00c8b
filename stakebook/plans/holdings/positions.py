"""Quarter-end positions per manager, with amendments applied and values in dollars."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.filings import (
    EXACT_DECIMAL_TYPE,
    dollar_value,
    quarter_end,
    total,
)
from stakebook.functions.tables import union_tables
from stakebook.operators.joins import semi_join, lookup_join, skew_join
from stakebook.plans.holdings.amendments import (
    REPORT_KEY,
    SUPERSEDED,
    get_holdings_filings,
    summarize_reports,
    with_filing_roles,
)
from stakebook.schemas import COVERPAGE, INFOTABLE, SUBMISSION
from stakebook.session import scratch_table
from stakebook.sources.dataset import Filings, open_filings
from stakebook.sources.stored_table import StoredTable
from stakebook.sources.versions import MissingHistoryError
from stakebook.sources.warehouse import State, Warehouse

# The tables that positions are derived from.
SOURCE_TABLES = (SUBMISSION, COVERPAGE, INFOTABLE)

INSTRUMENT_KEY = ["cusip", "sshprnamttype", "putcall"]
POSITION_KEY = [*REPORT_KEY, *INSTRUMENT_KEY]
IS_STOCK = "sshprnamttype = 'SH' AND putcall = ''"
POSITIONS_SCHEMA = (
    "cik string, period date, cusip string, sshprnamttype string, putcall string,"
    f" shares {EXACT_DECIMAL_TYPE}, value_usd {EXACT_DECIMAL_TYPE}, holdings bigint"
)


def open_positions_table(warehouse: Warehouse, path: str | None = None) -> StoredTable:
    """Open a warehouse's materialized positions table. Each write is tagged with the source table versions it used."""
    return StoredTable(
        warehouse.spark, path or f"{warehouse.path}/positions", POSITIONS_SCHEMA
    )


def get_source_versions(positions_table: StoredTable) -> dict[str, int] | None:
    tag = next(
        (version.summary["tag"] for version in positions_table.live_versions()), None
    )
    return tag and json.loads(tag)


def get_filing_holdings(
    filings: Filings, filings_df: DataFrame, few: bool = False
) -> DataFrame:
    """Join ``filings_df`` to its holdings that have a CUSIP, and add ``value_usd``.

    Instrument key columns are upper-cased, with nulls replaced by empty strings. Set ``few`` when ``filings_df`` is
    small to filter the holdings before the join.
    """
    if few:
        holdings = filings.loaded(
            INFOTABLE, filings_df.select("accession_number")
        ).select(INFOTABLE.columns)
        holdings = lookup_join(holdings, filings_df, "accession_number")
    else:
        holdings = filings.holdings_with(filings_df)
    key_exprs = [
        f"upper(coalesce({column}, '')) AS {column}" for column in INSTRUMENT_KEY
    ]
    holdings = holdings.where("cusip IS NOT NULL").selectExpr(
        *filings_df.columns, *key_exprs, "sshprnamt", "value"
    )
    return holdings.withColumn("value_usd", dollar_value())


def aggregate_positions(
    filings: Filings, filings_df: DataFrame, few: bool = False
) -> DataFrame:
    """Aggregate the effective filings in ``filings_df`` into positions, with the flags from ``with_filing_roles``."""
    effective_filings = with_filing_roles(filings_df).where(F.col("role") != SUPERSEDED)
    return (
        get_filing_holdings(filings, effective_filings, few)
        .groupBy(*POSITION_KEY)
        .agg(
            total("sshprnamt").alias("shares"),
            total("value_usd").alias("value_usd"),
            F.count("*").alias("holdings"),
            F.max("reported_before").alias("reported_before"),
            F.max("reported_after").alias("reported_after"),
        )
    )


def compute_positions(filings: Filings, report_keys: DataFrame | None) -> DataFrame:
    """Compute positions in the stored schema, aggregating only the reports in ``report_keys`` (all if None)."""
    filings_df = scratch_table(semi_join(get_holdings_filings(filings), report_keys))
    return aggregate_positions(filings, filings_df, few=report_keys is not None).drop(
        "reported_before", "reported_after"
    )


def get_report_keys(submissions: DataFrame) -> DataFrame:
    return scratch_table(
        submissions.select(
            "cik", quarter_end("periodofreport").alias("period")
        ).distinct()
    )


def reports_changed_since(warehouse: Warehouse, state: State) -> DataFrame | None:
    """Return the current and former report keys of changed filings, or None if the change history has been deleted."""
    try:
        change_feeds = {
            table: warehouse.changes_since(table, state) for table in SOURCE_TABLES
        }
    except MissingHistoryError:
        return None
    changed_filings = union_tables(
        SOURCE_TABLES, lambda table: change_feeds[table].select("accession_number")
    ).drop("table_name")
    current_submissions = warehouse.loaded(SUBMISSION, among=changed_filings.distinct())
    return get_report_keys(
        current_submissions.union(change_feeds[SUBMISSION].drop("change"))
    )


def _read_up_to_date_positions(warehouse: Warehouse) -> DataFrame | None:
    """Read the stored positions and recompute stale reports. Return None if those reports can't be determined."""
    positions_table = open_positions_table(warehouse)
    # Read the tag before the rows: if a refresh commits in between, some reports are just recomputed redundantly.
    source_versions = get_source_versions(positions_table)
    stored_df = positions_table.read()
    if source_versions == warehouse.state():
        return stored_df
    if (
        not source_versions
        or (stale_keys := reports_changed_since(warehouse, source_versions)) is None
    ):
        return None
    return skew_join(stored_df, stale_keys, REPORT_KEY, "left_anti").unionByName(
        compute_positions(warehouse, stale_keys)
    )


def positions(filings: Filings) -> DataFrame:
    """Return all current positions.

    If a warehouse has them materialized, only reports that changed since the last refresh are recomputed. Readers
    therefore never see stale positions, and never have to write to the warehouse to avoid a full rebuild.
    """
    filings_df = get_holdings_filings(filings)
    if (
        isinstance(filings, Warehouse)
        and (current_df := _read_up_to_date_positions(filings)) is not None
    ):
        return skew_join(
            current_df, summarize_reports(filings_df).drop("base"), REPORT_KEY, "left"
        )
    return aggregate_positions(filings, filings_df)


def stock_positions(filings: Filings) -> DataFrame:
    """Return positive share positions, excluding options and debt, with one row per CIK, period and CUSIP."""
    return (
        positions(filings)
        .where(f"{IS_STOCK} AND shares > 0")
        .drop("sshprnamttype", "putcall")
    )


def with_previous_quarter(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Pair each key's ``columns`` with the previous quarter's values as ``previous_<column>``; a missing side is null.

    A row with no successor in the next quarter also emits a row for that quarter. One window per key therefore
    replaces a full outer self-join, and the input is computed and shuffled only once.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(key)} ORDER BY period)"
    next_period = "last_day(add_months(period, 3))"
    current_row = "struct(period, own, if(follows, previous, NULL) AS previous)"
    closing_row = f"struct({next_period} AS period, NULL AS own, own AS previous)"
    return (
        df.selectExpr(*key, "period", f"struct({', '.join(columns)}) AS own")
        .selectExpr(
            "*",
            f"lag(own) {over_clause} AS previous",
            f"last_day(add_months(period, -3)) <=> lag(period) {over_clause} AS follows",
            f"{next_period} <=> lead(period) {over_clause} AS is_followed",
        )
        .selectExpr(
            *key,
            f"inline(if(is_followed, array({current_row}), array({current_row}, {closing_row})))",
        )
        .selectExpr(
            *key,
            "period",
            "own.*",
            *(f"previous.{column} AS previous_{column}" for column in columns),
        )
    )


def effective_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return shares and dollar value per manager, quarter and instrument, from base filings and additive amendments."""
    return positions(open_filings(spark, folder)).select(
        *POSITION_KEY, "shares", "value_usd", "holdings"
    )
