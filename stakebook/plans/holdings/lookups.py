"""Point lookups of holdings by manager or security that avoid a full warehouse scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.filings import dollar_value
from stakebook.operators.joins import skew_join
from stakebook.operators.ranking import running_sums
from stakebook.plans.ingest.loading import get_or_load_warehouse
from stakebook.schemas import INFOTABLE, SUBMISSION
from stakebook.session import scratch_table
from stakebook.sources.dataset import Dataset, Filings, open_filings

_FILING_COLUMNS = ["accession_number", "cik", "periodofreport", "filing_date"]


def holdings_of_managers(filings: Filings, ciks: Iterable[str | int]) -> DataFrame:
    """Return the given managers' holdings joined to their filing columns. Leading zeros in CIKs are optional."""
    padded_ciks = [str(cik).strip().zfill(10) for cik in ciks]
    reports = scratch_table(
        filings.loaded(SUBMISSION)
        .where(F.col("cik").isin(padded_ciks))
        .select(_FILING_COLUMNS)
    )
    return skew_join(
        filings.loaded(INFOTABLE, among=reports.select("accession_number")),
        reports,
        "accession_number",
    )


def holdings_of_securities(filings: Filings, cusips: Iterable[str]) -> DataFrame:
    """Return holdings of the given CUSIPs (case-insensitive), left joined to their filing columns."""
    holdings = filings.holdings_in([cusip.strip().upper() for cusip in cusips])
    return skew_join(
        holdings,
        filings.loaded(SUBMISSION).select(_FILING_COLUMNS),
        "accession_number",
        "left",
    )


def _sample_lookup_keys(filings: Filings) -> tuple[list[str], list[str]]:
    """Return the CIKs and CUSIPs with the highest, median and lowest holding counts. Only counts are shuffled."""
    filers = filings.loaded(SUBMISSION).select("accession_number", "cik")
    holdings = filings.loaded(INFOTABLE)
    counts_per_filing = skew_join(
        holdings.groupBy("accession_number").count(), filers, "accession_number"
    )
    by_manager = counts_per_filing.groupBy(
        F.lit("cik").alias("kind"), F.col("cik").alias("wanted")
    )
    by_security = holdings.groupBy(
        F.lit("cusip").alias("kind"), F.upper("cusip").alias("wanted")
    )
    key_counts = (
        by_manager.agg(F.sum("count").alias("count"))
        .union(by_security.count())
        .dropna()
    )
    ranked = running_sums(
        key_counts, ["kind"], [F.desc("count"), "wanted"], place=F.lit(1)
    )
    sample = ranked.where(
        "place IN (1, (place_total + 1) DIV 2, place_total)"
    ).collect()
    return [row.wanted for row in sample if row.kind == "cik"], [
        row.wanted for row in sample if row.kind == "cusip"
    ]


def lookup_holdings(
    spark: SparkSession,
    folder: str,
    ciks: Iterable[str | int] | None = None,
    cusips: Iterable[str] | None = None,
    warehouse_path: str | None = None,
) -> DataFrame:
    """Look up as-filed holdings by manager and by security. A holding that matches both appears twice.

    Raw tables are first loaded into a warehouse, once. If neither ``ciks`` nor ``cusips`` is given, the largest, median
    and smallest manager and security by holding count are used.
    """
    filings = open_filings(spark, folder)
    if isinstance(filings, Dataset):
        filings = get_or_load_warehouse(
            filings, warehouse_path, [SUBMISSION, INFOTABLE]
        )
    if ciks is None and cusips is None:
        ciks, cusips = _sample_lookup_keys(filings)
    output_columns = [
        *INFOTABLE.key,
        "cik",
        "periodofreport",
        "cusip",
        "nameofissuer",
        "sshprnamt",
        "value",
    ]

    def format_matches(matches: DataFrame, key_column: str) -> DataFrame:
        lookup_columns = [
            F.lit(key_column).alias("lookup_by"),
            F.upper(key_column).alias("lookup_value"),
        ]
        return matches.select(
            *lookup_columns, *output_columns, dollar_value().alias("value_usd")
        )

    manager_matches = format_matches(holdings_of_managers(filings, ciks or ()), "cik")
    return manager_matches.union(
        format_matches(holdings_of_securities(filings, cusips or ()), "cusip")
    )
