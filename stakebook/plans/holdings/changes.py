"""Position changes between quarters and across restatements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.filings import coalesce_zero, quarter_number, total
from stakebook.operators.joins import skew_join
from stakebook.operators.ranking import running_sums
from stakebook.plans.holdings.amendments import REPORT_KEY, get_holdings_filings
from stakebook.plans.holdings.positions import (
    INSTRUMENT_KEY,
    POSITION_KEY,
    with_previous_quarter,
    get_filing_holdings,
    positions,
    stock_positions,
)
from stakebook.sources.dataset import open_filings


def _position_changes(positions_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compare positions with the previous quarter. A row is ``comparable`` if the manager reported both quarters."""
    paired = with_previous_quarter(
        positions_df, key, ["shares", "value_usd", "reported_before", "reported_after"]
    )
    return paired.withColumns(
        {
            "comparable": F.coalesce("reported_before", "previous_reported_after"),
            "share_change": coalesce_zero("shares") - coalesce_zero("previous_shares"),
            "change": F.when(F.col("previous_shares").isNull(), "new")
            .when(F.col("shares").isNull(), "closed")
            .when(F.col("shares") > F.col("previous_shares"), "increased")
            .when(F.col("shares") < F.col("previous_shares"), "decreased")
            .otherwise("unchanged"),
        }
    )


def position_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify positions as new, closed, increased, decreased or unchanged between consecutive reported quarters."""
    changes = _position_changes(
        positions(open_filings(spark, folder)), [*INSTRUMENT_KEY, "cik"]
    ).where("comparable")
    amounts = [
        "previous_shares",
        "shares",
        "share_change",
        "previous_value_usd",
        "value_usd",
    ]
    return changes.select(
        *POSITION_KEY,
        *(coalesce_zero(amount).alias(amount) for amount in amounts),
        "change",
    )


def security_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate holdings per stock and quarter, and count the managers that entered, exited, bought or sold.

    A manager who starts or stops filing affects the holdings totals but not the flows.
    """
    changes = _position_changes(
        stock_positions(open_filings(spark, folder)), ["cusip", "cik"]
    )
    comparable = F.col("comparable")
    flows = {
        "entered": "new",
        "exited": "closed",
        "increased": "increased",
        "decreased": "decreased",
    }
    return (
        changes.where(comparable | F.col("shares").isNotNull())
        .groupBy("cusip", "period")
        .agg(
            F.count("shares").alias("holders"),
            total("shares").alias("total_shares"),
            total("value_usd").alias("total_value_usd"),
            *(
                F.count_if(comparable & (F.col("change") == change)).alias(flow)
                for flow, change in flows.items()
            ),
            total(F.when(comparable, F.col("share_change"))).alias("net_shares"),
        )
    )


def holding_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive quarters in which a manager held a stock (gaps and islands).

    ``sold`` indicates whether the end of the run was observed.
    """
    quarters_held = F.row_number().over(
        Window.partitionBy("cik", "cusip").orderBy("period")
    )
    return (
        stock_positions(open_filings(spark, folder))
        .withColumn("spell", quarter_number("period") - quarters_held)
        .groupBy("cik", "cusip", "spell")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.count("*").alias("quarters"),
            F.max("shares").alias("peak_shares"),
            F.min(F.struct(-F.col("shares"), "period"))["period"].alias("peak_period"),
            F.max_by("reported_after", "period").alias("sold"),
        )
        .drop("spell")
    )


def _restatement_filing_sets(filings_df: DataFrame) -> DataFrame:
    """Return each restatement that has earlier filings, along with the filings in effect just before it.

    Each superseding filing starts a new version (``edition``) of its report, so those filings are the previous version.
    """
    versioned = running_sums(
        filings_df.drop("filingmanager_name"),
        REPORT_KEY,
        ["sequence"],
        edition=F.col("replaces").cast("int"),
        position=F.lit(1),
    )
    restatements = versioned.where(
        "amendmenttype = 'RESTATEMENT' AND position > 1"
    ).selectExpr(
        *REPORT_KEY,
        "accession_number",
        "filing_date",
        "accession_number AS restatement",
        "edition - 1 AS edition",
    )
    replaced = skew_join(
        versioned,
        restatements.select(*REPORT_KEY, "edition", "restatement"),
        [*REPORT_KEY, "edition"],
    )
    columns = [*REPORT_KEY, "restatement", "accession_number", "filing_date"]
    return restatements.selectExpr(*columns, "'after' AS side").union(
        replaced.selectExpr(*columns, "'before'")
    )


def restatement_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions each restatement added, removed or changed relative to the report's previous version."""
    filings = open_filings(spark, folder)
    amounts = {
        f"{name}_{side}": F.sum(F.when(F.col("side") == side, coalesce_zero(column)))
        for name, column in [("shares", "sshprnamt"), ("value_usd", "value_usd")]
        for side in ["before", "after"]
    }
    compared = (
        get_filing_holdings(
            filings, _restatement_filing_sets(get_holdings_filings(filings))
        )
        .groupBy(
            F.col("restatement").alias("accession_number"), *INSTRUMENT_KEY, *REPORT_KEY
        )
        .agg(*(amount.alias(name) for name, amount in amounts.items()))
    )
    change = (
        F.when(F.col("shares_before").isNull(), "added")
        .when(F.col("shares_after").isNull(), "removed")
        .when(
            F.expr(
                "shares_before != shares_after OR value_usd_before != value_usd_after"
            ),
            "changed",
        )
    )
    return compared.select(
        "accession_number",
        *INSTRUMENT_KEY,
        *REPORT_KEY,
        change.alias("change"),
        *amounts,
    ).dropna(subset="change")
