"""Ownership analytics: top holders, concentration, exposure and point-in-time ownership."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.filings import safe_divide, total
from stakebook.operators.dedupe import top_n_per_key
from stakebook.operators.joins import skew_join
from stakebook.plans.holdings.amendments import REPORT_KEY, get_holdings_filings
from stakebook.plans.holdings.positions import (
    IS_STOCK,
    with_previous_quarter,
    get_filing_holdings,
    positions,
    stock_positions,
)
from stakebook.session import checkpoint
from stakebook.sources.dataset import open_filings

PERCENTILES = (10, 50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Length of the CUSIP prefix that identifies the issuer.
_ISSUER_LENGTH = 6
_EXPOSURE_TYPES = ("share", "principal", "call", "put", "other")


def top_holders(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` managers by shares per stock and quarter, with their fraction of all reported shares."""
    filings = open_filings(spark, folder)
    positions_df = checkpoint(
        stock_positions(filings).select(*REPORT_KEY, "cusip", "shares", "value_usd")
    )
    security_key = ["cusip", "period"]
    totals = positions_df.groupBy(*security_key).agg(
        total("shares").alias("reported_shares")
    )
    names = (
        get_holdings_filings(filings)
        .groupBy(*REPORT_KEY)
        .agg(F.max_by("filingmanager_name", "sequence").alias("name"))
    )
    top_positions = top_n_per_key(
        positions_df, security_key, [F.desc("shares"), "cik"], count
    ).join(totals, security_key)
    return skew_join(top_positions, names, REPORT_KEY).select(
        *security_key,
        F.col("rank").cast("bigint").alias("holder_rank"),
        "cik",
        F.col("name").alias("manager_name"),
        "shares",
        "value_usd",
        safe_divide("shares", "reported_shares").alias("share_of_reported"),
    )


def manager_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size, top-10 weight, HHI and name turnover of each quarterly stock portfolio."""
    positions_df = stock_positions(open_filings(spark, folder)).where("value_usd > 0")
    positions_df = checkpoint(positions_df.select(*REPORT_KEY, "cusip", "value_usd"))
    top10_positions = top_n_per_key(positions_df, REPORT_KEY, [F.desc("value_usd")], 10)
    top10_totals = top10_positions.groupBy(*REPORT_KEY).agg(
        total("value_usd").alias("top10")
    )
    value = F.col("value_usd").cast("double")
    portfolios = (
        with_previous_quarter(positions_df, ["cusip", "cik"], ["value_usd"])
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("value_usd").alias("positions"),
            F.count("previous_value_usd").alias("previous_positions"),
            F.count("*").alias("in_either"),
            total("value_usd").alias("total_value_usd"),
            F.sum(value * value).alias("squares"),
        )
    )
    turnover_count = F.expr("2 * in_either - positions - previous_positions")
    return portfolios.join(top10_totals, REPORT_KEY).select(
        *REPORT_KEY,
        "positions",
        "total_value_usd",
        safe_divide("top10", "total_value_usd").alias("top10_weight"),
        F.least(safe_divide("squares", F.pow("total_value_usd", 2)), F.lit(1.0)).alias(
            "hhi"
        ),
        F.when(
            F.col("previous_positions") > 0, safe_divide(turnover_count, "in_either")
        ).alias("name_turnover"),
    )


def issuer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Sum quarterly dollar exposure by type (shares, debt, calls, puts, other), per issuer and across all issuers."""
    exposure_type = (
        F.when(F.expr(IS_STOCK), "share")
        .when(F.expr("sshprnamttype = 'PRN' AND putcall = ''"), "principal")
        .when(F.col("putcall") == "CALL", "call")
        .when(F.col("putcall") == "PUT", "put")
        .otherwise("other")
    )
    positions_df = positions(open_filings(spark, folder)).withColumn(
        "issuer", F.substring("cusip", 1, _ISSUER_LENGTH)
    )
    positions_df = checkpoint(
        positions_df.select(
            *REPORT_KEY, "issuer", "cusip", exposure_type.alias("kind"), "value_usd"
        )
    )

    def rollup_by_issuer(df: DataFrame) -> GroupedData:
        return df.withColumn("issuer", F.expr("explode(array(issuer, ''))")).groupBy(
            "period", "issuer"
        )

    security_totals = positions_df.groupBy("period", "issuer", "cusip").agg(
        *(
            total(F.when(F.col("kind") == name, F.col("value_usd"))).alias(
                f"{name}_usd"
            )
            for name in _EXPOSURE_TYPES
        ),
        total("value_usd").alias("total_usd"),
    )
    usd_columns = [f"{name}_usd" for name in (*_EXPOSURE_TYPES, "total")]
    return (
        rollup_by_issuer(security_totals)
        .agg(
            *(total(column).alias(column) for column in usd_columns),
            F.count("*").alias("securities"),
        )
        .join(
            rollup_by_issuer(positions_df).agg(
                F.count_distinct("cik").alias("managers")
            ),
            ["period", "issuer"],
        )
        .withColumn("level", F.expr("if(issuer = '', 'period', 'issuer')"))
        .select("level", "period", "issuer", *usd_columns, "managers", "securities")
    )


def approx_position_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of stock position value in dollars per quarter, using mergeable quantile sketches."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx(
        F.col("value_usd").cast("double"), fractions, _QUANTILE_ACCURACY
    )
    return (
        stock_positions(open_filings(spark, folder))
        .groupBy("period")
        .agg(
            F.count("*").alias("positions"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), estimates).alias("estimates"),
        )
        .select(
            "period",
            "positions",
            F.explode("estimates").alias("percentile", "approx_value_usd"),
        )
        .select("period", "percentile", "positions", "approx_value_usd")
    )


def _point_in_time_filings(
    filings_df: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the filings in each manager's latest public report, valid for month ends ``since`` through ``until``.

    The latest report changes only in months in which the manager files, so the window has one row per such month.
    """
    start_date = F.last_day(F.lit(first_month))
    end_date = F.last_day(F.lit(last_month))
    public_filings = filings_df.withColumn(
        "public_at", F.greatest(F.last_day("filing_date"), start_date)
    ).where(F.col("public_at") <= end_date)
    window = Window.partitionBy("cik").orderBy("since")
    latest_report = F.max("newest").over(window)
    intervals = (
        public_filings.groupBy("cik", F.col("public_at").alias("since"))
        .agg(
            F.expr(
                "max(struct(period, if(replaces, sequence, NULL) AS base)) AS newest"
            )
        )
        .select(
            "cik",
            "since",
            F.coalesce(
                F.last_day(F.add_months(F.lead("since").over(window), -1)), end_date
            ).alias("until"),
            latest_report["period"].alias("period"),
            latest_report["base"].alias("base"),
        )
    )
    return skew_join(public_filings, intervals, REPORT_KEY).where(
        "public_at <= since AND (base IS NULL OR sequence >= base)"
    )


def ownership_known_at_month_end(
    spark: SparkSession,
    folder: str,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Compute each stock's point-in-time ownership at every month end, for backtests without look-ahead bias.

    Positions are aggregated once per validity interval and only then exploded into months.
    """
    filings = open_filings(spark, folder)
    as_of_filings = _point_in_time_filings(
        get_holdings_filings(filings), first_month, last_month
    )
    positions_df = (
        get_filing_holdings(filings, as_of_filings)
        .where(IS_STOCK)
        .groupBy(*REPORT_KEY, "since", "until", "cusip")
        .agg(total("sshprnamt").alias("shares"), total("value_usd").alias("value_usd"))
        .where("shares > 0")
        .selectExpr(
            "*", "1 AS holders", "period AS oldest_period", "period AS newest_period"
        )
    )
    measures = [
        F.sum("holders").alias("holders"),
        total("shares").alias("shares"),
        total("value_usd").alias("value_usd"),
        F.min("oldest_period").alias("oldest_period"),
        F.max("newest_period").alias("newest_period"),
    ]
    return (
        positions_df.groupBy("cusip", "since", "until")
        .agg(*measures)
        .withColumn(
            "month", F.expr("explode(sequence(0, int(months_between(until, since))))")
        )
        .groupBy(F.last_day(F.add_months("since", "month")).alias("as_of"), "cusip")
        .agg(*measures)
    )
