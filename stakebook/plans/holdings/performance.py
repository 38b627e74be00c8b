"""Forward performance of reported stock portfolios, using prices implied by the filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.filings import add_quarters, safe_divide
from stakebook.operators.joins import skew_join
from stakebook.operators.ranking import exact_median
from stakebook.plans.holdings.amendments import REPORT_KEY
from stakebook.plans.holdings.positions import stock_positions
from stakebook.session import scratch_table
from stakebook.sources.dataset import open_filings

MIN_HOLDERS_FOR_PRICE = 3


def _quarterly_price_pairs(positions_df: DataFrame) -> DataFrame:
    """Return each stock's quarterly ``price`` and the following quarter's ``next_price``, where both exist."""
    implied_prices = positions_df.withColumn(
        "price", safe_divide("value_usd", "shares")
    )
    window = Window.partitionBy("cusip").orderBy("period")
    has_next_quarter = F.lead("period").over(window) == add_quarters("period", 1)
    return (
        exact_median(implied_prices, ["cusip", "period"], "price")
        .where(F.col("n_values") >= MIN_HOLDERS_FOR_PRICE)
        .withColumn(
            "next_price", F.when(has_next_quarter, F.lead("median").over(window))
        )
        .where("next_price IS NOT NULL")
        .selectExpr("cusip", "period", "median AS price", "next_price")
    )


def portfolio_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each report's one-quarter buy-and-hold growth, benchmarked against all reports for that quarter.

    A stock's price is the median implied price across its holders, which is robust to a filing in the wrong unit.
    Splits and dividends are ignored. ``cumulative_growth`` compounds a manager's quarterly growth, skipping any gaps.
    """
    positions_df = stock_positions(open_filings(spark, folder)).where("value_usd > 0")
    positions_df = scratch_table(
        positions_df.select(*REPORT_KEY, "cusip", "shares", "value_usd")
    )
    reports = scratch_table(
        skew_join(
            positions_df,
            _quarterly_price_pairs(positions_df),
            ["cusip", "period"],
            "left",
        )
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("positions"),
            F.count("price").alias("priced_positions"),
            F.sum(F.col("shares") * F.col("price")).alias("start_value_usd"),
            F.sum(F.col("shares") * F.col("next_price")).alias("end_value_usd"),
        )
        .where("priced_positions > 0")
        .withColumn("growth", safe_divide("end_value_usd", "start_value_usd"))
    )
    benchmark = reports.groupBy("period").agg(
        F.expr("sum(end_value_usd) / sum(start_value_usd) AS market_growth")
    )
    cumulative_window = Window.partitionBy("cik").orderBy("period")
    return skew_join(reports, benchmark, "period").select(
        *reports.columns,
        "market_growth",
        F.product("growth").over(cumulative_window).alias("cumulative_growth"),
    )
