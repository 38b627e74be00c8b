"""Holdings as filed, including both amendments and the filings they supersede."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.filings import dollar_value, exact, exact_sum, safe_divide
from stakebook.operators.ranking import number_rows, rank_descending
from stakebook.plans.holdings.lookups import holdings_of_managers
from stakebook.schemas import COVERPAGE, INFOTABLE, SUBMISSION, SUMMARYPAGE, Table
from stakebook.sources.dataset import Filings, open_filings

# 2^13 registers give the distinct counts a standard error of about one percent.
_HLL_LG_CONFIG_K = 13


def _select_table_columns(filings: Filings, table: Table) -> DataFrame:
    return filings.loaded(table).select(table.columns)


def holdings_by_security(
    spark: SparkSession,
    folder: str,
    since: date = date(2023, 1, 1),
    cik: str | int | None = None,
    ignore_case: bool = False,
) -> DataFrame:
    """Sum shares and value by manager, issuer name and CUSIP for report periods on or after ``since``.

    ``value`` is summed as filed and can mix units; ``value_usd`` is in dollars. ``cik`` filters to one manager, with or
    without leading zeros. ``ignore_case`` groups issuer names and CUSIPs case-insensitively.
    """
    filings = open_filings(spark, folder)
    report_filter = F.col("cik").isNotNull() & (F.col("periodofreport") >= F.lit(since))
    if cik is None:
        reports = (
            filings.loaded(SUBMISSION)
            .where(report_filter)
            .select("accession_number", "cik", "filing_date")
        )
        holdings = filings.holdings_with(reports)
    else:
        holdings = holdings_of_managers(filings, [cik]).where(report_filter)
    if ignore_case:
        holdings = holdings.withColumns(
            {column: F.upper(column) for column in ("nameofissuer", "cusip")}
        )
    return holdings.groupBy("cik", "nameofissuer", "cusip").agg(
        exact_sum("sshprnamt").alias("shares"),
        exact_sum("value").alias("value"),
        exact_sum(dollar_value()).alias("value_usd"),
    )


def security_total_value(
    spark: SparkSession, folder: str, cusip: str | None = None
) -> DataFrame:
    """Sum filed value by CUSIP and issuer name, ignoring case, and number each CUSIP's rows by descending total."""
    filings = open_filings(spark, folder)
    holdings = (
        filings.loaded(INFOTABLE)
        if cusip is None
        else filings.holdings_in([cusip.strip().upper()])
    )
    holdings = holdings.dropna(subset=["cusip", "value"]).select(
        F.upper("cusip").alias("cusip"),
        F.upper("nameofissuer").alias("nameofissuer"),
        "value",
    )
    totals = holdings.groupBy("cusip", "nameofissuer").agg(
        exact_sum("value").alias("total_value"), F.count("*").alias("holdings")
    )
    return number_rows(
        totals, ["cusip"], [F.desc("total_value"), F.asc_nulls_last("nameofissuer")]
    )


def filings_with_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join submissions to their cover pages."""
    filings = open_filings(spark, folder)
    return _select_table_columns(filings, SUBMISSION).join(
        _select_table_columns(filings, COVERPAGE), "accession_number"
    )


def holdings_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize holdings with their submission, cover and summary pages (if any), and value in dollars.

    The three filing-level tables are joined first, so the holdings take part in only one join. Raw holdings
    are shuffled once for both that join and deduplication by key, except for skewed filings.
    """
    filings = open_filings(spark, folder, by_filing=True)
    filings_df = (
        _select_table_columns(filings, SUBMISSION)
        .join(_select_table_columns(filings, COVERPAGE), "accession_number", "left")
        .join(_select_table_columns(filings, SUMMARYPAGE), "accession_number", "left")
    )
    return filings.holdings_with(filings_df).withColumn("value_usd", dollar_value())


def portfolio_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each holding's weight and rank by value within its filing. Ties share a rank."""
    holdings = (
        open_filings(spark, folder)
        .loaded(INFOTABLE)
        .select(*INFOTABLE.key, "cusip", "value")
    )
    ranked = rank_descending(
        holdings, ["accession_number"], "value", "infotable_sk", filed=exact("value")
    )
    return ranked.select(
        *holdings.columns,
        F.col("filed_total").alias("filing_value"),
        safe_divide("value", "filed_total").alias("weight"),
        F.col("rank").alias("value_rank"),
    )


def security_master(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per security with its most frequent issuer name, class and FIGI, by distinct filing count."""
    attributes = ["nameofissuer", "titleofclass", "figi"]
    holdings = open_filings(spark, folder).loaded(INFOTABLE).where("cusip IS NOT NULL")
    attribute_values = F.array(
        *(F.upper(attribute) for attribute in attributes), F.lit("")
    )
    filing_counts = (
        holdings.withColumn("cusip", F.upper("cusip"))
        .select(
            "cusip",
            "accession_number",
            F.posexplode(attribute_values).alias("attribute", "spelling"),
        )
        .where("spelling IS NOT NULL")
        .groupBy("cusip", "attribute", "spelling")
        .agg(F.count_distinct("accession_number").alias("votes"))
    )
    attribute = F.col("attribute")
    sort_key = F.struct(-F.col("votes"), "spelling")
    return filing_counts.groupBy("cusip").agg(
        *(
            F.min(F.when(attribute == index, sort_key))["spelling"].alias(name)
            for index, name in enumerate(attributes)
        ),
        F.count_if(attribute == attributes.index("nameofissuer")).alias(
            "name_variants"
        ),
        F.max(F.when(attribute == len(attributes), F.col("votes"))).alias("filings"),
    )


def approx_distinct_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct managers reporting each security, per year and across ``all`` years.

    One HyperLogLog sketch is built per security and year; the all-time estimate merges those sketches.
    """
    filings = open_filings(spark, folder)
    reports = (
        filings.loaded(SUBMISSION)
        .dropna(subset=["cik", "periodofreport"])
        .select(
            "accession_number",
            F.col("cik").cast("bigint"),
            F.year("periodofreport").alias("year"),
        )
    )
    yearly_sketches = (
        filings.holdings_with(reports)
        .where("cusip IS NOT NULL")
        .groupBy(F.upper("cusip").alias("cusip"), "year")
        .agg(
            F.count("*").alias("holdings"),
            F.hll_sketch_agg("cik", _HLL_LG_CONFIG_K).alias("holders"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "span", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("cusip", "span")
        .agg(
            F.sum("holdings").alias("holdings"),
            F.hll_sketch_estimate(F.hll_union_agg("holders")).alias("approx_holders"),
        )
    )
