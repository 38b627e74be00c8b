"""Holdings temporarily withheld under confidential treatment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.filings import dollar_value, total
from stakebook.operators.joins import skew_join
from stakebook.plans.holdings.amendments import REPORT_KEY, get_holdings_filings
from stakebook.schemas import COVERPAGE, INFOTABLE, SUMMARYPAGE
from stakebook.session import scratch_table
from stakebook.sources.dataset import open_filings


def withheld_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the disclosure count, delay and disclosed value for each report that omitted confidential holdings.

    A disclosure is a later NEW HOLDINGS amendment whose cover page says that confidentiality was denied or has expired.
    Only the holdings of that small set of filings are aggregated.
    """
    filings = open_filings(spark, folder)
    filings_df = scratch_table(
        get_holdings_filings(filings).select(
            "accession_number", *REPORT_KEY, "sequence", "replaces"
        )
    )
    confidential_summaries = filings.loaded(SUMMARYPAGE).where(
        "isconfidentialomitted = 'Y'"
    )
    expired_covers = filings.loaded(COVERPAGE).where("confdeniedexpired = 'Y'")
    confidential_filings = filings_df.join(
        confidential_summaries, "accession_number", "left_semi"
    )
    confidential_reports = confidential_filings.groupBy(*REPORT_KEY).agg(
        F.min("sequence").alias("first")
    )
    disclosures = scratch_table(
        filings_df.where("NOT replaces").join(
            expired_covers, "accession_number", "left_semi"
        )
    )
    filing_totals = (
        filings.loaded(INFOTABLE, among=disclosures.select("accession_number"))
        .groupBy("accession_number")
        .agg(F.count("*").alias("holdings"), total("value").alias("value"))
    )
    disclosure_struct = F.struct(
        "sequence.filing_date",
        "holdings",
        dollar_value("value", "sequence.filing_date").alias("usd"),
    )
    withheld_on = F.col("first.filing_date")
    disclosed_on = F.min("later.filing_date")
    return (
        skew_join(
            confidential_reports,
            disclosures.join(filing_totals, "accession_number", "left"),
            REPORT_KEY,
            "left",
        )
        .withColumn(
            "later", F.when(F.col("sequence") > F.col("first"), disclosure_struct)
        )
        .groupBy(*REPORT_KEY, "first")
        .agg(
            F.col("first.accession_number").alias("accession_number"),
            withheld_on.alias("withheld_on"),
            F.count("later").alias("disclosures"),
            disclosed_on.alias("disclosed_on"),
            F.datediff(disclosed_on, withheld_on).cast("bigint").alias("days_withheld"),
            F.zeroifnull(F.sum("later.holdings")).alias("disclosed_holdings"),
            total("later.usd").alias("disclosed_value_usd"),
        )
        .drop("first")
    )
