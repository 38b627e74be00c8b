"""Amendment rules that determine which filings make up a manager's quarterly report.

A *report* is one manager's holdings filings for one quarter. A NEW HOLDINGS amendment adds to the earlier filings;
any other filing supersedes them. The latest superseding filing is the report's *base*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.filings import add_quarters, quarter_end
from stakebook.operators.joins import skew_join
from stakebook.operators.ranking import number_rows
from stakebook.schemas import COVERPAGE, HOLDINGS_REPORTS, SUBMISSION
from stakebook.sources.dataset import Filings, open_filings

REPORT_KEY = ["cik", "period"]
COVER_COLUMNS = [
    "accession_number",
    "amendmentno",
    "amendmenttype",
    "filingmanager_name",
]
BASE = "base"
ADDITION = "addition"
SUPERSEDED = "superseded"


def is_holdings_filing() -> Column:
    """Return a predicate matching holdings submissions with a non-null CIK, filing date and reporting period."""
    has_required_fields = F.expr(
        "cik IS NOT NULL AND filing_date IS NOT NULL AND periodofreport IS NOT NULL"
    )
    return F.col("submissiontype").isin(*HOLDINGS_REPORTS) & has_required_fields


def annotate_filings(submissions: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to holdings filings and add ``period``, the ``sequence`` sort key and the ``replaces`` flag.

    ``submissions`` must have the submission columns plus ``amendmentno`` and ``amendmenttype`` from the cover page.
    """
    return submissions.where(is_holdings_filing()).select(
        "accession_number",
        "cik",
        quarter_end("periodofreport").alias("period"),
        "filing_date",
        *extra_cols,
        F.expr(
            "struct(filing_date, coalesce(amendmentno, 0) AS amendmentno, accession_number) AS sequence"
        ),
        F.expr("amendmenttype IS DISTINCT FROM 'NEW HOLDINGS' AS replaces"),
    )


def get_holdings_filings(filings: Filings) -> DataFrame:
    coverpages = filings.loaded(COVERPAGE).select(COVER_COLUMNS)
    submissions = filings.loaded(SUBMISSION).join(
        coverpages, "accession_number", "left"
    )
    return annotate_filings(submissions, "amendmenttype", "filingmanager_name")


def summarize_reports(annotated_filings: DataFrame) -> DataFrame:
    """Return each report's ``base`` and flags for whether its manager also reported the previous and next quarters.

    Each window partition holds only one manager's quarters, and Spark prunes the window when the flags are unused.
    """
    manager_window = Window.partitionBy("cik").orderBy("period")
    return (
        annotated_filings.groupBy(*REPORT_KEY)
        .agg(F.max(F.when(F.col("replaces"), F.col("sequence"))).alias("base"))
        .withColumns(
            {
                "reported_before": F.lag("period")
                .over(manager_window)
                .eqNullSafe(add_quarters("period", -1)),
                "reported_after": F.lead("period")
                .over(manager_window)
                .eqNullSafe(add_quarters("period", 1)),
            }
        )
    )


def with_filing_roles(annotated_filings: DataFrame) -> DataFrame:
    """Add each filing's ``role`` and its report's flags. Aggregates are joined back to support reports of any size."""
    role = F.when(F.expr("replaces AND sequence = base"), BASE).when(
        F.expr("sequence < base"), SUPERSEDED
    )
    return (
        skew_join(annotated_filings, summarize_reports(annotated_filings), REPORT_KEY)
        .withColumn("role", role.otherwise(ADDITION))
        .drop("base")
    )


def effective_filings(spark: SparkSession, folder: str) -> DataFrame:
    """Return every holdings filing with its position in its report and its role: base, addition or superseded."""
    annotated_filings = get_holdings_filings(open_filings(spark, folder)).drop(
        "amendmenttype", "filingmanager_name"
    )
    ranked_filings = number_rows(annotated_filings, REPORT_KEY, ["sequence"])
    return with_filing_roles(ranked_filings).select(
        "accession_number", *REPORT_KEY, "filing_date", "position", "role"
    )
