"""Manager profiles: locations, name and address history, submitters and filing timeliness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakebook.functions.filings import quarter_end
from stakebook.functions.values import YEARS_1900S_PATTERN
from stakebook.plans.holdings.amendments import REPORT_KEY, get_holdings_filings
from stakebook.schemas import COVERPAGE, SUBMISSION
from stakebook.sources.dataset import Dataset, Filings, open_filings
from stakebook.sources.warehouse import Warehouse

_PROFILE_COLUMNS = [
    "filingmanager_name",
    "filingmanager_street1",
    "filingmanager_city",
    "filingmanager_stateorcountry",
]


def get_filer_cover_pages(filings: Filings) -> DataFrame:
    """Inner-join the submissions that have a CIK to their cover pages."""
    submissions = (
        filings.loaded(SUBMISSION).select(SUBMISSION.columns).where("cik IS NOT NULL")
    )
    return submissions.join(
        filings.loaded(COVERPAGE).select(COVERPAGE.columns), "accession_number"
    )


def managers_by_location(
    spark: SparkSession, folder: str, state_codes: DataFrame | None = None
) -> DataFrame:
    """Count filings and managers per quarter and state or country. Unknown codes are kept with a null description.

    The lookup table defaults to the folder's ``state_codes`` table, which is optional if the folder is a warehouse.
    """
    if state_codes is None:
        state_codes = Dataset(spark, folder).table(
            "state_codes", optional=Warehouse.is_at(spark, folder)
        )
    return (
        get_filer_cover_pages(open_filings(spark, folder))
        .where("periodofreport IS NOT NULL")
        .groupBy(
            quarter_end("periodofreport").alias("period"),
            F.expr("upper(coalesce(filingmanager_stateorcountry, '')) AS code"),
        )
        .agg(F.count("*").alias("filings"), F.count_distinct("cik").alias("managers"))
        .join(state_codes, "code", "left")
        .select("period", "code", "description", "kind", "filings", "managers")
    )


def manager_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of manager names and addresses, each version valid over ``[valid_from, valid_to)``.

    Filings are first deduplicated to one per manager and day, which bounds the size of each window partition.
    """
    profile = F.struct(*(F.upper(column).alias(column) for column in _PROFILE_COLUMNS))
    manager_window = Window.partitionBy("cik").orderBy("filing_date")
    return (
        get_filer_cover_pages(open_filings(spark, folder))
        .where("filing_date IS NOT NULL")
        .groupBy("cik", "filing_date")
        .agg(F.max_by(profile, "accession_number").alias("profile"))
        .withColumn(
            "unchanged",
            F.col("profile").eqNullSafe(F.lag("profile").over(manager_window)),
        )
        .where("NOT unchanged")
        .select(
            "cik",
            F.row_number().over(manager_window).cast("bigint").alias("version"),
            "profile.*",
            F.col("filing_date").alias("valid_from"),
            F.lead("filing_date").over(manager_window).alias("valid_to"),
        )
    )


def filings_by_submitter(spark: SparkSession, folder: str) -> DataFrame:
    """Count filings per submitter and year, parsed from the accession number, to tell filing agents from self-filers."""
    valid_accession_sql = r"if(accession_number RLIKE r'^\d{10}-\d\d-\d{6}\z', accession_number, NULL) AS number"
    return (
        open_filings(spark, folder)
        .loaded(SUBMISSION)
        .selectExpr("cik", valid_accession_sql, "substr(number, 12, 2) AS year")
        .selectExpr(
            "cik",
            "coalesce(left(number, 10), 'malformed') AS submitter",
            f"coalesce(int(year) + if(year RLIKE '{YEARS_1900S_PATTERN}', 1900, 2000), 0) AS accession_year",
            "bigint(right(number, 6)) AS sequence",
        )
        .groupBy("submitter", "accession_year")
        .agg(
            F.count("*").alias("filings"),
            F.count_distinct("cik").alias("managers"),
            F.count_if(F.col("cik") == F.col("submitter")).alias("own_filings"),
            F.min("sequence").alias("first_sequence"),
            F.max("sequence").alias("last_sequence"),
        )
    )


def filing_timeliness(
    spark: SparkSession, folder: str, days_allowed: int = 45
) -> DataFrame:
    """Summarise each quarter's counts of reporting, late and amending managers, and their filing lag after quarter end."""
    reports = (
        get_holdings_filings(open_filings(spark, folder))
        .groupBy(*REPORT_KEY)
        .agg(
            F.min(F.date_diff("filing_date", "period")).cast("bigint").alias("days"),
            F.count("*").alias("filings"),
        )
    )
    return reports.groupBy("period").agg(
        F.count("*").alias("managers"),
        F.count_if(F.col("days") > days_allowed).alias("late_managers"),
        F.count_if(F.col("filings") > 1).alias("amending_managers"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("longest_days"),
    )
