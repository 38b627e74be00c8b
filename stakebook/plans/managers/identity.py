"""Entity resolution for "other manager" entries that are listed without a CIK."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.tables import union_tables, secondary_key_sql
from stakebook.functions.text import name_key
from stakebook.operators.edit_distance import find_pairs_within_one_edit
from stakebook.operators.joins import skew_join
from stakebook.plans.managers.profiles import get_filer_cover_pages
from stakebook.schemas import OTHERMANAGER, OTHERMANAGER2, Table
from stakebook.session import checkpoint
from stakebook.sources.dataset import open_filings


def _candidates(filers: DataFrame, match_key: str, method: str) -> DataFrame:
    """Return a ``by_METHOD`` struct per ``match_key`` value, with the number of matching filers and their lowest CIK."""
    match = F.struct(
        F.lit(method).alias("method"),
        F.count("*").alias("candidates"),
        F.min("cik").alias("cik"),
    )
    return (
        filers.select(match_key, "cik")
        .distinct()
        .groupBy(match_key)
        .agg(match.alias(f"by_{method}"))
    )


def resolve_other_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each listed manager by CIK, file number, exact name or fuzzy name (within one edit), in that order.

    The first method with any candidate is used, and the manager is resolved only if there is exactly one candidate.
    Candidates are aggregated per match key before the join, so a common name never causes row fan-out.
    """
    filings = open_filings(spark, folder)

    def select_match_keys(table: Table) -> DataFrame:
        return filings.loaded(table).select(
            "accession_number",
            F.expr(secondary_key_sql(table)),
            "cik",
            "form13ffilenumber",
            name_key("name").alias("name"),
        )

    other_managers = checkpoint(
        union_tables([OTHERMANAGER, OTHERMANAGER2], select_match_keys)
    )
    filers = checkpoint(
        get_filer_cover_pages(filings)
        .select(
            "cik", "form13ffilenumber", name_key("filingmanager_name").alias("name")
        )
        .distinct()
    )
    fuzzy_name_pairs = find_pairs_within_one_edit(
        other_managers.where("cik IS NULL").select("name"),
        filers.selectExpr("name AS filer_name"),
    )
    fuzzy_matches = skew_join(
        filers.selectExpr("cik", "name AS filer_name"), fuzzy_name_pairs, "filer_name"
    )

    for candidates, match_key, method in [
        (filers, "form13ffilenumber", "file_number"),
        (filers, "name", "name"),
        (fuzzy_matches, "name", "near_name"),
    ]:
        other_managers = skew_join(
            other_managers,
            _candidates(candidates, match_key, method),
            match_key,
            "left",
        )
    by_cik = "if(cik IS NULL, NULL, struct('cik' AS method, 1L AS candidates, cik))"
    return other_managers.selectExpr(
        "*", f"coalesce({by_cik}, by_file_number, by_name, by_near_name) AS found"
    ).selectExpr(
        "table_name",
        "accession_number",
        "second_key",
        "coalesce(found.method, 'none') AS method",
        "coalesce(found.candidates, 0) AS candidates",
        "if(found.candidates = 1, found.cik, NULL) AS resolved_cik",
    )
