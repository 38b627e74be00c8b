"""Key checks: duplicate keys within a table, and orphan rows whose filing has no submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import load_order_key
from stakebook.functions.tables import union_tables, secondary_key_sql
from stakebook.functions.values import row_hash_sql, staged_line_sql
from stakebook.operators.dedupe import INSERTED
from stakebook.operators.joins import skew_join
from stakebook.schemas import DEPENDENT_TABLES, SUBMISSION, TABLES, Table
from stakebook.session import checkpoint, new_scratch_path, scratch_table
from stakebook.sources.dataset import open_filings
from stakebook.sources.stored_table import StoredTable

ORPHANS_SCHEMA = "table_name string, accession_number string, zip_name string, line_no bigint, staged_line string"


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys in the source data, with the number of distinct versions and the row that a load keeps.

    Rows are reduced to a hash of their values, and the expensive distinct counts run only on the duplicate keys.
    """
    filings = open_filings(spark, folder)
    key_columns = ["table_name", "accession_number", "second_key"]

    def hash_rows(table: Table) -> DataFrame:
        version_sql = f"{row_hash_sql(table)} AS version"
        is_rejected_sql = f"outcome != '{INSERTED}' AS turned_away"
        return filings.delivered(table).selectExpr(
            "accession_number",
            secondary_key_sql(table),
            "zip_name",
            "line_no",
            version_sql,
            is_rejected_sql,
        )

    hashed_rows = checkpoint(union_tables(TABLES, hash_rows))
    duplicates = (
        hashed_rows.groupBy(*key_columns).count().where("count > 1").select(key_columns)
    )
    retained_position = F.min(
        F.struct("turned_away", load_order_key("line_no").alias("position"))
    )["position"]
    return (
        skew_join(hashed_rows, duplicates, key_columns, "left_semi")
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("version").alias("n_versions"),
            F.count_distinct("zip_name").alias("n_zips"),
            retained_position["zip_name"].alias("kept_zip_name"),
            retained_position["line_no"].alias("kept_line_no"),
        )
    )


def orphan_rows(
    spark: SparkSession, folder: str, quarantine: str | None = None
) -> DataFrame:
    """Report the filings that have rows but no submission, per table. Loads accept these, as a submission may arrive late.

    The orphan rows are written as staged lines to the table at ``quarantine``. A first pass over the keys finds the few
    affected filings, so only their rows are fully cast and shuffled.
    """
    filings = open_filings(spark, folder)
    foreign_keys = union_tables(
        DEPENDENT_TABLES, lambda table: filings.typed(table).select("accession_number")
    )
    orphan_keys = scratch_table(
        foreign_keys.select("accession_number")
        .distinct()
        .join(filings.filings_in(SUBMISSION), "accession_number", "left_anti")
    )

    def select_orphans(table: Table) -> DataFrame:
        rows = filings.loaded(table, among=orphan_keys)
        return rows.selectExpr(
            "accession_number",
            "zip_name",
            "line_no",
            f"{staged_line_sql(table)} AS staged_line",
        )

    quarantine_table = StoredTable(
        spark, quarantine or new_scratch_path(spark, "orphans"), ORPHANS_SCHEMA
    )
    return (
        quarantine_table.replace(union_tables(DEPENDENT_TABLES, select_orphans))
        .groupBy("table_name", "accession_number")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(load_order_key())["zip_name"].alias("first_zip_name"),
        )
    )
