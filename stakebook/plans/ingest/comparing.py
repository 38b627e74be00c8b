"""Compare archives with the warehouse tables before loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.tables import union_tables, secondary_key_sql
from stakebook.operators.dedupe import first_per_key
from stakebook.operators.joins import skew_join
from stakebook.plans.ingest.extraction import ARCHIVE_REPORT
from stakebook.plans.ingest.loading import get_or_load_warehouse
from stakebook.plans.ingest.normalizing import parse_archive_rows
from stakebook.schemas import TABLES, Table
from stakebook.session import (
    scale_scan_partitions,
    new_scratch_path,
    scratch_table,
    scale_initial_shuffle_partitions,
)
from stakebook.sources.archives import unpack, unreadable
from stakebook.sources.dataset import Dataset
from stakebook.sources.warehouse import Warehouse

_ROW_KEY = ["table_name", "accession_number", "second_key"]
_DELIVERY_KEY = ["archive_filename", "accession_number"]
_COUNT_COLUMNS = ["rows_new", "rows_same", "rows_changed", "rows_absent"]


def _hash_rows(rows: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Return each row's key and SHA-256 digest, so all seven tables can be compared in one narrow join."""
    digest_sql = (
        f"unhex(sha2(to_json(struct({', '.join(table.columns)})), 256)) AS digest"
    )
    return rows.selectExpr(
        "accession_number", secondary_key_sql(table), digest_sql, *extra_columns
    )


def compare_archives(
    warehouse: Warehouse, archives: DataFrame, report_path: str
) -> DataFrame:
    """Compare each archive independently with the stored tables, and return one row per archive and filing.

    Across all seven tables, the archive's first row for each key is counted as ``new``, ``same`` or ``changed``.
    Stored rows of the filing that are missing from the archive are counted as ``absent``. A filing's ``status`` is
    ``new`` if it has no stored rows, ``changed`` if it has ``differing_tables``, and ``unchanged`` otherwise.

    The warehouse is not modified, and only the holdings files that the index lists for these filings are read.
    Unreadable archives are reported at ``report_path``.
    """
    spark = archives.sparkSession
    unpacked = unpack(archives)
    ARCHIVE_REPORT.write(
        unreadable(unpacked), report_path, archives_unreadable=F.count("*")
    )
    line_count = unpacked.agg(F.zeroifnull(F.sum("line_ends"))).first()[0]
    with scale_scan_partitions(spark, line_count), scale_initial_shuffle_partitions(
        spark, line_count + warehouse.size()
    ):
        return scratch_table(_compare_unpacked(warehouse, unpacked))


def _compare_unpacked(warehouse: Warehouse, unpacked: DataFrame) -> DataFrame:
    order_columns = ["original_filename", "line_no"]
    hashed_rows = union_tables(
        TABLES,
        lambda table: _hash_rows(
            parse_archive_rows(unpacked, table), table, _DELIVERY_KEY[0], *order_columns
        ),
    )
    incoming = scratch_table(
        first_per_key(hashed_rows, ["archive_filename", *_ROW_KEY], order_columns).drop(
            *order_columns
        )
    )
    archive_filings = scratch_table(incoming.select(_DELIVERY_KEY).distinct())
    filings = archive_filings.select("accession_number")
    stored = scratch_table(
        union_tables(
            TABLES, lambda table: _hash_rows(warehouse.loaded(table, filings), table)
        )
    )

    compared_rows = skew_join(
        incoming, stored.withColumnRenamed("digest", "stored"), _ROW_KEY, "left"
    ).selectExpr(
        *_DELIVERY_KEY,
        "table_name",
        "bigint(stored IS NULL) AS rows_new",
        "bigint(stored = digest) AS rows_same",
        "bigint(stored != digest) AS rows_changed",
    )
    stored_counts = stored.groupBy("accession_number", "table_name").agg(
        F.count("*").alias("rows_stored")
    )
    table_counts = (
        compared_rows.unionByName(
            skew_join(archive_filings, stored_counts, "accession_number"),
            allowMissingColumns=True,
        )
        .groupBy(*_DELIVERY_KEY, "table_name")
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(column)
                for column in [*_COUNT_COLUMNS[:-1], "rows_stored"]
            )
        )
        .withColumn("rows_absent", F.expr("rows_stored - rows_same - rows_changed"))
    )
    differing_tables = F.expr(
        "sort_array(collect_set(table_name) FILTER (WHERE rows_new + rows_changed + rows_absent > 0))"
    )
    status = (
        F.when(F.sum("rows_stored") == 0, "new")
        .when(F.size(differing_tables) == 0, "unchanged")
        .otherwise("changed")
    )
    return table_counts.groupBy(*_DELIVERY_KEY).agg(
        status.alias("status"),
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
        differing_tables.alias("differing_tables"),
    )


def compare_delivery_with_store(
    spark: SparkSession,
    folder: str,
    warehouse_path: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Classify the filings in the downloaded archives as new, unchanged or changed, without loading the archives.

    Compares against the warehouse at ``warehouse_path``. A new warehouse is first loaded with the folder's filing tables.
    """
    dataset = Dataset(spark, folder)
    warehouse_exists = warehouse_path and Warehouse.is_at(spark, warehouse_path)
    warehouse = (
        Warehouse(spark, warehouse_path)
        if warehouse_exists
        else get_or_load_warehouse(dataset, warehouse_path)
    )
    return compare_archives(
        warehouse,
        dataset.table("archives"),
        report_path or new_scratch_path(spark, "unreadable"),
    )
