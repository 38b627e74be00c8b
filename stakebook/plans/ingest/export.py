"""Export typed rows as headerless tab-separated files for a bulk loader."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.filings import total
from stakebook.functions.values import row_hash_sql, staged_line_sql, cast_raw_fields
from stakebook.schemas import INFOTABLE, Table
from stakebook.session import new_scratch_path
from stakebook.sources.dataset import Dataset
from stakebook.sources.delimited import fields_by_position


class RoundTripError(RuntimeError):
    """Raised when the rows read back from an export don't match the rows written."""


def _checksum_columns(table: Table) -> list[Column]:
    """Return row count and hash sum aggregates, used to compare two tables without shuffling their rows."""
    row_hash = F.expr(f"xxhash64(zip_name, {row_hash_sql(table)})")
    return [F.count("*").alias("rows"), total(row_hash).cast("string").alias("hashes")]


def read_exported(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read files written by ``export_staged`` as typed rows, including their ``zip_name``."""
    lines = spark.read.text(path, lineSep="\n")
    # Read the partition column as a string, regardless of its inferred type. An empty export has no partitions.
    if "zip_name" in lines.columns:
        lines = (
            spark.read.schema("line string, zip_name string")
            .text(path, lineSep="\n")
            .fillna({"zip_name": ""})
        )
    else:
        lines = lines.selectExpr("value AS line", "'' AS zip_name")
    return cast_raw_fields(fields_by_position(lines, table, ["zip_name"]), table)


def export_staged(typed_rows: DataFrame, table: Table, path: str) -> None:
    """Write typed rows as staged lines to the new folder ``path``, partitioned by archive, and verify the checksum."""
    write_metrics = Observation()
    lines = typed_rows.observe(write_metrics, *_checksum_columns(table)).selectExpr(
        "zip_name", f"{staged_line_sql(table)} AS line"
    )
    lines.write.partitionBy("zip_name").text(path, lineSep="\n")
    read_checksum = (
        read_exported(typed_rows.sparkSession, path, table)
        .select(_checksum_columns(table))
        .first()
        .asDict()
    )
    if read_checksum != write_metrics.get:
        raise RoundTripError(
            f"the {table.name} files in {path} read back as {read_checksum}, not as {write_metrics.get}"
        )


def export_staged_holdings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export all typed holdings for a bulk loader, verify the round trip, and return the staged lines."""
    holdings = Dataset(spark, folder).typed(INFOTABLE)
    export_staged(holdings, INFOTABLE, output or new_scratch_path(spark, "export"))
    return holdings.selectExpr(
        "zip_name", "line_no", f"{staged_line_sql(INFOTABLE)} AS staged_line"
    )
