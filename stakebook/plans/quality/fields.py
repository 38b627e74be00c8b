"""Field-level checks: nulls, unparseable values, length limits and allowed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.filings import safe_divide
from stakebook.functions.tables import union_tables
from stakebook.functions.text import ascii_upper
from stakebook.functions.values import any_sql
from stakebook.plans.quality.rules import missing_sql, off_list_sql, too_long_sql
from stakebook.schemas import TABLES, Field, Table
from stakebook.sources.dataset import open_filings
from stakebook.sources.warehouse import PROVENANCE_COLUMNS


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in every column of the loaded tables. A high null rate often indicates a shifted or dropped column."""
    filings = open_filings(spark, folder)

    def count_nulls(table: Table) -> DataFrame:
        counts_sql = ", ".join(
            f"'{column}', count(*), count(*) - count({column})"
            for column in table.columns
        )
        unpivot_sql = f"stack({len(table.columns)}, {counts_sql}) AS (column_name, n_rows, n_null)"
        return filings.loaded(table).selectExpr(unpivot_sql)

    return union_tables(TABLES, count_nulls).withColumn(
        "null_share", safe_divide("n_null", "n_rows")
    )


def unparseable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the dates and numbers that become null when cast, per source file and column, with an example value."""
    filings = open_filings(spark, folder)

    def parse_stats_sql(field: Field) -> str:
        return (
            f"struct('{field.name}' AS column_name, count({field.name}) + count(unparsed_{field.name}) AS n_filled,"
            f" count(unparsed_{field.name}) AS n_unparseable, min(unparsed_{field.name}) AS example)"
        )

    def check_table(table: Table) -> DataFrame:
        parse_stats = F.expr(
            f"array({', '.join(map(parse_stats_sql, table.parsed_fields))}) AS tallies"
        )
        return (
            filings.delivered(table)
            .groupBy("zip_name")
            .agg(parse_stats)
            .select("zip_name", F.inline("tallies"))
        )

    return union_tables(TABLES, check_table).where("n_unparseable > 0")


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List every not-null and maximum-length violation with its source file and line number."""
    filings = open_filings(spark, folder)

    def violation_sql(field: Field) -> str:
        return (
            f"if({missing_sql(field)} OR {too_long_sql(field)}, struct('{field.name}' AS column_name,"
            f" bigint(length({field.name})) AS actual_length,"
            f" bigint({field.max_length or 'NULL'}) AS max_length), NULL)"
        )

    def check_table(table: Table) -> DataFrame:
        violations = ", ".join(
            violation_sql(field)
            for field in table.fields
            if field.required or field.max_length
        )
        has_violation = any_sql(
            rule(field)
            for field in table.fields
            for rule in (missing_sql, too_long_sql)
        )
        rows = filings.delivered(table).selectExpr("*", f"{has_violation} AS is_faulty")
        return rows.selectExpr(
            *PROVENANCE_COLUMNS,
            f"inline(if(is_faulty, array_compact(array({violations})), NULL))",
        )

    return (
        union_tables(TABLES, check_table)
        .distinct()
        .selectExpr(
            "table_name",
            "zip_name",
            "line_no",
            "column_name",
            "if(actual_length IS NULL, 'required', 'too_long') AS rule",
            "actual_length",
            "if(actual_length IS NULL, NULL, max_length) AS max_length",
        )
    )


def enumeration_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the loaded values that the data dictionary doesn't allow, flagging those that differ only in case."""
    filings = open_filings(spark, folder)
    enum_fields = {
        table: [field for field in table.fields if field.allowed] for table in TABLES
    }

    def check_table(table: Table) -> DataFrame:
        invalid_values_sql = ", ".join(
            f"'{field.name}', if({off_list_sql(field)}, {field.name}, NULL)"
            for field in enum_fields[table]
        )
        unpivot_sql = f"stack({len(enum_fields[table])}, {invalid_values_sql}) AS (column_name, value)"
        return (
            filings.loaded(table)
            .selectExpr("accession_number", unpivot_sql)
            .where("value IS NOT NULL")
        )

    allowed_pairs = [
        f"{field.name}={code}"
        for fields in enum_fields.values()
        for field in fields
        for code in field.allowed
    ]
    return (
        union_tables([table for table in TABLES if enum_fields[table]], check_table)
        .groupBy("table_name", "column_name", "value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("accession_number").alias("n_filings"),
        )
        .withColumn(
            "case_only",
            F.concat_ws("=", "column_name", ascii_upper("value")).isin(allowed_pairs),
        )
    )
