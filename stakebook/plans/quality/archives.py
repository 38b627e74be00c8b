"""Archive checks: integrity, file layout and validation against the bundled metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import MemberFilter
from stakebook.functions.strict_json import JsonSchema, with_json_object
from stakebook.functions.text import last_piece
from stakebook.functions.values import date_sql, int_sql, text_sql
from stakebook.operators.joins import skew_join
from stakebook.schemas import TABLE_NAMES
from stakebook.session import checkpoint, default_task_count
from stakebook.sources.archives import is_data_file, list_members, unpack
from stakebook.sources.dataset import Dataset
from stakebook.sources.delimited import (
    field_count,
    is_data_row,
    split_lines,
    with_header_mapping,
)

METADATA_FILE = "FORM13F_metadata.json"
_FILE_KEY = ["archive_filename", "file_name"]

# Schema of a table entry in the metadata file (W3C "CSV on the Web"). The primary key is a column name or a list of them.
_COLUMN_METADATA_FIELDS = {
    "name": str,
    "required": bool,
    "datatype": {"base": str, "maxLength": float},
}
_TABLE_METADATA_SCHEMA = JsonSchema(
    "table",
    {
        "url": str,
        "tableSchema": {"primaryKey": [str], "columns": [_COLUMN_METADATA_FIELDS]},
    },
)
_SINGLE_KEY_SCHEMA = JsonSchema("table", {"tableSchema": {"primaryKey": str}})


def archive_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each archive is supported and intact and, if so, its uncompressed size and missing tables."""
    table_with_header = F.when(
        is_data_file() & F.col("header").isNotNull(), F.col("table_name")
    )
    metrics = {
        "members": F.count("original_filename"),
        "unpacked_bytes": F.zeroifnull(F.sum("size_bytes")),
        "data_files": F.count_if(is_data_file()),
        "missing_tables": F.array_except(
            F.lit(sorted(TABLE_NAMES)), F.collect_set(table_with_header)
        ),
    }
    return (
        list_members(Dataset(spark, folder).table("archives"))
        .groupBy(F.col("archive_filename").alias("filename"), "format", "status")
        .agg(
            *(
                F.when(F.col("status") == "ok", metric).alias(name)
                for name, metric in metrics.items()
            )
        )
    )


def archive_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each data file's header and field counts against its table schema, to catch what a positional load would misread."""
    blocks = unpack(Dataset(spark, folder).table("archives")).where(is_data_file())
    field_count_diff = F.when(is_data_row(), field_count() - F.col("header_fields"))
    file_stats = (
        split_lines(
            blocks.withColumn("header_fields", F.zeroifnull(field_count("header")))
        )
        .groupBy(
            "archive_filename",
            "original_filename",
            "table_name",
            "header",
            "header_fields",
        )
        .agg(
            F.max(F.expr("first_line + line_ends - 1")).alias("line_ends"),
            F.count(field_count_diff).alias("n_rows"),
            F.count_if(field_count_diff < 0).alias("short_rows"),
            F.count_if(field_count_diff > 0).alias("long_rows"),
        )
    )
    layout = with_header_mapping(file_stats).selectExpr(
        "archive_filename",
        "original_filename",
        "line_ends",
        "header_fields",
        "bigint(size(columns)) AS expected_fields",
        "n_rows",
        "short_rows",
        "long_rows",
        "sort_array(array_except(columns, bound)) AS missing_columns",
        "sort_array(array_distinct(filter(header_names, (name, at) -> bound[at] IS NULL))) AS unknown_columns",
        "array_remove(places, -1) != sort_array(array_remove(places, -1)) AS reordered",
    )
    matches_schema_sql = "header_fields = expected_fields AND NOT reordered AND size(missing_columns) + short_rows + long_rows = 0"
    return layout.withColumn("fits_by_position", F.expr(matches_schema_sql))


def parse_file_metadata(metadata: DataFrame) -> DataFrame:
    """Parse each archive's metadata ``document`` into one row per ``file_name``, with its column rules in ``columns``."""
    primary_key = F.coalesce(
        _TABLE_METADATA_SCHEMA.get("tableSchema.primaryKey"),
        F.array(_SINGLE_KEY_SCHEMA.get("tableSchema.primaryKey")),
    )

    def build_rule(column: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).cast("bigint").alias("position"),
            column["name"].alias("column_name"),
            column["datatype"]["base"].alias("base_type"),
            column["datatype"]["maxLength"].try_cast("bigint").alias("max_length"),
            column["required"].eqNullSafe(True).alias("required"),
            F.array_contains("key", column["name"]).eqNullSafe(True).alias("in_key"),
        )

    return (
        with_json_object(metadata, "document", "parsed")
        .selectExpr(
            "archive_filename",
            "explode(try_variant_get(parsed, '$.tables', 'array<variant>')) AS table",
        )
        .select(
            "archive_filename",
            _TABLE_METADATA_SCHEMA.get("url").alias("file_name"),
            _TABLE_METADATA_SCHEMA.get("tableSchema.columns").alias("columns"),
            primary_key.alias("key"),
        )
        .distinct()
        .select(
            "archive_filename",
            "file_name",
            F.transform("columns", build_rule).alias("columns"),
        )
    )


def _join_rules_to_values(blocks: DataFrame, file_rules: DataFrame) -> DataFrame:
    """Pair each column rule with its ``value`` in each row, read from the 1-based position ``at`` of ``fields``.

    An empty placeholder block per file ensures that every rule also appears with null ``fields``, even if its file is
    missing.
    """

    def add_header_position(rule: Column) -> Column:
        return rule.withField(
            "at", F.array_position(F.split("header", "\t"), rule["column_name"])
        )

    placeholder_blocks = (
        file_rules.select(*_FILE_KEY).distinct().selectExpr("*", "binary('') AS data")
    )
    blocks_with_rules = skew_join(
        blocks.unionByName(placeholder_blocks, allowMissingColumns=True),
        file_rules,
        _FILE_KEY,
    )
    return (
        split_lines(
            blocks_with_rules.withColumn(
                "columns", F.transform("columns", add_header_position)
            )
        )
        .select(
            *_FILE_KEY,
            "columns",
            F.when(is_data_row(), F.split("line", "\t")).alias("fields"),
        )
        .selectExpr(*_FILE_KEY, "fields", "inline_outer(columns)")
        .where("position IS NOT NULL")
        .withColumn("raw", F.expr("get(fields, int(at) - 1)"))
        .withColumn("value", F.expr(text_sql("raw")))
    )


def validate_against_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each archive's data against the schema in its own metadata file, returning one row per declared column.

    The counts are null if the file is missing from the archive or the column is missing from the file's header.
    """

    def should_extract(path: str) -> bool:
        return path.endswith(METADATA_FILE) or MemberFilter().accepts(path)

    blocks = (
        unpack(Dataset(spark, folder).table("archives"), should_extract)
        .withColumn("file_name", last_piece("original_filename"))
        .withColumn("is_metadata", F.col("file_name") == METADATA_FILE)
        .where(F.col("is_metadata") | is_data_file())
    )
    document = F.expr(
        "try_validate_utf8(string(listagg(data) WITHIN GROUP (ORDER BY first_line)))"
    )
    metadata_blocks = blocks.where("is_metadata").repartition(
        default_task_count(spark), "archive_filename"
    )
    file_rules = checkpoint(
        parse_file_metadata(
            metadata_blocks.groupBy("archive_filename").agg(document.alias("document"))
        )
    )

    parse_failure_cases = f"WHEN 'date' THEN {date_sql('value')} IS NULL WHEN 'NUMBER' THEN {int_sql('value')} IS NULL"
    count_conditions = {
        "n_rows": "fields IS NOT NULL",
        "n_missing": "fields IS NOT NULL AND required AND value IS NULL",
        "n_too_long": "length(value) > max_length",
        "n_unparseable": f"value IS NOT NULL AND CASE base_type {parse_failure_cases} END",
    }
    return (
        _join_rules_to_values(blocks.where("NOT is_metadata"), file_rules)
        .groupBy(
            *_FILE_KEY,
            "position",
            "column_name",
            "base_type",
            "max_length",
            "required",
            "in_key",
        )
        .agg(
            *(
                F.expr(f"if(max(at) > 0, count_if({condition}), NULL) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
