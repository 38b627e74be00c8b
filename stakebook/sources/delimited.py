"""Parse blocks of tab-separated lines into raw rows. Quotes and backslashes are treated as literal characters."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.functions.values import trim_sql
from stakebook.schemas import TABLES, Table

SPLIT_FIELDS_SQL = "split(line, '\t') AS fields"


def split_lines(blocks: DataFrame) -> DataFrame:
    """Explode each block's ``data`` into one row per ``line``, with its ``line_no``. Invalid UTF-8 becomes U+FFFD.

    A block that is empty or ends with a newline yields an extra row with a null line, so no file is ever dropped.
    """
    explode_sql = r"posexplode(split(replace(make_valid_utf8(string(data)), '\r\n', '\n'), '\n')) AS (_index, _text)"
    other_columns = [column for column in blocks.columns if column != "data"]
    return blocks.selectExpr(*other_columns, explode_sql).selectExpr(
        *other_columns,
        "first_line + _index AS line_no",
        "if(_index < line_ends OR _text != '', _text, NULL) AS line",
    )


def is_data_row() -> Column:
    """Return a predicate that is true for the non-empty lines after a file's header."""
    return F.expr("coalesce(line != '' AND line_no > header_line, false)")


def field_count(line_column: str = "line") -> Column:
    return F.expr(
        rf"octet_length({line_column}) - octet_length(replace({line_column}, '\t')) + 1L"
    )


def array_by_table_sql(get_values: Callable[[Table], Iterable[str]]) -> str:
    """Build a SQL CASE expression that selects an array based on the row's ``table_name``."""
    branches = (
        f"WHEN '{table.name}' THEN array({', '.join(map(repr, get_values(table)))})"
        for table in TABLES
    )
    return f"CASE table_name {' '.join(branches)} END"


def with_header_mapping(blocks: DataFrame) -> DataFrame:
    """Map each ``header`` to the columns of its ``table_name``, matching raw or typed names case-insensitively.

    Adds ``header_names`` (trimmed), ``bound`` (the column each header name maps to, or null), ``columns`` (the table's
    columns) and ``places`` (each column's field index, or -1 if it is missing from the file).
    """
    raw_names = array_by_table_sql(
        lambda table: (field.raw_name for field in table.fields)
    )
    column_index = f"int(greatest(array_position(columns, lower(name)), array_position({raw_names}, lower(name)))) - 1"
    return blocks.selectExpr(
        "*",
        f"{array_by_table_sql(lambda table: table.columns)} AS columns",
        rf"transform(coalesce(split(header, '\t'), array()), name -> {trim_sql('name')}) AS header_names",
    ).selectExpr(
        "*",
        f"transform(header_names, name -> get(columns, {column_index})) AS bound",
        "transform(columns, column -> int(array_position(bound, column)) - 1) AS places",
    )


def _select_fields(
    lines: DataFrame, table: Table, index_sql: str, keep_columns: Sequence[str]
) -> DataFrame:
    field_exprs = (
        f"get(fields, {index_sql.format(i)}) AS {field.raw_name}"
        for i, field in enumerate(table.fields)
    )
    return lines.selectExpr("*", SPLIT_FIELDS_SQL).selectExpr(
        *field_exprs, *keep_columns
    )


def fields_by_header(
    lines: DataFrame, table: Table, keep_columns: Sequence[str]
) -> DataFrame:
    """Extract each ``line``'s raw fields using its file's ``places``. Missing fields are null; extras are dropped."""
    return _select_fields(lines, table, "get(places, {})", keep_columns)


def fields_by_position(
    lines: DataFrame, table: Table, keep_columns: Sequence[str]
) -> DataFrame:
    """Extract each ``line``'s raw fields by position, assuming they follow the table's column order."""
    return _select_fields(lines, table, "{}", keep_columns)
