"""Type casting for raw fields. Unparseable values become null instead of failing the job.

The ``*_sql`` functions take and return SQL strings because they are applied to dozens of columns at a time:
Spark accepts a whole projection in one call, whereas ``Column`` objects need a JVM call for every expression node.

The expressions are also kept small. Spark generates one Java method per projection, and the JVM doesn't JIT-compile
methods larger than 8000 bytes, which would make casting three times slower.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from stakebook.functions.text import WHITE_SPACE
from stakebook.schemas import Field, Table

NULL_MARKER = r"\N"

# Two-digit years 69-99 map to the 1900s, and 00-68 to the 2000s.
YEARS_1900S_PATTERN = "69|[7-9][0-9]"


def trim_sql(raw: str) -> str:
    return f"trim(BOTH '{WHITE_SPACE}' FROM {raw})"


def _matches_sql(raw: str, pattern: str) -> str:
    """Check whether the whole field matches the pattern, ignoring surrounding Unicode whitespace."""
    return rf"{raw} RLIKE r'(?U)^\s*+(?:{pattern})\s*+\z'"


def has_value_sql(raw: str) -> str:
    """Check that the field is neither blank nor the null marker. Evaluates to null for null input."""
    return f"NOT {_matches_sql(raw, f'(?:{re.escape(NULL_MARKER)})?')}"


def text_sql(raw: str) -> str:
    """Trim the field, or return null if it has no value. Trimming is expensive, so unpadded ASCII values skip it."""
    is_unpadded_ascii = rf"{raw} RLIKE r'^[!-\[\]-~][ -~]*\z(?<! )'"
    return f"if({is_unpadded_ascii}, {raw}, if({has_value_sql(raw)}, {trim_sql(raw)}, NULL))"


def int_sql(raw: str) -> str:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    trimmed = f"if({_matches_sql(raw, '[+-]?[0-9]+')}, {trim_sql(raw)}, NULL)"
    return rf"try_cast(if({raw} RLIKE r'^[0-9]+\z', {raw}, {trimmed}) AS bigint)"


def cik_sql(raw: str) -> str:
    """Parse a manager's Central Index Key (CIK) of up to ten digits into a zero-padded string."""
    return (
        f"if({_matches_sql(raw, '[0-9]{1,10}')}, lpad({trim_sql(raw)}, 10, '0'), NULL)"
    )


def date_sql(raw: str) -> str:
    """Parse a date in D-MON-YYYY, D-MON-YY or YYYY-M-D format."""
    date_pattern = "[0-9]{1,2}-[A-Za-z]{3}-(?!0000)(?:[0-9]{2}){1,2}|(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    well_formed = f"if({_matches_sql(raw, date_pattern)}, {trim_sql(raw)}, NULL)"
    with_century = (
        rf"regexp_replace({well_formed}, r'-({YEARS_1900S_PATTERN})\z', '-19$1')"
    )
    return f"try_to_date({with_century}, '[d-MMM-yyyy][d-MMM-yy][yyyy-M-d]')"


_PARSERS = {"text": text_sql, "int": int_sql, "cik": cik_sql, "date": date_sql}


def cast_field_sql(field: Field) -> str:
    """Cast a raw field to its declared type."""
    return _PARSERS[field.kind](field.raw_name)


def staged_value_sql(raw: str, kind_col: str) -> str:
    """Parse a raw field as the per-row type given by ``kind_col``, and format the result as a string."""
    cases = (
        f"WHEN '{name}' THEN string({parse(raw)})" for name, parse in _PARSERS.items()
    )
    return f"CASE {kind_col} {' '.join(cases)} END"


def unparsed_text_sql(raw: str, typed_col: str) -> str:
    """Return the trimmed raw text if the field has a value that failed to parse, otherwise null."""
    return f"if({typed_col} IS NULL AND {has_value_sql(raw)}, {trim_sql(raw)}, NULL)"


def unparseable_sql(field: Field) -> str:
    """Check whether a raw field has a value that casts to null."""
    return f"({cast_field_sql(field)} IS NULL AND ({has_value_sql(field.raw_name)}) IS TRUE)"


def any_sql(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR, treating null or no conditions as false."""
    return f"coalesce({' OR '.join(conditions) or 'false'}, false)"


def has_complete_key_sql(table: Table) -> str:
    """Check that all key columns of a typed row are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in table.key)


def staged_line_sql(table: Table) -> str:
    """Format a typed row as an unquoted TSV line for bulk loading, writing nulls as the null marker."""
    fields = ", ".join(
        f"coalesce(string({column}), r'{NULL_MARKER}')" for column in table.columns
    )
    return f"concat_ws('\t', {fields})"


def row_hash_sql(table: Table) -> str:
    """Hash a typed row. Spark's hash functions skip nulls, so each column's null flag is hashed too."""
    return f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in table.columns)})"


def cast_raw_fields(raw: DataFrame, table: Table, *extra_exprs: str) -> DataFrame:
    """Cast the table's raw fields. Other columns pass through, and ``extra_exprs`` are evaluated on the raw input."""
    raw_names = [field.raw_name for field in table.fields]
    return raw.selectExpr(
        *(f"{cast_field_sql(field)} AS {field.name}" for field in table.fields),
        *(column for column in raw.columns if column not in raw_names),
        *extra_exprs,
    )


def unparsed_columns(table: Table) -> list[str]:
    return [f"unparsed_{field.name}" for field in table.parsed_fields]


def cast_with_unparsed(raw: DataFrame, table: Table) -> DataFrame:
    """Apply ``cast_raw_fields`` and add ``unparsed_columns``: the trimmed raw text where parsing failed, else null."""
    field_columns = list(zip(table.parsed_fields, unparsed_columns(table)))
    typed_df = cast_raw_fields(
        raw,
        table,
        *(f"{field.raw_name} AS {column}" for field, column in field_columns),
    )
    unparsed_exprs = (
        f"{unparsed_text_sql(column, field.name)} AS {column}"
        for field, column in field_columns
    )
    return typed_df.selectExpr(
        *typed_df.columns[: -len(field_columns)], *unparsed_exprs
    )
