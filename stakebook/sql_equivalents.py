"""Reference queries in plain DuckDB SQL, used to validate the results of the Spark jobs.

Each statement lives in a ``sql`` folder next to the code for its query. It can select from the input tables, from other
statements by name, and from three views of each filing table: ``cleaned_*``, ``typed_*`` and ``loaded_*``.
"""

from __future__ import annotations

import re
from pathlib import Path

from stakebook.schemas import TABLES, Field, Table

CLEANED_VALUE_SQL = r"nullif(nullif(regexp_replace({0}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''), '\N')"
TYPED_VALUE_SQL = {
    "text": "{0}",
    "int": "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS BIGINT) END",
    "cik": "CASE WHEN regexp_full_match({0}, '[0-9]{{1,10}}') THEN lpad({0}, 10, '0') END",
    "date": r"""CASE
        WHEN regexp_full_match({0}, '\d\d?-[A-Za-z]{{3}}-\d{{4}}') THEN try_strptime({0}, '%d-%b-%Y')
        WHEN regexp_full_match({0}, '\d\d?-[A-Za-z]{{3}}-\d\d') THEN try_strptime({0}, '%d-%b-%y')
        WHEN regexp_full_match({0}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({0}, '%Y-%m-%d')
    END::DATE""",
}
CLEANED_ROWS_SQL = "SELECT {values}, zip_name, line_no FROM {table}"
TYPED_ROWS_SQL = """
SELECT *, ({second_key})::BIGINT AS second_key, (window_start IS NULL, window_start, zip_name, line_no) AS load_order
FROM (SELECT {values}, zip_name, line_no FROM cleaned_{table}) JOIN ({windows}) USING (zip_name)"""
LOADED_ROWS_SQL = """
SELECT * FROM typed_{table} WHERE accession_number IS NOT NULL AND second_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY accession_number, second_key ORDER BY load_order) = 1"""
FILING_WINDOWS_SQL = r"""
SELECT zip_name,
    coalesce(quarter, CASE WHEN day_2 IS NOT NULL THEN day_1 END) AS window_start,
    coalesce(last_day(quarter + INTERVAL 2 MONTH), CASE WHEN day_1 IS NOT NULL THEN day_2 END) AS window_end
FROM (
    SELECT zip_name,
        CASE WHEN regexp_matches(zip_name, '^\d{{4}}[qQ][1-4]_')
            THEN make_date(zip_name[1:4]::INT, zip_name[6]::INT * 3 - 2, 1) END AS quarter,
        regexp_extract(zip_name, '^\d\d[A-Za-z]{{3}}\d{{4}}-\d\d[A-Za-z]{{3}}\d{{4}}_') AS days,
        try_strptime(days[1:9], '%d%b%Y')::DATE AS day_1,
        try_strptime(days[11:19], '%d%b%Y')::DATE AS day_2
    FROM (SELECT DISTINCT zip_name FROM {table})
)"""

# Templates for views across all seven tables, with one row per typed row, loaded row or raw field value.
TABLE_ROWS_SQL = """
SELECT '{table}' AS table_name, accession_number, second_key, zip_name, line_no, window_start, load_order,
    to_json(row({columns}))::VARCHAR AS row_values
FROM {stage}_{table}"""
TABLE_FIELDS_SQL = """
SELECT '{table}' AS table_name, zip_name, line_no, unnest([{fields}], recursive := true) FROM cleaned_{table}"""
FIELD_STRUCT_SQL = """struct_pack(column_name := '{name}', cleaned := {name}, is_null := ({typed}) IS NULL,
    required := {required}, max_length := {max_length}::BIGINT)"""


def _cast_field_sql(field: Field) -> str:
    return TYPED_VALUE_SQL[field.kind].format(field.name)


def _build_table_views(table: Table) -> dict[str, str]:
    cleaned_columns_sql = ", ".join(
        f"{CLEANED_VALUE_SQL.format(field.raw_name)} AS {field.name}"
        for field in table.fields
    )
    return {
        f"cleaned_{table.name}": CLEANED_ROWS_SQL.format(
            table=table.name, values=cleaned_columns_sql
        ),
        f"typed_{table.name}": TYPED_ROWS_SQL.format(
            table=table.name,
            values=", ".join(
                f"{_cast_field_sql(field)} AS {field.name}" for field in table.fields
            ),
            second_key=table.second_key or 0,
            windows=FILING_WINDOWS_SQL.format(table=table.name),
        ),
        f"loaded_{table.name}": LOADED_ROWS_SQL.format(table=table.name),
    }


def _table_fields_sql(table: Table) -> str:
    field_structs = (
        FIELD_STRUCT_SQL.format(
            name=field.name,
            typed=_cast_field_sql(field),
            required=field.required,
            max_length=field.max_length or "NULL",
        )
        for field in table.fields
    )
    return TABLE_FIELDS_SQL.format(table=table.name, fields=", ".join(field_structs))


def load_sql_statements(*extra_folders: Path) -> dict[str, str]:
    """Return the contents of every SQL file, keyed by file name without the extension."""
    paths = [
        *Path(__file__).parent.rglob("*.sql"),
        *(path for folder in extra_folders for path in folder.glob("*.sql")),
    ]
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(paths)}


def build_equivalent_sql(name: str, *extra_folders: Path) -> str:
    """Build the query ``name`` with its dependencies as CTEs, ready to run against views of the input tables."""
    statements = load_sql_statements(*extra_folders)
    for table in TABLES:
        statements |= _build_table_views(table)
    for stage in ("typed", "loaded"):
        table_queries = (
            TABLE_ROWS_SQL.format(
                table=table.name, stage=stage, columns=", ".join(table.columns)
            )
            for table in TABLES
        )
        statements[f"all_{stage}_rows"] = " UNION ALL ".join(table_queries)
    statements["all_fields"] = " UNION ALL ".join(map(_table_fields_sql, TABLES))

    def resolve_dependencies(statement_name: str) -> dict[str, str]:
        dependencies: dict[str, str] = {}
        for source in re.findall(r"(?:FROM|JOIN) (\w+)", statements[statement_name]):
            if source in statements:
                dependencies |= resolve_dependencies(source)
        return dependencies | {statement_name: statements[statement_name]}

    ctes = ",\n".join(
        f"{view} AS MATERIALIZED (\n{sql.strip()}\n)"
        for view, sql in resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
