"""Helpers for querying multiple filing tables as a single DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame

from stakebook.schemas import Table


def secondary_key_sql(table: Table) -> str:
    """Return SQL that aliases the second key column as ``second_key``; 0 if the accession number is the only key."""
    return f"bigint({table.second_key or 0}) AS second_key"


def union_tables(
    tables: Iterable[Table], get_df: Callable[[Table], DataFrame]
) -> DataFrame:
    """Union one DataFrame per table, prepending a ``table_name`` column. All DataFrames must share a schema."""
    dfs = (
        get_df(table).selectExpr(f"'{table.name}' AS table_name", "*")
        for table in tables
    )
    return reduce(DataFrame.union, dfs)
