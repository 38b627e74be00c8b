"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, SparkSession

from stakebook.sql_equivalents import build_equivalent_sql

# Force multiple partitions and shuffle joins on tiny inputs. The non-UTC time zone exposes any use of local time.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}

# Force Spark to read even a small text file in multiple splits.
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "500",
    "spark.sql.files.maxPartitionNum": "8",
}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _normalize_value(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return int(value) if isinstance(value, Decimal) else value


def to_sorted_tuples(rows: DataFrame | Iterable[Iterable]) -> list[tuple]:
    """Convert rows to normalized tuples, sorted by their non-float values."""
    tuples = [
        _normalize_value(tuple(row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(
        tuples,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(left: object, right: object) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else left == right
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[Iterable], expected: DataFrame | Iterable[Iterable]
) -> None:
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"\n   got {got}\nwanted {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the folder's Parquet tables and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, to_sorted_tuples(result.fetchall())


def run_equivalent_sql(folder: str, query_name: str) -> list[tuple]:
    return run_sql(folder, build_equivalent_sql(query_name))[1]


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def run_queries_concurrently(
    spark: SparkSession, queries: Iterable[Callable], folder: str
) -> dict[Callable, Future[QueryResult]]:
    """Return a completed future with each query's result or error.

    Small jobs spend most of their time in query planning, so several can run concurrently.
    """

    def run_query(query: Callable) -> QueryResult:
        df = query(spark, folder)
        return QueryResult(df.columns, df.collect())

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


def assert_matches_sql(
    result: DataFrame | QueryResult, folder: str, query_name: str
) -> None:
    columns, expected = run_sql(folder, build_equivalent_sql(query_name))
    assert expected, "an empty result would prove nothing"
    assert result.columns == columns
    assert_rows_equal(
        result.rows if isinstance(result, QueryResult) else result, expected
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
