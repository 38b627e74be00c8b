"""Skew-tolerant equi-joins that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakebook.session import scratch_table, default_task_count, task_count_for_rows

ROWS_PER_LANE = 256

_KEY_HASH = "_key_hash"


def skew_join(
    many: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``many``, which may be heavily skewed on the join key, with ``other``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That fails in the common case where ``other`` was just aggregated or
    deduplicated on the join key. Adding the key's hash to the join keys gives the join its own partitioning, so skew
    handling always applies. Spark can still broadcast a side that is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*keys)
    joined = many.withColumn(_KEY_HASH, key_hash).join(
        other.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    return joined.drop(_KEY_HASH)


def lookup_join(many: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Perform an inner ``skew_join`` in which only ``other`` can be broadcast.

    Spark greatly overestimates the size of join results. If ``other`` is one, a moderately sized ``many`` looks like
    the smaller side and would be broadcast, then joined in a single task. A left outer join never broadcasts its left
    side, so this uses one and filters out the unmatched rows.
    """
    joined = skew_join(many, other.withColumn("_found", F.col(key)), key, "left")
    return joined.where(f"if(_found <=> {key}, {key} IS NOT NULL, false)").drop(
        "_found"
    )


def one_to_one_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str, rows: int
) -> DataFrame:
    """Join two DataFrames that are unique on ``key``, with enough partitions for ``rows`` rows on every evaluation."""
    parallelism = left.sparkSession.sparkContext.defaultParallelism
    if (num_partitions := task_count_for_rows(rows, parallelism)) > parallelism:
        left = left.repartition(num_partitions, *key)
        right = right.repartition(num_partitions, *key)
    return left.join(right, list(key), how)


def semi_join(rows: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns, or all rows if ``keys`` is None."""
    return rows if keys is None else skew_join(rows, keys, keys.columns, "left_semi")


def materialize_matching_keys(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the distinct ``keys`` that occur in ``rows``, so that Spark has an accurate size estimate.

    If many rows share a few keys from a large key set, those keys can then be broadcast, which avoids sorting all rows
    of a hot key in one task.
    """
    return scratch_table(semi_join(rows.select(keys.columns).distinct(), keys))


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform a ``semi_join`` using null-safe equality."""
    key = F.struct(*keys.columns).alias("_key")
    return semi_join(rows.select("*", key), keys.select(key)).drop("_key")


def null_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, using null-safe equality."""
    key = F.struct(*keys.columns).alias("_key")
    return skew_join(rows.select("*", key), keys.select(key), "_key", "left_anti").drop(
        "_key"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a salted inner join for keys that may have many rows on both sides.

    AQE detects skew from a task's input size, so it misses small inputs with very large outputs. Each key's left rows
    are therefore hashed into salt buckets of about ``ROWS_PER_LANE`` rows, and its right rows are replicated to every
    bucket.
    """
    salt_counts = left.groupBy(*on).agg(
        F.ceil(F.count("*") / ROWS_PER_LANE).alias("_lanes")
    )
    salted_left = skew_join(left, salt_counts, on).withColumn(
        "_lane", F.pmod(F.xxhash64(*left.columns), "_lanes")
    )
    replicated_right = skew_join(right, salt_counts, on).withColumn(
        "_lane", F.expr("explode(sequence(0L, _lanes - 1))")
    )
    salted_key = [*on, "_lane"]
    num_partitions = default_task_count(left.sparkSession)
    return (
        salted_left.repartition(num_partitions, *salted_key)
        .join(replicated_right.repartition(num_partitions, *salted_key), salted_key)
        .drop("_lane", "_lanes")
    )
