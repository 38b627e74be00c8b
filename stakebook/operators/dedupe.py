"""Deduplication and top-N selection per key that avoid shuffling all rows of a hot key to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INSERTED = "inserted"
IGNORED = "ignored"
REJECTED = "rejected"

PART = "part"

# A group with at least this many rows is skewed. Only the largest 1,000 are tracked, as no other can exceed 0.1% of
# all rows.
CROWDED_ROWS = 1 << 18
_MAX_SKEWED_GROUPS = 1000

_SALT = "_lane"
_KEY_EXISTS = "_taken"
_IS_DUPLICATE = "_beaten"
_SALTS_PER_PARTITION = 16


def _key_not_null_sql(key: Sequence[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in key)


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, with their row number in ``rank_col``.

    Spark plans this as a window group limit, so each task keeps at most ``n`` rows per key before the shuffle.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.where(f"{rank_col} <= {n}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, dropping keys with a null. Unlike a struct aggregate, this allows column pruning."""
    return top_n_per_key(
        rows.where(_key_not_null_sql(key)), key, order, 1, "_rank"
    ).drop("_rank")


def build_skew_predicate(
    row_counts: DataFrame, group: Sequence[str], total: float = math.inf
) -> Column | None:
    """Return a predicate matching rows in groups too large for one task, or None if there are no such groups.

    Group sizes are summed from the ``count`` column of ``row_counts``. If the ``total`` row count is known and below
    the skew threshold, no Spark job is run.
    """
    if total < CROWDED_ROWS:
        return None
    group_hash = F.xxhash64(*group)
    skewed_groups = (
        row_counts.groupBy(group_hash.alias("name"))
        .agg(F.sum("count").alias("size"))
        .where(F.col("size") >= CROWDED_ROWS)
    )
    skewed_hashes = [
        row.name
        for row in skewed_groups.orderBy(F.desc("size")).take(_MAX_SKEWED_GROUPS)
    ]
    return group_hash.isin(skewed_hashes) if skewed_hashes else None


def label_insert_outcomes(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    taken_keys: DataFrame | None,
    crowded: Column | None = None,
    part: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Label every row with the ``outcome`` of inserting it into a table that already contains ``taken_keys``.

    A row is *rejected* if its key contains a null, *inserted* if it is the first in ``order`` for a new key, and
    otherwise *ignored*. This takes one shuffle. Rows matching the ``crowded`` skew predicate go through an extra
    shuffle first, to be deduplicated within salt buckets that subdivide their input partition. Only the first row per
    key and bucket is sent to the key's partition, so duplicates of a hot key stay spread across tasks.

    The result is hash-partitioned into ``tasks`` partitions by the first key column and the added bigint ``part``,
    which may be any function of the key. Rows marked as duplicates within a salt bucket use a hash of the salt instead.
    """
    partition_cols = [key[0]] if part is None and crowded is None else [key[0], PART]

    def is_first_row_sql(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        return f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}) = 1"

    def add_helper_columns(df: DataFrame, key_exists: bool) -> DataFrame:
        part_expr = F.lit(0).cast("bigint") if part is None else part
        return df.withColumns(
            {
                PART: part_expr,
                _KEY_EXISTS: F.lit(key_exists),
                _IS_DUPLICATE: F.lit(False),
            }
        )

    candidates = add_helper_columns(rows, False)
    if crowded is not None:
        salt = F.spark_partition_id() * _SALTS_PER_PARTITION + F.pmod(
            F.hash(order[-1]), F.lit(_SALTS_PER_PARTITION)
        )
        salted = (
            candidates.where(crowded)
            .withColumn(_SALT, salt)
            .withColumn(
                _IS_DUPLICATE,
                F.expr(
                    f"NOT ({_key_not_null_sql(key)} AND {is_first_row_sql([*key, _SALT], order)})"
                ),
            )
            .withColumn(PART, F.expr(f"if({_IS_DUPLICATE}, xxhash64({_SALT}), {PART})"))
        )
        candidates = candidates.where(~crowded).union(salted.drop(_SALT))
    if taken_keys is not None:
        candidates = candidates.unionByName(
            add_helper_columns(taken_keys.select(*key), True), allowMissingColumns=True
        )
    outcome_sql = (
        f"CASE WHEN NOT ({_key_not_null_sql(key)}) THEN '{REJECTED}'"
        f" WHEN NOT {_IS_DUPLICATE} AND {is_first_row_sql([*partition_cols, *key[1:]], [f'{_KEY_EXISTS} DESC', _IS_DUPLICATE, *order])} THEN '{INSERTED}'"
        f" ELSE '{IGNORED}' END AS outcome"
    )
    repartitioned = (
        candidates.repartition(tasks, *partition_cols)
        if tasks
        else candidates.repartition(*partition_cols)
    )
    return (
        repartitioned.selectExpr("*", outcome_sql)
        .where(f"NOT {_KEY_EXISTS}")
        .drop(_IS_DUPLICATE, _KEY_EXISTS)
    )
