"""Row numbers, ranks, running sums and medians over arbitrarily large groups.

A standard window function sorts each group in one task. Here the rows are range-partitioned on (group, order) into
*slices* of roughly equal size, so a large group spans several. Each slice is summed independently, and the few groups
that cross a slice boundary are corrected with offsets from their other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakebook.session import checkpoint

_SLICE = "_slice"
_GROUP = "_group"


def _range_partition(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition into slices and checkpoint them, since Spark resamples the range bounds on every evaluation."""
    return checkpoint(
        rows.repartitionByRange(*group, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Give each slice its own partition. A window's hash partitioning would distribute the slices unevenly."""
    return sliced_df.repartitionById(max(sliced_df.rdd.getNumPartitions(), 1), _SLICE)


def _group_key(group: Sequence[str]) -> Column:
    """Pack the group columns into a null-safe struct join key that also works when ``group`` is empty."""
    return F.struct((F.col(_SLICE) >= 0).alias("always"), *group).alias(_GROUP)


def _cross_slice_sums(
    sliced_df: DataFrame, group: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """For each slice of a group that spans several, return the group's sums over the preceding slices and overall.

    Only the first and last group in a slice can cross a boundary, so there are at most two rows per slice.
    """
    partial_sums = sliced_df.groupBy(_SLICE, *group).agg(
        *(F.sum(measure).alias(f"_{name}") for name, measure in measures.items())
    )
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        partial_sums.withColumn(_GROUP, _group_key(group))
        .select(
            _SLICE,
            _GROUP,
            F.count("*").over(group_window).alias("_pieces"),
            *(
                F.sum(f"_{name}").over(preceding_window).alias(f"_{name}_before")
                for name in measures
            ),
            *(
                F.sum(f"_{name}").over(group_window).alias(f"_{name}_total")
                for name in measures
            ),
        )
        .where("_pieces > 1")
        .drop("_pieces")
    )


def _add_running_sums(
    sliced_df: DataFrame,
    offsets: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    slice_window = Window.partitionBy(_SLICE, *group).orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, measure in measures.items():
        sums[name] = F.zeroifnull(F.sum(measure).over(running_window)) + F.zeroifnull(
            f"_{name}_before"
        )
        sums[f"{name}_total"] = F.coalesce(
            f"_{name}_total", F.sum(measure).over(total_window)
        )
    with_offsets = sliced_df.withColumn(_GROUP, _group_key(group)).join(
        F.broadcast(offsets), [_SLICE, _GROUP], "left"
    )
    return with_offsets.select(
        *sliced_df.columns, *(value.alias(name) for name, value in sums.items())
    )


def running_sums(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """For each measure, add ``NAME``, its running sum within the group, and ``NAME_total``, the group total."""
    sliced_df = _range_partition(rows, group, order)
    offsets = _cross_slice_sums(sliced_df, group, measures)
    return _add_running_sums(
        _repartition_by_slice(sliced_df), offsets, group, order, measures
    ).drop(_SLICE)


def number_rows(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. An empty ``group`` numbers the whole table."""
    return running_sums(rows, group, order, position=F.lit(1)).drop("position_total")


def rank_descending(
    rows: DataFrame,
    group: Sequence[str],
    value_col: str,
    id_col: str,
    **measures: Column,
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a greater value, or null if the value is null.

    ``id_col`` is only used to spread large numbers of ties across slices. ``measures`` are as in ``running_sums``.
    """
    order = [F.desc(value_col), F.col(id_col)]
    tie_group = [*group, value_col]
    measures = {**measures, "_place": F.lit(1)}
    tie_measures = {"_place_in_tie": F.lit(1)}
    sliced_df = _range_partition(rows, group, order)
    offsets = _cross_slice_sums(sliced_df, group, measures)
    split_groups = sliced_df.withColumn(_GROUP, _group_key(group)).join(
        F.broadcast(offsets), _GROUP, "left_semi"
    )
    numbered = _add_running_sums(
        _repartition_by_slice(sliced_df), offsets, group, order, measures
    )
    numbered = _add_running_sums(
        numbered,
        _cross_slice_sums(split_groups, tie_group, tie_measures),
        tie_group,
        [id_col],
        tie_measures,
    )
    rank = F.when(
        F.col(value_col).isNotNull(), F.col("_place") - F.col("_place_in_tie") + 1
    )
    temp_cols = [
        _SLICE,
        "_place",
        "_place_total",
        "_place_in_tie",
        "_place_in_tie_total",
    ]
    return numbered.withColumn("rank", rank).drop(*temp_cols)


def exact_median(rows: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` and the count ``n_values`` of each group's non-null values.

    For an even count, the two middle values are averaged. Spark's built-in exact median is avoided because it holds all
    of a group's values in the memory of one task.
    """
    non_null_df = rows.select(*group, value_col).where(F.col(value_col).isNotNull())
    return (
        running_sums(non_null_df, group, [value_col], place=F.lit(1))
        .where("2 * place - place_total BETWEEN 0 AND 2")
        .groupBy(*group)
        .agg(F.avg(value_col).alias("median"), F.max("place_total").alias("n_values"))
    )
