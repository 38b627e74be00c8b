"""Range partitioning with explicit bounds, to partition several tables, or both ends of an interval, consistently."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakebook.llm.expressions import bind_once


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns keys to ``count`` partitions, numbered from 0. ``bounds`` is a constant array of their maximum keys."""

    bounds: Column
    count: int

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> RangePartitioner:
        """Compute ranges with roughly equal row counts. At most one bound is collected per shuffle partition."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = df.select(key.alias("key")).repartitionByRange(
            num_partitions, "key"
        )
        max_keys = partitioned.groupBy(F.spark_partition_id()).agg(
            F.max("key").alias("key")
        )
        bounds = max_keys.agg(F.sort_array(F.collect_list("key")).alias("bounds"))
        bounds_json, count = bounds.select(
            F.to_json("bounds"), F.size("bounds")
        ).first()
        return cls(
            F.from_json(F.lit(bounds_json), bounds.schema["bounds"].dataType),
            max(count, 1),
        )

    def number_of(self, key: Column) -> Column:
        """Find the partition id of ``key`` by binary search. Keys above all bounds go to the last partition."""
        steps = F.lit(
            [1 << power for power in reversed(range(self.count.bit_length()))]
        )

        def count_bounds_below(value: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return F.when(
                    F.try_element_at(self.bounds, index + step) < value, index + step
                ).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        return F.least(bind_once(key, count_bounds_below), F.lit(self.count - 1))
