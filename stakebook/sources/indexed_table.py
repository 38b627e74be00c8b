"""A versioned table with a shard index, so lookups of any number of keys skip the files that have no matches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakebook.operators.joins import null_safe_semi_join
from stakebook.session import materialize_with_metrics
from stakebook.sources.stored_table import StoredTable
from stakebook.sources.versions import Version

SHARD = "shard"


class IndexedTable(StoredTable):
    """A table partitioned by a writer-assigned ``shard``. Rows that are looked up together should share a shard.

    Each version has an index of the distinct ``index_columns`` values in each shard. The index is built from the
    written files and committed with them, so it is never stale.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        index_columns: Sequence[str],
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, {SHARD} int",
            [*partition_by, SHARD],
            options,
            self._by_shard,
        )
        self._index_schema = StructType(
            [self.schema[name] for name in (*index_columns, SHARD)]
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` using null-safe equality. All columns of ``keys`` must be indexed.

        The keys stay distributed. Joining them to the index identifies the relevant shards, and dynamic partition
        pruning skips the rest; versions with no matches aren't even listed. Only one hash per partition is broadcast.
        """
        active = self.live_versions()
        partition_hash = F.xxhash64("version", SHARD).alias("_folder")
        matched_shards = (
            null_safe_semi_join(self._index(active), keys)
            .select("version", SHARD)
            .distinct()
        )
        matched_shards, metrics = materialize_with_metrics(
            matched_shards, versions=F.collect_set("version")
        )
        # Dynamic partition pruning only applies if the broadcast side has a filter.
        partitions = F.broadcast(
            matched_shards.where(F.col("version").isin(metrics["versions"])).select(
                partition_hash
            )
        )
        rows = self._written_in(
            [version for version in active if version.number in metrics["versions"]]
        )
        rows = null_safe_semi_join(
            rows.select("*", partition_hash).join(partitions, "_folder", "left_semi"),
            keys,
        )
        return self._without_removed(rows, active).select(self.schema.names)

    def _by_shard(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", SHARD)

    def _index(self, selected_versions: Sequence[Version]) -> DataFrame:
        return self._parquet(
            self._index_schema,
            [
                _index_path(version)
                for version in selected_versions
                if version.adds_rows
            ],
        )

    def _write(self, rows: DataFrame, summary: dict[str, Any]) -> Version:
        version = super()._write(rows, summary)
        self._written_in([version]).select(
            self._index_schema.names
        ).distinct().write.parquet(_index_path(version))
        return version


def _index_path(version: Version) -> str:
    return f"{version.path}/_index/shards"
