"""A versioned Parquet table with atomic append, merge and replace operations."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakebook.operators.joins import null_safe_semi_join
from stakebook.sources import files, versions
from stakebook.sources.versions import Version

# Tiered compaction: this many versions of one generation are compacted into one version of the next. After n writes,
# a row has been rewritten about log(n) times, and a read opens at most this many versions per generation.
VERSIONS_PER_GENERATION = 8


class StoredTable:
    """A table where each write adds an immutable version folder. Use ``read``; the raw files may hold stale rows.

    A write may have a ``tag``, such as a streaming batch ID. It is skipped if the latest version has the same tag,
    which makes replays idempotent. ``arrange`` controls how rows are partitioned during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows.hint("rebalance"),
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._options = options or {}
        self._arrange = arrange

    def live_versions(self) -> list[Version]:
        return list(versions.iter_active_versions(self.path))

    def obsolete_folders(self) -> list[str]:
        """Return the only folders that are safe to delete, once readers that predate the last write have finished."""
        active_paths = {version.path for version in self.live_versions()}
        return [
            path
            for path in versions.list_version_paths(self.path)
            if path not in active_paths and path < max(active_paths, default="")
        ]

    def exists(self) -> bool:
        return bool(self.live_versions())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes."""
        return self._scan(self.live_versions())

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on all of its columns, using null-safe equality."""
        return null_safe_semi_join(self.read(), keys)

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if there are no versions."""
        return max((version.number for version in self.live_versions()), default=0)

    def changes_since(self, version_number: int, until: float = math.inf) -> DataFrame:
        """Return the change feed after ``version_number`` and up to ``until``; ``change`` is ``insert`` or ``delete``.

        Applying the inserts and deletes to the starting snapshot gives the ending one. A row that was inserted and then
        deleted appears twice; compaction produces no changes. Unless rows were deleted, only the later versions are
        read. Raises ``MissingHistoryError`` if required obsolete folders have been deleted.
        """
        later_versions = (
            version
            for version in versions.after(self.path, version_number)
            if version.number <= until
        )
        writes = [
            version for version in later_versions if "generation" not in version.summary
        ]
        inserted_df = self._written_in(writes)
        removals = self._removals(writes)
        last_overwrite = max(
            (
                version.number
                for version in writes
                if version.summary.get("replaces_all")
            ),
            default=0,
        )
        changes = [("insert", inserted_df)]
        if removals or last_overwrite:
            base_versions = list(
                versions.iter_active_versions_as_of(self.path, version_number)
            )
            remaining_df = self._without_removed(
                self._written_in(base_versions), base_versions
            ).unionByName(inserted_df)
            changes.append(
                ("delete", remaining_df.where(F.col("version") < last_overwrite))
            )
            remaining_df = remaining_df.where(F.col("version") >= last_overwrite)
            for key, tombstones in removals:
                changes.append(
                    (
                        "delete",
                        _join_tombstones(remaining_df, key, tombstones, "left_semi"),
                    )
                )
                remaining_df = _join_tombstones(
                    remaining_df, key, tombstones, "left_anti"
                )
        change_dfs = (
            rows.select(*self.schema.names, F.lit(change).alias("change"))
            for change, rows in changes
        )
        return reduce(DataFrame.union, change_dfs)

    def written_as(self, tag: str | None) -> Version | None:
        """Return the latest version if it has this tag, otherwise None."""
        return next(
            (
                version
                for version in self.live_versions()[:1]
                if tag and version.summary["tag"] == tag
            ),
            None,
        )

    def prepare(
        self, rows: DataFrame | None, tag: str | None = None, **summary: object
    ) -> Version:
        """Stage rows as a new version, which isn't visible to readers until it is passed to ``commit``."""
        if existing_version := self.written_as(tag):
            return existing_version
        while (
            len(newest := self.live_versions()[:VERSIONS_PER_GENERATION])
            == VERSIONS_PER_GENERATION
        ):
            if len({version.summary.get("generation", 0) for version in newest}) > 1:
                break
            self._rewrite(newest)
        if rows is None:
            return Version(
                versions.next_version_path(self.path),
                {"tag": tag, "only_removes": True},
            )
        return self._write(rows, {"tag": tag, **summary})

    def commit(self, version: Version, **summary: object) -> DataFrame:
        """Commit a staged version and return its rows as stored."""
        versions.commit_version(version.path, {**summary, **version.summary})
        return self._scan([version])

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        return self.commit(self.prepare(rows, tag))

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self.commit(self.prepare(rows, tag), replaces_all=True)

    def merge(
        self,
        delete_keys: DataFrame,
        new_rows: DataFrame | None = None,
        tag: str | None = None,
    ) -> None:
        """Delete the rows that match ``delete_keys`` using null-safe equality, then insert ``new_rows``.

        Only the delta is written (merge-on-read). Reads filter out deleted rows until their versions are compacted.
        """
        if not self.written_as(tag):
            version = self.prepare(new_rows, tag)
            delete_keys.write.parquet(
                self._removals_path(version.path, delete_keys.columns)
            )
            self.commit(version, removes_by=[delete_keys.columns])

    def compact(self) -> None:
        """Compact the whole table into a single version."""
        if active := self.live_versions():
            self._rewrite(active)

    def truncate(self) -> None:
        versions.commit_version(
            versions.next_version_path(self.path),
            {"tag": None, "replaces_all": True, "only_removes": True},
        )

    def _write(self, rows: DataFrame, summary: dict[str, Any]) -> Version:
        version = Version(versions.next_version_path(self.path), summary)
        writer = rows.selectExpr(*self.schema.names).write
        self._save(
            writer.options(**self._options).partitionBy(*self._partition_by), version
        )
        return version

    def _save(self, writer: DataFrameWriter, version: Version) -> None:
        writer.parquet(version.path)

    def _rewrite(self, newest: Sequence[Version]) -> None:
        """Compact the newest versions into one, carrying over the tombstones that apply to older versions."""
        removals = (
            self._removals(newest) if len(newest) < len(self.live_versions()) else []
        )
        generation = 1 + max(version.summary.get("generation", 0) for version in newest)
        summary = {
            "tag": newest[0].summary["tag"],
            "since": newest[-1].since,
            "generation": generation,
        }
        version = self._write(self._arrange(self._scan(newest)), summary)
        for key, tombstones in removals:
            tombstones.select(key).distinct().write.parquet(
                self._removals_path(version.path, key)
            )
        versions.commit_version(
            version.path,
            {**version.summary, "removes_by": [key for key, _ in removals]},
        )

    @staticmethod
    def _removals_path(version_path: str, key: Sequence[str]) -> str:
        return f"{version_path}/_removed/{'-'.join(key)}"

    def _removals(
        self, selected_versions: Sequence[Version]
    ) -> list[tuple[list[str], DataFrame]]:
        """Return these versions' ``(key columns, tombstones)`` pairs. Tombstones hold the keys and ``version``."""
        paths: dict[tuple[str, ...], list[str]] = {}
        for version in selected_versions:
            for key in version.summary.get("removes_by", ()):
                paths.setdefault(tuple(key), []).append(
                    self._removals_path(version.path, key)
                )
        return [
            (
                list(key),
                self._parquet(
                    StructType([self.schema[name] for name in key]), paths[key]
                ),
            )
            for key in paths
        ]

    def _parquet(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        """Read Parquet paths. Spark derives the ``version`` column through partition discovery."""
        schema = StructType([*schema]).add("version", "long")
        if not paths:
            null_columns = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            ]
            return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _written_in(self, selected_versions: Sequence[Version]) -> DataFrame:
        """Read all rows written by these versions, with their ``version``, without applying tombstones."""
        return self._parquet(
            self.schema,
            [version.path for version in selected_versions if version.adds_rows],
        )

    def _without_removed(
        self, rows: DataFrame, selected_versions: Sequence[Version]
    ) -> DataFrame:
        for key, tombstones in self._removals(selected_versions[:-1]):
            rows = _join_tombstones(rows, key, tombstones, "left_anti")
        return rows

    def _scan(self, selected_versions: Sequence[Version]) -> DataFrame:
        return self._without_removed(
            self._written_in(selected_versions), selected_versions
        ).selectExpr(*self.schema.names)


def _join_tombstones(
    rows: DataFrame, key: Sequence[str], tombstones: DataFrame, how: str
) -> DataFrame:
    """Join rows to the tombstones that have the same key and a later version."""
    key_conditions = [
        F.col(f"stored.{name}").eqNullSafe(F.col(f"removed.{name}")) for name in key
    ]
    return rows.alias("stored").join(
        tombstones.alias("removed"),
        [*key_conditions, F.expr("stored.version < removed.version")],
        how,
    )
