"""The import ledger, which tracks which tables have been loaded from each archive, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.operators.joins import materialize_matching_keys, skew_join
from stakebook.schemas import TABLE_NAMES
from stakebook.sources.stored_table import StoredTable


class ImportLedger:
    """Stores one row per zip name with its loaded tables, so loading one table doesn't skip the other six later."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(
            spark, path, "zip_name string, tables array<string>, imported_at timestamp"
        )

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def marked_tables(self) -> DataFrame:
        """Return one row per ``zip_name`` and ``table_name`` marked as loaded."""
        return self.read().select("zip_name", F.explode("tables").alias("table_name"))

    def complete_archives(self) -> DataFrame:
        """Return the zip names whose tables have all been loaded."""
        return (
            self.read().where(F.size("tables") == len(TABLE_NAMES)).select("zip_name")
        )

    def unmarked(self, candidates: DataFrame, few_names: bool = False) -> DataFrame:
        """Return the rows of ``candidates`` whose ``zip_name`` and ``table_name`` aren't marked as loaded.

        Set ``few_names`` if there are few distinct names: an extra pass over just the names avoids shuffling the rows.
        """
        if not self.exists():
            return candidates
        loaded = (
            materialize_matching_keys(self.marked_tables(), candidates)
            if few_names
            else self.marked_tables()
        )
        return skew_join(candidates, loaded, ["zip_name", "table_name"], "left_anti")

    def mark(self, entries: DataFrame) -> None:
        """Upsert entries, creating the ledger if it is missing. Order and duplicates don't affect the result.

        Each entry needs a ``zip_name``. Without a ``table_name`` column it covers all seven tables, and without an
        ``imported_at`` column it uses the current time. An existing zip name keeps the later timestamp.
        """
        new_entries = entries.select(
            "zip_name",
            (
                F.col("table_name")
                if "table_name" in entries.columns
                else F.explode(F.lit(TABLE_NAMES)).alias("table_name")
            ),
            (
                F.col("imported_at")
                if "imported_at" in entries.columns
                else F.current_timestamp().alias("imported_at")
            ),
        )
        existing_entries = self.read().select(
            "zip_name", F.explode("tables").alias("table_name"), "imported_at"
        )
        self._table.replace(
            existing_entries.unionByName(new_entries)
            .groupBy("zip_name")
            .agg(
                F.sort_array(F.collect_set("table_name")).alias("tables"),
                F.max("imported_at").alias("imported_at"),
            )
        )

    def clear(self) -> int:
        """Truncate the ledger and return the number of zip names removed."""
        archive_count = self.read().count()
        self._table.truncate()
        return archive_count
