"""JSON manifests and reports that pass results between pipeline stages.

A single JSON document can't be written or read in parallel, so a manifest is a folder of JSON Lines files. Each line is
a small document with the same schema, and totals go in the summary file. Readers also accept a single-document file.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakebook.sources import files, versions


def write_documents(
    rows: DataFrame, columns: list[Column | str], path: str, **totals: Column
) -> None:
    """Write and commit one JSON document of ``columns`` per row, computing the ``totals`` in the same pass."""
    version_path = versions.next_version_path(
        files.qualify_path(rows.sparkSession, path)
    )
    observation = Observation()
    observed_df = rows.observe(
        observation,
        *(F.zeroifnull(value).alias(name) for name, value in totals.items()),
    )
    observed_df.select(columns).write.json(version_path, ignoreNullFields=False)
    versions.commit_version(
        version_path, {"written_at": datetime.now(UTC).isoformat(), **observation.get}
    )


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest documents committed at ``path``, or a single-document file. Malformed JSON fails the job."""
    path = files.qualify_path(spark, path)
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if files.is_file(path):
        return reader.json(path, multiLine=True)
    return reader.json(versions.get_latest_version(path).path, lineSep="\n")


def read_totals(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the totals of the latest version committed at ``path``."""
    return versions.get_latest_version(files.qualify_path(spark, path)).summary


@dataclass(frozen=True)
class Manifest:
    """A manifest format in which each document holds a single list of entries."""

    list_name: str
    entry_schema: str

    def write(self, entries: DataFrame, path: str, **totals: Column) -> DataFrame:
        """Write the entries and return them read back from storage, to avoid recomputing their lineage."""
        entry = F.struct(*StructType.fromDDL(self.entry_schema).names)
        write_documents(entries, [F.array(entry).alias(self.list_name)], path, **totals)
        return self.read(entries.sparkSession, path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the manifest as one row per entry."""
        documents = read_documents(
            spark, path, f"{self.list_name} array<struct<{self.entry_schema}>>"
        )
        return documents.select(F.inline(self.list_name))
