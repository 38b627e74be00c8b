"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest. Each new batch is reduced to its distinct digests and
sort-merge joined with the index bucket by bucket; unseen digests are appended. The index is never shuffled, regardless
of its size.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.llm.corpus import select_one_per_key, row_key, text_or_empty
from stakebook.llm.id_filter import split_by_bloom_filter
from stakebook.operators.joins import skew_join
from stakebook.session import new_scratch_path, scratch_table, default_task_count
from stakebook.sources import files


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


class DigestIndex:
    """A persistent index from each text's SHA-256 ``digest`` to the ``keep_id`` and ``batch`` of its retained row.

    The index is stored in ``folder`` and needs no metastore. If ``folder`` is omitted, a new index is created in
    scratch space. ``buckets`` only applies when the index is first created. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        self.spark = spark
        self.folder = files.qualify_path(
            spark, folder or new_scratch_path(spark, "digest-index")
        )
        layout_path = f"{self.folder}/_layout.json"
        if not files.exists(layout_path):
            with files.create_file(layout_path) as stream:
                stream.write(
                    json.dumps(
                        {"buckets": buckets or default_task_count(spark)}
                    ).encode()
                )
        with files.open_file(layout_path) as stream:
            self.buckets: int = json.loads(stream.read())["buckets"]

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index as an external table and yield its name.

        Spark only reads bucketing metadata from its catalog. Dropping an external table leaves its files in place.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id bigint, batch string) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{folder}}",
            folder=self.folder,
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        with self._as_table() as table_name:
            return self.spark.table(table_name).hint("merge")

    def _append(self, entries_df: DataFrame) -> None:
        with self._as_table() as table_name:
            entries_df.repartition(self.buckets, "digest").write.insertInto(table_name)

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Append unseen digests to the index and flag each row of ``docs`` as kept or duplicate.

        The result has ``doc_id``, ``digest``, ``keep_id``, ``group_size`` (the number of rows in the batch with that
        text) and ``kept``. Texts are compared byte for byte, with null treated as empty. A text indexed by an earlier
        batch keeps its original row. For a new text exactly one row is kept, even among identical rows: the one with
        the largest id, with null sorting lowest.

        The operation is idempotent: adding the same rows under the same ``batch`` name writes no duplicates and returns
        the same result, so an interrupted job is safe to retry. An empty batch adds nothing and returns no rows.
        """
        digests_df = scratch_table(
            docs.select(
                "doc_id", _text_digest(), F.monotonically_increasing_id().alias("row")
            )
        )
        groups_df = digests_df.groupBy("digest").agg(
            F.max(F.struct("doc_id", "row")).alias("winner"),
            F.count("*").alias("group_size"),
        )
        # Materialize, or Spark would push the anti-join below the aggregate and send all copies of a text to one task.
        groups_df = scratch_table(groups_df).repartition(self.buckets, "digest")
        unseen_df = groups_df.join(self.entries(), "digest", "left_anti")
        self._append(unseen_df.select("digest", "winner.doc_id", F.lit(batch)))

        is_duplicate_of_winner = F.expr(
            "doc_id <=> winner.doc_id AND row != winner.row"
        )
        is_kept = (
            (F.col("batch") == batch)
            & F.expr("doc_id <=> keep_id")
            & ~is_duplicate_of_winner
        )
        joined_df = skew_join(
            digests_df, groups_df.join(self.entries(), "digest"), "digest"
        )
        return joined_df.select(
            "doc_id", "digest", "keep_id", "group_size", is_kept.alias("kept")
        )

    def drop_copies(self, docs: DataFrame, batch: str) -> DataFrame:
        """``add`` the documents and return the kept rows with all columns, shuffling only likely duplicates."""
        flags_df = scratch_table(
            self.add(docs, batch).select(
                row_key(F.col("digest"), "binary").alias("row"), "kept"
            )
        )
        candidates_df, unique_df = split_by_bloom_filter(
            docs, flags_df.where("NOT kept").select("row.doc_id")
        )
        return unique_df.union(
            select_one_per_key(
                candidates_df,
                row_key(_text_digest(), "binary"),
                flags_df.where("kept").select("row"),
            )
        )

    def compact_into(self, folder: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index with one file per bucket instead of one per bucket and batch, optionally with more buckets."""
        compacted = DigestIndex(self.spark, folder, buckets or self.buckets)
        compacted._append(
            self.entries().join(compacted.entries(), "digest", "left_anti")
        )
        return compacted
