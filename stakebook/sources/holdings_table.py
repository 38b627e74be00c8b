"""Storage layout of the holdings table, designed to minimize data movement during loads, lookups and joins.

Each version is partitioned along two dimensions, and every file belongs to exactly one bucket and one tile:

- *Buckets* are assigned by a hash of the filing. A join on the filing shuffles only the other side, never the
  holdings. Very large filings are first split into *parts*, which hash to different buckets.
- *Tiles* are assigned by archive and manager. The filings of one manager or one delivery are therefore confined to a
  few tiles, even when they span every bucket.

Large buckets are written by multiple tasks, so the amount of data sorted per task doesn't grow with the version.
The index maps each filing to its files, so readers don't need to know how a version was partitioned.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import starmap
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakebook.operators.dedupe import INSERTED, PART
from stakebook.operators.joins import null_safe_anti_join, semi_join, skew_join
from stakebook.schemas import INFOTABLE, Table
from stakebook.session import materialize_with_metrics, task_count_for_rows
from stakebook.sources import files
from stakebook.sources.indexed_table import SHARD, IndexedTable
from stakebook.sources.versions import Version

FILING_PART_KEY = ["accession_number", PART]
KEYS_PER_PART = 1 << 16
ROWS_PER_BUCKET = 1 << 22

# Small versions are still written in parallel, as long as files average at least this many rows.
MIN_ROWS_PER_FILE = 1 << 13
_SMALL_VERSION_BUCKETS = 8
_MAX_BUCKETS = 1 << 16
_MAX_TILES = 32

# Keep Parquet pages small: files are sorted by security, and lookups read whole pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def get_filing_part(table: Table) -> Column:
    """Return the row's part number within its filing. Every delivery of a key maps to the same part."""
    return F.expr(f"{table.second_key or 0} DIV {KEYS_PER_PART}")


class BatchStats(NamedTuple):
    """A batch's row ``count`` per filing part and zip name, plus its total rows and approximate archive count."""

    counts: DataFrame
    rows: int
    archives: int

    @classmethod
    def of(cls, rows: DataFrame, tallied: bool = False) -> BatchStats:
        """Compute batch statistics. If ``tallied``, the rows are pre-aggregated and weighted by their ``count``."""
        row_count = F.sum("count") if tallied else F.count("*")
        counts, totals = materialize_with_metrics(
            rows.groupBy(*FILING_PART_KEY, "zip_name").agg(row_count.alias("count")),
            rows=F.zeroifnull(F.sum("count")),
            archives=F.approx_count_distinct("zip_name"),
        )
        return cls(counts, **totals)

    def without(self, zip_names: DataFrame) -> BatchStats:
        counts = null_safe_anti_join(self.counts, zip_names)
        return BatchStats(
            counts,
            *counts.agg(
                F.zeroifnull(F.sum("count")), F.approx_count_distinct("zip_name")
            ).first(),
        )


class BucketLayout(NamedTuple):
    """The partitioning of one version: its number of buckets, archive groups and manager groups."""

    buckets: int
    archive_groups: int
    manager_groups: int

    @classmethod
    def of(cls, rows: int, archives: int) -> BucketLayout:
        """Choose a layout. Bucket counts are powers of two, so similarly sized versions can share one bucketed join."""
        target_buckets = max(
            rows / ROWS_PER_BUCKET,
            min(rows / (4 * MIN_ROWS_PER_FILE), _SMALL_VERSION_BUCKETS),
            1,
        )
        buckets = min(1 << math.ceil(math.log2(target_buckets)), _MAX_BUCKETS)
        num_tiles = min(max(rows // (buckets * MIN_ROWS_PER_FILE), 1), _MAX_TILES)
        archive_groups = min(max(archives, 1), math.isqrt(num_tiles))
        return cls(buckets, archive_groups, num_tiles // archive_groups)

    def tasks(self, rows: int) -> int:
        """Return the number of write tasks: a multiple of the bucket count, so each task writes to a single bucket."""
        return task_count_for_rows(rows, self.buckets)

    def with_shards(
        self, rows: DataFrame, stats: BatchStats, filers: DataFrame, tasks: int
    ) -> DataFrame:
        """Add a ``shard`` column to rows already hash-partitioned into ``tasks`` partitions, without reshuffling them.

        Quarantined rows get no tile. ``filers`` maps accession numbers to their ``cik``, where known.
        """
        bucket = F.pmod(F.hash(*FILING_PART_KEY), F.lit(self.buckets))
        tile = F.lit(0)
        if self.archive_groups * self.manager_groups > 1:
            tiles = self._tiles(stats, filers).repartition(tasks, *FILING_PART_KEY)
            rows = rows.join(tiles, FILING_PART_KEY, "left")
            tile = F.zeroifnull("_tile")
        shard = F.when(
            F.col("outcome") == INSERTED, tile * self.buckets + bucket
        ).otherwise(-1 - bucket)
        return rows.withColumn(SHARD, shard)

    def _tiles(self, stats: BatchStats, filers: DataFrame) -> DataFrame:
        parts = stats.counts.groupBy(*FILING_PART_KEY).agg(
            F.min(F.hash("zip_name")).alias("archive")
        )
        filers = semi_join(filers.dropna(), stats.counts.select("accession_number"))
        managers = filers.groupBy("accession_number").agg(
            F.min(F.hash("cik")).alias("manager")
        )
        manager_group = f"pmod(coalesce(manager, hash(archive)), {self.manager_groups})"
        tile_sql = f"pmod(archive, {self.archive_groups}) * {self.manager_groups} + {manager_group} AS _tile"
        return skew_join(parts, managers, "accession_number", "left").selectExpr(
            *FILING_PART_KEY, tile_sql
        )


class HoldingsTable(IndexedTable):
    """Holdings with their ``part``, ``cusip_key`` and ``outcome``. ``filers`` returns the CIKs of the stored filings.

    Rows are partitioned and sharded on write, unless the caller has already done so and passes the number of
    ``buckets`` and the row count as ``size``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        filers: Callable[[], DataFrame],
    ):
        super().__init__(
            spark,
            path,
            schema,
            [*FILING_PART_KEY, "zip_name"],
            ["outcome"],
            _SMALL_PAGE_OPTIONS,
        )
        self._filers = filers

    def size(self) -> int:
        """Return an upper bound on the row count from metadata only. Unknown sizes are bounded by the bucket count."""
        summaries = [
            version.summary for version in self.live_versions() if version.adds_rows
        ]
        return sum(
            summary.get("size", summary["buckets"] * ROWS_PER_BUCKET)
            for summary in summaries
        )

    def join(self, filings: DataFrame) -> DataFrame:
        """Join the inserted holdings to ``filings`` on accession number, excluding internal storage columns.

        Holdings aren't shuffled unless the tombstones written since the last compaction are too large to broadcast.
        """
        active = self.live_versions()
        by_bucket_count = {}
        columns = [*INFOTABLE.columns, PART, "outcome", "version"]
        for version in active:
            if files.exists(f"{version.path}/outcome={INSERTED}"):
                by_bucket_count.setdefault(version.summary["buckets"], []).append(
                    version
                )

        def join_bucketed(
            buckets: int, selected_versions: Sequence[Version]
        ) -> DataFrame:
            parts = (
                self._index(selected_versions)
                .where(F.col(SHARD) >= 0)
                .select(FILING_PART_KEY)
                .distinct()
            )
            filing_parts = skew_join(parts, filings, "accession_number").repartition(
                buckets, *FILING_PART_KEY
            )
            return (
                self._in_buckets(buckets, selected_versions)
                .select(columns)
                .join(filing_parts, FILING_PART_KEY)
            )

        if by_bucket_count:
            rows = self._without_removed(
                reduce(
                    DataFrame.union, starmap(join_bucketed, by_bucket_count.items())
                ),
                active,
            )
        else:
            rows = (
                self._written_in([]).select(columns).join(filings, "accession_number")
            )
        return rows.select(*dict.fromkeys([*INFOTABLE.columns, *filings.columns]))

    def _by_shard(self, rows: DataFrame) -> DataFrame:
        """Skip the rebalance, because compacted rows are assigned new shards on write."""
        return rows

    def _write(self, rows: DataFrame, summary: dict[str, Any]) -> Version:
        if "buckets" not in summary:
            stats = BatchStats.of(rows)
            layout = BucketLayout.of(stats.rows, stats.archives)
            tasks = layout.tasks(stats.rows)
            rows = layout.with_shards(
                rows.repartition(tasks, *FILING_PART_KEY), stats, self._filers(), tasks
            )
            summary = {**summary, "buckets": layout.buckets, "size": stats.rows}
        return super()._write(rows, summary)

    def _save(self, writer: DataFrameWriter, version: Version) -> None:
        with self._catalog_entry() as table_name:
            writer = writer.bucketBy(
                version.summary["buckets"], *FILING_PART_KEY
            ).sortBy("cusip_key")
            writer.saveAsTable(table_name, "parquet", path=version.path)

    def _in_buckets(
        self, buckets: int, selected_versions: Sequence[Version]
    ) -> DataFrame:
        """Read the inserted rows of versions with this bucket count as a bucketed scan."""
        columns_ddl = StructType(
            [field for field in self.schema if field.name not in ("outcome", SHARD)]
        ).toDDL()
        folder_names = ",".join(
            version.path.rpartition("/")[2] for version in selected_versions
        )
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet OPTIONS (recursiveFileLookup true)"
                f" CLUSTERED BY ({', '.join(FILING_PART_KEY)}) INTO {buckets} BUCKETS LOCATION {{folders}}",
                folders=f"{files.escape_glob(self.path)}/{{{folder_names}}}/outcome={INSERTED}",
            )
            version_sql = r"bigint(regexp_extract(_metadata.file_path, r'.*/version=(\d+)/')) AS version"
            return self.spark.table(table_name).selectExpr(
                "*", f"'{INSERTED}' AS outcome", version_sql
            )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs the catalog. Dropping the external table keeps its files."""
        table_name = f"holdings_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
