"""Storage for the seven filing tables, their quarantined rows and the import ledger."""

from __future__ import annotations

import math
import time
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import load_order
from stakebook.functions.tables import union_tables
from stakebook.functions.values import has_complete_key_sql, unparsed_columns
from stakebook.operators.dedupe import (
    IGNORED,
    INSERTED,
    PART,
    REJECTED,
    build_skew_predicate,
    label_insert_outcomes,
)
from stakebook.operators.joins import null_safe_anti_join, null_safe_semi_join
from stakebook.schemas import (
    DEPENDENT_TABLES,
    INFOTABLE,
    SUBMISSION,
    TABLE_NAMES,
    TABLES,
    Table,
)
from stakebook.session import (
    run_in_parallel,
    materialize_with_metrics,
    new_scratch_path,
    scratch_table,
    scale_initial_shuffle_partitions,
    task_count_for_rows,
)
from stakebook.sources import files
from stakebook.sources.holdings_table import (
    FILING_PART_KEY,
    BatchStats,
    HoldingsTable,
    BucketLayout,
    get_filing_part,
)
from stakebook.sources.ledger import ImportLedger
from stakebook.sources.stored_table import StoredTable
from stakebook.sources.versions import Version

# Row provenance. Both filename columns are null for rows that were extracted externally.
FILENAME_COLUMNS = ("archive_filename", "original_filename")
PROVENANCE_COLUMNS = ("zip_name", *FILENAME_COLUMNS, "line_no")

_QUARANTINE_REASONS = {REJECTED: "null in the key", IGNORED: "key already taken"}

# Maps each table name to a version number.
type State = Mapping[str, int]


class LoadResult(NamedTuple):
    """The outcome of each row in a batch (see ``Warehouse.outcomes``) and the write duration of each table.

    ``archives`` lists each ``table_name`` and ``zip_name`` in the batch at least once, without scanning stored holdings.
    ``rows`` is the number of outcome rows per table.
    """

    outcomes: DataFrame
    seconds: dict[str, float]
    archives: DataFrame
    rows: dict[str, int]

    def followed_by(self, other: LoadResult) -> LoadResult:
        """Combine the results of two loads of the same tables."""
        seconds = {
            name: elapsed + other.seconds[name]
            for name, elapsed in self.seconds.items()
        }
        row_counts = {
            name: count + other.rows[name] for name, count in self.rows.items()
        }
        return LoadResult(
            self.outcomes.union(other.outcomes),
            seconds,
            self.archives.union(other.archives),
            row_counts,
        )


class Warehouse:
    """Typed tables with unique keys. If no path is given, a new warehouse is created in the shared scratch space.

    A load writes all input rows, partitioned by outcome. Inserted rows form the table and the rest form its quarantine,
    so both are written in one pass and committed together. Holdings, by far the largest table, are indexed and bucketed
    by filing and sorted by security; see ``holdings_table``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = files.qualify_path(
            spark, path or new_scratch_path(spark, "warehouse")
        )
        self.ledger = ImportLedger(spark, f"{self.path}/ledger")
        self.unreadable_archives = StoredTable(
            spark,
            f"{self.path}/unreadable_archives",
            "archive_filename string, status string, error string",
        )
        self.data_files = StoredTable(
            spark,
            f"{self.path}/data_files",
            "archive_filename string, original_filename string, table_name string",
        )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        return any(
            name in TABLE_NAMES
            for name in files.list_folder(f"{files.qualify_path(spark, path)}/tables")
        )

    def delivered(self, table: Table) -> DataFrame:
        """Return inserted and quarantined rows with their provenance, ``outcome`` and ``unparsed_*`` columns."""
        return self._stored(table).read()

    def typed(self, table: Table) -> DataFrame:
        """Return inserted and quarantined rows with only the table's columns and provenance."""
        return self.delivered(table).selectExpr(*table.columns, *PROVENANCE_COLUMNS)

    def loaded(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows with provenance, optionally filtered to the accession numbers in ``among``."""
        stored_table = self._stored(table)
        return _select_inserted_rows(
            table,
            (
                stored_table.read()
                if among is None
                else stored_table.matching(among.dropna())
            ),
        )

    def holdings_with(self, filings_df: DataFrame) -> DataFrame:
        """Join the loaded holdings to ``filings_df``, including its other columns, without shuffling the holdings."""
        return self._stored(INFOTABLE).join(filings_df)

    def holdings_in(self, cusips: Collection[str]) -> DataFrame:
        """Return the loaded holdings for the given uppercase CUSIPs."""
        holdings_df = self.delivered(INFOTABLE).where(
            F.col("cusip_key").isin(list(cusips)) & (F.col("outcome") == INSERTED)
        )
        return holdings_df.selectExpr(*INFOTABLE.columns, *PROVENANCE_COLUMNS)

    def filings_in(self, table: Table) -> DataFrame:
        """Return the table's distinct accession numbers."""
        return self.loaded(table).select("accession_number").distinct()

    def quarantine(self, table: Table) -> DataFrame:
        """Return the rejected and ignored rows, each with its ``reason``."""
        quarantined_df = self.delivered(table).where(F.col("outcome") != INSERTED)
        reasons = [
            F.when(F.col("outcome") == outcome, reason)
            for outcome, reason in _QUARANTINE_REASONS.items()
        ]
        return quarantined_df.withColumn("reason", F.coalesce(*reasons))

    def outcomes(self) -> DataFrame:
        """Return the table name, accession number, provenance and outcome of every inserted or quarantined row."""
        return union_tables(
            TABLES, lambda table: _select_outcomes(self.delivered(table))
        )

    def row_counts(self, count_column: str) -> DataFrame:
        """Return one row per table, with its current row count in ``count_column``."""
        return count_per_table(
            self.outcomes(), **{count_column: F.col("outcome") == INSERTED}
        )

    def size(self) -> int:
        """Return an upper bound on inserted and quarantined holdings, used to choose task counts. Runs no Spark job."""
        return self._stored(INFOTABLE).size()

    def insert(
        self,
        batch: Mapping[Table, DataFrame],
        tag: str | None = None,
        tallies: Mapping[Table, DataFrame] | None = None,
    ) -> LoadResult:
        """Insert typed rows. On a key conflict, keep the existing row, or else the first new row in load order.

        A row replayed from an earlier load, with the same key, file and line, is skipped rather than stored again.
        Tables are written in parallel and then committed parent first.

        Callers that have already scanned the rows can save a pass by providing ``tallies``: each table's exact row
        ``count`` by filing part and zip name.
        """
        start_time = time.monotonic()
        tables = [table for table in TABLES if table in batch]
        pending = {
            table: _add_metadata_columns(table, batch[table])
            for table in tables
            if not self._stored(table).written_as(tag)
        }

        def compute_stats(table: Table) -> BatchStats:
            return (
                BatchStats.of(tallies[table], tallied=True)
                if tallies
                else BatchStats.of(pending[table])
            )

        table_stats = dict(
            zip(
                pending,
                run_in_parallel(self.spark, compute_stats, list(pending)),
                strict=True,
            )
        )

        def write_table(table: Table) -> tuple[Version, DataFrame | None, float]:
            if table not in pending:
                return self._stored(table).written_as(tag), None, 0.0
            version, replayed_df = self._prepare(
                table, pending[table], table_stats[table], batch.get(SUBMISSION), tag
            )
            return version, replayed_df, time.monotonic() - start_time

        max_incoming_rows = max(
            (stats.rows for stats in table_stats.values()), default=0
        )
        with scale_initial_shuffle_partitions(
            batch[tables[0]].sparkSession, max_incoming_rows + self.size()
        ):
            write_results = run_in_parallel(self.spark, write_table, tables)
        outcomes = {}
        seconds = {}
        archives = {}
        row_counts = {}
        for table, (version, replayed_df, elapsed) in zip(
            tables, write_results, strict=True
        ):
            committed_df, seconds[table.name] = (
                _select_outcomes(self._stored(table).commit(version)),
                elapsed,
            )
            outcomes[table] = (
                committed_df if replayed_df is None else committed_df.union(replayed_df)
            )
            archives[table] = (
                table_stats[table].counts if table in pending else committed_df
            ).select("zip_name")
            row_counts[table.name] = (
                table_stats[table].rows if table in pending else committed_df.count()
            )
        return LoadResult(
            union_tables(tables, outcomes.get),
            seconds,
            union_tables(tables, archives.get),
            row_counts,
        )

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert typed rows, replacing existing rows with the same key. Input keys must be unique."""
        rows = _add_metadata_columns(table, rows).withColumn("outcome", F.lit(INSERTED))
        self._stored(table).merge(rows.select(*table.key, "outcome"), rows)

    def delete_filings(self, accession_numbers: DataFrame) -> None:
        """Delete filings from all tables and their quarantine, parent last so an interruption leaves no orphans."""
        delete_keys_df = accession_numbers.select("accession_number")
        run_in_parallel(
            self.spark,
            lambda table: self._stored(table).merge(delete_keys_df),
            DEPENDENT_TABLES,
        )
        self._stored(SUBMISSION).merge(delete_keys_df)

    def truncate(self, *tables: Table) -> None:
        """Truncate the given tables (default: all seven) and their quarantine, keeping schemas and ledger entries."""
        for table in reversed(tables or TABLES):
            self._stored(table).truncate()
        truncated_names = [table.name for table in tables or TABLES]
        self.data_files.replace(
            self.data_files.read().where(~F.col("table_name").isin(truncated_names))
        )

    def compact(self) -> None:
        """Compact each table into a few files, dropping deleted and replaced rows."""
        for table in TABLES:
            self._stored(table).compact()

    def state(self) -> State:
        """Return each table's latest version number, which changes on every write."""
        return {table.name: self._stored(table).latest_number() for table in TABLES}

    def changes_since(
        self, table: Table, state: State, until: State | None = None
    ) -> DataFrame:
        """Return the rows inserted and deleted since an earlier ``state``; see ``StoredTable.changes_since``.

        A reader that passes each ``until`` as its next ``state`` sees every change exactly once, even during loads.
        """
        changes_df = self._stored(table).changes_since(
            state[table.name], until[table.name] if until else math.inf
        )
        return _select_inserted_rows(table, changes_df, "change")

    def obsolete_folders(self) -> list[str]:
        """List the folders of the seven tables that can be deleted; see ``StoredTable.obsolete_folders``."""
        return [
            folder
            for table in TABLES
            for folder in self._stored(table).obsolete_folders()
        ]

    def _stored(self, table: Table) -> StoredTable:
        string_columns = [
            *PROVENANCE_COLUMNS[:-1],
            *unparsed_columns(table),
            *["cusip_key"] * (table is INFOTABLE),
            "outcome",
        ]
        schema = ", ".join(
            [
                table.schema,
                f"line_no bigint, {PART} bigint",
                *(f"{name} string" for name in string_columns),
            ]
        )
        path = f"{self.path}/tables/{table.name}"
        if table is INFOTABLE:
            return HoldingsTable(self.spark, path, schema, self._filers)

        def rebalance_and_sort(rows: DataFrame) -> DataFrame:
            return _sort_by_outcome_and_filing(
                rows.hint("rebalance", "accession_number")
            )

        return StoredTable(
            self.spark,
            path,
            schema,
            partition_by=["outcome"],
            arrange=rebalance_and_sort,
        )

    def _filers(self, incoming_df: DataFrame | None = None) -> DataFrame:
        """The ``accession_number`` and ``cik`` of the stored submissions and of any that are arriving."""
        existing_df = self.loaded(SUBMISSION).select("accession_number", "cik")
        return (
            existing_df
            if incoming_df is None
            else existing_df.union(incoming_df.select(existing_df.columns))
        )

    def _prepare(
        self,
        table: Table,
        rows: DataFrame,
        stats: BatchStats,
        submissions_df: DataFrame | None,
        tag: str | None,
    ) -> tuple[Version, DataFrame | None]:
        """Write new rows with their outcomes, and return the uncommitted version and the outcomes of replayed rows.

        ``stats`` holds the batch's row counts per filing, from an initial pass over only the keys. They identify the
        relevant existing rows, the skewed keys and the bucket layout, so the full rows are shuffled only once.
        """
        stored_table = self._stored(table)
        existing_keys_df = None
        existing_key_count = 0
        replayed_df = None
        if stored_table.exists() and stats.rows:
            rows, stats, replayed_df = self._without_replayed(table, rows, stats)
            existing_keys_df = _select_inserted_rows(
                table,
                stored_table.matching(stats.counts.select(FILING_PART_KEY).dropna()),
            )
            if table is INFOTABLE and task_count_for_rows(self.size()) > 1:
                # Count the existing keys, since they are sorted with the batch and may far outnumber its rows.
                existing_keys_df, metrics = materialize_with_metrics(
                    existing_keys_df.select(*table.key), keys=F.count("*")
                )
                existing_key_count = metrics["keys"]
        layout = BucketLayout.of(stats.rows, stats.archives)
        num_tasks = layout.tasks(stats.rows + existing_key_count)
        labelled_df = label_insert_outcomes(
            rows.withColumn("_window_day", load_order()[0]),
            key=table.key,
            order=["_window_day", *PROVENANCE_COLUMNS],
            taken_keys=existing_keys_df,
            crowded=build_skew_predicate(stats.counts, FILING_PART_KEY, stats.rows),
            part=get_filing_part(table) if table.second_key else None,
            tasks=(
                num_tasks if table is INFOTABLE or num_tasks > layout.buckets else None
            ),
        )
        if table is not INFOTABLE:
            return (
                stored_table.prepare(_sort_by_outcome_and_filing(labelled_df), tag),
                replayed_df,
            )
        sharded_df = layout.with_shards(
            labelled_df, stats, self._filers(submissions_df), num_tasks
        )
        return (
            stored_table.prepare(
                sharded_df, tag, buckets=layout.buckets, size=stats.rows
            ),
            replayed_df,
        )

    def _without_replayed(
        self, table: Table, rows: DataFrame, stats: BatchStats
    ) -> tuple[DataFrame, BatchStats, DataFrame | None]:
        """Return the rows not seen in earlier loads, stats that cover them, and the outcomes of the replayed rows.

        Rows are matched on key and provenance only. If every repeated archive was replayed in full, as after a crash,
        those archives are excluded by name. Their rows are then compared only once, with no full-row shuffle or key
        lookup.
        """
        zip_names_df = stats.counts.select("zip_name").distinct()
        existing_df = (
            self._stored(table)
            .matching(zip_names_df)
            .select(*table.key, *PROVENANCE_COLUMNS)
        )
        if existing_df.isEmpty():
            return rows, stats, None
        outcome = F.expr(
            f"if({has_complete_key_sql(table)}, '{IGNORED}', '{REJECTED}')"
        )
        matched_df = _select_outcomes(
            null_safe_semi_join(rows, existing_df).withColumn("outcome", outcome)
        )
        replayed_df, metrics = materialize_with_metrics(matched_df, rows=F.count("*"))
        # For small tables, checking for fully replayed archives adds more stages than it saves.
        if table is INFOTABLE or task_count_for_rows(stats.rows) > 1:
            replayed_archives_df = scratch_table(
                replayed_df.select("zip_name").distinct()
            )
            remaining_stats = stats.without(replayed_archives_df)
            if remaining_stats.rows + metrics["rows"] == stats.rows:
                return (
                    null_safe_anti_join(rows, replayed_archives_df),
                    remaining_stats,
                    replayed_df,
                )
        return null_safe_anti_join(rows, existing_df), stats, replayed_df


def count_per_table(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Count the rows matching each condition per table. All seven tables appear in the result, even if empty."""
    flags_df = rows.select(
        "table_name", *(condition.alias(name) for name, condition in conditions.items())
    )
    all_tables_df = rows.sparkSession.range(1).select(
        F.explode(F.lit(TABLE_NAMES)).alias("table_name")
    )
    grouped = flags_df.unionByName(all_tables_df, allowMissingColumns=True).groupBy(
        "table_name"
    )
    return grouped.agg(*(F.count_if(name).alias(name) for name in conditions))


def _add_metadata_columns(table: Table, rows: DataFrame) -> DataFrame:
    """Add the metadata columns that are stored alongside the table's own columns."""
    missing_column_exprs = [
        f"string(NULL) AS {name}"
        for name in (*FILENAME_COLUMNS, *unparsed_columns(table))
        if name not in rows.columns
    ]
    derived_columns = {
        PART: get_filing_part(table),
        **({"cusip_key": F.upper("cusip")} if table is INFOTABLE else {}),
    }
    return (
        rows.drop("outcome")
        .selectExpr("*", *missing_column_exprs)
        .withColumns(derived_columns)
    )


def _select_inserted_rows(
    table: Table, rows: DataFrame, *extra_columns: str
) -> DataFrame:
    return rows.where(f"outcome = '{INSERTED}'").selectExpr(
        *table.columns, *PROVENANCE_COLUMNS, *extra_columns
    )


def _sort_by_outcome_and_filing(rows: DataFrame) -> DataFrame:
    return rows.sortWithinPartitions("outcome", "accession_number")


def _select_outcomes(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("accession_number", "zip_name", *FILENAME_COLUMNS, "outcome")
