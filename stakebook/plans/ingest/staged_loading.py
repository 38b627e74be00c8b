"""Bulk-load staged files from a staging folder or a normalisation manifest."""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import (
    NAME_SEPARATOR,
    STAGED_SUFFIX,
    load_order,
    table_type,
    zip_name_from_paths,
)
from stakebook.functions.tables import union_tables
from stakebook.functions.text import last_piece
from stakebook.functions.values import (
    cast_with_unparsed,
    cast_raw_fields,
    unparsed_columns,
)
from stakebook.operators.dedupe import PART
from stakebook.operators.joins import skew_join
from stakebook.plans.ingest.load_reports import LOADED, publish_load_report
from stakebook.plans.ingest.normalizing import (
    NORMALIZATION_MANIFEST,
    UNPARSED_NOTE_SCHEMA,
)
from stakebook.schemas import TABLE_NAMES, Table, select_tables
from stakebook.session import scratch_table
from stakebook.sources.delimited import field_count, fields_by_position
from stakebook.sources.holdings_table import FILING_PART_KEY, get_filing_part
from stakebook.sources.manifests import Manifest
from stakebook.sources.text_files import (
    LINE_ORDER,
    HIDDEN_FILE_ERROR,
    FileBatch,
    iter_file_batches_by_size,
    count_lines_per_split,
    fixed_file_splits,
    inspect_files,
    list_files,
    add_line_numbers,
)
from stakebook.sources.warehouse import (
    FILENAME_COLUMNS,
    PROVENANCE_COLUMNS,
    LoadResult,
    Warehouse,
)

FILE_LOAD_REPORT = Manifest(
    "files",
    "path string, zip_name string, archive_filename string, original_filename string, table_name string, status string,"
    " error string, file_id bigint",
)

_LEDGER_KEY = ["zip_name", "table_name"]


def list_staged_files(spark: SparkSession, staging_folder: str) -> DataFrame:
    """The files named ``ZIP__TABLE_normalized.tsv`` below a folder, for ``load_staged``."""
    filename = last_piece("path")
    return (
        list_files(spark, staging_folder)
        .where(filename.endswith(STAGED_SUFFIX) & filename.contains(NAME_SEPARATOR))
        .select(
            "path",
            zip_name_from_paths("path").alias("zip_name"),
            table_type(F.split(filename, NAME_SEPARATOR, 2)[1]).alias("table_name"),
            filename.alias("original_filename"),
            *(
                F.expr(f"string(NULL) AS {column}")
                for column in ("archive_filename", "unparsed_path", "staging_error")
            ),
        )
    )


def staged_files_from_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """List a normalisation manifest's files as input for ``load_staged``, including those that failed staging."""
    return (
        NORMALIZATION_MANIFEST.read(spark, manifest_path)
        .where("normalized_path IS NOT NULL OR status != 'unknown_table'")
        .select(
            F.col("normalized_path").alias("path"),
            F.coalesce(
                "zip_name", zip_name_from_paths("normalized_path", "original_path")
            ).alias("zip_name"),
            F.lower("table_type").alias("table_name"),
            F.coalesce("original_filename", last_piece("normalized_path")).alias(
                "original_filename"
            ),
            "archive_filename",
            "unparsed_path",
            F.col("error").alias("staging_error"),
        )
    )


def _with_load_status(files: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Set each readable file's status to ``loaded``, unless it has a field count mismatch or Spark skipped it."""
    status = F.col("status")
    has_malformed_lines = F.col("misfits") > 0
    is_skipped = F.expr("status = 'ok' AND header IS NOT NULL AND misfits IS NULL")
    load_status = (
        F.when(has_malformed_lines, "wrong_width")
        .when(is_skipped, "failed")
        .when(status == "ok", LOADED)
    )
    error = F.when(
        has_malformed_lines,
        F.concat("misfits", F.lit(" lines have the wrong number of fields")),
    )
    return files.join(
        line_counts.select("file_id", "misfits").distinct(), "file_id", "left"
    ).withColumns(
        {
            "status": load_status.otherwise(status),
            "error": error.when(is_skipped, HIDDEN_FILE_ERROR).otherwise(
                F.col("error")
            ),
        }
    )


def _parse_staged_rows(
    lines: DataFrame, unparsed_values: DataFrame | None, table: Table
) -> DataFrame:
    """Parse lines into typed rows, skipping files that have malformed lines.

    ``unparsed_values`` restores the raw text of the values that staging set to null.
    """
    valid_lines = lines.where("misfits IS NULL OR misfits = 0")
    rows = cast_with_unparsed(
        fields_by_position(valid_lines, table, [*PROVENANCE_COLUMNS, "file_id"]), table
    )
    if unparsed_values is None:
        return rows
    restored_columns = {
        column: F.coalesce(column, F.col("fields")[field.name])
        for field, column in zip(table.parsed_fields, unparsed_columns(table))
    }
    return (
        rows.join(unparsed_values, ["file_id", "line_no"], "left")
        .withColumns(restored_columns)
        .drop("fields")
    )


def _count_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Count lines per split and filing part, grouping those with the wrong field count (``misfits``) separately."""
    typed_rows = cast_raw_fields(
        fields_by_position(lines, table, ["line", "file_id", "zip_name", *LINE_ORDER]),
        table,
    )
    return (
        typed_rows.withColumns(
            {
                PART: get_filing_part(table),
                "misfits": field_count() != len(table.fields),
            }
        )
        .groupBy("file_id", "split_start", "zip_name", *FILING_PART_KEY, "misfits")
        .agg(F.count("*").alias("count"), F.min("number").alias("number"))
    )


def _load_batch(
    warehouse: Warehouse, batch: FileBatch, tables: Sequence[Table]
) -> tuple[LoadResult, DataFrame]:
    """Validate the lines and count them per filing in one pass, then load the files.

    Return the load result and the line counts per split.
    """
    lines = {
        table: batch.where("table_name", table.name).lines(
            "file_id", *PROVENANCE_COLUMNS[:-1]
        )
        for table in tables
    }
    unparsed_values = None
    if batch.has_any("unparsed_path"):
        sidecar_rows = batch.lines("file_id", address="unparsed_path").withColumn(
            "note", F.from_json("line", UNPARSED_NOTE_SCHEMA)
        )
        unparsed_values = scratch_table(sidecar_rows.select("file_id", "note.*"))

    with fixed_file_splits(warehouse.spark):
        part_counts = scratch_table(
            union_tables(tables, lambda table: _count_lines(lines[table], table)),
            "table_name",
        )
        split_counts = count_lines_per_split(part_counts, "misfits", tallied=True)
        valid_counts = skew_join(
            part_counts,
            split_counts.where("misfits > 0").select("file_id"),
            "file_id",
            "left_anti",
        )
        counts_by_table = {
            table: valid_counts.where(F.col("table_name") == table.name)
            for table in tables
        }
        rows = {
            table: _parse_staged_rows(
                add_line_numbers(lines[table], split_counts), unparsed_values, table
            )
            for table in tables
        }
        return warehouse.insert(rows, tallies=counts_by_table), split_counts


def load_staged(
    warehouse: Warehouse,
    staged_files: DataFrame,
    table: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Load staged files by column position and return the load report, which is also published to ``reports/staged``.

    A file is rejected entirely if any line has the wrong field count, since its values would land in the wrong columns.
    Each file's status is written to ``reports/staged_files``. An archive's table is marked in the ledger only once all
    its files have loaded, so a later run picks up repaired files. ``table`` restricts loading and marking to one table;
    ``force`` also loads files that are already marked.
    """
    start_time = time.monotonic()
    tables = select_tables(table)
    is_known_table = F.coalesce(F.col("table_name").isin(TABLE_NAMES), F.lit(False))
    selected_files = staged_files.where(
        F.col("table_name").isin([t.name for t in tables]) | ~is_known_table
    ).distinct()
    # A file without a header is never staged, but it has no rows to lose, so it counts as loaded.
    unstaged_status = F.when(F.isnull("staging_error"), LOADED).otherwise("not_staged")
    status = (
        F.when(~is_known_table, "unknown_table")
        .when(F.isnull("path"), unstaged_status)
        .otherwise(F.col("status"))
    )
    inspected_files = scratch_table(
        inspect_files(
            selected_files if force else warehouse.ledger.unmarked(selected_files)
        ).withColumns(
            {
                "status": status,
                "error": F.nvl2("path", "error", "staging_error"),
                "file_id": F.monotonically_increasing_id(),
            }
        )
    )
    readable_files = inspected_files.where("status = 'ok'").select(
        "file_id", *_LEDGER_KEY, *FILENAME_COLUMNS, "address", "size", "unparsed_path"
    )
    # Existing rows take precedence on key conflicts, so batching in load order gives the same result as a single load.
    batches = iter_file_batches_by_size(
        readable_files.orderBy(load_order(*FILENAME_COLUMNS))
    )
    batch_results, line_counts = zip(
        *(_load_batch(warehouse, batch, tables) for batch in batches)
    )

    file_statuses = scratch_table(
        _with_load_status(inspected_files, reduce(DataFrame.union, line_counts))
    )
    is_loaded = F.col("status") == LOADED
    rejected_files = file_statuses.where(~is_loaded)
    warehouse.data_files.append(file_statuses.where(is_loaded))
    warehouse.ledger.mark(
        file_statuses.where(is_loaded).join(rejected_files, _LEDGER_KEY, "left_anti")
    )

    file_report = FILE_LOAD_REPORT.write(
        file_statuses,
        f"{warehouse.path}/reports/staged_files",
        files_loaded=F.count_if(is_loaded),
        files_not_loaded=F.count_if(~is_loaded),
    )
    load_result = reduce(LoadResult.followed_by, batch_results)
    return publish_load_report(
        load_result,
        file_report,
        time.monotonic() - start_time,
        f"{warehouse.path}/reports/staged",
    )
