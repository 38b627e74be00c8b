"""Cast raw rows to their table schemas, and stage them as files for a bulk loader."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import (
    MemberFilter,
    staged_name,
    zip_name_from_paths,
    zip_name_from_filename,
)
from stakebook.functions.values import (
    NULL_MARKER,
    unparsed_text_sql,
    staged_line_sql,
    staged_value_sql,
    cast_with_unparsed,
    unparsed_columns,
)
from stakebook.plans.ingest.extraction import extract
from stakebook.schemas import COVERPAGE, INFOTABLE, TABLE_NAMES, Table, select_tables
from stakebook.session import run_in_parallel, new_scratch_path, scratch_table
from stakebook.sources import files
from stakebook.sources.archives import is_data_file, unpack
from stakebook.sources.dataset import Dataset
from stakebook.sources.delimited import (
    SPLIT_FIELDS_SQL,
    fields_by_header,
    is_data_row,
    array_by_table_sql,
    split_lines,
    with_header_mapping,
)
from stakebook.sources.manifests import Manifest
from stakebook.sources.text_files import (
    LINE_ORDER,
    HIDDEN_FILE_ERROR,
    FileBatch,
    iter_file_batches_by_size,
    inspect_files,
    concat_adjacent_lines,
    plan_write_partitioning,
    write_files,
    write_pieces,
)
from stakebook.sources.warehouse import PROVENANCE_COLUMNS

NORMALIZATION_MANIFEST = Manifest(
    "normalized_files",
    "archive_filename string, original_filename string, table_type string, status string, staged_name string,"
    " rows_written bigint, null_fields bigint, unparseable_fields bigint, staged_bytes bigint, zip_name string,"
    " original_path string, normalized_path string, unparsed_path string, error string",
)

# Blank and unparseable values are both null in a staged file, so a sidecar file holds one note with this schema for
# each line that has unparseable values.
UNPARSED_NOTE_SCHEMA = "line_no bigint, fields map<string, string>"

_COUNT_COLUMNS = ["rows_written", "null_fields", "unparseable_fields"]
_LINE_POSITION_COLUMNS = ["file_id", "staged_name", *LINE_ORDER]


def parse_archive_rows(unpacked: DataFrame, table: Table) -> DataFrame:
    """Parse one table's data files from unpacked archives into typed rows, with provenance and unparsed values."""
    blocks = with_header_mapping(
        unpacked.where(is_data_file() & (F.col("table_name") == table.name))
    )
    return cast_with_unparsed(
        fields_by_header(
            split_lines(blocks).where(is_data_row()), table, PROVENANCE_COLUMNS
        ),
        table,
    )


def read_archive_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed holdings directly from the compressed archives, with their source file and line number."""

    def may_contain_holdings(path: str) -> bool:
        return MemberFilter().accepts(path) and "info" in path.lower().replace(
            ".tsv", ""
        ).replace(".txt", "")

    holdings = parse_archive_rows(
        unpack(Dataset(spark, folder).table("archives"), may_contain_holdings),
        INFOTABLE,
    )
    return holdings.select(
        "archive_filename", "original_filename", "line_no", *INFOTABLE.columns
    )


def normalize_coverpages(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize all raw cover pages: trim text, convert blanks to null, and parse dates and numbers."""
    return (
        Dataset(spark, folder)
        .typed(COVERPAGE)
        .select("zip_name", "line_no", *COVERPAGE.columns)
    )


def _normalize_holdings_lines(lines: DataFrame) -> DataFrame:
    """Normalize holdings, which make up nearly all lines, in a dedicated projection that benefits from Spark codegen."""
    unparsed_names = unparsed_columns(INFOTABLE)
    unparsed_fields_sql = ", ".join(
        f"{column} AS {field.name}"
        for field, column in zip(INFOTABLE.parsed_fields, unparsed_names)
    )
    return cast_with_unparsed(
        fields_by_header(lines, INFOTABLE, _LINE_POSITION_COLUMNS), INFOTABLE
    ).selectExpr(
        *_staged_columns(
            line=staged_line_sql(INFOTABLE),
            nulls=" + ".join(
                f"bigint({column} IS NULL)" for column in INFOTABLE.columns
            ),
            losses=" + ".join(
                f"bigint({column} IS NOT NULL)" for column in unparsed_names
            ),
            lost=f"struct({unparsed_fields_sql})",
        )
    )


def _normalize_form_lines(lines: DataFrame) -> DataFrame:
    """Normalize the other tables by ``table_name``. They have only a few lines per filing, so they share one scan."""
    field_types_sql = array_by_table_sql(
        lambda table: (field.kind for field in table.fields)
    )
    column_names_sql = array_by_table_sql(lambda table: table.columns)
    unparsed_values_sql = (
        f"zip_with(raws, typed, (raw, value) -> {unparsed_text_sql('raw', 'value')})"
    )
    return (
        lines.selectExpr("*", SPLIT_FIELDS_SQL)
        .selectExpr("*", "transform(places, place -> get(fields, place)) AS raws")
        .selectExpr(
            "*",
            f"zip_with(raws, {field_types_sql}, (raw, kind) -> {staged_value_sql('raw', 'kind')}) AS typed",
        )
        .selectExpr(
            "*",
            f"map_filter(map_from_arrays({column_names_sql}, {unparsed_values_sql}), (name, text) -> text IS NOT NULL) AS lost",
        )
        .selectExpr(
            *_staged_columns(
                line=rf"array_join(typed, '\t', r'{NULL_MARKER}')",
                nulls="size(filter(typed, value -> value IS NULL))",
                losses="size(lost)",
                lost="lost",
            )
        )
    )


def _staged_columns(line: str, nulls: str, losses: str, lost: str) -> list[str]:
    """Return SQL expressions for a line's position, staged text, counts and ``note`` of unparseable fields.

    Each argument is a SQL expression: ``line`` is the staged text, ``nulls`` the null field count, ``losses`` the
    unparseable field count, and ``lost`` the raw values of the unparseable fields.
    """
    return [
        *_LINE_POSITION_COLUMNS,
        rf"{line} || '\n' AS data",
        "1L AS rows_written",
        f"bigint({nulls}) AS null_fields",
        f"bigint({losses}) AS unparseable_fields",
        rf"if({losses} > 0, number || '\t' || to_json({lost}) || '\n', '') AS note",
    ]


def _normalize_lines(batch: FileBatch, tables: Sequence[Table]) -> DataFrame:
    """Return the ``_staged_columns`` for each non-empty line in the given tables' files, using a single scan."""
    table_batch = batch.where("table_name", *(table.name for table in tables))
    lines = table_batch.lines("file_id", "staged_name", "places", "table_name").where(
        "line != ''"
    )
    normalize_fn = (
        _normalize_holdings_lines if tables == [INFOTABLE] else _normalize_form_lines
    )
    return normalize_fn(lines).coalesce(table_batch.useful_tasks())


def _write_staged_file(
    path: str, runs: Iterator[pa.RecordBatch], tally: Sequence[str]
) -> dict:
    """Write a file's blocks, skipping the first (the header), and write any unparsed-value notes to a sidecar file.

    The notes get their final line numbers here, since this is the only step that sees the blocks in order.
    """
    folder, _, filename = path.rpartition("/")
    notes_path, notes_file = f"{folder}/unparsed/{filename}.json", None

    def iter_batches_writing_notes(exit_stack: ExitStack) -> Iterator[pa.RecordBatch]:
        nonlocal notes_file
        next_line_no = 1
        for record_batch in chain([next(runs)[1:]], runs):
            row_counts = record_batch["rows_written"].to_numpy()
            line_offsets = (
                next_line_no
                + np.cumsum(row_counts)
                - row_counts
                - record_batch["number"].to_numpy()
            )
            for offset, block_notes in zip(
                line_offsets.tolist(), record_batch["note"].to_pylist()
            ):
                for line_no, fields_json in (
                    note.split("\t") for note in block_notes.split("\n")[:-1]
                ):
                    notes_file = notes_file or exit_stack.enter_context(
                        files.create_file(notes_path)
                    )
                    notes_file.write(
                        f'{{"line_no":{int(line_no) + offset},"fields":{fields_json}}}\n'.encode()
                    )
            next_line_no += row_counts.sum()
            yield record_batch

    with ExitStack() as exit_stack:
        write_result = write_pieces(path, iter_batches_writing_notes(exit_stack), tally)
    return {**write_result, "unparsed_path": notes_file and notes_path}


def stage_files(batch: FileBatch, tables: Sequence[Table], folder: str) -> DataFrame:
    """Write each file's staged lines and any unparsed-value notes, using one scan and one shuffle of line blocks."""
    holdings_tables = [table for table in tables if table is INFOTABLE]
    form_tables = [table for table in tables if table is not INFOTABLE]
    table_groups = [group for group in (holdings_tables, form_tables) if group]
    lines = reduce(
        DataFrame.union,
        run_in_parallel(batch.spark, partial(_normalize_lines, batch), table_groups),
    )
    blocks = concat_adjacent_lines(lines, ["data", "note"], _COUNT_COLUMNS)
    partitioning = plan_write_partitioning(
        batch.cost(),
        max(batch.rows["size"].to_pylist(), default=0),
        F.col("split_start"),
    )
    extra_fields = ["unparsed_path string"]
    write_results = write_files(
        blocks,
        folder,
        ["staged_name"],
        ["file_id"],
        LINE_ORDER,
        _COUNT_COLUMNS,
        _write_staged_file,
        extra_fields,
        **partitioning,
    )
    return write_results.selectExpr(
        "file_id",
        *_COUNT_COLUMNS,
        "size_bytes AS staged_bytes",
        "if(error IS NULL, path, NULL) AS normalized_path",
        "unparsed_path",
        "error AS write_error",
    )


def normalize(
    extracted_files: DataFrame, output: str, table: str | None = None
) -> DataFrame:
    """Stage the files of an extraction manifest in ``output/files``, and return the entries of ``output/manifest``.

    Every file gets an entry whose ``status`` is ``ok`` or the reason it was skipped: ``unknown_table``, ``missing``,
    ``no_header``, or ``failed`` (a read or write error). A skipped file does not affect the others. ``table`` limits
    processing to one table. Large files beyond the first ``FILES_PER_SCAN`` go into additional batches, each staged
    in its own subfolder.
    """
    if table:
        extracted_files = extracted_files.where(
            F.lower("table_type") == select_tables(table)[0].name
        )
    input_files = extracted_files.select(
        "archive_filename",
        "original_filename",
        F.lower("table_type").alias("table_type"),
        F.coalesce(
            "zip_name",
            zip_name_from_filename("archive_filename"),
            zip_name_from_paths("extracted_path"),
        ).alias("zip_name"),
        F.col("extracted_path").alias("path"),
    )
    status = (
        F.when(
            ~F.coalesce(F.col("table_type").isin(TABLE_NAMES), F.lit(False)),
            "unknown_table",
        )
        .when(F.expr("status = 'ok' AND header IS NULL"), "no_header")
        .otherwise(F.col("status"))
    )
    inspected_files = scratch_table(
        inspect_files(input_files).withColumns(
            {
                "status": status,
                "staged_name": F.when(
                    status == "ok", staged_name("zip_name", "original_filename")
                ),
                "file_id": F.monotonically_increasing_id(),
            }
        )
    )
    readable_files = with_header_mapping(
        inspected_files.where("status = 'ok'").withColumnRenamed(
            "table_type", "table_name"
        )
    )
    readable_files = readable_files.select(
        "file_id", "staged_name", "places", "address", "size", "table_name"
    )
    batch_results = [
        scratch_table(
            stage_files(
                batch,
                select_tables(table),
                f"{output}/files" + f"/batch-{batch_index}" * bool(batch_index),
            )
        )
        for batch_index, batch in enumerate(iter_file_batches_by_size(readable_files))
    ]
    staging_failed = F.expr("status = 'ok' AND normalized_path IS NULL")
    error = F.when(
        staging_failed, F.coalesce("write_error", F.lit(HIDDEN_FILE_ERROR))
    ).otherwise(F.col("error"))
    entries = (
        inspected_files.withColumnRenamed("path", "original_path")
        .join(reduce(DataFrame.union, batch_results), "file_id", "left")
        .fillna(0, [*_COUNT_COLUMNS, "staged_bytes"])
        .withColumns(
            {
                "status": F.when(staging_failed, "failed").otherwise(F.col("status")),
                "error": error,
            }
        )
    )
    skip_reasons = ["unknown_table", "missing", "no_header", "failed"]
    return NORMALIZATION_MANIFEST.write(
        entries,
        f"{output}/manifest",
        files_processed=F.count("normalized_path"),
        **{
            f"files_{reason}": F.count_if(F.col("status") == reason)
            for reason in skip_reasons
        },
        **{f"total_{column}": F.sum(column) for column in _COUNT_COLUMNS},
    )


def normalize_archive_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Extract the archives, stage their data files, and return the normalization status and counts for each file."""
    output = output or new_scratch_path(spark, "normalized")
    extracted_files = extract(
        Dataset(spark, folder).table("archives"), f"{output}/extracted"
    )
    entries = normalize(extracted_files, f"{output}/staged", table)
    return entries.where("status != 'unknown_table'").select(
        entries.columns[: entries.columns.index("zip_name")]
    )
