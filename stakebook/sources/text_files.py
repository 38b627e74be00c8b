"""Read and write files whose paths come from DataFrame rows, such as a manifest.

Large files are read in splits by Spark's text source. Small files are opened directly by tasks, so there is no limit on
their number. Tasks also write the output files, because bulk loaders expect exact file names.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from itertools import batched, chain, groupby, pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakebook.operators.flat_map import flat_map
from stakebook.operators.joins import skew_join
from stakebook.session import (
    changed_settings,
    new_scratch_path,
    scratch_table,
    default_task_count,
)
from stakebook.sources import files

BLOCK_SCHEMA = "first_line bigint, line_ends bigint, data binary"
BLOCK_BYTES = 1 << 15

# Spark plans a scan from a list of paths held in driver memory, so cap the number of files per scan.
FILES_PER_SCAN = 50_000

# Files below this size don't benefit from splitting, so they can be left out of the driver's path list.
SMALL_FILE_BYTES = 1 << 22

# Sort key for the lines of a file: the split offset, then a consecutive row number within the split.
LINE_ORDER = ["split_start", "number"]
HIDDEN_FILE_ERROR = "Spark's text source passes over a file of this name; rename it"

_SPLIT_KEY = ["file_id", "split_start"]
_STRIP_CR_SQL = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"

# Approximate overhead of opening a file and of starting a Python task, expressed as bytes parsed in the same time.
_OPEN_BYTES, _MIN_TASK_BYTES = 1 << 14, 1 << 21

# Target amount of text for each task to sort when writing files.
SORTED_BYTES = 1 << 27

# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33

# Writes one file's batches to a path, sums the given columns, and returns the values for the file's result row.
type Writer = Callable[[str, Iterator[pa.RecordBatch], Sequence[str]], dict]


def iter_line_blocks(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Split a stream into blocks of complete lines matching ``BLOCK_SCHEMA``. Always yields at least one block."""
    first_line, data = 1, stream.read(BLOCK_BYTES)
    while True:
        if not data.endswith(b"\n"):
            data += stream.readline()
        newline_count = data.count(b"\n")
        yield first_line, newline_count, data
        first_line += newline_count
        if not (data := stream.read(BLOCK_BYTES)):
            return


def find_header(
    stream: BinaryIO, first_line: int = 1
) -> tuple[str, int] | tuple[None, None]:
    """Return the first non-empty line and its line number."""
    for line_no, line in enumerate(stream, first_line):
        text = line.removeprefix(BOM_UTF8) if line_no == 1 else line
        if text := text.removesuffix(b"\r\n" if text.endswith(b"\r\n") else b"\n"):
            return text.decode(errors="replace"), line_no
    return None, None


def _normalize_uri(uri: Column) -> Column:
    """Convert a Spark file URI to the ``files.address`` format. URL decoding is expensive, so skip it when possible."""
    decoded = F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
    return F.replace(decoded, F.lit("file:///"), F.lit("file:/"))


def _list_entry_files(entry: str, is_folder: bool) -> Iterator[tuple[str]]:
    entries = files.entries_in(entry, recursive=True) if is_folder else [(entry, False)]
    return ((path,) for path, is_subfolder in entries if not is_subfolder)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every file currently in a folder, using the file system's own listing.

    Spark's file index would skip names that start with ``_`` or ``.``. Subfolders are listed in parallel by tasks, and
    no paths are collected to the driver.
    """
    root_df = spark.range(0, 1, numPartitions=1).select(
        F.lit(files.qualify_path(spark, folder)).alias("root")
    )
    entries_df = flat_map(
        root_df,
        files.entries_in,
        ["root"],
        "entry string, is_folder boolean",
        drop=["root"],
    )
    paths_df = flat_map(
        entries_df.repartition(default_task_count(spark), "entry"),
        _list_entry_files,
        entries_df.columns,
        "path string",
        entries_df.columns,
    )
    return scratch_table(paths_df)


class _FileMetadata(NamedTuple):
    status: str
    error: str | None
    address: str | None = None
    size: int | None = None
    header: str | None = None


def _inspect_file(path: str | None) -> Iterator[_FileMetadata]:
    if path is None or not files.exists(path):
        yield _FileMetadata("missing", "file not found")
    elif not files.is_file(path):
        yield _FileMetadata("failed", "not a file")
    elif files.is_hidden(path):
        yield _FileMetadata("failed", HIDDEN_FILE_ERROR)
    else:
        try:
            with files.open_file(path) as stream:
                size, (header, _) = stream.size(), find_header(
                    io.BufferedReader(stream)
                )
            yield _FileMetadata("ok", None, files.address(path), size, header)
        except files.NON_RETRYABLE_ERRORS as error:
            yield _FileMetadata("failed", str(error))


def inspect_files(paths_df: DataFrame) -> DataFrame:
    """Add ``status`` (ok, missing, failed), ``error``, ``address``, ``size`` and ``header`` for each ``path``."""
    metadata_schema = (
        "status string, error string, address string, size bigint, header string"
    )
    return flat_map(
        paths_df.repartition(default_task_count(paths_df.sparkSession), "path"),
        _inspect_file,
        ["path"],
        metadata_schema,
    )


def _read_file_blocks(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Read a file as blocks of lines, stripping a leading byte order mark as Spark's text source does."""
    with files.open_file(path) as stream:
        for first_line, newline_count, data in iter_line_blocks(
            io.BufferedReader(stream)
        ):
            yield first_line, newline_count, (
                data.removeprefix(BOM_UTF8) if first_line == 1 else data
            )


@dataclass(frozen=True)
class FileBatch:
    """Metadata ``rows`` for up to ``FILES_PER_SCAN`` files, plus metadata for any number of ``small`` files.

    The small-file metadata stays distributed. ``small_cost`` is an upper bound on the cost of reading those files,
    expressed as bytes parsed.
    """

    spark: SparkSession
    rows: pa.Table
    small: DataFrame | None = None
    small_cost: int = 0

    def where(self, column: str, *values: str) -> FileBatch:
        small_files_df = (
            None
            if self.small is None
            else self.small.where(F.col(column).isin(*values))
        )
        return replace(
            self,
            rows=self.rows.filter(pc.is_in(self.rows[column], pa.array(values))),
            small=small_files_df,
        )

    def has_any(self, column: str) -> bool:
        if self.rows[column].null_count < len(self.rows):
            return True
        return self.small is not None and not self.small.dropna(subset=column).isEmpty()

    def cost(self) -> int:
        """Estimate the read cost in bytes: the total file ``size`` plus the overhead of opening each file."""
        return (
            pc.sum(self.rows["size"], min_count=0).as_py()
            + len(self.rows) * _OPEN_BYTES
            + self.small_cost
        )

    def useful_tasks(self) -> int:
        """Return the maximum useful task count for the files' ``size``, given Python worker startup overhead."""
        return 1 + self.cost() // _MIN_TASK_BYTES

    def lines(self, *columns: str, address: str = "address") -> DataFrame:
        """Read the files at ``address`` as one row per ``line``, with ``LINE_ORDER`` and the file's ``columns``.

        Lines are neither materialized nor shuffled. They end in LF or CRLF, and invalid UTF-8 is replaced with U+FFFD.
        """
        if self.small is None:
            return self._scanned(columns, address)
        small_lines_df = self._opened(columns, address)
        return (
            small_lines_df.unionByName(self._scanned(columns, address))
            if len(self.rows)
            else small_lines_df
        )

    def _opened(self, columns: Sequence[str], address: str) -> DataFrame:
        files_df = self.small.dropna(subset=address).select(address, *columns)
        return (
            flat_map(
                files_df, _read_file_blocks, [address], BLOCK_SCHEMA, drop=[address]
            )
            .selectExpr(
                "* EXCEPT (data)",
                r"posexplode(split(make_valid_utf8(string(data)), '\n')) AS (_index, value)",
            )
            .where("_index < line_ends OR value != ''")
            .selectExpr(
                f"{_STRIP_CR_SQL} AS line",
                "0L AS split_start",
                "first_line - 1 + _index AS number",
                *columns,
            )
        )

    def _scanned(self, columns: Sequence[str], address: str) -> DataFrame:
        # Filtering out every row leaves Arrow columns with zero chunks, which PySpark can't convert.
        valid_rows = self.rows.filter(self.rows[address].is_valid())
        metadata = pa.table(
            {name: valid_rows[name].combine_chunks() for name in (address, *columns)}
        )
        paths = [
            files.escape_glob(path)
            for path in sorted(metadata[address].unique().to_pylist())
        ]
        lines_df = self.spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).select(
            F.expr(f"make_valid_utf8({_STRIP_CR_SQL}) AS line"),
            _normalize_uri(F.col("_metadata.file_path")).alias(address),
            F.col("_metadata.file_block_start").alias("split_start"),
            (F.monotonically_increasing_id() % (1 << _ROW_BITS)).alias("number"),
        )
        return lines_df.join(
            F.broadcast(self.spark.createDataFrame(metadata)), address
        ).drop(address)


def iter_file_batches(files_df: DataFrame) -> Iterator[FileBatch]:
    """Yield the file metadata in batches, preserving row order. Always yields at least one batch."""
    schema = to_arrow_schema(files_df.schema.toNullable())
    batches = batched(files_df.toLocalIterator(), FILES_PER_SCAN)
    for batch in chain([next(batches, ())], batches):
        yield FileBatch(
            files_df.sparkSession,
            pa.Table.from_pylist([row.asDict() for row in batch], schema),
        )


def iter_file_batches_by_size(files_df: DataFrame) -> Iterator[FileBatch]:
    """Like ``iter_file_batches``, but small plain text files bypass the batch limit and never reach the driver.

    Files with other extensions go through Spark's text source, which may need to decompress them.
    """
    is_small = (F.col("size") < SMALL_FILE_BYTES) & F.col("address").rlike(
        r"(?i)\.(tsv|txt)\z"
    )
    indexed_df = files_df.withColumn("_place", F.monotonically_increasing_id())
    indexed_df = scratch_table(
        indexed_df.repartition(default_task_count(files_df.sparkSession), "address")
    )
    remaining, small_cost = indexed_df.agg(
        F.count_if(~is_small), F.sum(F.when(is_small, F.col("size") + _OPEN_BYTES))
    ).first()
    last_index = -1
    for batch in iter_file_batches(
        indexed_df.where(~is_small).orderBy("_place")
        if remaining
        else indexed_df.limit(0)
    ):
        small_files_df = indexed_df.where(is_small & (F.col("_place") > last_index))
        if remaining := remaining - len(batch.rows):
            last_index = batch.rows["_place"][-1].as_py()
            small_files_df = small_files_df.where(F.col("_place") <= last_index)
        yield (
            replace(batch, small=small_files_df, small_cost=small_cost)
            if small_cost
            else batch
        )


def fixed_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits identical across passes within this context. By default they depend on the executor count."""
    config_key = "spark.sql.files.minPartitionNum"
    return changed_settings(
        spark,
        (
            {}
            if spark.conf.get(config_key, None)
            else {config_key: str(default_task_count(spark))}
        ),
    )


def count_lines_per_split(
    lines_df: DataFrame, flag_column: str, tallied: bool = False
) -> DataFrame:
    """Count lines per ``file_id`` and split in one pass, and materialize the result for ``add_line_numbers``.

    In the result, ``flag_column`` holds the number of lines in the whole file for which it was true. If ``tallied`` is
    set, the input is pre-aggregated: each row represents ``count`` lines of one split and has their minimum ``number``.
    """
    line_count = F.col("count") if tallied else F.lit(1)
    flagged_count = F.when(F.col(flag_column), line_count).otherwise(0)
    file_window = Window.partitionBy("file_id")
    preceding_splits = file_window.orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return scratch_table(
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(
            F.sum(line_count).alias("lines"),
            F.min("number").alias("first"),
            F.sum(flagged_count).alias(flag_column),
        )
        .withColumns(
            {
                "lines_before": F.zeroifnull(F.sum("lines").over(preceding_splits)),
                flag_column: F.sum(flag_column).over(file_window),
            }
        )
    )


def add_line_numbers(lines_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` and the columns from ``count_lines_per_split``.

    Both passes must run within ``fixed_file_splits``.
    """
    row_offset = F.col("number") - F.col("first")
    line_no = F.when(
        (row_offset >= 0) & (row_offset < F.col("lines")),
        F.col("lines_before") + row_offset + 1,
    )
    mismatch_error = F.raise_error(
        "a file has changed, or was split differently, since its lines were counted"
    )
    return skew_join(lines_df, counts_df, _SPLIT_KEY, "left").withColumn(
        "line_no", line_no.otherwise(mismatch_error)
    )


def concat_adjacent_lines(
    lines_df: DataFrame, texts: Sequence[str], tally: Sequence[str] = ()
) -> DataFrame:
    """Concatenate the ``texts`` columns of adjacent rows that share a ``file_id`` and are consecutive in ``LINE_ORDER``.

    This reduces millions of lines to a few blocks to sort, without a shuffle. ``tally`` columns are summed, and other
    columns keep their first value. The first row of each consecutive run, including a file's first row, is not merged.
    """

    def concat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_same_split = (np.diff(batch["file_id"]) == 0) & (
                np.diff(batch["split_start"]) == 0
            )
            is_continuation = is_same_split & (np.diff(batch["number"]) == 1)
            is_continuation &= np.append(False, is_continuation)[:-1]
            offsets = np.flatnonzero(np.concatenate([[True], ~is_continuation, [True]]))
            columns = {
                name: batch[name].take(offsets[:-1]) for name in batch.column_names
            }
            columns |= {
                name: pc.binary_join(pa.ListArray.from_arrays(offsets, batch[name]), "")
                for name in texts
            }
            columns |= {
                name: np.add.reduceat(batch[name].to_numpy(), offsets[:-1])
                for name in tally
            }
            yield pa.record_batch(columns)

    return lines_df.mapInArrow(concat_partition, lines_df.schema)


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], column: str = "_file"
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the numeric ``column`` changes value, by default at file boundaries."""
    for batch in filter(len, batches):
        ids = batch[column].to_numpy()
        offsets = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(batch)]
        yield from (batch[start:stop] for start, stop in pairwise(offsets))


def write_pieces(
    path: str, runs: Iterator[pa.RecordBatch], tally: Sequence[str]
) -> dict:
    """Write the concatenated ``data`` values to ``path``. This is the default ``Writer``."""
    digest, totals = hashlib.sha256(), dict.fromkeys([*tally, "size_bytes"], 0)
    with files.create_file(path) as stream:
        for batch in runs:
            data = b"".join(batch["data"].to_numpy(zero_copy_only=False))
            digest.update(data)
            totals["size_bytes"] += stream.write(data)
            totals |= {
                column: totals[column] + int(batch[column].to_numpy().sum())
                for column in tally
            }
    return {**totals, "sha256": digest.hexdigest()}


def section_for_line(line_no: str) -> Column:
    """Return a ``section`` expression for ``write_files`` that groups 32,768 consecutive lines."""
    return F.shiftright(line_no, 15)


def plan_write_partitioning(total: int, max_file_bytes: int, section: Column) -> dict:
    """Choose ``tasks`` and ``section`` for ``write_files`` from the total and largest file sizes in bytes."""
    return {
        "tasks": 1 + total // SORTED_BYTES,
        "section": section if max_file_bytes > SORTED_BYTES else None,
    }


def _spill_sections(chunks_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Spill each task's sorted chunks and return one row per section with its ``key``, spill path and offset."""
    folder = files.qualify_path(
        chunks_df.sparkSession, new_scratch_path(chunks_df.sparkSession, "sections")
    )
    schema = (
        StructType([chunks_df.schema[column] for column in key])
        .add("_parked", "string")
        .add("_offset", "long")
    )
    arrow_schema = to_arrow_schema(schema.toNullable())

    def spill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.arrows"
        split_batches = _split_batches_by_file(
            _split_batches_by_file(batches), "_section_hash"
        )
        with files.create_file(path) as stream:
            for section_key, section_batches in groupby(
                split_batches,
                lambda batch: {column: batch[column][0].as_py() for column in key},
            ):
                location, first_batch = {
                    **section_key,
                    "_parked": path,
                    "_offset": stream.tell(),
                }, next(section_batches)
                with pa.ipc.new_stream(
                    stream,
                    first_batch.schema,
                    options=pa.ipc.IpcWriteOptions(compression="lz4"),
                ) as ipc_writer:
                    for batch in chain([first_batch], section_batches):
                        ipc_writer.write_batch(batch)
                yield pa.RecordBatch.from_pylist([location], arrow_schema)

    return chunks_df.withColumn("_section_hash", F.xxhash64("_section")).mapInArrow(
        spill_partition, schema.toNullable()
    )


def _read_spilled_chunks(
    sections: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in sections:
        for path, offset in zip(
            batch["_parked"].to_pylist(), batch["_offset"].to_pylist()
        ):
            with files.open_file(path) as stream:
                stream.seek(offset)
                yield from pa.ipc.open_stream(stream)


def write_files(
    chunks_df: DataFrame,
    folder: str,
    name: Sequence[Column | str],
    id_columns: Sequence[str],
    order: Sequence[str],
    tally: Sequence[str] = (),
    writer: Writer = write_pieces,
    extra_fields: Sequence[str] = (),
    tasks: int = 1,
    section: Column | None = None,
) -> DataFrame:
    """Lazily write one file per ``name`` and ``id_columns``, from its chunks' ``data`` sorted by ``order``.

    Nothing is written until an action runs. ``name`` gives the path segments under ``folder``; nulls are skipped. If
    file names collide, later files go to ``duplicate-N/`` instead of overwriting the first. Chunks are streamed, so a
    whole file is never held in memory. The result has one row per file with its ``id_columns``, the sums of the
    ``tally`` columns, ``path``, ``size_bytes`` and ``sha256``. A custom ``writer`` receives all input columns and may
    also return ``extra_fields``.

    ``tasks`` is the minimum number of sort tasks. Files too large for a single task to sort need a ``section``, a
    number that is non-decreasing in ``order``. Sections are sorted and spilled independently, and the task that writes
    the file only concatenates them.

    A non-retryable write failure is recorded in ``error`` and doesn't affect other files. Any other failure fails the
    task so that Spark retries it.
    """
    folder = files.qualify_path(chunks_df.sparkSession, folder)
    sum_fields = [f"{column} bigint" for column in tally]
    result_fields = [
        *sum_fields,
        "path string, size_bytes bigint, sha256 string, error string",
        *extra_fields,
    ]
    payload_columns = (
        ["data", *id_columns, *tally] if writer is write_pieces else chunks_df.columns
    )
    schema = StructType(
        [
            *(chunks_df.schema[column] for column in id_columns),
            *StructType.fromDDL(", ".join(result_fields)),
        ]
    )
    arrow_schema = to_arrow_schema(schema.toNullable())
    use_spill = section is not None

    def write_file(path: str, runs: Iterator[pa.RecordBatch]) -> dict:
        try:
            return writer(path, runs, tally)
        except files.NON_RETRYABLE_ERRORS as error:
            return {"error": str(error)}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_batches = _read_spilled_chunks(batches) if use_spill else batches
        for segments, same_name_batches in groupby(
            _split_batches_by_file(sorted_batches),
            lambda batch: batch["_name"][0].as_py(),
        ):
            file_groups = groupby(
                same_name_batches,
                lambda batch: {
                    column: batch[column][0].as_py() for column in id_columns
                },
            )
            for duplicate_index, (file_key, file_batches) in enumerate(file_groups):
                path = "/".join(
                    [
                        folder,
                        *[f"duplicate-{duplicate_index}"] * bool(duplicate_index),
                        *map(files.safe_name, segments),
                    ]
                )
                yield pa.RecordBatch.from_pylist(
                    [{**file_key, "path": path, **write_file(path, file_batches)}],
                    arrow_schema,
                )

    def repartition_and_sort(
        df: DataFrame,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
        columns: Sequence[str],
    ) -> DataFrame:
        return (
            df.withColumn("_hash", F.xxhash64(*partition_by))
            .repartition(max(tasks, default_task_count(df.sparkSession)), "_hash")
            .sortWithinPartitions("_hash", *partition_by, *id_columns, *sort_by)
            .select(
                *partition_by, F.xxhash64("_name", *id_columns).alias("_file"), *columns
            )
        )

    named_df = chunks_df.withColumns(
        {"_name": F.array_compact(F.array(*name)), "data": F.col("data").cast("binary")}
    )
    if use_spill:
        sections_df = repartition_and_sort(
            named_df.withColumn("_section", section),
            ["_name", "_section"],
            order,
            payload_columns,
        )
        named_df = _spill_sections(sections_df, ["_name", *id_columns, "_section"])
        order = ["_section"]
        payload_columns = ["_parked", "_offset"]
    return repartition_and_sort(named_df, ["_name"], order, payload_columns).mapInArrow(
        write_partition, schema.toNullable()
    )
