"""Read the members of zip and tar archives, and their lines, into DataFrames."""

from __future__ import annotations

import gzip
import io
import tarfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakebook.functions.archive_names import (
    UNKNOWN,
    MemberFilter,
    archive_format,
    table_type,
    zip_name_from_filename,
)
from stakebook.functions.text import last_piece
from stakebook.operators.flat_map import flat_map
from stakebook.operators.joins import skew_join
from stakebook.session import (
    materialize_with_metrics,
    new_scratch_path,
    scratch_table,
    default_task_count,
)
from stakebook.sources import files
from stakebook.sources.text_files import (
    BLOCK_SCHEMA,
    find_header,
    iter_line_blocks,
    list_files,
)

# Target uncompressed size of a split, the range of zip members that one task reads.
SHARE_BYTES = 1 << 26

# Internal statuses marking a split that has yet to be read, and a member superseded by a later one with the same path.
_DEALT, _REPLACED = "dealt", "replaced"


class _ZipSplit(NamedTuple):
    """The members of the zip file at ``path`` from index ``start`` (inclusive) to ``stop`` (exclusive)."""

    path: str
    start: int
    stop: int


class _ArchiveRow(NamedTuple):
    status: str = "ok"
    error: str | None = None
    member_no: int | None = None
    original_filename: str | None = None
    size_bytes: int | None = None
    header: str | None = None
    header_line: int | None = None
    first_line: int | None = None
    line_ends: int | None = None
    data: bytes | None = None
    share: _ZipSplit | None = None


_ARCHIVE_ROW_SCHEMA = (
    "status string, error string, member_no int, original_filename string, size_bytes bigint, header string,"
    f" header_line bigint, {BLOCK_SCHEMA}, share struct<path string, start int, stop int>"
)

type _Member = tuple[str, int, BinaryIO]
type Wanted = Callable[[str], bool]


class StorageError(RuntimeError):
    """An I/O failure while reading or writing an archive file. It does not imply that the archive is corrupt."""


class _StorageFile(io.RawIOBase):
    """A file that raises ``StorageError`` on I/O failure, as decoders raise and swallow ``OSError`` on corrupt input."""

    def __init__(self, path: str):
        self._path, self._position = path, 0
        self._file = self._guarded(files.open_file, path)

    def _guarded[Result](self, func: Callable[..., Result], *args: object) -> Result:
        try:
            return func(*args)
        except (OSError, ValueError) as error:
            raise StorageError(f"can't read {self._path}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._guarded(self._file.size))[whence]
        if position < 0:
            raise OSError("the archive points before its own start")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = min(len(buffer), self._guarded(self._file.size) - self._position)
        data = (
            self._guarded(self._file.read_at, num_bytes, self._position)
            if num_bytes > 0
            else b""
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _drain(stream: BinaryIO) -> None:
    while stream.read(1 << 20):
        pass


def _list_zip_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [member for member in archive.infolist() if not member.is_dir()]


def _iter_zip_members(
    archive: zipfile.ZipFile, members: Iterable[zipfile.ZipInfo]
) -> Iterator[_Member]:
    for member in members:
        with archive.open(member) as stream:
            yield member.filename, member.file_size, stream


def _iter_tar_members(stream: BinaryIO) -> Iterator[_Member]:
    with tarfile.open(
        fileobj=stream, mode="r:", encoding="utf-8", errors="replace"
    ) as archive:
        for member in archive:
            if not member.isdir():
                yield member.name, member.size, (
                    archive.extractfile(member) if member.isfile() else io.BytesIO()
                )
        # A tar truncated between two members can only be detected by its missing end-of-archive block of zeros.
        if stream.tell() < archive.offset + tarfile.BLOCKSIZE:
            raise tarfile.ReadError("the archive ends before its end marker")
    _drain(stream)


def _open(source: bytes | str) -> BinaryIO:
    return (
        io.BytesIO(source)
        if isinstance(source, bytes)
        else io.BufferedReader(_StorageFile(source), 1 << 20)
    )


def _read_member(
    member_no: int, member: _Member, wanted: Wanted
) -> Iterator[_ArchiveRow]:
    """Yield one row per block if ``wanted`` accepts the member, else a single row. Always reads the member to EOF."""
    path, size, stream = member
    make_row = partial(_ArchiveRow, "ok", None, member_no, path, size)
    if not wanted(path):
        yield make_row(*find_header(stream))
        _drain(stream)
        return
    header, pending_blocks = (None, None), []
    for block in iter_line_blocks(stream):
        pending_blocks.append(block)
        header = header if header[0] else find_header(io.BytesIO(block[-1]), block[0])
        while header[0] and pending_blocks:
            yield make_row(*header, *pending_blocks.pop(0))
    yield from (make_row(*header, *block) for block in pending_blocks)


def _mark_replaced_members(paths: Sequence[str]) -> Iterator[_ArchiveRow]:
    last_index = {path: index for index, path in enumerate(paths)}
    return (
        _ArchiveRow(_REPLACED, member_no=index)
        for index, path in enumerate(paths)
        if last_index[path] != index
    )


def _read_members(members: Iterator[_Member], wanted: Wanted) -> Iterator[_ArchiveRow]:
    paths = []
    for member_no, member in enumerate(members):
        paths.append(member[0])
        yield from _read_member(member_no, member, wanted)
    yield from _mark_replaced_members(paths)


def _split_boundaries(members: Sequence[zipfile.ZipInfo]) -> list[int]:
    boundaries, split_bytes = [0], 0
    for member_no, member in enumerate(members):
        if split_bytes and split_bytes + member.file_size > SHARE_BYTES:
            boundaries.append(member_no)
            split_bytes = 0
        split_bytes += member.file_size
    return [*boundaries, len(members)]


def _ensure_file(source: bytes | str, folder: str) -> str:
    if isinstance(source, str):
        return source
    path = f"{folder}/{uuid.uuid4().hex}.zip"
    try:
        with files.create_file(path) as stream:
            stream.write(source)
    except OSError as error:
        raise StorageError(f"can't write {path}: {error}") from error
    return path


def _read_or_split(
    packing: str, source: bytes | str, wanted: Wanted, spool: str | None
) -> Iterator[_ArchiveRow]:
    """Yield the members' rows. Given a ``spool`` folder shared by all tasks, a large zip yields its splits instead."""
    with _open(source) as stream:
        if packing != "zip":
            tar_stream = (
                stream if packing == "tar" else gzip.GzipFile(fileobj=stream, mode="rb")
            )
            yield from _read_members(_iter_tar_members(tar_stream), wanted)
            return
        with zipfile.ZipFile(stream) as archive:
            members = _list_zip_members(archive)
            if spool and len(boundaries := _split_boundaries(members)) > 2:
                path = _ensure_file(source, spool)
                yield from (
                    _ArchiveRow(_DEALT, share=_ZipSplit(path, *bounds))
                    for bounds in pairwise(boundaries)
                )
                yield from _mark_replaced_members(
                    [member.filename for member in members]
                )
            else:
                yield from _read_members(_iter_zip_members(archive, members), wanted)


def _read_until_corrupt(
    rows: Iterator[_ArchiveRow], first_member_no: int, *success_rows: _ArchiveRow
) -> Iterator[_ArchiveRow]:
    try:
        yield from rows
    except (StorageError, MemoryError):
        raise
    except Exception as error:
        # Catch broadly: the decoders raise many unrelated exception types on corrupt input.
        yield _ArchiveRow("corrupt", repr(error), first_member_no)
    else:
        yield from success_rows


def _read_archive(
    packing: str | None, source: bytes | str, wanted: Wanted, spool: str | None = None
) -> Iterable[_ArchiveRow]:
    """Read an archive from bytes or a path, returning its rows followed by a final status row."""
    if packing is None:
        return [_ArchiveRow("unsupported", "the file name has no supported ending")]
    return _read_until_corrupt(
        _read_or_split(packing, source, wanted, spool), 0, _ArchiveRow()
    )


def _read_zip_split(split: _ZipSplit, wanted: Wanted) -> Iterator[_ArchiveRow]:
    with _open(split.path) as stream, zipfile.ZipFile(stream) as archive:
        members = _iter_zip_members(
            archive, _list_zip_members(archive)[split.start : split.stop]
        )
        for member_no, member in enumerate(members, split.start):
            yield from _read_member(member_no, member, wanted)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under a download folder for ``unpack``. Tasks open them by ``path``, so there is no size limit.

    When file names collide, the first by path keeps the name as its ``filename`` and the rest use their relative path.
    """
    listing = list_files(spark, folder).withColumn("filename", last_piece("path"))
    first_paths = listing.groupBy("filename").agg(F.min("path").alias("first"))
    relative_path = F.substr("path", F.lit(len(files.qualify_path(spark, folder)) + 2))
    filename = F.when(F.col("path") == F.col("first"), F.col("filename")).otherwise(
        relative_path
    )
    archives = skew_join(listing, first_paths, "filename").select(
        filename.alias("filename"), "path"
    )
    return archives.repartition(default_task_count(spark), "path")


def _unpack(
    archives: DataFrame, reader: Callable[..., Iterable[_ArchiveRow]]
) -> DataFrame:
    source_column = next(
        column for column in ("content", "path", "dealt") if column in archives.columns
    )
    inputs = archives.select(
        F.col("filename").alias("archive_filename"),
        archive_format("filename").alias("format"),
        source_column,
    )
    return flat_map(
        inputs,
        reader,
        ["format", source_column],
        _ARCHIVE_ROW_SCHEMA,
        drop=[source_column],
    ).withColumns(
        {
            "zip_name": zip_name_from_filename("archive_filename"),
            "table_name": table_type("original_filename"),
        }
    )


def list_members(archives: DataFrame) -> DataFrame:
    """Like ``unpack``, but returns metadata only and needs no scratch space. Duplicate member paths are all listed."""

    def read_metadata(packing: str | None, source: bytes | str) -> list[_ArchiveRow]:
        *members, status_row = _read_archive(packing, source, lambda _: False)
        return [
            *(member for member in members if member.status == status_row.status),
            status_row,
        ]

    return _unpack(archives, read_metadata).drop("share")


def unpack(archives: DataFrame, wanted: Wanted = MemberFilter().accepts) -> DataFrame:
    """Extract archives, given by ``filename`` and either ``content`` or ``path``, into the scratch space.

    Every archive produces one row with a null ``original_filename`` and its ``status``: ok, corrupt or unsupported.
    A valid archive also produces one row per block of lines for each member whose path ``wanted`` accepts, and one row
    without ``data`` for every other member. For duplicate paths, the last member is kept. The output of a single task
    can then be read in parallel, and filtering on ``table_name`` prunes partitions.

    Each member is decompressed once. Large zips are split across tasks using the central directory, which tars lack.
    If any part of an archive is corrupt, all of its member rows are filtered out on read. Storage failures are not
    treated as corruption: they fail the task so that it is retried.
    """
    spark = archives.sparkSession
    status = F.col("status")
    spool = files.qualify_path(spark, new_scratch_path(spark, "large-archives"))
    status_metrics = {
        name: F.count_if(status == name) for name in (_DEALT, _REPLACED, "corrupt")
    }

    def unpack_to_scratch(
        sources: DataFrame, reader: Callable[..., Iterable[_ArchiveRow]]
    ) -> tuple[DataFrame, dict[str, int]]:
        return materialize_with_metrics(
            _unpack(sources, reader), "status", "table_name", **status_metrics
        )

    def read_split(_: str, split: dict) -> Iterator[_ArchiveRow]:
        return _read_until_corrupt(
            _read_zip_split(_ZipSplit(**split), wanted), split["start"]
        )

    rows, counts = unpack_to_scratch(
        archives, partial(_read_archive, wanted=wanted, spool=spool)
    )
    if counts[_DEALT]:
        splits = rows.where(status == _DEALT).selectExpr(
            "archive_filename AS filename", "share AS dealt"
        )
        split_rows, split_counts = unpack_to_scratch(
            splits.repartition(min(counts[_DEALT], 4 * default_task_count(spark))),
            read_split,
        )
        rows, counts = rows.union(split_rows), {
            name: counts[name] + split_counts[name] for name in counts
        }
    result = rows.where(~status.isin(_DEALT, _REPLACED)).drop("share")
    if counts[_REPLACED]:
        replaced = scratch_table(
            rows.where(status == _REPLACED).select("archive_filename", "member_no")
        )
        result = result.join(
            replaced.withColumn("status", F.lit("ok")),
            [*replaced.columns, "status"],
            "left_anti",
        )
    if counts["corrupt"]:
        errors = rows.where(status == "corrupt").groupBy(
            F.col("archive_filename").alias("damaged")
        )
        should_drop = F.expr(
            "archive_filename = damaged AND (status = 'ok' OR member_no > first_finding)"
        )
        result = result.join(
            scratch_table(errors.agg(F.min("member_no").alias("first_finding"))),
            should_drop,
            "left_anti",
        )
    return result


def is_data_file() -> Column:
    """Return a predicate matching the ``unpack`` rows that come from a data file of one of the seven tables."""
    return MemberFilter().keeps("original_filename") & (F.col("table_name") != UNKNOWN)


def unreadable(unpacked: DataFrame) -> DataFrame:
    """Return the corrupt or unsupported archives with their status and error."""
    return unpacked.where("status != 'ok'").select(
        "archive_filename", "status", "error"
    )
