"""File I/O helpers for local disk, HDFS and object stores, usable on both the driver and executors."""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Errors caused by the path itself, which a retry would not fix.
NON_RETRYABLE_ERRORS = (
    FileExistsError,
    IsADirectoryError,
    NotADirectoryError,
    PermissionError,
)

_PARTIAL_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.partial")
_MAX_NAME_BYTES = 255
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return Spark's fully qualified URI for a path, so it resolves to the same file in every Python worker."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def address(path: str) -> str:
    """Normalize ``path`` to its canonical URI. A path without a scheme is treated as a local file."""
    scheme, authority, fs_path = _URI_PATTERN.fullmatch(path).groups()
    return f"{scheme or 'file'}:{f'//{authority}' if authority else ''}/{posixpath.abspath(fs_path).lstrip('/')}"


def is_hidden(path: str) -> bool:
    """Return whether Spark's file sources would skip this file as hidden."""
    return posixpath.basename(path).startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, fs_path = _URI_PATTERN.fullmatch(path).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), fs_path
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _filesystem_cache[root_uri]
    return filesystem, base_path.rstrip("/") + fs_path


def safe_name(name: str) -> str:
    """Sanitize an untrusted name into one non-hidden path segment, preventing traversal. Safe names are unchanged."""
    escaped = (
        re.sub(r"^[._]|[/\\:\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", name)
        or "%"
    )
    if len(escaped.encode()) > _MAX_NAME_BYTES:
        escaped = (
            escaped[:20] + hashlib.sha256(name.encode()).hexdigest() + escaped[-20:]
        )
    return escaped


def exists(path: str) -> bool:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def is_file(path: str) -> bool:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).is_file


def list_folder(folder: str) -> list[str]:
    """List the names of a folder's direct children, or return an empty list if the folder doesn't exist."""
    filesystem, fs_path = _resolve_filesystem(folder)
    return [
        entry.base_name
        for entry in filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        )
    ]


def entries_in(folder: str, recursive: bool = False) -> Iterator[tuple[str, bool]]:
    """Yield ``(path, is_directory)`` for each entry in a folder, skipping only partially written files."""
    filesystem, fs_path = _resolve_filesystem(folder)
    for entry in filesystem.get_file_info(
        fs.FileSelector(fs_path, allow_not_found=True, recursive=recursive)
    ):
        if not _PARTIAL_FILE_PATTERN.fullmatch(entry.base_name):
            yield posixpath.join(
                folder, posixpath.relpath(entry.path, fs_path)
            ), entry.type == fs.FileType.Directory


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never expose partial output."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, fs_path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
