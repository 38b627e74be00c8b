"""Versioned output folders, so that no job overwrites or deletes the output of an earlier one.

Spark writes to the next unused version number. A version is committed only once its summary file exists, so readers
never see partial output from a killed job. Each parent folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from typing import Any, NamedTuple

from stakebook.sources import files

_VERSION_PREFIX = "version="
_SUMMARY_FILENAME = "_summary.json"


class MissingHistoryError(LookupError):
    """Raised when a version folder needed to reconstruct a table's past state or changes has been deleted."""


class Version(NamedTuple):
    path: str
    summary: dict[str, Any]

    @property
    def number(self) -> int:
        return number_of(self.path)

    @property
    def since(self) -> int:
        """The number of the oldest version that this one supersedes, or its own number if there is none."""
        return (
            0
            if self.summary.get("replaces_all")
            else self.summary.get("since", self.number)
        )

    @property
    def adds_rows(self) -> bool:
        """False for a delete-only version, which has no data files."""
        return not self.summary.get("only_removes")


def number_of(path: str) -> int:
    return int(path.rpartition(_VERSION_PREFIX)[2])


def list_version_paths(folder: str) -> list[str]:
    """List all version folders, including uncommitted ones, newest first."""
    return sorted(
        (
            f"{folder}/{name}"
            for name in files.list_folder(folder)
            if name.startswith(_VERSION_PREFIX)
        ),
        reverse=True,
    )


def _path(folder: str, version_number: int) -> str:
    return f"{folder}/{_VERSION_PREFIX}{version_number:09d}"


def _latest_version_number(folder: str) -> int:
    return max(map(number_of, list_version_paths(folder)), default=0)


def next_version_path(folder: str) -> str:
    return _path(folder, _latest_version_number(folder) + 1)


def commit_version(path: str, summary: dict[str, Any]) -> None:
    with files.create_file(f"{path}/{_SUMMARY_FILENAME}") as stream:
        stream.write(json.dumps(summary, indent=2).encode())


def _read_if_committed(path: str) -> Version | None:
    if not files.exists(f"{path}/{_SUMMARY_FILENAME}"):
        return None
    with files.open_file(f"{path}/{_SUMMARY_FILENAME}") as stream:
        return Version(path, json.loads(stream.read()))


def _read_historical_version(folder: str, version_number: int) -> Version | None:
    if not files.exists(_path(folder, version_number)):
        raise MissingHistoryError(
            f"version {version_number} of {folder} doesn't exist any more"
        )
    return _read_if_committed(_path(folder, version_number))


def iter_active_versions(folder: str) -> Iterator[Version]:
    """Yield committed versions that haven't been superseded, newest first. Superseded versions are never opened."""
    superseded_from = math.inf
    for path in list_version_paths(folder):
        if number_of(path) < superseded_from and (version := _read_if_committed(path)):
            superseded_from = version.since
            yield version


def iter_active_versions_as_of(folder: str, version_number: int) -> Iterator[Version]:
    """Yield the versions that were active when ``version_number`` was the latest, newest first."""
    while version_number > 0:
        if version := _read_historical_version(folder, version_number):
            version_number = version.since
            yield version
        version_number -= 1


def after(folder: str, version_number: int) -> list[Version]:
    """Return all committed versions after ``version_number``, including superseded ones, newest first."""
    if version_number > (latest_number := _latest_version_number(folder)):
        raise MissingHistoryError(f"{folder} has no version {version_number}")
    return [
        version
        for number in range(latest_number, version_number, -1)
        if (version := _read_historical_version(folder, number))
    ]


def get_latest_version(folder: str) -> Version:
    version = next(iter_active_versions(folder), None)
    if version is None:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return version
