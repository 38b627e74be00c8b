"""Pure-Python reference implementation of type casting, archive extraction and loading."""

from __future__ import annotations

import gzip
import io
import re
import tarfile
import zipfile
from dataclasses import dataclass
from datetime import date, datetime

from stakebook.schemas import TABLE_NAMES, TABLES, Table
from tests.support.building import read_table

_WHITESPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)
_DATE_FORMATS = {
    r"\d\d?-[a-z]{3}-\d{4}": "%d-%b-%Y",
    r"\d\d?-[a-z]{3}-\d\d": "%d-%b-%y",
    r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
}


def strip(text: str) -> str:
    return text.strip(_WHITESPACE)


def cleaned(raw: str | None) -> str | None:
    text = strip(raw or "")
    return None if text in ("", "\\N") else text


def _try_parse_date(text: str, fmt: str) -> date | None:
    try:
        return datetime.strptime(text, fmt).date()
    except ValueError:
        return None


def typed(raw: str | None, kind: str) -> object:
    text = cleaned(raw)
    if text is None or kind == "text":
        return text
    if kind == "int":
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            else None
        )
    if kind == "cik":
        return text.zfill(10) if re.fullmatch("[0-9]{1,10}", text) else None
    formats = [
        fmt
        for pattern, fmt in _DATE_FORMATS.items()
        if re.fullmatch(pattern, text, re.ASCII | re.IGNORECASE)
    ]
    return _try_parse_date(text, formats[0]) if formats else None


def window_start(zip_name: str) -> date:
    """Return the start date of the period in the archive name, or ``date.max`` if it cannot be parsed."""
    if quarter := re.match(r"(\d{4})[qQ]([1-4])_", zip_name):
        return date(int(quarter[1]), 3 * int(quarter[2]) - 2, 1)
    dates = re.match(r"(\w{9})-(\w{9})_", zip_name)
    return (
        dates
        and _try_parse_date(dates[2], "%d%b%Y")
        and _try_parse_date(dates[1], "%d%b%Y")
    ) or date.max


def get_archive_extension(filename: str) -> str | None:
    return next(
        (
            ext
            for ext in ("zip", "tar.gz", "tgz", "tar")
            if filename.endswith("." + ext)
        ),
        None,
    )


def members(filename: str, content: bytes) -> dict[str, bytes] | None:
    """Return member contents keyed by path, or None if the archive is unreadable."""
    try:
        if get_archive_extension(filename) == "zip":
            archive = zipfile.ZipFile(io.BytesIO(content))
            return {
                path: archive.read(path)
                for path in archive.namelist()
                if not path.endswith("/")
            }
        if get_archive_extension(filename):
            archive = tarfile.open(
                fileobj=io.BytesIO(
                    content
                    if get_archive_extension(filename) == "tar"
                    else gzip.decompress(content)
                )
            )
            return {
                member.name: archive.extractfile(member).read()
                for member in archive
                if member.isfile()
            }
    except (zipfile.BadZipFile, tarfile.TarError, EOFError, OSError):
        pass
    return None


@dataclass
class ArchiveMember:
    archive: str
    path: str
    data: bytes

    @property
    def zip_name(self) -> str:
        return self.archive.removesuffix("." + get_archive_extension(self.archive))

    @property
    def base_name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def table_name(self) -> str:
        stem = self.path.lower().replace(".tsv", "").replace(".txt", "")
        keywords = [
            keyword
            for keyword in "othermanager2 othermanager submission cover summary signature info".split()
            if keyword in stem
        ]
        return (
            next(name for name in TABLE_NAMES if name.startswith(keywords[0]))
            if keywords
            else "unknown"
        )

    @property
    def table(self) -> Table:
        return TABLES[TABLE_NAMES.index(self.table_name)]

    def split(self) -> tuple[list[str], dict[int, list[str]]]:
        """Return the header names and each row's fields keyed by line number."""
        lines = re.split("\r?\n", self.data.decode("utf-8-sig", errors="replace"))
        non_empty_rows = [
            (line_no, line.split("\t")) for line_no, line in enumerate(lines, 1) if line
        ]
        return (non_empty_rows[0][1] if non_empty_rows else []), dict(
            non_empty_rows[1:]
        )

    def bound(self) -> list[str | None]:
        aliases = {
            name: field.name
            for field in self.table.fields
            for name in (field.name, field.raw_name)
        }
        return [aliases.get(strip(name).lower()) for name in self.split()[0]]

    def raw_rows(self) -> dict[int, list[str | None]]:
        header_columns = self.bound()
        indices = [
            header_columns.index(column) if column in header_columns else None
            for column in self.table.columns
        ]
        return {
            line_no: [dict(enumerate(fields)).get(i) for i in indices]
            for line_no, fields in self.split()[1].items()
        }

    def typed_rows(self) -> dict[int, tuple]:
        kinds = [field.kind for field in self.table.fields]
        return {
            line_no: tuple(map(typed, raw, kinds))
            for line_no, raw in self.raw_rows().items()
        }

    def staged(self) -> bytes:
        lines = (
            "\t".join("\\N" if value is None else str(value) for value in row)
            for row in self.typed_rows().values()
        )
        return "".join(f"{line}\n" for line in lines).encode()


def read_selected_members(folder: str) -> list[ArchiveMember]:
    return [
        ArchiveMember(archive["filename"], path, data)
        for archive in read_table(folder, "archives")
        for path, data in (
            members(archive["filename"], archive["content"]) or {}
        ).items()
        if path.lower().endswith((".tsv", ".txt"))
        and not re.search("readme|metadata", path.lower())
    ]


def data_files(folder: str) -> list[ArchiveMember]:
    """Return the archive members that map to one of the seven tables, in load order."""
    table_members = (
        member
        for member in read_selected_members(folder)
        if member.table_name != "unknown"
    )
    return sorted(
        table_members,
        key=lambda member: (
            window_start(member.zip_name),
            member.zip_name,
            member.archive,
            member.path,
        ),
    )


def load(
    files: list[ArchiveMember], existing_keys: set[tuple] = frozenset()
) -> list[tuple[ArchiveMember, tuple, str]]:
    """Simulate a load and return (file, row, outcome) for each row.

    ``existing_keys`` holds the keys already stored, as (table name, accession number, second key or 0).
    """
    existing_keys, outcomes = set(existing_keys), []
    for file in files:
        for row in file.typed_rows().values():
            key = (file.table_name, row[0], row[1] if file.table.second_key else 0)
            outcomes.append(
                (
                    file,
                    row,
                    (
                        "rejected"
                        if None in key
                        else "ignored" if key in existing_keys else "inserted"
                    ),
                )
            )
            existing_keys.add(key)
    return outcomes
