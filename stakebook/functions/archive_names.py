"""Derive the format, filing date range, load order and target table from archive and member names."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stakebook.functions.filings import quarter_end
from stakebook.functions.text import last_piece

UNKNOWN = "unknown"
NAME_SEPARATOR = "__"
STAGED_SUFFIX = "_normalized.tsv"

_EXTENSION_PATTERN = r"\.(zip|tar\.gz|tgz|tar)\z"

# Patterns for matching a valid calendar date in DDmonYYYY format.
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_INVALID_DATE_PATTERN = (
    rf"31(?:feb|apr|jun|sep|nov)|30feb|29feb(?!{_LEAP_YEAR_PATTERN})"
)
_DATE_PATTERN = rf"(?!{_INVALID_DATE_PATTERN})(?:0[1-9]|[12]\d|3[01])(?:{_MONTHS.replace(',', '|')})(?!0000)\d{{4}}"

_IS_QUARTER_SQL = r"zip_name RLIKE r'^(?!0000)\d{4}[qQ][1-4]_'"
_IS_DATE_RANGE_SQL = f"zip_name RLIKE r'(?i)^{_DATE_PATTERN}-{_DATE_PATTERN}_'"

# Filing window start date as a YYYYMMDD integer. Loads evaluate this for every row, so date parsing would be too slow.
_START_DATE_SQL = f"""CASE
    WHEN {_IS_QUARTER_SQL} THEN int(substr(zip_name, 1, 4)) * 10000 + (int(substr(zip_name, 6, 1)) * 3 - 2) * 100 + 1
    WHEN {_IS_DATE_RANGE_SQL} THEN int(substr(zip_name, 6, 4)) * 10000
        + find_in_set(lower(substr(zip_name, 3, 3)), '{_MONTHS}') * 100 + int(substr(zip_name, 1, 2))
END"""
_MAX_DATE_KEY = 99999999

# Maps a keyword in a member's path to its table. Order matters: the first matching entry is used.
_TABLE_KEYWORDS = {
    "othermanager2": "othermanager2",
    "othermanager": "othermanager",
    "submission": "submission",
    "cover": "coverpage",
    "summary": "summarypage",
    "signature": "signature",
    "info": "infotable",
}


def archive_format(filename: Column | str) -> Column:
    """Return ``zip``, ``tar.gz``, ``tgz`` or ``tar``, or null for any other extension."""
    return F.nullif(F.regexp_extract(filename, _EXTENSION_PATTERN, 1), F.lit(""))


def zip_name_from_filename(filename: Column | str) -> Column:
    """Strip the extension to get the archive's identifier in tables and the ledger; null for unsupported formats."""
    return F.when(
        archive_format(filename).isNotNull(),
        F.regexp_replace(filename, _EXTENSION_PATTERN, ""),
    )


def filing_window() -> tuple[Column, Column]:
    """Parse the start and end filing dates from ``zip_name`` (``2023q1_*``, ``01jan2024-29feb2024_*``), or nulls."""
    start_date = F.try_to_date(
        F.expr(f"lpad(string({_START_DATE_SQL}), 8, '0')"), "yyyyMMdd"
    )
    range_end_date = F.when(
        F.expr(_IS_DATE_RANGE_SQL),
        F.try_to_date(F.substring("zip_name", 11, 9), "ddMMMyyyy"),
    )
    return start_date, F.coalesce(range_end_date, quarter_end(start_date))


def load_order(*tiebreak_cols: str) -> list[Column]:
    """Return ascending sort keys that order archives chronologically, which sorting by name alone does not.

    Archives without a filing window sort last.
    """
    start_date_key = F.expr(f"coalesce({_START_DATE_SQL}, {_MAX_DATE_KEY})")
    return [start_date_key, F.col("zip_name"), *map(F.col, tiebreak_cols)]


def load_order_key(*tiebreak_cols: str) -> Column:
    """Return the ``load_order`` sort keys as a single comparable struct."""
    start_date_key, *other_keys = load_order(*tiebreak_cols)
    return F.struct(start_date_key.alias("window_day"), *other_keys)


def table_type(member_path: Column | str) -> Column:
    """Infer a member's table from its full path, defaulting to ``unknown``."""
    stem = F.replace(F.replace(F.lower(member_path), F.lit(".tsv")), F.lit(".txt"))
    return F.coalesce(
        *(
            F.when(stem.contains(keyword), table)
            for keyword, table in _TABLE_KEYWORDS.items()
        ),
        F.lit(UNKNOWN),
    )


def extracted_name(zip_name: Column | str, member_path: Column | str) -> Column:
    """Build the filename of a member extracted to a flat directory: ``ZIP__BASE``."""
    return F.concat(zip_name, F.lit(NAME_SEPARATOR), last_piece(member_path))


def staged_name(zip_name: Column | str, member_path: Column | str) -> Column:
    """The name of a member's staged file: ``ZIP__STEM_normalized.tsv``."""
    stem = F.regexp_replace(member_path, r"\.[^./]*\z", "")
    return F.concat(extracted_name(zip_name, stem), F.lit(STAGED_SUFFIX))


def zip_name_from_paths(*paths: Column | str) -> Column:
    """Extract the zip name from the first path whose filename matches ``ZIP__*``, defaulting to ``unknown``."""
    filenames = [last_piece(path) for path in paths]
    candidates = [
        F.when(
            name.contains(NAME_SEPARATOR), F.substring_index(name, NAME_SEPARATOR, 1)
        )
        for name in filenames
    ]
    return F.coalesce(*candidates, F.lit(UNKNOWN))


def _parse_list_option(option: str | Iterable[str]) -> list[str]:
    entries = option.split(",") if isinstance(option, str) else option
    return [entry.strip().lower() for entry in entries if entry.strip()]


@dataclass(frozen=True)
class MemberFilter:
    """Filter archive members by extension and excluded substrings.

    Each option is a case-insensitive list or comma-separated string. An empty option disables that filter.
    """

    extensions: str | Iterable[str] = (".tsv", ".txt")
    excluded: str | Iterable[str] = ("readme", "metadata")

    def _endings(self) -> tuple[str, ...]:
        return tuple(
            "." + entry.removeprefix(".")
            for entry in _parse_list_option(self.extensions)
        ) or ("",)

    def keeps(self, member_path: Column | str) -> Column:
        path = F.lower(member_path)
        exclusions = [
            path.contains(entry) for entry in _parse_list_option(self.excluded)
        ]
        return reduce(or_, map(path.endswith, self._endings())) & ~reduce(
            or_, exclusions, F.lit(False)
        )

    def accepts(self, member_path: str) -> bool:
        """Pure-Python equivalent of ``keeps``, for use inside archive extraction tasks."""
        path = member_path.lower()
        return path.endswith(self._endings()) and not any(
            entry in path for entry in _parse_list_option(self.excluded)
        )
