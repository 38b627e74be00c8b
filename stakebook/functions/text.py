"""Unicode-aware string helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}"


def trim(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_end(text: Column | str) -> Column:
    return F.rtrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"{WHITE_SPACE_CLASS}+", " "))


def ascii_upper(text: Column | str) -> Column:
    """Convert only ASCII letters to uppercase."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def name_key(name: Column | str) -> Column:
    """Build a matching key by uppercasing a name and keeping only letters and digits; null if the result is empty."""
    return F.nullif(F.regexp_replace(F.upper(name), r"[^\p{L}\p{Nd}]+", ""), F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def contains_ignoring_case(text: Column | str, substring: Column) -> Column:
    return F.lower(text).contains(F.lower(substring))


def last_piece(path: Column | str) -> Column:
    """Return the last path segment, or the whole string if it contains no slash."""
    return F.substring_index(path, "/", -1)
