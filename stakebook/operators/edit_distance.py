"""Exact edit-distance-1 join that avoids a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _wildcard_patterns(words: DataFrame) -> DataFrame:
    """Generate patterns for each distinct word by substituting or inserting a wildcard at every position.

    Each pattern is stored as a hash of the wildcard's position and the text before and after it.
    """
    word_col = words.columns[0]
    return (
        words.dropna()
        .distinct()
        .selectExpr(word_col, "explode(array(0, 1)) AS _width")
        .selectExpr(
            word_col,
            "_width",
            f"explode(sequence(0, greatest(length({word_col}) - _width, 0))) AS _at",
        )
        .selectExpr(
            word_col,
            f"xxhash64(_at, left({word_col}, _at), substr({word_col}, _at + _width + 1)) AS _pattern",
        )
    )


def find_pairs_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct word pairs that differ by one insertion, deletion or substitution.

    Each input must have one string column, and the two names must differ. Matching words always share a wildcard
    pattern. Words with the same pattern differ in one character, so the alphabet size bounds the rows per join key.
    """
    left_col = left.columns[0]
    right_col = right.columns[0]
    pairs = (
        _wildcard_patterns(left)
        .join(_wildcard_patterns(right), "_pattern")
        .select(left_col, right_col)
    )
    return (
        pairs.where(f"{left_col} != {right_col}")
        .distinct()
        .where(f"levenshtein({left_col}, {right_col}, 1) = 1")
    )
