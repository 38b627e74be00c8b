"""Row-level column expression helpers built on Spark's array and string functions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once. Inside a lambda it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def indices_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the array elements that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(items, lambda item, index: F.when(predicate(item), index))
    )
