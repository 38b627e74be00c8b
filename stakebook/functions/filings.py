"""Column expressions for filing dates and monetary amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of 64-bit amounts can overflow bigint.
EXACT_DECIMAL_TYPE = "decimal(38,0)"

# Values filed before this date are in thousands of dollars.
DOLLAR_UNIT_START_DATE = date(2023, 1, 3)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def exact(amount: Column | str) -> Column:
    return _to_column(amount).cast(EXACT_DECIMAL_TYPE)


def coalesce_zero(amount: Column | str) -> Column:
    """Cast an amount to decimal, replacing null with 0."""
    return F.coalesce(exact(amount), exact(F.lit(0)))


def exact_sum(amount: Column | str) -> Column:
    """Sum as decimal to avoid overflow, returning null if there are no non-null values."""
    return F.sum(exact(amount))


def total(amount: Column | str) -> Column:
    """Sum as decimal to avoid overflow, returning 0 if there are no non-null values."""
    return coalesce_zero(exact_sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles; null if ``denominator`` is 0. High-precision decimal division would keep only six places."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def dollar_value(
    value: Column | str = "value", filing_date: Column | str = "filing_date"
) -> Column:
    """Convert a reported value to dollars. The unit depends on the filing date, not the reporting period."""
    in_thousands = _to_column(filing_date) < F.lit(DOLLAR_UNIT_START_DATE)
    return exact(exact(value) * F.when(in_thousands, 1000).when(~in_thousands, 1))


def quarter_end(date_col: Column | str) -> Column:
    return F.last_day(F.add_months(F.trunc(date_col, "quarter"), 2))


def add_quarters(period: Column | str, quarters: int) -> Column:
    """Shift a quarter-end date by the given number of quarters."""
    return F.last_day(F.add_months(period, 3 * quarters))


def quarter_number(date_col: Column | str) -> Column:
    """Return a sequential quarter index that increases by 1 each quarter."""
    return F.year(date_col) * 4 + F.quarter(date_col)
