"""Calendar helpers for timestamp_ntz columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(text: str) -> Column:
    """A timestamp_ntz literal, e.g. ``ntz('2024-01-01 00:00:00')``."""
    return F.lit(text).cast("timestamp_ntz")


def in_year(c: Column | str, year: int) -> Column:
    """``c`` falls in calendar ``year``, written as a half-open range.

    A range on the raw column reaches the Parquet reader as a pushed filter;
    ``year(c) = y`` would not.
    """
    col = _col(c)
    return (col >= ntz(f"{year:04d}-01-01 00:00:00")) & (col < ntz(f"{year + 1:04d}-01-01 00:00:00"))


def before(c: Column | str, day: str) -> Column:
    """``c`` is strictly earlier than midnight of ``day`` (``yyyy-MM-dd``)."""
    return _col(c) < ntz(f"{day} 00:00:00")


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Calendar days from the date of ``earlier`` to the date of ``later``."""
    return F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (negative when reversed)."""
    return F.timestamp_diff("SECOND", _col(earlier), _col(later))


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole minutes from ``earlier`` to ``later``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(earlier), _col(later))
