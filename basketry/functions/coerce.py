"""Coercion of landed text into typed values, as column expressions.

All of these stay inside Spark's expression engine (no Python per row) and
use ``try_cast`` so that junk becomes NULL instead of failing the job under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review time must be written exactly like this after trimming; the seconds
# part is optional. Anything else (bare year, other separators) is rejected
# before parsing, because a lenient cast would accept e.g. a bare year.
MINUTE_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?$"

# Scores are read as plain decimal numbers; this type is wide enough for any
# plausible text and rejects NaN and infinity, which a double would accept.
_SCORE_NUMBER = "decimal(38,18)"

VALID_SCORE_MIN = 1
VALID_SCORE_MAX = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_score(c: Column | str) -> Column:
    """Score text -> int: trimmed, read as a decimal, truncated toward zero.

    ``'4.5'`` and ``'4.0'`` give 4, ``' 5 '`` gives 5; text that is not a plain
    number (``'4,5'``, ``'five'``, empty) gives NULL. Out-of-range numbers are
    kept; :func:`valid_score` decides validity.
    """
    return F.trim(_col(c)).try_cast(_SCORE_NUMBER).try_cast("int")


def valid_score(c: Column | str) -> Column:
    """The parsed score when it is 1 to 5, else NULL."""
    s = parse_score(c)
    return F.when(s.between(VALID_SCORE_MIN, VALID_SCORE_MAX), s)


def is_minute_timestamp_text(c: Column | str) -> Column:
    """True when the trimmed text has the ``yyyy-MM-dd HH:mm[:ss]`` shape."""
    return F.coalesce(F.trim(_col(c)).rlike(MINUTE_TIMESTAMP_PATTERN), F.lit(False))


def parse_minute_timestamp(c: Column | str) -> Column:
    """Text -> timestamp_ntz for ``yyyy-MM-dd HH:mm`` with optional ``:ss``.

    Impossible calendar times (``2024-02-30 03:04``), bare years, junk and empty
    text become NULL. Seconds are kept; no time zone is applied.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(MINUTE_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text -> date, NULL when it is not a real day."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t.try_cast("date"))


def clean_column_name(name: str) -> str:
    """Remove every U+FEFF (byte-order mark) and trim surrounding white space."""
    return name.replace("\ufeff", "").strip()
