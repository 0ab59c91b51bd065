"""Exact money arithmetic and half-up rounding.

Prices and freight arrive as doubles holding two-decimal amounts. They are
summed as ``decimal(18,2)`` so totals are exact whatever the grouping or the
partitioning, and rounded only at the end. Means are rounded with integer
arithmetic so no intermediate rounding step can flip a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A two-decimal amount as an exact decimal (NULL stays NULL)."""
    return _col(c).try_cast(MONEY)


def line_revenue(price: Column | str = "price", freight: Column | str = "freight") -> Column:
    """Price plus freight of one line; NULL when either part is NULL."""
    return money(price) + money(freight)


def rounded_money(total: Column | str) -> Column:
    """An exact money total rounded half away from zero to cents, as a double."""
    return F.round(_col(total), 2).cast("double")


def rounded_mean(total: Column | str, count: Column | str, places: int) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals.

    ``total`` must be exact (an integer or a decimal with at most ``places``
    decimals). The quotient is formed in integer units of the last place:
    ``floor((2|u| + n) / 2n)`` with ``u = total * 10^places``, then the sign is
    restored. NULL when ``count`` is 0 or ``total`` is NULL.
    """
    t, n = _col(total), _col(count).cast("long")
    units = (t * F.lit(10 ** places)).cast("decimal(38,0)").cast("long")
    mag = F.abs(units) * 2 + n
    q = (mag - F.pmod(mag, n * 2)) / (n * 2)
    signed = F.when(units < 0, -q).otherwise(q)
    return F.when(n > 0, signed / F.lit(float(10 ** places)))
