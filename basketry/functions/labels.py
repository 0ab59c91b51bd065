"""Normalised labels used as grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a missing or unmatched product category. The text '#N/A' that the
# catalogue itself holds is a real category and is left alone.
UNKNOWN_CATEGORY = "Unknown"

# Age bands: (lowest age, highest age, label); ages outside 18-120 are unknown.
AGE_BANDS = (
    (18, 24, "18-24"),
    (25, 34, "25-34"),
    (35, 44, "35-44"),
    (45, 54, "45-54"),
    (55, 64, "55-64"),
    (65, 120, "65+"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_or_unknown(c: Column | str = "category") -> Column:
    return F.coalesce(_col(c), F.lit(UNKNOWN_CATEGORY))


def status_key(c: Column | str = "order_status") -> Column:
    """Order status trimmed and lower-cased (NULL stays NULL)."""
    return F.lower(F.trim(_col(c)))


def country_code_key(c: Column | str = "country_code") -> Column:
    """Country code trimmed and upper-cased (NULL stays NULL)."""
    return F.upper(F.trim(_col(c)))


def gender_key(c: Column | str = "gender") -> Column:
    """Gender trimmed and lower-cased; f/m spelled out, NULL as 'unknown'."""
    g = F.lower(F.trim(_col(c)))
    return (F.when(g.isNull(), F.lit("unknown"))
            .when(g == "f", F.lit("female"))
            .when(g == "m", F.lit("male"))
            .otherwise(g))


def age_band(c: Column | str = "age") -> Column:
    a = _col(c)
    expr = None
    for low, high, label in AGE_BANDS:
        cond = a.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("unknown"))
