"""Small column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so both count as one notion of "missing"."""
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def safe_ratio(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when the denominator is 0 or null."""
    r = F.try_divide(col_(num).cast("double"), col_(den).cast("double"))
    return r if default is None else F.coalesce(r, F.lit(float(default)))
