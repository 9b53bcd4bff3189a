"""Keyed stores kept as append logs: insert-or-replace, newest rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(log: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Apply an append log as insert-or-replace: per key the row with the
    greatest ``order`` tuple (all columns of that row). Identical copies
    collapse; applying the same log twice gives the same result.

    ``max_by`` is a partial aggregate, so a key that holds a large share of
    the log is reduced inside each map task before the shuffle.
    """
    cols = [c for c in log.columns]
    others = [c for c in cols if c not in keys]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]),
                                             F.struct(*[F.col(c) for c in order])).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def newest(df: DataFrame, order: Sequence, limit: int, position_col: str | None = "position") -> DataFrame:
    """The ``limit`` first rows in ``order`` with a 1-based position. Uses a
    top-k (take ordered) plan: each task keeps ``limit`` rows, so only
    ``limit`` x tasks rows move."""
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(limit)
    if position_col is None:
        return top
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
