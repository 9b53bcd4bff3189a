"""Runs of events that follow each other closely.

A card may hold a third of all events, so its time is cut into slices that are searched
apart. Only runs near the edge of a slice can go on in the next one; a card has few of
those, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_GAPS = 36  # slices of six hours for a gap of ten minutes


def _numbered_runs(rows: DataFrame, group: list[str], start: str, end: str, gap: int) -> DataFrame:
    """Number the runs of each group: a new one begins more than ``gap`` after all earlier rows ended."""
    in_order = Window.partitionBy(*group).orderBy(start, end)
    before = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col(start) - before <= gap, 0).otherwise(1)
    return rows.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))


def bursts(events: DataFrame, key: str, at: str, amount: str, gap_seconds: int = 600) -> DataFrame:
    """Two or more events of one key that follow each other by at most ``gap_seconds``.

    Returns ``key, started_at, ended_at, events, amount``. Rows without a key or a time
    belong to no burst; rows at the same instant follow each other.
    """
    gap = gap_seconds * 1_000_000
    width = gap * SLICE_GAPS
    rows = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(key, F.unix_micros(at).alias("_at"), F.col(amount).alias("_amount"))
    rows = rows.withColumn("_slice", F.floor(F.col("_at") / F.lit(width)))

    def summed(runs: DataFrame, group: list[str], start: str, end: str, n: Column, total: str) -> DataFrame:
        return runs.groupBy(*group, "_run").agg(F.min(start).alias("_start"), F.max(end).alias("_end"), F.sum(n).alias("_n"), F.sum(total).alias("_sum"))

    runs = summed(_numbered_runs(rows, [key, "_slice"], "_at", "_at", gap), [key, "_slice"], "_at", "_at", F.lit(1), "_amount")
    reaches_out = (F.floor((F.col("_start") - gap) / F.lit(width)) < F.col("_slice")) | (F.floor((F.col("_end") + gap) / F.lit(width)) > F.col("_slice"))
    # A run within its slice is complete and stays alone; those at the edges of a key's slices meet.
    runs = runs.withColumn("_alone", F.when(~reaches_out, F.col("_start"))).where("_alone IS NULL OR _n > 1").drop("_run")
    whole = summed(_numbered_runs(runs, [key, "_alone"], "_start", "_end", gap), [key, "_alone"], "_start", "_end", F.col("_n"), "_sum")
    return whole.where("_n > 1").select(key, F.timestamp_micros("_start").alias("started_at"), F.timestamp_micros("_end").alias("ended_at"),
                                        F.col("_n").alias("events"), F.col("_sum").alias("amount"))
