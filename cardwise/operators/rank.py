"""Global positions and prefix sums without a single-partition exchange.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Instead the rows are range-partitioned on the order keys, sorted inside each
partition, numbered locally, and frozen with a reliable checkpoint (the range
boundaries come from sampling, so the numbering must not be recomputed from a
different sample). Per-partition counts and sums form a table with one row per
partition; its running totals are broadcast back and added to the local
numbers. Work per row is O(1) after one shuffle; the only collected object is
the per-partition table, bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.session import checkpoint_root

_PID = "_rk_pid"
_IDX = "_rk_idx"


def range_partitions(spark) -> int:
    """Number of range partitions for a global order: the session's shuffle
    partition count (size it to the data, about 128 MB per partition), at
    least four per core. Adaptive execution merges partitions that turn out
    small; ``cardwise.rank.partitions`` overrides the choice."""
    explicit = spark.conf.get("cardwise.rank.partitions", None)
    if explicit:
        return int(explicit)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def _order_exprs(order_cols: Sequence[str | Column], descending: bool) -> list[Column]:
    exprs = []
    for c in order_cols:
        col = F.col(c) if isinstance(c, str) else c
        exprs.append(col.desc_nulls_last() if descending else col.asc_nulls_first())
    return exprs


def ordered_positions(df: DataFrame, order_cols: Sequence[str | Column], *,
                      sum_cols: Sequence[str] = (), prev_cols: Sequence[str] = (), descending: bool = False,
                      position_col: str = "position", total_col: str | None = None,
                      num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based global ``position`` in the given order, plus inclusive
    running sums ``cum_<c>`` for each column in ``sum_cols``; with
    ``total_col`` also the total row count on every row.

    The order keys should identify rows uniquely (add a key column as the
    last tiebreak); equal keys get distinct but arbitrary positions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = num_partitions or range_partitions(spark)
    order = _order_exprs(order_cols, descending)
    local = (df.repartitionByRange(n_parts, *order)
             .sortWithinPartitions(*order)
             .withColumn(_PID, F.spark_partition_id())
             .withColumn(_IDX, F.monotonically_increasing_id() - F.col(_PID).cast("long") * F.lit(1 << 33)))
    if sum_cols or prev_cols:
        w = Window.partitionBy(_PID).orderBy(_IDX)
        running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for c in sum_cols:
            local = local.withColumn(f"_rk_local_{c}", F.sum(F.col(c)).over(running))
        for c in prev_cols:
            local = local.withColumn(f"_rk_lag_{c}", F.lag(F.col(c)).over(w))
    # Cache while checkpointing: writing the checkpoint is a second pass over
    # the sorted partitions, which then reads the cache instead of sorting again.
    local = local.persist(StorageLevel.MEMORY_AND_DISK)
    frozen = local.checkpoint(eager=True)
    local.unpersist()
    local = frozen

    stats = local.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rk_n"),
                                    *[F.sum(F.col(c)).alias(f"_rk_s_{c}") for c in sum_cols],
                                    *[F.max_by(F.col(c), F.col(_IDX)).alias(f"_rk_last_{c}") for c in prev_cols])
    # Running totals over the per-partition table (one row per partition).
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = stats.select(
        _PID,
        F.sum("_rk_n").over(everything).alias("_rk_total"),
        *[F.sum(f"_rk_s_{c}").over(everything).alias(f"total_{c}") for c in sum_cols],
        F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_off"),
        *[F.coalesce(F.sum(f"_rk_s_{c}").over(before), F.lit(0)).alias(f"_rk_off_{c}") for c in sum_cols],
        *[F.lag(f"_rk_last_{c}").over(Window.orderBy(_PID)).alias(f"_rk_before_{c}") for c in prev_cols],
    )
    out = local.join(F.broadcast(offsets), _PID)
    # Grand totals of the summed columns ride along as ``total_<c>``.
    out = out.withColumn(position_col, F.col("_rk_off") + F.col(_IDX))
    if total_col:
        out = out.withColumn(total_col, F.col("_rk_total"))
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_rk_off_{c}") + F.col(f"_rk_local_{c}"))
    for c in prev_cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col(_IDX) == 0, F.col(f"_rk_before_{c}")).otherwise(F.col(f"_rk_lag_{c}")))
    drop = ([_PID, _IDX, "_rk_off", "_rk_total"] + [f"_rk_off_{c}" for c in sum_cols] + [f"_rk_local_{c}" for c in sum_cols]
            + [f"_rk_lag_{c}" for c in prev_cols] + [f"_rk_before_{c}" for c in prev_cols])
    return out.drop(*drop)


def grouped_exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                            group_cols: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For m values v_0..v_{m-1} (nulls and NaN skipped) and fraction q the
    result is v_lo + (h - lo) * (v_hi - v_lo) with h = (m-1)q. Values are
    first collapsed to a (group, value, count) histogram (map-side combined,
    so a hot value costs one row per task), ranked with prefix sums, and the
    order statistics are picked by rank range. Output: one row per group with
    one column per probability (``names`` or ``q_<i>``) and ``n``.
    """
    names = list(names or [f"q_{i}" for i in range(len(probs))])
    gcols = list(group_cols)
    keep = list(gcols)
    if not gcols:
        df = df.withColumn("_g", F.lit(0))
        gcols = ["_g"]
    v = F.col(value_col).cast("double")
    clean = df.select(*gcols, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    hist = clean.groupBy(*gcols, "_v").agg(F.count(F.lit(1)).alias("_w"))
    ranked = ordered_positions(hist, [*gcols, "_v"], sum_cols=["_w"])
    totals = ranked.groupBy(*gcols).agg(F.sum("_w").alias("_m"))  # the ranked table is stored, the histogram is not
    # One row per group: running totals give each group's first global rank.
    before = Window.orderBy(*gcols).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_base", F.coalesce(F.sum("_m").over(before), F.lit(0)))
    joined = ranked.join(F.broadcast(totals), gcols)
    # Ranks (0-based, inside the group) covered by this histogram row.
    joined = (joined.withColumn("_end", F.col("cum__w") - F.col("_base") - 1)
              .withColumn("_start", F.col("_end") - F.col("_w") + 1))
    picks = []
    conds = []
    for name, q in zip(names, probs):
        h = (F.col("_m") - 1).cast("double") * F.lit(float(q))
        lo, hi = F.floor(h), F.ceil(h)
        hit_lo = (F.col("_start") <= lo) & (lo <= F.col("_end"))
        hit_hi = (F.col("_start") <= hi) & (hi <= F.col("_end"))
        conds += [hit_lo, hit_hi]
        picks += [F.max(F.when(hit_lo, F.col("_v"))).alias(f"_lo_{name}"),
                  F.max(F.when(hit_hi, F.col("_v"))).alias(f"_hi_{name}"),
                  F.max(h - lo).alias(f"_fr_{name}")]
    any_hit = conds[0]
    for c in conds[1:]:
        any_hit = any_hit | c
    small = joined.where(any_hit).groupBy(*gcols).agg(F.max("_m").alias("n"), *picks)
    out = [*keep, "n"]
    cols = [F.col(c) for c in out]
    for name in names:
        lo_v, hi_v, fr = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_fr_{name}")
        cols.append((lo_v + fr * (hi_v - lo_v)).alias(name))
    return small.select(*cols)
