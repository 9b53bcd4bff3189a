"""Ranking, probability and decision metrics computed exactly at scale.

Score-based metrics first collapse rows to a (score, positives, negatives)
histogram, which map-side combining keeps small per task; curves then use
distributed prefix sums over the distinct scores. Decision metrics for a
whole threshold grid are conditional counts of a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.common import safe_ratio
from cardwise.operators.rank import ordered_positions

DEFAULT_APPROVE_GRID = (0.01, 0.02, 0.05, 0.10, 0.20)
DEFAULT_BLOCK_GRID = (0.50, 0.60, 0.70, 0.80, 0.90)
DEFAULT_COSTS = {"fraud_loss": 100.0, "review_cost": 5.0, "false_block_cost": 25.0}


def score_histogram(df: DataFrame, score: str, label: str) -> DataFrame:
    """(score, pos, neg) per distinct score."""
    y = F.col(label)
    return df.groupBy(F.col(score).alias("score")).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(y == 1, 0).otherwise(1)).cast("long").alias("neg"))


def _descending_curve(df: DataFrame, score: str, label: str) -> DataFrame:
    """Distinct scores from high to low with tp/fp = rows at or above."""
    hist = score_histogram(df, score, label)
    ranked = ordered_positions(hist, ["score"], sum_cols=["pos", "neg"], descending=True)
    return ranked.select("score", "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
                         F.col("total_pos").alias("P"), F.col("total_neg").alias("N"))


def pr_curve(df: DataFrame, score: str = "p", label: str = "y") -> DataFrame:
    """Precision and recall at every distinct score t (rows with score >= t),
    plus the closing point (threshold null, precision 1, recall 0)."""
    curve = _descending_curve(df, score, label)
    points = curve.select(
        F.col("score").alias("threshold"), F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")), F.lit(1.0)).alias("recall"))
    closing = df.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(closing)


def roc_auc(df: DataFrame, score: str = "p", label: str = "y") -> DataFrame:
    """positives, negatives, and the probability that a fraud outscores a
    legit row (ties count half); null when either class is empty."""
    curve = _descending_curve(df, score, label)
    # Legit rows strictly below score s: N - fp(s).
    contrib = curve.select(
        (F.col("pos").cast("double") * ((F.col("N") - F.col("fp")).cast("double") + F.lit(0.5) * F.col("neg"))).alias("c"))
    totals = df.agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("positives"),
                    F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("negatives"))
    area = contrib.agg(F.sum("c").alias("c"))
    both = totals.withColumn("_one", F.lit(1)).join(area.withColumn("_one", F.lit(1)), "_one")
    return both.select(F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                       F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"),
                       F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                              F.col("c") / (F.col("positives") * F.col("negatives")).cast("double")).alias("roc_auc"))


def average_precision(df: DataFrame, score: str = "p", label: str = "y") -> DataFrame:
    """sum over distinct scores (high to low) of (R_k - R_{k-1}) * P_k; null
    without frauds. No interpolation."""
    curve = _descending_curve(df, score, label)
    terms = curve.select((F.col("pos").cast("double") / F.col("P").cast("double")
                          * (F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double"))).alias("t"),
                         F.col("P"))
    agg = terms.agg(F.sum("t").alias("ap"), F.max("P").alias("P"))
    return agg.select(F.when(F.col("P") > 0, F.col("ap")).alias("average_precision"))


def brier(p: Column, y: Column) -> Column:
    return F.avg(F.pow(p.cast("double") - y.cast("double"), 2))


def score_quality(df: DataFrame, groups: Sequence[str], score: str = "p", label: str = "y") -> DataFrame:
    """``roc_auc``, ``average_precision`` and ``brier`` of each group, as the
    functions above define them, from one global order of all scores."""
    y, off = F.col(label), F.pow(F.col(score).cast("double") - F.col(label).cast("double"), 2)
    hist = df.groupBy(*groups, F.col(score).alias("score")).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("pos"), F.sum(F.when(y == 1, 0).otherwise(1)).cast("long").alias("neg"),
        F.sum(off).alias("off"), F.count(off).alias("known")).persist()  # finding the ranges of the order is a pass of its own
    ranked = ordered_positions(hist, [*groups, "score"], sum_cols=["pos", "neg"], descending=True)
    hist.unpersist()
    # The running sums go on from group to group; what came before a group is taken off.
    totals = ranked.groupBy(*groups).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("off").alias("all_off"), F.sum("known").alias("all_known"),
        F.min(F.col("cum_pos") - F.col("pos")).alias("pos_before"), F.min(F.col("cum_neg") - F.col("neg")).alias("neg_before"))
    tp, fp, pos = F.col("cum_pos") - F.col("pos_before"), F.col("cum_neg") - F.col("neg_before"), F.col("pos").cast("double")
    sums = ranked.join(F.broadcast(totals), list(groups)).groupBy(*groups, "P", "N", "all_off", "all_known").agg(
        F.sum(pos * ((F.col("N") - fp).cast("double") + F.lit(0.5) * F.col("neg"))).alias("area"),
        F.sum(pos * tp.cast("double") / (tp + fp).cast("double")).alias("precisions"))
    return sums.select(*groups, F.try_divide("area", F.col("P").cast("double") * F.col("N")).alias("roc_auc"),
                       F.try_divide("precisions", F.col("P").cast("double")).alias("average_precision"),
                       F.try_divide("all_off", F.col("all_known").cast("double")).alias("brier"))


ECE_EDGES = [float(x) for x in np.linspace(0.0, 1.0, 11)]


def probability_bin(q: Column, edges: Sequence[float] = ECE_EDGES) -> Column:
    """Equal-width bin of a probability: e_k <= q < e_{k+1}, the last bin
    closed at 1.0; null outside [0, 1] (and for NaN)."""
    last = len(edges) - 2
    expr = F.when((q >= F.lit(edges[last])) & (q <= F.lit(edges[-1])) & ~F.isnan(q), F.lit(last))
    for k in range(last - 1, -1, -1):
        expr = expr.when((q >= F.lit(edges[k])) & (q < F.lit(edges[k + 1])), F.lit(k))
    return expr


def calibration_curve(df: DataFrame, q: str, y: str, edges: Sequence[float] = ECE_EDGES) -> DataFrame:
    """Per non-empty bin: rows, mean predicted, observed rate."""
    binned = df.select(probability_bin(F.col(q), edges).alias("bin"), F.col(q).alias("q"), F.col(y).alias("y"))
    return (binned.where(F.col("bin").isNotNull()).groupBy("bin")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("q").alias("mean_predicted"), F.avg("y").alias("observed_rate"))
            .select(F.col("bin").cast("int"), "rows", "mean_predicted", "observed_rate"))


def expected_calibration_error(df: DataFrame, q: str, y: str, edges: Sequence[float] = ECE_EDGES) -> DataFrame:
    """One row: ece = sum over bins (rows/N) * |mean y - mean q|, N = all rows
    (rows outside every bin only count in N); 0 when there are no rows."""
    binned = df.select(probability_bin(F.col(q), edges).alias("bin"), F.col(q).alias("q"), F.col(y).alias("y"))
    per_bin = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("q").alias("mq"), F.avg("y").alias("my"))
    return per_bin.agg(
        F.coalesce(F.sum(F.when(F.col("bin").isNotNull(), F.col("n") * F.abs(F.col("my") - F.col("mq")))), F.lit(0.0)).alias("_s"),
        F.sum("n").alias("_N")).select(
        F.lit(len(edges) - 1).alias("n_bins"),
        F.coalesce(F.try_divide(F.col("_s"), F.col("_N").cast("double")), F.lit(0.0)).alias("ece"))


def _valid_prob(p: Column) -> Column:
    return p.isNotNull() & ~F.isnan(p)


def grid_counts(df: DataFrame, p: str, y: str, approve_grid: Sequence[float], block_grid: Sequence[float],
                group_cols: Sequence[str] = ()) -> DataFrame:
    """One aggregation pass: totals and, per threshold value, the frauds and
    legits that would be approved (p <= a) or blocked (p >= b). NaN or
    missing probabilities are neither (they end up reviewed)."""
    pc, yc = F.col(p), F.col(y)
    fraud = yc == 1
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.when(fraud, 1).otherwise(0)).alias("frauds")]
    for i, a in enumerate(approve_grid):
        ok = _valid_prob(pc) & (pc <= F.lit(float(a)))
        aggs += [F.sum(F.when(ok & fraud, 1).otherwise(0)).alias(f"af{i}"),
                 F.sum(F.when(ok & ~fraud, 1).otherwise(0)).alias(f"al{i}")]
    for j, b in enumerate(block_grid):
        ok = _valid_prob(pc) & (pc >= F.lit(float(b)))
        aggs += [F.sum(F.when(ok & fraud, 1).otherwise(0)).alias(f"bf{j}"),
                 F.sum(F.when(ok & ~fraud, 1).otherwise(0)).alias(f"bl{j}")]
    return df.groupBy(*group_cols).agg(*aggs)


def _pair_measures(af: Column, al: Column, bf: Column, bl: Column, approve: Column, block: Column,
                   costs: dict) -> list[Column]:
    """Decision measures of one (approve, block) pair from the per-threshold
    counts of frauds/legits approved (p <= a) and blocked (p >= b)."""
    n, frauds = F.col("n").cast("double"), F.col("frauds").cast("double")
    legit = n - frauds
    af, al, bf, bl = af.cast("double"), al.cast("double"), bf.cast("double"), bl.cast("double")
    approved, blocked = af + al, bf + bl
    reviewed = n - approved - blocked
    reviewed_fraud = frauds - af - bf

    def ratio(x, d):
        return F.coalesce(F.try_divide(x, d), F.lit(0.0))

    utility = (F.lit(costs["fraud_loss"]) * bf - F.lit(costs["false_block_cost"]) * bl
               - F.lit(costs["review_cost"]) * reviewed)
    return [
        approve.alias("approve_threshold"), block.alias("block_threshold"),
        approved.cast("long").alias("approve_count"), reviewed.cast("long").alias("review_count"),
        blocked.cast("long").alias("block_count"),
        ratio(approved, n).alias("approve_rate"), ratio(reviewed, n).alias("review_rate"), ratio(blocked, n).alias("block_rate"),
        ratio(bf, blocked).alias("block_precision"), ratio(bf, frauds).alias("block_recall"),
        ratio(reviewed_fraud, frauds).alias("review_fraud_capture_rate"), ratio(af, approved).alias("approval_fraud_rate"),
        ratio(bl, legit).alias("false_block_rate"), utility.alias("expected_utility")]


def threshold_grid(df: DataFrame, p: str = "p", y: str = "y", approve_grid: Sequence[float] = DEFAULT_APPROVE_GRID,
                   block_grid: Sequence[float] = DEFAULT_BLOCK_GRID, costs: dict | None = None,
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """Decision measures for every (approve, block) pair with approve < block,
    ranked by utility desc, block recall desc, false-block rate asc, then grid
    order. The data is read once; pairs are derived from per-threshold counts
    (the counts travel as arrays, so the measures are written once, not once
    per pair)."""
    costs = {**DEFAULT_COSTS, **(costs or {})}
    counts = grid_counts(df, p, y, approve_grid, block_grid, group_cols)
    pairs = [(i, a, j, b) for i, a in enumerate(approve_grid) for j, b in enumerate(block_grid) if a < b]
    if not pairs:
        raise ValueError("the grid has no pair with approve < block")
    arrays = counts.select(
        *group_cols, "n", "frauds",
        F.array(*[F.col(f"af{i}") for i in range(len(approve_grid))]).alias("_af"),
        F.array(*[F.col(f"al{i}") for i in range(len(approve_grid))]).alias("_al"),
        F.array(*[F.col(f"bf{j}") for j in range(len(block_grid))]).alias("_bf"),
        F.array(*[F.col(f"bl{j}") for j in range(len(block_grid))]).alias("_bl"),
        F.explode(F.array(*[F.struct(F.lit(i + 1).alias("i"), F.lit(float(a)).alias("a"), F.lit(j + 1).alias("j"),
                                     F.lit(float(b)).alias("b")) for i, a, j, b in pairs])).alias("_pair"))
    i, j = F.col("_pair.i"), F.col("_pair.j")
    rows = arrays.select(*group_cols, "n", i.alias("a_idx"), j.alias("b_idx"), *_pair_measures(
        F.element_at("_af", i), F.element_at("_al", i), F.element_at("_bf", j), F.element_at("_bl", j),
        F.col("_pair.a"), F.col("_pair.b"), costs))
    order = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    w = order.orderBy(F.col("expected_utility").desc(), F.col("block_recall").desc(), F.col("false_block_rate").asc(),
                      F.col("a_idx").asc(), F.col("b_idx").asc())
    return rows.withColumn("rank", F.row_number().over(w).cast("int")).drop("a_idx", "b_idx")


def decision_report(df: DataFrame, p: str = "p", y: str = "y", approve: float = 0.2, block: float = 0.8,
                    costs: dict | None = None) -> DataFrame:
    """All measures of one threshold pair (approve must be below block)."""
    if approve >= block:
        raise ValueError("approve threshold must be below block threshold")
    costs = {**DEFAULT_COSTS, **(costs or {})}
    counts = grid_counts(df, p, y, [approve], [block])
    return counts.select(*_pair_measures(F.col("af0"), F.col("al0"), F.col("bf0"), F.col("bl0"), F.lit(float(approve)),
                                         F.lit(float(block)), costs)).drop("approve_threshold", "block_threshold")


def constrained_pick(ranked: DataFrame, max_false_block_rate: float | None = None, max_review_rate: float | None = None,
                     min_block_precision: float | None = None) -> DataFrame:
    """The best-ranked pair meeting every given limit (no row if none)."""
    cond = F.lit(True)
    if max_false_block_rate is not None:
        cond = cond & (F.col("false_block_rate") <= F.lit(float(max_false_block_rate)))
    if max_review_rate is not None:
        cond = cond & (F.col("review_rate") <= F.lit(float(max_review_rate)))
    if min_block_precision is not None:
        cond = cond & (F.col("block_precision") >= F.lit(float(min_block_precision)))
    return ranked.where(cond).orderBy("rank").limit(1)


def logged_utility(df: DataFrame, decision: str, y: str, group_cols: Sequence[str] = (), costs: dict | None = None) -> DataFrame:
    """Net value of logged decisions: +loss per blocked fraud, -false-block
    cost per blocked legit, -review cost per review, 0 for approvals."""
    costs = {**DEFAULT_COSTS, **(costs or {})}
    d, yc = F.col(decision), F.col(y)
    value = (F.when((d == "block") & (yc == 1), F.lit(costs["fraud_loss"]))
             .when(d == "block", -F.lit(costs["false_block_cost"]))
             .when(d == "review", -F.lit(costs["review_cost"])).otherwise(F.lit(0.0)))
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(value), F.lit(0.0)).alias("utility"))
