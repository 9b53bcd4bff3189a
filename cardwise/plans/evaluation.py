"""Evaluation jobs over logged decisions joined with the true labels.

S = the prediction store (per event_id the decision_log row with the
greatest (batch_id, scored_at)) inner-joined to card_txn on
transaction_id = TransactionID; y = isFraud.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import metrics
from cardwise.plans.inputs import labelled_scores
from cardwise.session import scratch_path
from cardwise.sources.sinks import write_report_json


SCORE_COLUMNS = ["fraud_probability", "calibrated_probability", "decision", "model_version"]


def _s(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return labelled_scores(spark, data_dir, extra, columns=SCORE_COLUMNS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of logged raw scores (ties count half)."""
    return metrics.roc_auc(_s(spark, data_dir).select(F.col("fraud_probability").alias("p"), "y"))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise average precision of logged raw scores."""
    return metrics.average_precision(_s(spark, data_dir).select(F.col("fraud_probability").alias("p"), "y"))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision/recall at every distinct logged raw score plus (1, 0)."""
    return metrics.pr_curve(_s(spark, data_dir).select(F.col("fraud_probability").alias("p"), "y"))


def recall_at_min_precision(spark: SparkSession, data_dir: str, min_precision: float = 0.5) -> DataFrame:
    """Highest recall among curve points with precision >= min_precision."""
    curve = pr_curve(spark, data_dir)
    best = curve.where(F.col("precision") >= F.lit(min_precision)).agg(F.max("recall").alias("recall"))
    return best.select(F.lit(float(min_precision)).alias("min_precision"), F.coalesce("recall", F.lit(0.0)).alias("recall"))


def precision_at_recall(spark: SparkSession, data_dir: str, min_recall: float = 0.5) -> DataFrame:
    """Highest precision among curve points with recall >= min_recall, with
    the smallest threshold achieving it."""
    curve = pr_curve(spark, data_dir).where(F.col("recall") >= F.lit(min_recall))
    best = curve.agg(F.max("precision").alias("precision"))
    at = curve.join(best, "precision").agg(F.min("threshold").alias("threshold"), F.max("precision").alias("precision"))
    one = spark.range(1).select(F.lit(float(min_recall)).alias("min_recall"))
    return _left_one(one, at).select("min_recall", F.coalesce("precision", F.lit(0.0)).alias("precision"), "threshold")


def _left_one(one: DataFrame, other: DataFrame) -> DataFrame:
    return one.withColumn("_k", F.lit(1)).join(other.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of logged raw and calibrated probabilities."""
    s = _s(spark, data_dir)
    return s.agg(F.count(F.lit(1)).alias("rows"), metrics.brier(F.col("fraud_probability"), F.col("y")).alias("brier_raw"),
                 metrics.brier(F.col("calibrated_probability"), F.col("y")).alias("brier_calibrated"))


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected calibration error of logged calibrated probabilities, 10 bins."""
    return metrics.expected_calibration_error(_s(spark, data_dir), "calibrated_probability", "y")


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability table of logged calibrated probabilities."""
    return metrics.calibration_curve(_s(spark, data_dir), "calibrated_probability", "y")


def calibration_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw vs calibrated Brier score and ECE; also written as JSON."""
    s = _s(spark, data_dir).select("fraud_probability", "calibrated_probability", "y")
    base = s.agg(F.count(F.lit(1)).alias("rows"), metrics.brier(F.col("fraud_probability"), F.col("y")).alias("brier_raw"),
                 metrics.brier(F.col("calibrated_probability"), F.col("y")).alias("brier_calibrated"))
    ece_raw = metrics.expected_calibration_error(s, "fraud_probability", "y").select(F.col("ece").alias("ece_raw"))
    ece_cal = metrics.expected_calibration_error(s, "calibrated_probability", "y").select(F.col("ece").alias("ece_calibrated"))
    out = _left_one(_left_one(base, ece_raw), ece_cal)
    path = os.path.join(output_dir or scratch_path(spark, "calibration"), "calibration_summary")
    write_report_json(out, path)
    return spark.read.schema(out.schema).json(path)


def decision_thresholds_report(spark: SparkSession, data_dir: str, approve: float = 0.2, block: float = 0.8) -> DataFrame:
    """Counts, rates, precision/recall and utility at one threshold pair."""
    s = _s(spark, data_dir).select(F.col("calibrated_probability").alias("p"), "y")
    return metrics.decision_report(s, approve=approve, block=block)


def expected_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net value of the logged decisions per model version."""
    return metrics.logged_utility(_s(spark, data_dir), "decision", "y", ["model_version"]).select(
        "model_version", "rows", "utility")


def threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every approve/block pair of the default grid, ranked by utility."""
    s = _s(spark, data_dir).select(F.col("calibrated_probability").alias("p"), "y")
    return metrics.threshold_grid(s).select("rank", "approve_threshold", "block_threshold", "block_count", "review_rate",
                                            "block_precision", "block_recall", "false_block_rate", "expected_utility")


def constrained_thresholds(spark: SparkSession, data_dir: str, max_false_block_rate: float | None = 0.02,
                           max_review_rate: float | None = 0.30, min_block_precision: float | None = 0.20) -> DataFrame:
    """The best-ranked pair meeting false-block, review-rate and precision limits."""
    s = _s(spark, data_dir).select(F.col("calibrated_probability").alias("p"), "y")
    ranked = metrics.threshold_grid(s)
    return metrics.constrained_pick(ranked, max_false_block_rate, max_review_rate, min_block_precision).select(
        "rank", "approve_threshold", "block_threshold", "false_block_rate", "review_rate", "block_precision",
        "expected_utility")


def threshold_report(scores: DataFrame, score_type: str, ranked: DataFrame, costs: dict, limits: dict) -> DataFrame:
    """One row for a JSON report: what was judged and how, the best pair, and the best within the limits."""
    pair = F.struct(*(c for c in ranked.columns if c != "n"))
    best = ranked.where("rank = 1").select(F.lit(1).alias("_k"), pair.alias("best"))
    within = metrics.constrained_pick(ranked, **limits).select(F.lit(1).alias("_k"), pair.alias("best_constrained"))
    base = scores.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("y").cast("double")).alias("base_rate")).withColumn("_k", F.lit(1))
    fixed = [F.lit(score_type).alias("score_type"), F.struct(*(F.lit(float(v)).alias(k) for k, v in costs.items())).alias("costs"),
             F.struct(*(F.lit(v).cast("double").alias(k) for k, v in limits.items())).alias("limits")]
    return base.join(best, "_k", "left").join(within, "_k", "left").select(*fixed, "rows", "base_rate", "best", "best_constrained")


LIMITS = {"max_false_block_rate": 0.02, "max_review_rate": 0.30, "min_block_precision": 0.20}


def threshold_analysis(spark: SparkSession, data_dir: str, top_k: int = 10, output_dir: str | None = None) -> DataFrame:
    """Top pairs of the threshold grid by utility; a JSON report beside them
    holds base rate, costs, limits, and the best pair with and without limits."""
    s = _s(spark, data_dir).select(F.col("calibrated_probability").alias("p"), "y")
    ranked = metrics.threshold_grid(s)
    top = ranked.where(F.col("rank") <= top_k).select(
        "rank", "approve_threshold", "block_threshold", F.col("expected_utility").alias("utility"), "block_precision",
        "block_recall", "false_block_rate", "review_rate")
    root = output_dir or scratch_path(spark, "thresholds")
    write_report_json(threshold_report(s, "calibrated", ranked, metrics.DEFAULT_COSTS, LIMITS), os.path.join(root, "threshold_report"))
    write_report_json(top, os.path.join(root, "top_thresholds"))
    return spark.read.schema(top.schema).json(os.path.join(root, "top_thresholds"))


def per_product_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best grid pair by utility for each product code."""
    s = _s(spark, data_dir, ["ProductCD"]).select("ProductCD", F.col("calibrated_probability").alias("p"), "y")
    ranked = metrics.threshold_grid(s, group_cols=["ProductCD"])
    return ranked.where(F.col("rank") == 1).select(
        "ProductCD", F.col("n").alias("rows"), "approve_threshold", "block_threshold", "expected_utility",
        "block_precision", "block_recall", "false_block_rate")
