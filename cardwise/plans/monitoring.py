"""Monitoring jobs: prediction and alert stores, feeds, decision-rate alerts,
dashboard numbers, request rates and drift between time splits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import monitoring
from cardwise.operators.store import latest_by_key, newest
from cardwise.plans.inputs import joined, labelled_scores, prediction_store, tables, time_cuts
from cardwise.session import scratch_path
from cardwise.sources.sinks import write_report_json

FEED_LIMIT = 100
RATE_WINDOW = 500


def prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction store after applying the decision log as insert-or-replace."""
    cols = ["event_id", "transaction_id", "scored_at", "model_version", "fraud_probability", "calibrated_probability",
            "conformal_prediction_set", "uncertainty", "decision", "latency_ms", "batch_id"]
    return prediction_store(spark, data_dir, cols).select(*cols)


def alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tables(spark, data_dir, "alert_log")[0]
    return latest_by_key(log, ["alert_id"], ["created_at"])


def alert_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert store after applying the alert log as insert-or-replace."""
    return alert_store(spark, data_dir)


def _clamp(limit: int, low: int = 1, high: int = 500) -> int:
    return max(low, min(high, int(limit)))


def prediction_feed(spark: SparkSession, data_dir: str, limit: int = FEED_LIMIT) -> DataFrame:
    """The newest stored predictions (limit clamped to 1..500)."""
    store = prediction_store(spark, data_dir, ["transaction_id", "decision", "calibrated_probability", "latency_ms"])
    top = newest(store, [F.col("scored_at").desc(), F.col("event_id").desc()], _clamp(limit))
    return top.select("position", "event_id", "transaction_id", "scored_at", "decision", "calibrated_probability", "latency_ms")


def alert_feed(spark: SparkSession, data_dir: str, limit: int = FEED_LIMIT) -> DataFrame:
    """The newest stored alerts."""
    top = newest(alert_store(spark, data_dir), [F.col("created_at").desc(), F.col("alert_id").desc()], _clamp(limit))
    return top.select("position", "alert_id", "created_at", "severity", "alert_type")


def _latest(spark: SparkSession, data_dir: str, limit: int) -> DataFrame:
    store = prediction_store(spark, data_dir, ["decision", "latency_ms"])
    return newest(store, [F.col("scored_at").desc(), F.col("event_id").desc()], limit, position_col=None)


def decision_rates(spark: SparkSession, data_dir: str, limit: int = RATE_WINDOW) -> DataFrame:
    """Share of each decision among the newest stored predictions."""
    return monitoring.decision_rates(_latest(spark, data_dir, limit))


def review_rate_alert(spark: SparkSession, data_dir: str, reference_review_rate: float = 0.10,
                      threshold_multiplier: float = 2.0, limit: int = RATE_WINDOW) -> DataFrame:
    """Warning alert when the current review rate reaches reference x multiplier."""
    return monitoring.review_rate_alert(_latest(spark, data_dir, limit), reference_review_rate, threshold_multiplier)


def kpi_strip(spark: SparkSession, data_dir: str, limit: int = FEED_LIMIT) -> DataFrame:
    """Dashboard percentages and p95 latency over the newest predictions."""
    return monitoring.kpi_strip(_latest(spark, data_dir, _clamp(limit)))


def conformal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: share of stored predictions whose set holds the true label."""
    s = labelled_scores(spark, data_dir, columns=["model_version", "conformal_prediction_set"])
    label = F.when(F.col("y") == 1, F.lit("fraud")).otherwise(F.lit("legit"))
    return s.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.array_contains("conformal_prediction_set", label), 1).otherwise(0)).cast("long").alias("covered"),
        F.avg(F.size("conformal_prediction_set")).alias("mean_set_size")).select(
        "model_version", "rows", "covered", (F.col("covered") / F.col("rows")).alias("coverage"), "mean_set_size")


def prediction_set_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of prediction-set sizes by model version and decision."""
    store = prediction_store(spark, data_dir, ["model_version", "decision", "conformal_prediction_set"])
    per = store.groupBy("model_version", "decision", F.size("conformal_prediction_set").cast("int").alias("set_size")).agg(
        F.count(F.lit(1)).alias("rows"))
    from pyspark.sql import Window
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("model_version")))


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests per second over trailing five-minute windows."""
    log = tables(spark, data_dir, "decision_log")[0]
    return monitoring.request_rate(log.select("scored_at"))


def latency_histogram_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram-estimated p95 latency per five-minute window."""
    log = tables(spark, data_dir, "decision_log")[0]
    return monitoring.latency_histogram_p95(log.select("scored_at", "latency_ms"))


def _reference_current(spark: SparkSession, data_dir: str) -> DataFrame:
    cuts = time_cuts(spark, data_dir)
    side = F.when(cuts.split() == "validation", "reference").otherwise("current")
    return joined(spark, data_dir).where(cuts.split().isin("validation", "replay")).withColumn("_side", side)


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation (reference) vs replay (current) means of numeric columns."""
    both = _reference_current(spark, data_dir)
    cols = [c for c in monitoring.numeric_columns(both) if c != "_side"]
    return monitoring.numeric_drift(both, "_side", columns=cols).drop("_pos")


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation vs replay category union and total variation distance."""
    both = _reference_current(spark, data_dir)
    cols = [c for c in monitoring.non_numeric_columns(both) if c != "_side"]
    return monitoring.categorical_drift(both, "_side", columns=cols).drop("_pos")


def monitoring_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Drift report rows (section, column_name, metric, value), also as JSON."""
    both = _reference_current(spark, data_dir).persist()  # four sections read it
    cols = [c for c in both.columns if c != "_side"]
    num = [c for c in monitoring.numeric_columns(both) if c != "_side"]
    text = [c for c in monitoring.non_numeric_columns(both) if c != "_side"]
    rows = both.groupBy("_side").agg(F.count(F.lit(1)).alias("n"))
    sides = both.sparkSession.createDataFrame([("reference",), ("current",)], "_side string")
    rows = sides.join(rows, "_side", "left").select(
        F.lit("rows").alias("section"), F.lit(None).cast("string").alias("column_name"),
        F.concat(F.col("_side"), F.lit("_rows")).alias("metric"), F.coalesce("n", F.lit(0)).cast("double").alias("value"))
    miss = monitoring.side_missingness(both.select("_side", *cols), "_side").select(
        F.lit("missingness").alias("section"), "column_name", F.col("_side").alias("metric"), F.col("rate").alias("value"))
    nd = monitoring.numeric_drift(both, "_side", columns=num)
    nd_rows = nd.select(F.lit("numeric_drift").alias("section"), "column_name", F.explode(F.array(
        F.struct(F.lit("reference_mean").alias("metric"), F.col("reference_mean").alias("value")),
        F.struct(F.lit("current_mean").alias("metric"), F.col("current_mean").alias("value")),
        F.struct(F.lit("mean_difference").alias("metric"), F.col("mean_difference").alias("value")))).alias("m")).select(
        "section", "column_name", "m.metric", "m.value")
    cd = monitoring.categorical_drift(both, "_side", columns=text).select(
        F.lit("categorical_drift").alias("section"), "column_name", F.lit("total_variation_distance").alias("metric"),
        F.col("total_variation_distance").alias("value"))
    report = rows.unionByName(miss).unionByName(nd_rows).unionByName(cd)
    path = os.path.join(output_dir or scratch_path(spark, "monitoring"), "monitoring_report")
    write_report_json(report, path)
    both.unpersist()
    return spark.read.schema(report.schema).json(path)
