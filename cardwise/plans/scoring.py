"""Feature and scoring jobs over the joined transaction table with the fixed
model terms, calibration knots and decision policies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.features import CATEGORICAL, NUMERIC_FEATURES, feature_columns, reason_codes as reason_expr
from cardwise.operators import scoring
from cardwise.operators.rank import grouped_exact_quantiles
from cardwise.plans.inputs import joined, tables, time_cuts
from cardwise.session import scratch_path
from cardwise.sources.sinks import write_partitioned

DEFAULT_MODEL = "risk-lr-2026.06.1"
DEFAULT_POLICY = "policy-v1"


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    j = joined(spark, data_dir)
    return j.select(*feature_columns(j, ["TransactionID"]))


def features16(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen model features of every joined transaction."""
    return features(spark, data_dir)


def _scored(spark: SparkSession, data_dir: str, model_version: str, base: DataFrame | None = None) -> DataFrame:
    j = base if base is not None else joined(spark, data_dir)
    terms = scoring.load_model_terms(tables(spark, data_dir, "model_terms")[0], model_version)
    feats = j.select(*feature_columns(j, ["TransactionID"]))
    return feats.withColumn("fraud_probability", scoring.logistic_probability(terms))


def batch_score(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL) -> DataFrame:
    """Fraud probability of every joined transaction under a fixed model."""
    return _scored(spark, data_dir, model_version).select("TransactionID", "fraud_probability")


def _calibrated(spark: SparkSession, data_dir: str, model_version: str, base: DataFrame | None = None) -> DataFrame:
    knots = scoring.load_knots(tables(spark, data_dir, "calibration_knots")[0], model_version)
    s = _scored(spark, data_dir, model_version, base)
    return s.withColumn("calibrated_probability", scoring.piecewise_linear(F.col("fraud_probability"), knots))


def isotonic_apply(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL) -> DataFrame:
    """Raw score mapped through the version's monotone calibration curve."""
    return _calibrated(spark, data_dir, model_version).select(
        "TransactionID", F.col("fraud_probability").alias("raw_score"), "calibrated_probability")


def _policy(spark: SparkSession, data_dir: str, version: str):
    rows = scoring.load_policies(tables(spark, data_dir, "decision_policies")[0], [version])
    if not rows:
        raise ValueError(f"no decision policy {version!r}")
    return rows[0]


def conformal_sets(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL,
                   policy_version: str = DEFAULT_POLICY) -> DataFrame:
    """Split-conformal prediction set of every transaction's raw score."""
    pol = _policy(spark, data_dir, policy_version)
    s = _scored(spark, data_dir, model_version)
    return s.select("TransactionID", "fraud_probability",
                    scoring.conformal_set(F.col("fraud_probability"), float(pol["conformal_threshold"])).alias("prediction_set"))


def threshold_sets(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL,
                   policy_version: str = DEFAULT_POLICY) -> DataFrame:
    """Fallback prediction set from the calibrated probability and thresholds."""
    pol = _policy(spark, data_dir, policy_version)
    s = _calibrated(spark, data_dir, model_version)
    return s.select("TransactionID", "calibrated_probability",
                    scoring.threshold_set(F.col("calibrated_probability"), float(pol["approve_threshold"]),
                                          float(pol["block_threshold"])).alias("prediction_set"))


def policy_decide(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL) -> DataFrame:
    """Decision and uncertainty of every transaction under every policy version."""
    policies = scoring.load_policies(tables(spark, data_dir, "decision_policies")[0])
    s = _calibrated(spark, data_dir, model_version)
    per = s.select("TransactionID", "fraud_probability", "calibrated_probability",
                   F.explode(scoring.policy_struct_array(policies)).alias("pol"))
    pred_set = scoring.conformal_set(F.col("fraud_probability"), F.col("pol.t"))
    d = scoring.policy_decision(F.col("calibrated_probability"), pred_set, F.col("pol.a"), F.col("pol.b"))
    return per.select("TransactionID", F.col("pol.version").alias("version"), d.alias("d")).select(
        "TransactionID", "version", "d.decision", "d.uncertainty", "d.policy_error")


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three fallback reason codes per transaction."""
    j = joined(spark, data_dir)
    return j.select("TransactionID", reason_expr(j).alias("reason_codes"))


def score_replay_split(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL,
                       policy_version: str = DEFAULT_POLICY, output_dir: str | None = None) -> DataFrame:
    """Score the replay split as the stream would and write the decisions
    partitioned by decision."""
    replay = joined(spark, data_dir).where(time_cuts(spark, data_dir).split() == "replay")
    pol = _policy(spark, data_dir, policy_version)
    terms = scoring.load_model_terms(tables(spark, data_dir, "model_terms")[0], model_version)
    knots = scoring.load_knots(tables(spark, data_dir, "calibration_knots")[0], model_version)
    feats = feature_columns(replay, ["TransactionID"])
    rc = reason_expr(replay)
    scored = replay.select(*feats, rc.alias("reason_codes"))
    scored = scored.withColumn("fraud_probability", scoring.logistic_probability(terms))
    scored = scored.withColumn("calibrated_probability", scoring.piecewise_linear(F.col("fraud_probability"), knots))
    scored = scored.withColumn("prediction_set", scoring.conformal_set(F.col("fraud_probability"),
                                                                       float(pol["conformal_threshold"])))
    d = scoring.policy_decision(F.col("calibrated_probability"), F.col("prediction_set"),
                                float(pol["approve_threshold"]), float(pol["block_threshold"]))
    out = scored.withColumn("_d", d).select(
        "TransactionID", "fraud_probability", "calibrated_probability", "prediction_set",
        F.col("_d.uncertainty").alias("uncertainty"), F.col("_d.decision").alias("decision"), "reason_codes")
    path = os.path.join(output_dir or scratch_path(spark, "replay-decisions"), "decisions")
    write_partitioned(out, path, "decision")
    back = spark.read.parquet(path)
    return back.select(*out.columns)


def _train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train = joined(spark, data_dir).where(time_cuts(spark, data_dir).split() == "train")
    return train.select(*feature_columns(train, ["TransactionID"]))


def _numeric_long(feats: DataFrame) -> DataFrame:
    return feats.select("TransactionID", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES
    ])).alias("e")).select("TransactionID", "e.feature", "e.value")


def medians_of(feats: DataFrame) -> DataFrame:
    """(feature, median, non_null) over the numeric features of ``feats``."""
    long = _numeric_long(feats)
    names = feats.sparkSession.createDataFrame([(c,) for c in NUMERIC_FEATURES], "feature string")
    med = grouped_exact_quantiles(long, "value", [0.5], group_cols=["feature"], names=["median"])
    return names.join(med, "feature", "left").select(
        "feature", "median", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("non_null"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median fill value of each numeric model feature over the train split."""
    return medians_of(_train_features(spark, data_dir))


def scale_of(feats: DataFrame, medians: DataFrame) -> DataFrame:
    """(feature, mean, std, scale) after median filling; population std."""
    long = _numeric_long(feats)
    filled = long.join(F.broadcast(medians.select("feature", "median")), "feature").select(
        "feature", F.when(F.col("value").isNull() | F.isnan("value"), F.col("median")).otherwise(F.col("value")).alias("v"))
    stats = filled.where(F.col("v").isNotNull()).groupBy("feature").agg(
        F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"))
    return stats.select("feature", "mean", "std", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each median-filled numeric
    feature over the train split."""
    feats = _train_features(spark, data_dir)
    return scale_of(feats, medians_of(feats))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows (TransactionID, feature, category, 1) for the categories
    seen in the train split; unseen values produce no row."""
    feats = joined(spark, data_dir).withColumn("split", time_cuts(spark, data_dir).split())
    feats = feats.select("split", *feature_columns(feats, ["TransactionID"]))
    long = feats.select("split", "TransactionID", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in CATEGORICAL
    ])).alias("e")).select("split", "TransactionID", "e.feature", "e.category")
    seen = long.where(F.col("split") == "train").select("feature", "category").distinct()
    # A category such as 'missing' can hold most rows; adaptive execution splits it in the join.
    return long.join(seen, ["feature", "category"], "left_semi").select(
        "TransactionID", "feature", "category", F.lit(1).alias("indicator"))
