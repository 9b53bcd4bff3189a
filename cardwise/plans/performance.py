"""How decisions turned out: by model version, by segment, and which events have none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.common import safe_ratio
from cardwise.functions.features import NUMERIC_FEATURES, feature_columns
from cardwise.operators import metrics, scoring
from cardwise.plans.events import DEFAULT_POLICY, valid_events
from cardwise.plans.inputs import joined, prediction_store, tables, time_cuts


def unscored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid transaction events without a stored decision. Those behind which
    the same partition has a scored event were skipped; the others still wait."""
    events = valid_events(spark, data_dir).select("event_id", "transaction_id", "partition", "offset", "timestamp")
    scored = tables(spark, data_dir, "decision_log")[0].select("event_id").distinct().withColumn("scored", F.lit(True))
    known = events.join(scored, "event_id", "left")
    reached = known.groupBy("partition").agg(F.max(F.when(F.col("scored"), F.col("offset"))).alias("reached"))
    state = F.when(F.col("offset") < F.col("reached"), "skipped").otherwise("waiting")
    return known.where("scored IS NULL").join(reached, "partition").select(*events.columns, state.alias("state"))


def _decision_measures(decision: str = "decision", y: str = "y") -> dict:
    """Aggregates of decisions against labels."""
    d, fraud = F.col(decision), F.col(y) == 1
    count = lambda when: F.sum(F.when(when, 1).otherwise(0))
    blocked, caught = count(d == "block"), count((d == "block") & fraud)
    return {"review_rate": safe_ratio(count(d == "review"), F.count(F.lit(1))), "block_precision": safe_ratio(caught, blocked),
            "block_recall": safe_ratio(caught, count(fraud)), "false_block_rate": safe_ratio(blocked - caught, count(~fraud))}


def _coverage(sets: str, y: str = "y"):
    return F.avg(F.array_contains(sets, F.when(F.col(y) == 1, "fraud").otherwise("legit")).cast("double"))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision quality, calibration and coverage of stored predictions by
    product, mail domain, device and pattern of missing fields."""
    store = prediction_store(spark, data_dir, ["transaction_id", "decision", "calibrated_probability", "conformal_prediction_set"])
    j = joined(spark, data_dir)
    features = j.select(F.col("isFraud").alias("y"), *feature_columns(j, ["TransactionID"]))
    rows = store.join(features, store["transaction_id"] == features["TransactionID"])
    missing = F.concat(*(F.col(c).cast("string") for c in ("missing_addr1", "missing_P_emaildomain", "missing_DeviceType")))
    segments = F.array(*(F.struct(F.lit(n).alias("dimension"), s.alias("segment")) for n, s in (
        *((c, F.col(c)) for c in ("ProductCD", "P_emaildomain", "DeviceType")), ("missing_fields", missing))))
    each = rows.select("y", "decision", "calibrated_probability", "conformal_prediction_set", F.explode(segments).alias("s"))
    return each.groupBy("s.dimension", "s.segment").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("y").cast("long").alias("frauds"), *(c.alias(n) for n, c in _decision_measures().items()),
        (F.avg("calibrated_probability") - F.avg(F.col("y").cast("double"))).alias("calibration_gap"),
        _coverage("conformal_prediction_set").alias("coverage"))


VERSION_COLUMNS = ("model_version string, rows bigint, roc_auc double, average_precision double, brier double, ece double, "
                   "review_rate double, false_block_rate double, expected_utility double, coverage double")


def _complete(terms: list) -> bool:
    """Whether every numeric term has what it needs to score."""
    numeric = [r for r in terms if r["feature"] in NUMERIC_FEATURES and r["level"] is None]
    return all(r[c] is not None for r in numeric for c in ("impute_value", "center", "spread"))


def compare_model_versions(spark: SparkSession, data_dir: str, policy_version: str = DEFAULT_POLICY) -> DataFrame:
    """Every model version judged on the same validation rows under one policy.
    A version that lacks a fill value, centre or spread gets no measures."""
    terms_df, knots_df, policies = tables(spark, data_dir, "model_terms", "calibration_knots", "decision_policies")
    policy = scoring.load_policies(policies, [policy_version])[0]
    valid = joined(spark, data_dir).where(time_cuts(spark, data_dir).split() == "validation")
    frame = valid.select(F.col("isFraud").alias("y"), *feature_columns(valid)).persist()
    n, out = frame.count(), []
    for version in sorted(r.model_version for r in terms_df.select("model_version").distinct().collect()):
        terms = scoring.load_model_terms(terms_df, version)
        if not _complete(terms) or not n:
            out.append((version, n, *[None] * 8))
            continue
        s = frame.select("y", scoring.logistic_probability(terms).alias("p"))
        s = s.withColumn("q", scoring.piecewise_linear(F.col("p"), scoring.load_knots(knots_df, version)))
        s = s.withColumn("set", scoring.conformal_set(F.col("p"), float(policy["conformal_threshold"])))
        s = s.withColumn("decision", scoring.policy_decision(F.col("q"), F.col("set"), float(policy["approve_threshold"]),
                                                             float(policy["block_threshold"]))["decision"]).persist()
        m = _decision_measures()
        r = s.agg(metrics.brier(F.col("q"), F.col("y")).alias("brier"), m["review_rate"].alias("review"),
                  m["false_block_rate"].alias("false_block"), _coverage("set").alias("coverage")).first()
        out.append((version, n, metrics.roc_auc(s).first()["roc_auc"], metrics.average_precision(s).first()["average_precision"], r.brier,
                    metrics.expected_calibration_error(s, "q", "y").first()["ece"], r.review, r.false_block,
                    metrics.logged_utility(s, "decision", "y").first()["utility"], r.coverage))
        s.unpersist()
    frame.unpersist()
    return spark.createDataFrame(out, VERSION_COLUMNS)
