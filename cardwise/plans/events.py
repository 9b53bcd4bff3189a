"""Jobs over raw topic records and stored event logs: contract checks, dead
letters, serving features, event scoring, label state and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.features import feature_columns, reason_codes as reason_expr
from cardwise.operators import events, scoring
from cardwise.plans.inputs import prediction_store, tables

DEFAULT_MODEL = "risk-lr-2026.06.1"
DEFAULT_POLICY = "policy-v1"
FEATURE_SCHEMA_VERSION = "features-v1"


def validate_transaction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw transaction event record marked valid or rejected with its error kind."""
    msgs = tables(spark, data_dir, "txn_messages")[0]
    return events.validate_transaction_messages(msgs).select("partition", "offset", "valid", "error_type")


def dead_letter_rows(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """A dead-letter record for every rejected transaction event record; the
    records are published to the dead-letter topic keyed by their id (the
    scoring stream does the same per micro-batch before committing)."""
    from cardwise.session import scratch_path
    from cardwise.streaming.io import Topic

    msgs = tables(spark, data_dir, "txn_messages")[0]
    dead = events.dead_letters(events.validate_transaction_messages(msgs))
    topic = Topic(output_dir or scratch_path(spark, "dead-letter-events"))
    topic.publish(dead.select(F.col("dead_letter_id").alias("key"), F.to_json(F.struct(*dead.columns)).alias("value")), 0)
    published = topic.read(spark).select(F.from_json("value", dead.schema).alias("d")).select("d.*")
    return published


def invalid_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts and share of rejected transaction event records."""
    msgs = tables(spark, data_dir, "txn_messages")[0]
    return events.hourly_invalid_rate(events.validate_transaction_messages(msgs))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = tables(spark, data_dir, "txn_messages")[0]
    fields = events.event_fields(events.validate_transaction_messages(msgs))
    return events.first_delivery(fields)


EVENT_FEATURE_COLUMNS = ["event_id", "transaction_id", "TransactionAmt", "TransactionDT", "ProductCD", "card1", "addr1",
                         "P_emaildomain", "DeviceType", "id_31"]


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight raw serving features of each distinct valid event."""
    return valid_events(spark, data_dir).select(*EVENT_FEATURE_COLUMNS)


def score_event_frame(ev: DataFrame, terms: list, knots: list, policy, model_version: str) -> DataFrame:
    """Score flattened events: features, probability, calibration, conformal
    set (from the raw probability), policy decision and reason codes."""
    feats = ev.select("event_id", "transaction_id", *[c for c in ev.columns if c in ("timestamp", "partition", "offset")],
                      reason_expr(ev).alias("reason_codes"), *feature_columns(ev))
    scored = feats.withColumn("fraud_probability", scoring.logistic_probability(terms))
    scored = scored.withColumn("calibrated_probability", scoring.piecewise_linear(F.col("fraud_probability"), knots))
    scored = scored.withColumn("conformal_prediction_set", scoring.conformal_set(
        F.col("fraud_probability"), float(policy["conformal_threshold"])))
    d = scoring.policy_decision(F.col("calibrated_probability"), F.col("conformal_prediction_set"),
                                float(policy["approve_threshold"]), float(policy["block_threshold"]))
    return scored.withColumn("_d", d).select(
        "*", F.lit(model_version).alias("model_version"), F.lit(FEATURE_SCHEMA_VERSION).alias("feature_schema_version"),
        F.lit(policy["version"]).alias("decision_policy_version"),
        F.col("_d.uncertainty").alias("uncertainty"), F.col("_d.decision").alias("decision")).drop("_d")


def scoring_artifacts(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL,
                      policy_version: str = DEFAULT_POLICY):
    terms_df, knots_df, pol_df = tables(spark, data_dir, "model_terms", "calibration_knots", "decision_policies")
    terms = scoring.load_model_terms(terms_df, model_version)
    knots = scoring.load_knots(knots_df, model_version)
    pols = scoring.load_policies(pol_df, [policy_version])
    if not pols:
        raise ValueError(f"no decision policy {policy_version!r}")
    return terms, knots, pols[0]


SCORED_EVENT_COLUMNS = ["event_id", "transaction_id", "model_version", "decision_policy_version", "fraud_probability",
                        "calibrated_probability", "conformal_prediction_set", "uncertainty", "decision", "reason_codes"]


def score_events(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL,
                 policy_version: str = DEFAULT_POLICY) -> DataFrame:
    """Decision, prediction set, uncertainty and reasons for each distinct valid event."""
    terms, knots, policy = scoring_artifacts(spark, data_dir, model_version, policy_version)
    ev = valid_events(spark, data_dir)
    return score_event_frame(ev, terms, knots, policy, model_version).select(*SCORED_EVENT_COLUMNS)


def validate_label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw fraud label record marked valid or rejected, with parsed fields."""
    msgs = tables(spark, data_dir, "label_messages")[0]
    return events.validate_label_messages(msgs).select(
        "offset", "valid", "error_type", "transaction_id", "labeled_at", "is_fraud", "label_source")


def current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = tables(spark, data_dir, "label_messages")[0]
    return events.current_labels(events.validate_label_messages(msgs))


def decision_label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of current decisions by current label per model version."""
    store = prediction_store(spark, data_dir, ["transaction_id", "model_version", "decision"])
    labels = current_labels(spark, data_dir).select("transaction_id", "is_fraud")
    joined = store.join(labels, "transaction_id", "left")
    label = F.when(F.col("is_fraud").isNull(), "unlabelled").when(F.col("is_fraud"), "fraud").otherwise("legit")
    return joined.groupBy("model_version", "decision", label.alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def validate_decision_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored decision record checked against the decision contract."""
    log = tables(spark, data_dir, "decision_log")[0].distinct()
    failed = events.failed_rules(events.decision_record_rules())
    return log.select("event_id", "batch_id", failed.alias("failed_rules")).select(
        "event_id", "batch_id", (F.size("failed_rules") == 0).alias("valid"), "failed_rules")


def validate_alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct stored alert record checked against the alert contract."""
    log = tables(spark, data_dir, "alert_log")[0].distinct()
    failed = events.failed_rules(events.alert_record_rules())
    return log.select("alert_id", "created_at", failed.alias("failed_rules")).select(
        "alert_id", "created_at", (F.size("failed_rules") == 0).alias("valid"), "failed_rules")
