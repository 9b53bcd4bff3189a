"""Checks of what was served and decided: the scores, the policy in force, and the money."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.common import missing_to_null
from cardwise.functions.features import CATEGORICAL, RAW_FEATURES, feature_columns
from cardwise.operators import scoring
from cardwise.plans.inputs import joined, prediction_store, tables


def policy_compliance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored decision against the policy that was in force when it was made.

    A policy is in force from its switch to the next one; of switches at one instant
    the one with the greatest number counts. ``finding`` tells apart decisions before
    the first switch, decisions under another policy, and decisions that don't follow
    from the policy.
    """
    switches, policies = tables(spark, data_dir, "policy_switches", "decision_policies")
    store = prediction_store(spark, data_dir, ["decision_policy_version", "fraud_probability", "calibrated_probability", "decision", "uncertainty"])
    # Policies and switches are made by hand: a short list, whatever the number of decisions.
    switched = switches.join(F.broadcast(policies.drop("valid_from")), "version", "left").orderBy("switched_at", "switch_id").select(
        F.unix_micros("switched_at").alias("at"), "version", "approve_threshold", "block_threshold", "conformal_threshold")
    history = scoring.constant([r.asDict() for r in switched.collect()], f"array<{switched.schema.simpleString()}>")
    earlier = F.filter(history, lambda s: s["at"] <= F.unix_micros("scored_at"))
    rows = store.withColumn("policy", F.try_element_at(earlier, F.lit(-1)))
    rows = rows.withColumn("set", scoring.conformal_set(F.col("fraud_probability"), F.col("policy.conformal_threshold")))
    rows = rows.withColumn("expected", scoring.policy_decision(F.col("calibrated_probability"), F.col("set"), F.col("policy.approve_threshold"),
                                                               F.col("policy.block_threshold")))
    known = F.col("policy.approve_threshold").isNotNull()
    rows = rows.select("*", F.col("policy.version").alias("policy_in_force"), F.when(known, F.col("expected.decision")).alias("expected_decision"),
                       F.when(known, F.col("expected.uncertainty")).alias("expected_uncertainty"))
    follows = (F.col("decision") == F.col("expected_decision")) & (F.col("uncertainty") == F.col("expected_uncertainty"))
    finding = (F.when(F.col("policy").isNull(), "no_policy").when(~F.col("decision_policy_version").eqNullSafe(F.col("policy_in_force")), "wrong_policy")
               .when(follows, "ok").otherwise("wrong_decision"))
    return rows.select("event_id", "policy_in_force", "expected_decision", "expected_uncertainty", finding.alias("finding"))


LOSS_DIMENSIONS = ("ProductCD", "P_emaildomain", "DeviceType", "month")


def fraud_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money lost, saved and turned away, for every mix of product, mail domain, device and month.

    A dimension that a row adds up over is null; unknown values are 'missing'. Rows are
    summed once by all dimensions; the other mixes come from those sums.
    """
    store = prediction_store(spark, data_dir, ["transaction_id", "decision"])
    raw = joined(spark, data_dir)
    features = {"ProductCD", "P_emaildomain", "DeviceType"}
    kept = raw.select("TransactionID", F.col("isFraud").alias("y"), F.col("TransactionAmt").alias("amount"),
                      *(F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in LOSS_DIMENSIONS if c in features))
    rows = store.join(kept, store["transaction_id"] == kept["TransactionID"]).withColumn("month", F.date_format("scored_at", "yyyy-MM"))
    fraud, decision = F.col("y") == 1, F.col("decision")
    amount = lambda when: F.sum(F.when(when, F.col("amount")).otherwise(0.0))
    finest = rows.groupBy(*LOSS_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(fraud.cast("long")).alias("frauds"), amount(fraud & (decision == "approve")).alias("lost_amount"),
        amount(fraud & decision.isin("review", "block")).alias("stopped_amount"), amount((F.col("y") == 0) & (decision == "block")).alias("turned_away_amount"))
    measures = ("transactions", "frauds", "lost_amount", "stopped_amount", "turned_away_amount")
    return finest.cube(*LOSS_DIMENSIONS).agg(*(F.sum(m).alias(m) for m in measures))


# In the order in which changed features are listed.
SENT_FEATURES = ("TransactionAmt", "TransactionDT", "ProductCD", "card1", "addr1", "P_emaildomain", "DeviceType", "id_31")


def _probability_by_version(terms_table: DataFrame) -> Column:
    """Fraud probability under the model that ``model_version`` names; null for one without terms."""
    versions = [r.model_version for r in terms_table.select("model_version").distinct().collect()]
    probability = F.lit(None).cast("double")
    for version in sorted(versions):
        by_this = scoring.logistic_probability(scoring.load_model_terms(terms_table, version))
        probability = F.when(F.col("model_version") == version, by_this).otherwise(probability)
    return probability


def audit_served_scores(spark: SparkSession, data_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Every answer of the scoring service, recomputed from what it was sent and from the raw tables.

    An answer that isn't ``reproducible`` from the features sent points to a fault in
    the service; ``changed_features`` names those that were sent with another value than
    the raw tables hold, which makes the served and the offline score differ.
    """
    requests, terms = tables(spark, data_dir, "score_requests", "model_terms")
    probability = _probability_by_version(terms)
    raw = joined(spark, data_dir).select("TransactionID", F.struct(*RAW_FEATURES).alias("stored"))
    known = requests.join(raw, requests["transaction_id"] == raw["TransactionID"], "left")

    def scored(rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the probability of the raw features that they carry now, as ``name``."""
        others = [c for c in rows.columns if c not in RAW_FEATURES]
        return rows.select(*others, *feature_columns(rows)).select(*others, probability.alias(name))

    def value(side: str, name: str) -> Column:
        c = F.col(f"{side}.{name}")
        return c if name in CATEGORICAL else missing_to_null(c.cast("double"))

    changed = F.array_compact(F.array(*(F.when(~value("sent", c).eqNullSafe(value("stored", c)), F.lit(c)) for c in SENT_FEATURES)))
    rows = scored(known.withColumn("sent", F.struct(*RAW_FEATURES)), "recomputed_probability")
    rows = scored(rows.select("*", "stored.*"), "offline_probability")
    found = F.col("TransactionID").isNotNull()
    return rows.select(
        "request_id", "recomputed_probability", F.when(found, F.col("offline_probability")).alias("offline_probability"),
        F.coalesce(F.abs(F.col("fraud_probability") - F.col("recomputed_probability")) <= tolerance, F.lit(False)).alias("reproducible"),
        F.when(found, changed).alias("changed_features"))
