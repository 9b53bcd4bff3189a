"""Event-level operators: validation of raw topic records, dead letters,
flattening to serving features, current labels, stored-record checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions import contracts as C
from cardwise.functions.common import safe_ratio
from cardwise.functions.contracts import merged_features, map_entry

TRANSACTION_TOPIC = "transaction-events"
DEAD_LETTER_SCHEMA_VERSION = "v1"
MAX_ERROR_MESSAGE = 500


def _parsed(messages: DataFrame) -> DataFrame:
    """Messages with the parsed payload ``_v``, its key list and flags.

    The parse is guarded by an (always true) partition-id test, which makes the
    projection non-deterministic. That keeps later filters on validity above
    it: the optimizer would otherwise push them down and substitute the parse
    into every rule, parsing each payload once per rule instead of once."""
    cols = C.parsed_columns(F.col("value"))
    here = F.spark_partition_id() >= 0
    cols["_pair"] = F.when(here, cols["_pair"])
    value = C.single_value(F.col("_pair"), C.decoded_text(F.col("value")))
    return (messages.select("*", *[c.alias(n) for n, c in cols.items()])
            .withColumn("_v", F.when(here, value)).drop("_pair"))


def validate_transaction_messages(messages: DataFrame) -> DataFrame:
    """Raw records plus ``valid``, ``error_type`` and the parsed value ``_v``."""
    valid, error = C.transaction_event_rules(F.col("_v"), F.col("_keys"), F.col("_utf8"), F.col("_finite"))
    return _parsed(messages).select("*", valid.alias("valid"), error.alias("error_type"))


def rejection_message(error_type: Column, v: Column, contract: str) -> Column:
    """A short description of why a message was rejected."""
    text = F.when(error_type == C.UNICODE_ERROR, F.lit("payload is not valid UTF-8")) \
        .when(v.isNull(), F.lit("payload is not one JSON document")) \
        .when(~C.is_object(v), F.lit("payload is not a JSON object")) \
        .otherwise(F.lit(f"payload violates the {contract} contract"))
    return F.substring(text, 1, MAX_ERROR_MESSAGE)


def dead_letters(checked: DataFrame, source_topic: str = TRANSACTION_TOPIC, contract: str = "transaction event") -> DataFrame:
    """One dead-letter record per rejected message."""
    bad = checked.where(~F.col("valid"))
    return bad.select(
        "partition", "offset",
        F.sha2(F.concat_ws("|", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")), 256)
        .alias("dead_letter_id"),
        F.greatest(F.col("timestamp"), F.current_timestamp()).alias("failed_at"),
        F.lit(source_topic).alias("source_topic"), "error_type",
        rejection_message(F.col("error_type"), F.col("_v"), contract).alias("error_message"),
        F.coalesce(F.make_valid_utf8(F.col("value").cast("string")), F.lit("")).alias("payload"),
        F.lit(DEAD_LETTER_SCHEMA_VERSION).alias("schema_version"))


def event_fields(checked: DataFrame) -> DataFrame:
    """Typed fields of valid transaction events, one row per message."""
    v = F.col("_v")
    m = merged_features(v)
    return checked.where(F.col("valid")).select(
        "partition", "offset", "timestamp",
        F.try_variant_get(v, "$.event_id", "string").alias("event_id"),
        F.try_variant_get(v, "$.transaction_id", "bigint").alias("transaction_id"),
        C.zoned_timestamp(v, "event_time").alias("event_time"),
        F.try_variant_get(v, "$.amount", "double").alias("TransactionAmt"),
        F.try_variant_get(v, "$.transaction_dt", "double").alias("TransactionDT"),
        F.try_variant_get(v, "$.product_cd", "string").alias("ProductCD"),
        map_entry(m, "card1", "bigint").alias("card1"),
        map_entry(m, "addr1", "double").alias("addr1"),
        map_entry(m, "P_emaildomain", "string").alias("P_emaildomain"),
        map_entry(m, "DeviceType", "string").alias("DeviceType"),
        map_entry(m, "id_31", "string").alias("id_31"),
        F.try_variant_get(v, "$.schema_version", "string").alias("schema_version"),
    )


def first_delivery(events: DataFrame, key: str = "event_id") -> DataFrame:
    """Per event id the earliest delivery by (timestamp, partition, offset),
    with the number of deliveries. A partial aggregate: repeats of a hot key
    are reduced inside each task."""
    others = [c for c in events.columns if c != key]
    picked = events.groupBy(key).agg(
        F.min_by(F.struct(*others), F.struct("timestamp", "partition", "offset")).alias("_r"),
        F.count(F.lit(1)).alias("deliveries"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in others], "deliveries")


def validate_label_messages(messages: DataFrame) -> DataFrame:
    """Raw records plus ``valid``, ``error_type`` and the typed fields of valid labels.

    The rules are guarded like the parse: a later filter on validity reads their
    result, instead of checking each label in the filter and again for its fields."""
    valid = F.when(F.spark_partition_id() >= 0, C.label_event_rules(F.col("_v"), F.col("_keys"), F.col("_utf8")))
    checked = _parsed(messages).withColumn("valid", valid).withColumn("error_type", C.label_event_error(F.col("valid"), F.col("_utf8")))
    keep = F.col("valid")
    return checked.select(
        "*",
        F.when(keep, F.try_variant_get(F.col("_v"), "$.transaction_id", "bigint")).alias("transaction_id"),
        F.when(keep, C.zoned_timestamp(F.col("_v"), "labeled_at")).alias("labeled_at"),
        F.when(keep, F.try_variant_get(F.col("_v"), "$.is_fraud", "boolean")).alias("is_fraud"),
        F.when(keep, F.try_variant_get(F.col("_v"), "$.label_source", "string")).alias("label_source"),
        F.when(keep, F.try_variant_get(F.col("_v"), "$.event_id", "string")).alias("label_event_id"),
    )


def current_labels(checked_labels: DataFrame) -> DataFrame:
    """Per transaction the valid label with the greatest labeled_at (ties:
    greatest offset), and how many valid label messages it has."""
    valid = checked_labels.where(F.col("valid"))
    picked = valid.groupBy("transaction_id").agg(
        F.max_by(F.struct("is_fraud", "labeled_at", "label_source"), F.struct("labeled_at", "offset")).alias("_r"),
        F.count(F.lit(1)).alias("label_count"))
    return picked.select("transaction_id", "_r.is_fraud", "_r.labeled_at", "_r.label_source", "label_count")


def hourly_invalid_rate(checked: DataFrame) -> DataFrame:
    w = F.window("timestamp", "1 hour")
    return checked.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.when(~F.col("valid"), 1).otherwise(0)).cast("long").alias("invalid"),
        F.sum(F.when(F.col("error_type") == C.UNICODE_ERROR, 1).otherwise(0)).cast("long").alias("unicode_errors"),
        F.sum(F.when(F.col("error_type") == C.VALIDATION_ERROR, 1).otherwise(0)).cast("long").alias("validation_errors"),
    ).select(F.col("w.start").alias("window_start"), "messages", "invalid",
             safe_ratio("invalid", "messages").alias("invalid_rate"), "unicode_errors", "validation_errors")


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def _finite_between(c: Column, lo: float, hi: float) -> Column:
    return C.finite(c) & (c >= lo) & (c <= hi)


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Sorted names of the violated rules (rule names given in sorted order)."""
    ordered = sorted(rules, key=lambda r: r[0])
    return F.filter(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in ordered]),
                    lambda x: x.isNotNull())


def decision_record_rules() -> list[tuple[str, Column]]:
    labels = F.array(F.lit("legit"), F.lit("fraud"))
    s = F.col("conformal_prediction_set")
    rc_ok = F.forall(F.coalesce(F.col("reason_codes"), F.array()), lambda r: (
        _non_empty(r["feature"]) & r["direction"].isin("increases_risk", "decreases_risk")
        & (r["contribution"].isNull() | C.finite(r["contribution"]))))
    return [
        ("event_id", _non_empty(F.col("event_id"))),
        ("transaction_id", F.col("transaction_id") > 0),
        ("scored_at", F.col("scored_at").isNotNull()),
        ("model_version", _non_empty(F.col("model_version"))),
        ("feature_schema_version", _non_empty(F.col("feature_schema_version"))),
        ("decision_policy_version", _non_empty(F.col("decision_policy_version"))),
        ("fraud_probability", _finite_between(F.col("fraud_probability"), 0.0, 1.0)),
        ("calibrated_probability", _finite_between(F.col("calibrated_probability"), 0.0, 1.0)),
        ("conformal_prediction_set", s.isNotNull() & (F.size(F.array_distinct(s)) == F.size(s))
         & (F.size(F.array_except(s, labels)) == 0)),
        ("uncertainty", F.col("uncertainty").isin("low", "medium", "high")),
        ("decision", F.col("decision").isin("approve", "review", "block")),
        ("reason_codes", F.col("reason_codes").isNotNull() & rc_ok),
        ("latency_ms", C.finite(F.col("latency_ms")) & (F.col("latency_ms") >= 0)),
    ]


def alert_record_rules() -> list[tuple[str, Column]]:
    meta = F.col("metadata")
    v = C.single_value(C.enclosed(meta), meta)
    meta_ok = meta.isNull() | (v.isNotNull() & C.is_object(v) & C.no_non_finite(meta))
    return [
        ("alert_id", _non_empty(F.col("alert_id"))),
        ("created_at", F.col("created_at").isNotNull()),
        ("severity", F.col("severity").isin("info", "warning", "critical")),
        ("alert_type", _non_empty(F.col("alert_type"))),
        ("message", _non_empty(F.col("message"))),
        ("metadata", meta_ok),
    ]
