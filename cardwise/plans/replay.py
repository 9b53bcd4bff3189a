"""Replay of the replay split as topic messages with planned send times."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.common import missing_to_null
from cardwise.operators.rank import ordered_positions
from cardwise.plans.inputs import joined, time_cuts
from cardwise.session import scratch_path
from cardwise.streaming.io import Topic

REPLAY_BASE = "2026-06-10 12:00:00"
LABEL_SOURCE = "ieee_replay"


def replay_schedule(replay: DataFrame, speed_multiplier: float = 60.0, label_delay_seconds: float = 30.0,
                    max_wait_seconds: float = 1.0) -> DataFrame:
    """Planned send offsets: after each event its label follows after
    min(delay/speed, max wait); the next event waits min(max(0, dDT/speed),
    max wait) after that. Offsets are prefix sums over time order."""
    label_wait = min(label_delay_seconds / speed_multiplier, max_wait_seconds)
    first = ordered_positions(replay, ["TransactionDT", "TransactionID"], prev_cols=["TransactionDT"])
    gap = (F.col("TransactionDT") - F.col("prev_TransactionDT")).cast("double") / F.lit(float(speed_multiplier))
    step = F.when(F.col("prev_TransactionDT").isNull(), F.lit(0.0)).otherwise(
        F.least(F.greatest(F.lit(0.0), gap), F.lit(float(max_wait_seconds))) + F.lit(label_wait))
    stepped = first.withColumn("_step", step)
    second = ordered_positions(stepped.drop("prev_TransactionDT"), ["position"], sum_cols=["_step"], position_col="_p2")
    return (second.withColumn("seq", F.col("position") + 1).withColumn("send_offset_s", F.col("cum__step"))
            .withColumn("label_offset_s", F.col("cum__step") + F.lit(label_wait))
            .drop("_step", "cum__step", "_p2"))


def replay_events(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                  speed_multiplier: float = 60.0, label_delay_seconds: float = 30.0) -> DataFrame:
    """Event and delayed label messages of the replay split in time order
    with planned send offsets; both topics are published keyed by
    transaction id."""
    replay = joined(spark, data_dir).where(time_cuts(spark, data_dir).split() == "replay")
    sched = replay_schedule(replay.select("TransactionID", "TransactionDT", "TransactionAmt", "ProductCD", "card1", "addr1",
                                          "P_emaildomain", "DeviceType", "id_31", "isFraud"),
                            speed_multiplier, label_delay_seconds)
    event_time = F.to_timestamp(F.lit(REPLAY_BASE)) + F.make_dt_interval(secs=F.floor(F.col("TransactionDT")).cast("double"))
    out = sched.select(
        F.col("seq").cast("long").alias("seq"), F.col("TransactionID").alias("transaction_id"),
        F.sha2(F.concat_ws("|", F.lit("replay"), F.col("TransactionID").cast("string"), F.col("TransactionDT").cast("string")),
               256).alias("event_id"),
        event_time.alias("event_time"), F.col("TransactionAmt").alias("amount"), F.col("ProductCD").alias("product_cd"),
        "card1", missing_to_null(F.col("addr1")).alias("addr1"), "P_emaildomain", "DeviceType", "id_31",
        F.concat(F.lit("label-"), F.col("TransactionID").cast("string")).alias("label_event_id"),
        (F.col("isFraud") == 1).alias("label_is_fraud"), "send_offset_s", "label_offset_s", "TransactionDT")
    root = output_dir or scratch_path(spark, "replay")
    events_topic, labels_topic = Topic(os.path.join(root, "transaction_events")), Topic(os.path.join(root, "fraud_labels"))
    message = F.to_json(F.struct(
        F.col("event_id"), F.col("transaction_id"), F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("event_time"),
        F.col("amount"), F.col("TransactionDT").cast("double").alias("transaction_dt"), F.col("product_cd"),
        _features("card1", F.col("card1")).alias("card_features"),
        _features("addr1", F.col("addr1")).alias("address_features"),
        _features("P_emaildomain", F.col("P_emaildomain")).alias("email_domain_features"),
        _features("DeviceType", F.col("DeviceType"), "id_31", F.col("id_31")).alias("identity_features"),
        F.lit("v1").alias("schema_version")))
    ordered = out.repartitionByRange("seq").sortWithinPartitions("seq")
    events_topic.publish(ordered.select(F.col("transaction_id").cast("string").alias("key"), message.alias("value")), 0)
    label_message = F.to_json(F.struct(
        F.col("label_event_id").alias("event_id"), F.col("transaction_id"),
        F.date_format(F.current_timestamp() + F.make_dt_interval(secs=F.lit(float(label_delay_seconds))),
                      "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("labeled_at"),
        F.col("label_is_fraud").alias("is_fraud"), F.lit(LABEL_SOURCE).alias("label_source"), F.lit("v1").alias("schema_version")))
    labels_topic.publish(ordered.select(F.col("transaction_id").cast("string").alias("key"), label_message.alias("value")), 0)
    return out.drop("TransactionDT")


def _features(*pairs) -> "F.Column":
    """A JSON object of the present entries: ``to_json`` leaves out null
    struct fields, so missing values are not sent."""
    names, values = pairs[0::2], pairs[1::2]
    return F.struct(*[v.alias(n) for n, v in zip(names, values)])
