"""Replayed messages round-trip through the stream contract and scoring."""

import os
import tempfile

from pyspark.sql import functions as F

from cardwise.operators import events as ev
from cardwise.plans import events, replay, scoring


def test_replayed_events_score_like_the_batch_path(spark, sf_mid):
    out = tempfile.mkdtemp(prefix="replay-test-")
    plan = replay.replay_events(spark, sf_mid, output_dir=out)
    published = spark.read.parquet(os.path.join(out, "transaction_events"))
    msgs = published.select(F.lit("transaction-events").alias("topic"), F.lit(0).alias("partition"),
                            F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
                            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    checked = ev.validate_transaction_messages(msgs)
    assert checked.where(~F.col("valid")).count() == 0
    fields = ev.first_delivery(ev.event_fields(checked))
    terms, knots, policy = events.scoring_artifacts(spark, sf_mid)
    streamed = events.score_event_frame(fields, terms, knots, policy, events.DEFAULT_MODEL).select(
        F.col("transaction_id").alias("TransactionID"), "fraud_probability", "calibrated_probability",
        F.col("conformal_prediction_set").alias("prediction_set"), "uncertainty", "decision", "reason_codes")
    batch = scoring.score_replay_split(spark, sf_mid, output_dir=tempfile.mkdtemp(prefix="replay-batch-"))
    assert streamed.count() == batch.count() == plan.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0


def test_labels_published_with_replay_source(spark, sf_small):
    out = tempfile.mkdtemp(prefix="replay-labels-")
    replay.replay_events(spark, sf_small, output_dir=out)
    labels = spark.read.parquet(os.path.join(out, "fraud_labels"))
    msgs = labels.select(F.lit("fraud-labels").alias("topic"), F.lit(0).alias("partition"),
                         F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
                         F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    checked = ev.validate_label_messages(msgs)
    assert checked.where(~F.col("valid")).count() == 0
    assert checked.where(F.col("label_source") != "ieee_replay").count() == 0


def test_send_offsets_never_decrease(spark, sf_mid):
    plan = replay.replay_events(spark, sf_mid, output_dir=tempfile.mkdtemp(prefix="replay-order-")).toPandas()
    plan = plan.sort_values("seq")
    assert (plan["send_offset_s"].diff().dropna() >= 0.5 - 1e-12).all()
    assert list(plan["seq"]) == list(range(1, len(plan) + 1))
    assert plan["event_id"].is_unique
