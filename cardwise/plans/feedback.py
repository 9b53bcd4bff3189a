"""Learning from live traffic: events and the fraud labels that came in for them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.features import feature_columns
from cardwise.operators import events, models, scoring
from cardwise.operators.rank import ordered_positions
from cardwise.plans.events import DEFAULT_MODEL
from cardwise.plans.inputs import tables
from cardwise.session import scratch_path
from cardwise.streaming.io import Topic

RETRAINED_VERSION = "risk-lr-feedback"
MEASURES = ("roc_auc", "average_precision", "brier")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _set_aside(checked: DataFrame, path: str, **source) -> None:
    """Publish the rejected messages of a topic as dead letters."""
    dead = events.dead_letters(checked, **source)
    Topic(path).publish(dead.select(F.col("dead_letter_id").alias("key"), F.to_json(F.struct(*dead.columns)).alias("value")), 0)


def _measured(scored: DataFrame) -> dict:
    """Measures of probabilities ``p``; none for a model that can't score every row."""
    if scored.where("p IS NULL OR isnan(p)").limit(1).count():
        return dict.fromkeys(MEASURES)
    return models.score_metrics(scored)


def is_better(new: dict, old: dict) -> bool:
    """Whether ``new`` ranks frauds better, or as well with closer probabilities."""
    if new["average_precision"] is None or old["average_precision"] is None:
        return False
    return (new["average_precision"], -new["brier"]) > (old["average_precision"], -old["brier"])


def retrain_from_feedback(spark: SparkSession, data_dir: str, model_version: str = DEFAULT_MODEL, train_share: float = 0.8,
                          output_dir: str | None = None) -> DataFrame:
    """Retrain on older events and judge the result and the running model on newer ones.

    The model learns only from labels that had arrived when the first newer event
    happened, as it would have in service; both models are judged by the newest labels.
    The retrained model is saved under ``output_dir``, beside the rejected messages.
    Without both kinds of labels there is nothing to learn: its measures are null.
    """
    out = output_dir or scratch_path(spark, "feedback")
    messages, label_messages, terms = tables(spark, data_dir, "txn_messages", "label_messages", "model_terms")
    checked, checked_labels = events.validate_transaction_messages(messages), events.validate_label_messages(label_messages)
    _set_aside(checked, os.path.join(out, "rejected_events"))
    _set_aside(checked_labels, os.path.join(out, "rejected_labels"), source_topic="fraud-labels", contract="fraud label")

    live = events.first_delivery(events.event_fields(checked))
    labels = _stored(checked_labels.where("valid").select("valid", "transaction_id", "is_fraud", "labeled_at", "label_source", "offset"), os.path.join(out, "labels"))
    fraud = F.col("is_fraud").cast("int").alias("isFraud")
    current = events.current_labels(labels).select("transaction_id", fraud)
    rows = _stored(live.select(*feature_columns(live, ["event_id", "transaction_id", "event_time"])).join(current, "transaction_id"), os.path.join(out, "events"))

    ranked = ordered_positions(rows.select("event_time", "event_id"), ["event_time", "event_id"], total_col="n")
    cut = ranked.where(F.col("position") == F.floor(F.col("n") * F.lit(train_share))).select("event_time", "event_id")
    # One row, or none without events.
    parts = rows.join(F.broadcast(cut.select(F.struct("event_time", "event_id").alias("cut"))), F.lit(True))
    parts = parts.withColumn("newer", F.struct("event_time", "event_id") >= F.col("cut"))
    test = parts.where("newer").drop("cut", "newer").persist()
    known = labels.join(F.broadcast(cut.select(F.col("event_time").alias("until"))), F.col("labeled_at") < F.col("until"))
    train = parts.where("NOT newer").drop("cut", "newer", "isFraud").join(events.current_labels(known).select("transaction_id", fraud), "transaction_id").persist()

    def counts(part: DataFrame) -> tuple[int, int]:
        return tuple(part.agg(F.count(F.lit(1)), F.coalesce(F.sum("isFraud"), F.lit(0))).first())

    (train_rows, train_frauds), (test_rows, test_frauds) = counts(train), counts(test)
    retrained = running = dict.fromkeys(MEASURES)
    if test_rows:
        running = _measured(test.withColumn("p", scoring.logistic_probability(scoring.load_model_terms(terms, model_version))))
    if 0 < train_frauds < train_rows:
        model = models.fit_logistic(train)
        retrained = _measured(model.predict(test))
        model.save(spark, os.path.join(out, "model"), {"model_version": RETRAINED_VERSION, "compared_with": model_version, "train_rows": train_rows,
                                                       "train_frauds": train_frauds, "measures": retrained})
    promote = is_better(retrained, running)
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(
        [(name, train_rows, train_frauds, test_rows, test_frauds, *(m[k] for k in MEASURES), promote) for name, m in (("current", running), ("retrained", retrained))],
        "model string, train_rows bigint, train_frauds bigint, test_rows bigint, test_frauds bigint, roc_auc double, average_precision double, brier double, promote boolean")
