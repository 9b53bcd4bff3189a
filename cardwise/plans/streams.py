"""Streaming jobs run to completion over the available input; each returns
the final state of its sink as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from cardwise.plans.events import DEFAULT_MODEL, DEFAULT_POLICY, scoring_artifacts
from cardwise.session import configure, scratch_path
from cardwise.sources.tables import table_path
from cardwise.streaming.scoring_stream import ScoringStream, ScoringStreamPaths

STREAM_COLUMNS = ["event_id", "transaction_id", "fraud_probability", "calibrated_probability", "conformal_prediction_set",
                  "uncertainty", "decision", "scored_at", "latency_ms"]


def scoring_stream_job(spark: SparkSession, data_dir: str, root: str | None = None, model_version: str = DEFAULT_MODEL,
                       policy_version: str = DEFAULT_POLICY, **options) -> ScoringStream:
    configure(spark)
    terms, knots, policy = scoring_artifacts(spark, data_dir, model_version, policy_version)
    paths = ScoringStreamPaths(root or scratch_path(spark, "scoring-stream"))
    return ScoringStream(source=table_path(data_dir, "txn_messages"), paths=paths, terms=terms, knots=knots,
                         policy=policy, model_version=model_version, **options)


def scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the transaction topic from the earliest offset, score valid
    events into the prediction store and return the final store."""
    job = scoring_stream_job(spark, data_dir)
    job.run(spark)
    return job.store_view(spark).select(*STREAM_COLUMNS)


def scoring_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the scoring stream right after the store write of its first
    micro-batch (before publishing), restart from the same checkpoint and
    finish; the replayed batch overwrites its own store rows."""
    root = scratch_path(spark, "scoring-stream-restart")
    failing = scoring_stream_job(spark, data_dir, root, fail_after_store=lambda batch_id: batch_id == 0)
    try:
        failing.run(spark)
    except StreamingQueryException:
        pass
    resumed = scoring_stream_job(spark, data_dir, root)
    resumed.run(spark)
    return resumed.store_view(spark).select(*STREAM_COLUMNS[:-2])


def bounded_consume(spark: SparkSession, data_dir: str, max_messages: int = 1000, root: str | None = None) -> DataFrame:
    """Store ``max_messages`` valid events, or all if the topic has fewer, then
    stop; returns the store. Another run with the same ``root`` goes on from there."""
    job = scoring_stream_job(spark, data_dir, root)
    job.run_bounded(spark, max_messages)
    return job.store_view(spark).select(*STREAM_COLUMNS)


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of each valid transaction event, from the topic as a stream."""
    from cardwise.streaming.stateful import first_deliveries

    configure(spark)
    root = scratch_path(spark, "event-dedup")
    return first_deliveries(spark, table_path(data_dir, "txn_messages"), root).select(
        "event_id", "transaction_id", "partition", "offset", "timestamp", "deliveries")


def label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current label per transaction from the label topic as a stream."""
    from cardwise.streaming.stateful import label_states

    configure(spark)
    root = scratch_path(spark, "label-stream")
    return label_states(spark, table_path(data_dir, "label_messages"), root).select(
        "transaction_id", "is_fraud", "labeled_at", "label_source", "label_count")


def _labelled_decisions(spark: SparkSession, data_dir: str, horizon_days: int, columns: list[str]) -> DataFrame:
    """``columns`` of each stored decision, with ``labeled_at`` and ``is_fraud`` of its newest valid label within the horizon.

    An event's newest match belongs to its stored decision or to an earlier attempt, whose label doesn't count.
    So both sides are grouped by event alone, and the join needs no shuffle of its own."""
    from cardwise.operators.store import latest_by_key
    from cardwise.streaming.stateful import decision_label_matches, latest_decisions

    configure(spark)
    root = scratch_path(spark, "label-join")
    store = latest_decisions(spark, table_path(data_dir, "decision_log"), root + "-store").view(
        spark, columns=["log_batch_id", "scored_at", *columns])
    matches = decision_label_matches(spark, table_path(data_dir, "decision_log"), table_path(data_dir, "label_messages"),
                                     root, horizon=f"{int(horizon_days)} days")
    best = latest_by_key(matches.select("event_id", F.col("log_batch_id").alias("matched_batch"), F.col("scored_at").alias("matched_at"),
                                        "labeled_at", "is_fraud", "label_offset"),
                         ["event_id"], ["matched_batch", "matched_at", "labeled_at", "label_offset"])
    stored = (F.col("log_batch_id") == F.col("matched_batch")) & (F.col("scored_at") == F.col("matched_at"))
    return store.join(best, "event_id", "left").select(
        "event_id", "scored_at", *columns, *[F.when(stored, F.col(c)).alias(c) for c in ("labeled_at", "is_fraud")])


def label_join_stream(spark: SparkSession, data_dir: str, horizon_days: int = 30) -> DataFrame:
    """Each stored decision with its newest valid label arriving within the
    horizon after scoring, from a stream-stream join of the two topics."""
    return _labelled_decisions(spark, data_dir, horizon_days, ["transaction_id", "decision"]).select(
        "event_id", "transaction_id", "scored_at", "decision", "labeled_at", "is_fraud")


def label_performance_stream(spark: SparkSession, data_dir: str, horizon_days: int = 30) -> DataFrame:
    """Per day of scoring and model version: decisions, labels that arrived for
    them, frauds, frauds stopped, legitimate payments blocked, and the share of
    prediction sets that held the label."""
    fraud, legit = F.col("is_fraud"), ~F.col("is_fraud")
    count = lambda when: F.sum(F.when(when, 1).otherwise(0)).cast("long")
    held = F.array_contains("conformal_prediction_set", F.when(fraud, "fraud").otherwise("legit")).cast("double")
    decisions = _labelled_decisions(spark, data_dir, horizon_days, ["model_version", "decision", "conformal_prediction_set"])
    return decisions.groupBy(F.to_date("scored_at").alias("day"), "model_version").agg(
        F.count(F.lit(1)).alias("decisions"), count(fraud.isNotNull()).alias("labelled"), count(fraud).alias("frauds"),
        count(fraud & F.col("decision").isin("review", "block")).alias("frauds_stopped"),
        count(legit & (F.col("decision") == "block")).alias("false_blocks"), F.avg(F.when(fraud.isNotNull(), held)).alias("coverage"))


def decision_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly decision counts and review rate of the stored predictions, the
    store being kept from the decision log as a stream."""
    from cardwise.streaming.stateful import hourly_decision_rates, latest_decisions

    configure(spark)
    store = latest_decisions(spark, table_path(data_dir, "decision_log"), scratch_path(spark, "decision-windows"))
    return hourly_decision_rates(store.view(spark))


def monitor_stream(spark: SparkSession, data_dir: str, interval_seconds: int | None = None) -> DataFrame:
    """Review-rate monitor over the newest 500 stored predictions, fed by the
    decision log as a stream (once over the available input by default)."""
    from cardwise.streaming.stateful import ReviewRateMonitor

    configure(spark)
    monitor = ReviewRateMonitor(scratch_path(spark, "monitor-stream"))
    return monitor.run(spark, table_path(data_dir, "decision_log"), interval_seconds)


def delayed_label_release(spark: SparkSession, data_dir: str, delay_seconds: int = 30, root: str | None = None) -> DataFrame:
    """Fraud labels of replayed transactions, each sent once its delay has passed.

    The transaction topic is the clock: a label is due ``delay_seconds`` after the first
    valid message of its transaction. Labels that aren't due wait for the next run with
    the same ``root``.
    """
    from cardwise.plans.inputs import transactions
    from cardwise.streaming.labels import LabelRelease

    release = LabelRelease(root or scratch_path(spark, "label-release"), transactions(spark, data_dir), delay_seconds)
    return release.run(spark, table_path(data_dir, "txn_messages"))


def card_burst_stream(spark: SparkSession, data_dir: str, gap_seconds: int = 600, root: str | None = None) -> DataFrame:
    """Bursts of payments per card from the transaction topic as a stream; another
    run with the same ``root`` reads only what is new."""
    from cardwise.streaming.bursts import CardBursts

    configure(spark)
    return CardBursts(root or scratch_path(spark, "card-bursts"), gap_seconds).run(spark, table_path(data_dir, "txn_messages"))
