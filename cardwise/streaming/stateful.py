"""Stateful streams: first delivery per event, current label per
transaction, decision/label join, hourly decision rates and the review-rate
monitor. State lives in the state store (RocksDB when available) and is
checkpointed with the offsets; sink writes are idempotent per batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import events, monitoring
from cardwise.sources.tables import DECISION_LOG_SCHEMA, MESSAGE_SCHEMA
from cardwise.streaming.io import BatchLog, KeyedStore, Topic, sub, topic_stream, use_rocksdb_state
from cardwise.streaming.slices import SlicedStore

LABEL_TOPIC = "fraud-labels"


def _run_update(agg: DataFrame, store: KeyedStore, checkpoint: str) -> None:
    q = (agg.writeStream.outputMode("update").foreachBatch(lambda df, bid: store.write(df, bid))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def first_deliveries(spark: SparkSession, source: str | dict, root: str) -> DataFrame:
    """Keep the first delivery (smallest timestamp, partition, offset) of each
    valid event and count its deliveries. No watermark: a repeat arriving any
    time later is still recognised, so the per-event state is kept."""
    use_rocksdb_state(spark)
    stream = topic_stream(spark, source)
    fields = events.event_fields(events.validate_transaction_messages(stream))
    agg = fields.groupBy("event_id").agg(
        F.min_by(F.struct("transaction_id", "partition", "offset", "timestamp"),
                 F.struct("timestamp", "partition", "offset")).alias("_r"),
        F.count(F.lit(1)).alias("deliveries"))
    agg = agg.select("event_id", "_r.transaction_id", "_r.partition", "_r.offset", "_r.timestamp", "deliveries")
    store = KeyedStore(sub(root, "first_delivery"), ["event_id"], ["batch_id"])
    _run_update(agg, store, sub(root, "checkpoint"))
    return store.view(spark).drop("batch_id")


def label_states(spark: SparkSession, source: str | dict, root: str) -> DataFrame:
    """Current label per transaction (newest labeled_at, ties by offset) and
    the number of valid label messages; rejected messages go to the
    dead-letter topic by a second query over the same source."""
    use_rocksdb_state(spark)
    checked = events.validate_label_messages(topic_stream(spark, source))
    valid = checked.where(F.col("valid"))
    agg = valid.groupBy("transaction_id").agg(
        F.max_by(F.struct("is_fraud", "labeled_at", "label_source"), F.struct("labeled_at", "offset")).alias("_r"),
        F.count(F.lit(1)).alias("label_count")).select(
        "transaction_id", "_r.is_fraud", "_r.labeled_at", "_r.label_source", "label_count")
    store = KeyedStore(sub(root, "current_labels"), ["transaction_id"], ["batch_id"])
    _run_update(agg, store, sub(root, "checkpoint"))

    dead = Topic(sub(root, "dead_letter_events"))
    rejects = events.dead_letters(checked, source_topic=LABEL_TOPIC, contract="fraud label")

    def publish(df: DataFrame, bid: int) -> None:
        dead.publish(df.select(F.col("dead_letter_id").alias("key"), F.to_json(F.struct(*df.columns)).alias("value")), bid)

    q = (rejects.writeStream.foreachBatch(publish).option("checkpointLocation", sub(root, "checkpoint_dead_letters"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return store.view(spark).drop("batch_id")


def decision_label_matches(spark: SparkSession, decisions_source: str | dict, labels_source: str | dict, root: str,
                           horizon: str = "30 days", watermark: str = "30 days") -> DataFrame:
    """Stream-stream join of decision attempts with valid labels of the same
    transaction whose labeled_at lies in [scored_at, scored_at + horizon].

    Watermarks on both event times bound the join state: a decision is kept
    until the label watermark passes scored_at + horizon, a label until the
    decision watermark passes labeled_at. Messages may come up to ``watermark``
    out of order without being lost. Matches are appended per batch;
    the caller picks the best match per stored decision.
    """
    use_rocksdb_state(spark)
    dec = (topic_stream(spark, decisions_source, DECISION_LOG_SCHEMA)
           .select("event_id", F.col("transaction_id").alias("d_tid"), "scored_at", "batch_id", "decision")
           .withColumnRenamed("batch_id", "log_batch_id")
           .withWatermark("scored_at", watermark))
    lab = (events.validate_label_messages(topic_stream(spark, labels_source, MESSAGE_SCHEMA)).where(F.col("valid"))
           .select(F.col("transaction_id").alias("l_tid"), "labeled_at", "is_fraud", F.col("offset").alias("label_offset"))
           .withWatermark("labeled_at", watermark))
    joined = dec.join(lab, F.expr(f"d_tid = l_tid AND labeled_at >= scored_at AND labeled_at <= scored_at + interval {horizon}"))
    log = BatchLog(sub(root, "matches"))
    q = (joined.writeStream.outputMode("append").foreachBatch(lambda df, bid: log.write(df, bid))
         .option("checkpointLocation", sub(root, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    return log.read(spark, _match_schema())


def _match_schema():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("event_id", T.StringType()), T.StructField("d_tid", T.LongType()),
        T.StructField("scored_at", T.TimestampType()), T.StructField("log_batch_id", T.LongType()),
        T.StructField("decision", T.StringType()), T.StructField("l_tid", T.LongType()),
        T.StructField("labeled_at", T.TimestampType()), T.StructField("is_fraud", T.BooleanType()),
        T.StructField("label_offset", T.LongType())])


def latest_decisions(spark: SparkSession, source: str | dict, root: str) -> KeyedStore:
    """Stream the decision log into the prediction store: per event_id the
    attempt with the greatest (batch_id, scored_at), kept as state."""
    use_rocksdb_state(spark)
    log = topic_stream(spark, source, DECISION_LOG_SCHEMA)
    others = [c for c in log.columns if c != "event_id"]
    agg = log.groupBy("event_id").agg(F.max_by(F.struct(*others), F.struct("batch_id", "scored_at")).alias("_r")).select(
        "event_id", *[F.col(f"_r.{c}").alias(c) for c in others])
    store = KeyedStore(sub(root, "prediction_store"), ["event_id"], ["batch_id"])
    renamed = agg.withColumnRenamed("batch_id", "log_batch_id")
    q = (renamed.writeStream.outputMode("update").foreachBatch(lambda df, bid: store.write(df, bid))
         .option("checkpointLocation", sub(root, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    return store


def hourly_decision_rates(store_view: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of scored_at over the store rows."""
    w = F.window("scored_at", "1 hour")
    return store_view.groupBy(w.alias("w")).agg(
        *[F.sum(F.when(F.col("decision") == d, 1).otherwise(0)).cast("long").alias(d) for d in ("approve", "review", "block")],
        F.count(F.lit(1)).alias("total")).select(
        F.col("w.start").alias("window_start"), "approve", "review", "block", "total",
        (F.col("review") / F.col("total")).alias("review_rate"))


@dataclass
class ReviewRateMonitor:
    """Each micro-batch: upsert the changed decisions into the monitor's store,
    take the newest rows of the store, recompute the review rate, and save and
    publish an alert when it reaches reference x multiplier. A retry that moves
    an event back in time frees its place for the row that it had pushed out.
    The store is cut by time, so a batch reads the newest slices only."""
    root: str
    reference_review_rate: float = 0.10
    threshold_multiplier: float = 2.0
    limit: int = 500

    @property
    def store(self) -> SlicedStore:
        return SlicedStore(sub(self.root, "decision_slices"), "event_id", "scored_at", _monitored_schema())

    @property
    def alerts(self) -> KeyedStore:
        return KeyedStore(sub(self.root, "alert_store"), ["alert_id"], ["created_at"])

    @property
    def alert_topic(self) -> Topic:
        return Topic(sub(self.root, "model_alerts"))

    def current_alert(self, spark: SparkSession) -> DataFrame:
        """The alert, if any, over the newest rows of the store."""
        return monitoring.review_rate_alert(self.store.newest(spark, self.limit), self.reference_review_rate, self.threshold_multiplier)

    def process_batch(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        self.store.write(changed, batch_id)
        alert = self.current_alert(spark).withColumn(
            "metadata", F.to_json(F.struct("reference_review_rate", "current_review_rate"))).persist()
        self.alerts.write(alert.select("alert_id", "created_at", "severity", "alert_type", "message", "metadata"), batch_id)
        self.alert_topic.publish(alert.select(F.col("alert_id").alias("key"), F.to_json(F.struct(*alert.columns)).alias("value")),
                                 batch_id)
        alert.unpersist()

    def run(self, spark: SparkSession, source: str | dict, interval_seconds: int | None = None,
            max_files_per_trigger: int | None = None) -> DataFrame:
        use_rocksdb_state(spark)
        log = topic_stream(spark, source, DECISION_LOG_SCHEMA, max_files_per_trigger)
        latest = log.groupBy("event_id").agg(
            F.max_by(F.struct("scored_at", "decision"), F.struct("batch_id", "scored_at")).alias("_r"),
            F.collect_set(self.store.slice_of("scored_at")).alias("slices")).select("event_id", "_r.scored_at", "_r.decision", "slices")
        writer = (latest.writeStream.outputMode("update").foreachBatch(self.process_batch)
                  .option("checkpointLocation", sub(self.root, "checkpoint")))
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds") if interval_seconds else writer.trigger(availableNow=True)
        writer.start().awaitTermination()
        return self.current_alert(spark)


def _monitored_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField("event_id", T.StringType()), T.StructField("scored_at", T.TimestampType()),
                         T.StructField("decision", T.StringType())])
