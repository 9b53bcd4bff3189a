"""Fraud labels that arrive late, as chargebacks do.

The stream state remembers which transactions were seen, so a redelivered message
never starts a second label. Labels that aren't due yet are handed from batch to batch
in a table of their own; a batch reads only what its predecessor left waiting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.operators import events
from cardwise.streaming.io import BatchLog, sub, topic_stream, use_rocksdb_state

WAITING = T.StructType([T.StructField("transaction_id", T.LongType()), T.StructField("due_at", T.TimestampType())])
RELEASED = T.StructType([T.StructField("transaction_id", T.LongType()), T.StructField("label_event_id", T.StringType()),
                         T.StructField("is_fraud", T.BooleanType()), T.StructField("due_at", T.TimestampType())])
CLOCK = T.StructType([T.StructField("clock", T.TimestampType())])
CLOCK_GROUPS = 64


@dataclass
class LabelRelease:
    """Sends the label of a transaction once, ``delay_seconds`` after its first valid message.

    Time is the greatest timestamp of all messages read so far, valid or not.
    ``labels`` has ``TransactionID`` and ``isFraud``.
    """
    root: str
    labels: DataFrame
    delay_seconds: int = 30

    @property
    def waiting(self) -> BatchLog:
        return BatchLog(sub(self.root, "waiting_labels"))

    @property
    def released(self) -> BatchLog:
        return BatchLog(sub(self.root, "released_labels"))

    @property
    def clock(self) -> BatchLog:
        return BatchLog(sub(self.root, "clock"))

    def process_batch(self, seen: DataFrame, batch_id: int) -> None:
        spark, seen = seen.sparkSession, seen.persist()
        before = F.col("batch_id") == batch_id - 1
        latest = self.clock.read(spark, CLOCK).where(before).select("clock").unionByName(seen.select(F.timestamp_micros("latest").alias("clock")))
        now = latest.agg(F.max("clock").alias("clock"))
        self.clock.write(now, batch_id)
        delay = self.delay_seconds * 1_000_000
        new = seen.where("first IS NOT NULL").select("transaction_id", F.timestamp_micros(F.col("first") + delay).alias("due_at"))
        known = self.waiting.read(spark, WAITING).where(before).select("transaction_id", "due_at").unionByName(new)
        known = known.join(F.broadcast(now), F.lit(True), "left").persist()
        due = known.where("due_at <= clock")
        labels = self.labels.select(F.col("TransactionID").alias("transaction_id"), (F.col("isFraud") == 1).alias("is_fraud"))
        self.released.write(due.join(labels, "transaction_id").select(
            "transaction_id", F.concat(F.lit("label-"), F.col("transaction_id").cast("string")).alias("label_event_id"), "is_fraud", "due_at"), batch_id)
        self.waiting.write(known.where("due_at > clock").drop("clock"), batch_id)
        known.unpersist()
        seen.unpersist()

    def run(self, spark: SparkSession, source: str | dict, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read what the topic holds now, in order of its files or offsets; returns all labels sent so far."""
        use_rocksdb_state(spark)
        checked = events.validate_transaction_messages(topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
        # Rejected messages only move the clock; several groups share them.
        seen = events.event_fields(checked).select("transaction_id", F.unix_micros("timestamp").alias("at"))
        rejected = checked.where(~F.col("valid")).select((-F.pmod(F.xxhash64("partition", "offset"), F.lit(CLOCK_GROUPS))).alias("transaction_id"),
                                                         F.unix_micros("timestamp").alias("at"))
        # All rows of a batch carry its time, also when the batch is repeated: a transaction is new if its first batch is its last.
        times = seen.unionByName(rejected).withColumn("batch_time", F.current_timestamp()).groupBy("transaction_id").agg(
            F.min("at").alias("first"), F.max("at").alias("latest"), F.min("batch_time").alias("began"), F.max("batch_time").alias("now"))
        new = (F.col("transaction_id") > 0) & (F.col("began") == F.col("now"))
        arrived = times.select("transaction_id", F.when(new, F.col("first")).alias("first"), "latest")
        query = (arrived.writeStream.outputMode("update").foreachBatch(self.process_batch)
                 .option("checkpointLocation", sub(self.root, "checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination()
        return self.released.read(spark, RELEASED).select(*RELEASED.names)
