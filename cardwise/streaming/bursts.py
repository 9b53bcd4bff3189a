"""Bursts of payments per card, as card testing shows them, from the event stream."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import events
from cardwise.operators.bursts import bursts
from cardwise.streaming.io import KeyedStore, sub, topic_stream, use_rocksdb_state


@dataclass
class CardBursts:
    """Keeps the first delivery of every valid event, and finds bursts among those that came in time.

    An event is late if its first delivery came more than ``allowed_lateness_hours``
    after its event time. A watermark would judge by what happened to be read before;
    this rule gives the same bursts for any order of reading and any batches.
    """
    root: str
    gap_seconds: int = 600
    allowed_lateness_hours: int = 24

    @property
    def in_time(self) -> KeyedStore:
        return KeyedStore(sub(self.root, "card_events"), ["event_id"], ["batch_id"])

    @property
    def set_aside(self) -> KeyedStore:
        return KeyedStore(sub(self.root, "late_events"), ["event_id"], ["batch_id"])

    def process_batch(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        waited = F.unix_micros("timestamp") - F.unix_micros("event_time")
        late = waited > self.allowed_lateness_hours * 3_600_000_000
        self.set_aside.write(changed.where(late), batch_id)
        self.in_time.write(changed.where(~late), batch_id)
        changed.unpersist()

    def run(self, spark: SparkSession, source: str | dict, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read what the topic holds now; returns the bursts among all events read so far."""
        use_rocksdb_state(spark)
        fields = events.event_fields(events.validate_transaction_messages(topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger)))
        kept = ["timestamp", "event_time", "card1", "TransactionAmt"]
        first = fields.groupBy("event_id").agg(F.min_by(F.struct(*kept), F.struct("timestamp", "partition", "offset")).alias("first"))
        query = (first.select("event_id", "first.*").writeStream.outputMode("update").foreachBatch(self.process_batch)
                 .option("checkpointLocation", sub(self.root, "checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination()
        return self.bursts(spark)

    def late_events(self, spark: SparkSession) -> DataFrame:
        """Events set aside, without those of which an earlier delivery was read since."""
        return self.set_aside.view(spark).join(self.in_time.read(spark).select("event_id"), "event_id", "left_anti").drop("batch_id")

    def bursts(self, spark: SparkSession) -> DataFrame:
        return bursts(self.in_time.view(spark), "card1", "event_time", "TransactionAmt", self.gap_seconds)
