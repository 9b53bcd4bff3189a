"""The scoring stream: validate -> dead-letter rejects -> score -> upsert the
prediction store -> publish decisions -> commit.

Each micro-batch runs inside ``foreachBatch``; the checkpoint commits the
batch only after the function returns, so a failure anywhere leaves the
input offsets where they were and the batch is replayed. Every write is an
idempotent overwrite of that batch's own partition, and the store view keeps
the newest row per event_id, so a replay replaces rather than duplicates.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import events
from cardwise.operators.events import event_fields, first_delivery, validate_transaction_messages
from cardwise.streaming.io import BatchLog, KeyedStore, Topic, sub, topic_records, topic_stream

STORE_COLUMNS = ["event_id", "transaction_id", "scored_at", "model_version", "feature_schema_version",
                 "decision_policy_version", "fraud_probability", "calibrated_probability", "conformal_prediction_set",
                 "uncertainty", "decision", "reason_codes", "latency_ms"]


@dataclass
class ScoringStreamPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return sub(self.root, "checkpoint")

    @property
    def store(self) -> KeyedStore:
        return KeyedStore(sub(self.root, "prediction_store"), ["event_id"], ["batch_id", "scored_at"])

    @property
    def decisions(self) -> Topic:
        return Topic(sub(self.root, "fraud_decisions"))

    @property
    def dead_letters(self) -> Topic:
        return Topic(sub(self.root, "dead_letter_events"))

    @property
    def progress(self) -> BatchLog:
        return BatchLog(sub(self.root, "bounded_progress"))


class InjectedFailure(RuntimeError):
    """Raised on purpose to stop a stream between its writes."""


@dataclass
class ScoringStream:
    """Configuration of one scoring stream."""
    source: str | dict
    paths: ScoringStreamPaths
    terms: list
    knots: list
    policy: object
    model_version: str
    dead_letters_enabled: bool = True
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None
    fail_after_store: Callable[[int], bool] | None = None
    compact_every: int | None = 100

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        from cardwise.plans.events import score_event_frame

        started_us = int(time.time() * 1_000_000)
        spark = batch.sparkSession
        checked = validate_transaction_messages(batch).persist()
        try:
            rejected = events.dead_letters(checked)
            if self.dead_letters_enabled:
                self.paths.dead_letters.publish(rejected.select(
                    F.col("dead_letter_id").alias("key"), F.to_json(F.struct(*rejected.columns)).alias("value")), batch_id)
            elif rejected.limit(1).count() > 0:
                raise ValueError("invalid transaction event and no dead-letter target")
            ev = first_delivery(event_fields(checked))
            scored = score_event_frame(ev, self.terms, self.knots, self.policy, self.model_version)
            now = F.current_timestamp()
            scored = scored.withColumn("scored_at", F.greatest(now, F.col("timestamp"))).withColumn(
                "latency_ms", F.greatest(F.lit(0.0), (F.unix_micros(now) - F.lit(started_us)).cast("double") / 1000.0))
            stored = scored.select(*STORE_COLUMNS)
            self.paths.store.write(stored, batch_id)
            if self.fail_after_store and self.fail_after_store(batch_id):
                raise InjectedFailure(f"stopped after the store write of batch {batch_id}")
            written = self.paths.store.read(spark).where(F.col("batch_id") == batch_id)
            self.paths.decisions.publish(written.select(
                F.col("transaction_id").cast("string").alias("key"),
                F.to_json(F.struct(*[c for c in written.columns])).alias("value")), batch_id)
            if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
                self.paths.store.compact(spark)
        finally:
            checked.unpersist()

    def start(self, spark: SparkSession):
        stream = topic_stream(spark, self.source, max_files_per_trigger=self.max_files_per_trigger,
                              max_offsets_per_trigger=self.max_offsets_per_trigger)
        return (stream.writeStream.foreachBatch(self.process_batch)
                .option("checkpointLocation", self.paths.checkpoint)
                .trigger(availableNow=True).start())

    def run(self, spark: SparkSession) -> None:
        """Run until the available input is consumed."""
        self.start(spark).awaitTermination()

    def run_bounded(self, spark: SparkSession, max_events: int) -> None:
        """Process messages up to the one that brings the ``max_events``-th
        distinct valid event of this run, or all there are. Progress is kept
        per partition, and only after all writes, so the next run goes on
        behind that message and a failed run is repeated."""
        seen, run = self.paths.progress, 0
        rest = topic_records(spark, self.source)
        if seen.exists(spark):
            done = seen.read(spark)
            run = (done.agg(F.max("batch_id")).first()[0] or 0) + 1
            done = done.groupBy("partition").agg(F.max("through").alias("through"))
            rest = rest.join(done, "partition", "left").where("through IS NULL OR offset > through").drop("through")
        place = F.struct("offset", "partition")
        valid = event_fields(validate_transaction_messages(rest)).groupBy("event_id").agg(F.min(place).alias("place"))
        last = valid.orderBy("place").limit(int(max_events)).agg(F.count("*").alias("n"), F.max("place").alias("place")).first()
        if last.n == max_events:
            rest = rest.where(place <= F.struct(F.lit(last.place["offset"]).cast("long"), F.lit(last.place["partition"]).cast("int")))
        through = rest.groupBy("partition").agg(F.max("offset").alias("through"))
        self.process_batch(rest, run)
        seen.write(through, run)

    def store_view(self, spark: SparkSession) -> DataFrame:
        return self.paths.store.view(spark)
