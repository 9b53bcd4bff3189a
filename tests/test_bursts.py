"""Bursts of payments per card."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardwise.operators.bursts import bursts
from cardwise.operators.events import event_fields, validate_transaction_messages
from cardwise.plans import streams
from cardwise.plans.inputs import tables
from cardwise.session import scratch_path
from cardwise.streaming.bursts import CardBursts

GAP = timedelta(seconds=600)


def scan(rows):
    """Bursts of ``(card, time, amount)`` rows by a plain scan."""
    by_card, found = defaultdict(list), set()
    for card, at, amount in rows:
        if card is not None and at is not None:
            by_card[card].append((at, amount))
    for card, own in by_card.items():
        own.sort()
        run = [own[0]]
        for row in [*own[1:], (datetime.max.replace(tzinfo=own[0][0].tzinfo), 0.0)]:
            if row[0] - run[-1][0] > GAP:
                if len(run) > 1:
                    found.add((card, run[0][0], run[-1][0], len(run), round(sum(a for _, a in run), 6)))
                run = []
            run.append(row)
    return found


def as_set(df):
    return {(r.card1, r.started_at, r.ended_at, r.events, round(r.amount, 6)) for r in df.collect()}


def test_bursts_equal_a_plain_scan(spark):
    rng, start = random.Random(5), datetime(2026, 6, 10)
    rows = [(None, start, 1.0), (1, None, 1.0), (2, start, 1.0), (2, start + GAP, 2.0), (3, start, 1.0), (3, start + GAP + timedelta(microseconds=1), 2.0),
            (4, datetime(1969, 12, 31, 23, 55), 1.0), (4, datetime(1970, 1, 1, 0, 1), 1.0)]
    # One card pays without a pause over many slices, the others now and then.
    rows += [(7, start + timedelta(seconds=500 * i), 1.0) for i in range(300)]
    rows += [(rng.randrange(10, 30), start + timedelta(seconds=rng.randrange(400_000)), float(rng.randrange(100))) for _ in range(4_000)]
    df = spark.createDataFrame(rows, "card1 bigint, at timestamp, amount double").repartition(5)
    got = as_set(bursts(df, "card1", "at", "amount"))
    assert got == scan(rows) and any(r[3] == 300 for r in got)
    assert bursts(df.limit(0), "card1", "at", "amount").count() == 0


def expected(spark, data_dir):
    first = {}
    fields = event_fields(validate_transaction_messages(tables(spark, data_dir, "txn_messages")[0]))
    for r in fields.orderBy("timestamp", "partition", "offset").collect():
        first.setdefault(r.event_id, r)
    in_time = [r for r in first.values() if r.timestamp - r.event_time <= timedelta(hours=24)]
    return scan((r.card1, r.event_time, r.TransactionAmt) for r in in_time), len(first) - len(in_time)


@pytest.mark.parametrize("tables_dir", ["sf_mid", "odd_dir"])
def test_stream_finds_the_bursts_of_the_topic(spark, request, tables_dir):
    data_dir = request.getfixturevalue(tables_dir)
    want, _ = expected(spark, data_dir)
    assert want and as_set(streams.card_burst_stream(spark, data_dir)) == want


def test_order_batches_and_a_restart_change_nothing(spark, sf_small):
    messages, topic = tables(spark, sf_small, "txn_messages")[0], scratch_path(spark, "shuffled-topic")
    # Redelivered messages may be read before the first delivery.
    for part in range(4):
        messages.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(topic)
    root = scratch_path(spark, "bursts")

    class Failing(CardBursts):
        def process_batch(self, changed, batch_id):
            super().process_batch(changed, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped after the batch was written, before it was committed")

    with pytest.raises(StreamingQueryException):
        Failing(root).run(spark, topic, max_files_per_trigger=1)
    job = CardBursts(root)
    want, late = expected(spark, sf_small)
    assert as_set(job.run(spark, topic, max_files_per_trigger=1)) == want
    assert job.late_events(spark).count() == late
