"""Streaming jobs against their batch definitions."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.operators.events import event_fields, first_delivery, validate_transaction_messages
from cardwise.plans import events, streams
from cardwise.plans.sql import statement
from cardwise.sources.tables import read_table
from tests.compare import assert_same

SCORED = ["event_id", "transaction_id", "fraud_probability", "calibrated_probability", "conformal_prediction_set",
          "uncertainty", "decision"]


def test_scoring_stream_equals_batch_scoring(spark, sf_mid):
    stream = streams.scoring_stream(spark, sf_mid)
    batch = events.score_events(spark, sf_mid)
    assert stream.select(*SCORED).exceptAll(batch.select(*SCORED)).count() == 0
    assert batch.select(*SCORED).exceptAll(stream.select(*SCORED)).count() == 0
    assert stream.where(F.col("latency_ms") < 0).count() == 0


def test_restart_after_store_write_gives_same_store(spark, sf_small):
    once = streams.scoring_stream(spark, sf_small).select(*SCORED)
    again = streams.scoring_stream_restart(spark, sf_small).select(*SCORED)
    assert again.count() == again.select("event_id").distinct().count()
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_dedup_stream_keeps_first_delivery(spark, sf_mid):
    got = streams.event_dedup_stream(spark, sf_mid)
    msgs = read_table(spark, sf_mid, "txn_messages")
    want = first_delivery(event_fields(validate_transaction_messages(msgs))).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_label_stream_equals_batch_labels(spark, sf_mid):
    got = streams.label_stream(spark, sf_mid)
    want = events.current_labels(spark, sf_mid).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_label_join_stream_against_brute_force(spark, sf_mid):
    got = streams.label_join_stream(spark, sf_mid)
    from cardwise.plans.inputs import prediction_store
    store = prediction_store(spark, sf_mid)
    labels = events.validate_label_events(spark, sf_mid).where("valid")
    pairs = store.alias("s").join(labels.alias("l"), F.expr(
        "s.transaction_id = l.transaction_id AND l.labeled_at >= s.scored_at AND l.labeled_at <= s.scored_at + interval 30 days"))
    best = pairs.groupBy("s.event_id").agg(F.max_by(F.struct("l.labeled_at", "l.is_fraud"),
                                                     F.struct("l.labeled_at", "l.offset")).alias("b"))
    want = store.join(best, "event_id", "left").select(
        "event_id", "transaction_id", "scored_at", "decision", F.col("b.labeled_at").alias("labeled_at"),
        F.col("b.is_fraud").alias("is_fraud"))
    assert got.count() == store.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_decision_rate_windows(spark, sf_mid):
    assert_same(streams.decision_rate_windows(spark, sf_mid), statement("decision_rate_windows"), sf_mid)


def test_monitor_stream(spark, sf_mid):
    assert_same(streams.monitor_stream(spark, sf_mid), statement("monitor_stream"), sf_mid,
                ignore=("alert_id", "created_at"))


def test_bounded_runs_store_exactly_as_many_and_go_on(spark, sf_small, tmp_path):
    total = events.score_events(spark, sf_small).count()
    root = str(tmp_path)
    first = streams.bounded_consume(spark, sf_small, 10, root)
    ids = {r.event_id for r in first.collect()}
    assert len(ids) == 10
    second = {r.event_id for r in streams.bounded_consume(spark, sf_small, 7, root).collect()}
    assert ids < second and 10 < len(second) <= 17
    streams.bounded_consume(spark, sf_small, 10 * total, root)
    everything = streams.bounded_consume(spark, sf_small, 5, root).select(*SCORED)
    assert everything.exceptAll(events.score_events(spark, sf_small).select(*SCORED)).count() == 0
    assert everything.count() == total


def test_monitor_takes_back_rows_pushed_out_by_a_backdated_retry(spark, tmp_path):
    from cardwise.sources.tables import DECISION_LOG_SCHEMA
    from cardwise.streaming.stateful import ReviewRateMonitor

    def decision(event, minute, kind, attempt):
        return (event, 1, datetime.datetime(2026, 7, 1, 0, minute), "m", "f", "p", 0.5, 0.5, ["legit"], "low", kind, [], 1.0, attempt)

    # Made-up log in two files: event c is scored again with an earlier time, so a and b are the newest two.
    for k, rows in enumerate([[decision("a", 1, "review", 0), decision("b", 2, "review", 0), decision("c", 3, "approve", 0)],
                              [decision("c", 0, "approve", 1)]]):
        spark.createDataFrame(rows, DECISION_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        alert = ReviewRateMonitor(f"{tmp_path}/monitor", limit=2).run(spark, f"{tmp_path}/log", max_files_per_trigger=1).collect()
        assert [r.current_review_rate for r in alert] == [[0.5], [1.0]][k]


def test_newest_rows_come_from_the_newest_slices(spark, tmp_path):
    """Random decisions that move in time, against the same log read as a whole."""
    import random

    from cardwise.streaming.slices import SlicedStore

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("at", T.TimestampType()), T.StructField("v", T.LongType())])
    store, rng, current, been = SlicedStore(f"{tmp_path}/store", "k", "at", schema), random.Random(6), {}, {}
    for batch in range(5):
        changed = {}
        for k in rng.sample(range(60), 25):
            hour = rng.randrange(40)
            been.setdefault(k, set()).add(hour)
            changed[k] = current[k] = (k, datetime.datetime(2026, 7, 1 + hour // 24, hour % 24, rng.randrange(60)), batch)
        rows = spark.createDataFrame([(*r, [int(datetime.datetime(2026, 7, 1, tzinfo=datetime.UTC).timestamp()) // 3600 + h for h in been[r[0]]])
                                      for r in changed.values()], T.StructType([*schema.fields, T.StructField("slices", T.ArrayType(T.LongType()))]))
        for _ in range(2 if batch == 3 else 1):  # a repeated batch changes nothing
            store.write(rows, batch)
        for limit in (1, 7, 100):
            want = sorted(current.values(), key=lambda r: (r[1], r[0]), reverse=True)[:limit]
            assert sorted(map(tuple, store.newest(spark, limit).collect())) == sorted(want)
    found = store.newest(spark, 3)
    assert len({f.split("slice=")[1].split("/")[0] for f in found.inputFiles()}) <= 4 < len(store.slices(spark))


def test_store_compaction_keeps_the_view(spark, sf_small):
    import tempfile

    from cardwise.streaming.io import KeyedStore

    root = tempfile.mkdtemp(prefix="store-")
    store = KeyedStore(root + "/store", ["k"], ["batch_id"])
    # Made-up rows: key b is replaced in batch 1 and again after the snapshot.
    store.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    store.write(spark.createDataFrame([("b", 2)], "k string, v int"), 1)
    assert store.compact(spark) == 1
    store.write(spark.createDataFrame([("b", 3), ("c", 1)], "k string, v int"), 2)
    got = {r["k"]: r["v"] for r in store.view(spark).collect()}
    assert got == {"a": 1, "b": 3, "c": 1}
    assert store.rows(spark).count() == 4


def test_stream_without_dead_letter_target_fails_on_invalid_event(spark, sf_small):
    import pytest
    from pyspark.errors import StreamingQueryException

    job = streams.scoring_stream_job(spark, sf_small, dead_letters_enabled=False)
    with pytest.raises(StreamingQueryException):
        job.run(spark)
    # Nothing was committed: a second run with dead letters enabled starts from the first offset.
    retry = streams.scoring_stream_job(spark, sf_small, job.paths.root)
    retry.run(spark)
    assert retry.store_view(spark).count() == events.score_events(spark, sf_small).count()


def test_decisions_published_for_every_stored_event(spark, sf_small):
    import os

    job = streams.scoring_stream_job(spark, sf_small)
    job.run(spark)
    published = spark.read.parquet(job.paths.decisions.path)
    stored = job.store_view(spark)
    keys = published.select(F.get_json_object("value", "$.event_id").alias("event_id")).distinct()
    assert keys.exceptAll(stored.select("event_id")).count() == 0
    assert stored.select("event_id").exceptAll(keys).count() == 0
    assert os.path.isdir(job.paths.checkpoint.replace("file:", ""))


def test_restart_in_the_middle_of_several_batches(spark, sf_small):
    import tempfile

    import pytest
    from pyspark.errors import StreamingQueryException

    from cardwise.streaming.scoring_stream import ScoringStream, ScoringStreamPaths

    import glob
    import shutil

    # The topic as three record files (one per topic partition) so the stream runs three micro-batches.
    msgs = read_table(spark, sf_small, "txn_messages")
    staging, flat = tempfile.mkdtemp(prefix="topic-staging-"), tempfile.mkdtemp(prefix="topic-files-")
    for p in range(3):
        msgs.where(F.col("partition") == p).coalesce(1).write.parquet(f"{staging}/file{p}")
        shutil.copy(glob.glob(f"{staging}/file{p}/*.parquet")[0], f"{flat}/records-{p}.parquet")

    terms, knots, policy = events.scoring_artifacts(spark, sf_small)

    def job(root, **kw):
        return ScoringStream(source=flat, paths=ScoringStreamPaths(root), terms=terms, knots=knots, policy=policy,
                             model_version=events.DEFAULT_MODEL, max_files_per_trigger=1, **kw)

    straight = job(tempfile.mkdtemp(prefix="straight-"))
    straight.run(spark)
    root = tempfile.mkdtemp(prefix="restarted-")
    with pytest.raises(StreamingQueryException):
        job(root, fail_after_store=lambda b: b == 1).run(spark)
    resumed = job(root)
    resumed.run(spark)
    a = straight.store_view(spark).select(*SCORED)
    b = resumed.store_view(spark).select(*SCORED)
    assert a.count() == b.count() == b.select("event_id").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    batches = sorted(r["batch_id"] for r in resumed.paths.store.read(spark).select("batch_id").distinct().collect())
    assert batches == [0, 1, 2]


def test_join_state_is_one_store_per_partition(spark, tmp_path):
    """Made-up decisions and labels; a label of another transaction or from before the decision matches nothing."""
    import os

    from cardwise.sources.tables import DECISION_LOG_SCHEMA, MESSAGE_SCHEMA
    from cardwise.streaming.stateful import decision_label_matches

    at = datetime.datetime(2026, 7, 1)
    decisions = [(e, t, at, "m", "f", "p", 0.5, 0.5, ["legit"], "low", "approve", [], 1.0, 0) for e, t in (("a", 1), ("b", 2), ("c", 3))]
    label = '{"event_id": "l", "transaction_id": %d, "labeled_at": "2026-%sT00:00:00Z", "is_fraud": true, "label_source": "s", "schema_version": "v1"}'
    labels = [("fraud-labels", 0, i, at, None, (label % x).encode()) for i, x in enumerate(((1, "07-02"), (2, "06-30"), (4, "07-02")))]
    spark.createDataFrame(decisions, DECISION_LOG_SCHEMA).write.parquet(f"{tmp_path}/decisions")
    spark.createDataFrame(labels, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/labels")
    found = decision_label_matches(spark, f"{tmp_path}/decisions", f"{tmp_path}/labels", f"{tmp_path}/run")
    assert [(r.event_id, r.label_offset) for r in found.collect()] == [("a", 0)]
    partition = f"{tmp_path}/run/checkpoint/state/0/0"
    assert not [n for n in os.listdir(partition) if n.startswith(("left", "right"))]


def test_label_of_an_earlier_attempt_is_not_taken_over(spark, tmp_path):
    """Made-up attempts: event a is scored again after its label came, b before, c has no label; two more have no event id or batch."""
    from cardwise.sources.tables import DECISION_LOG_SCHEMA, MESSAGE_SCHEMA

    day = lambda d: datetime.datetime(2026, 7, d)
    attempts = [("a", 1, 1, 0), ("a", 1, 5, 1), ("b", 2, 1, 0), ("b", 2, 2, 1), ("c", 3, 1, 0), (None, 1, 1, 0), ("d", 2, 1, None)]
    decisions = [(e, t, day(d), "m", "f", "p", 0.5, 0.5, ["legit"], "low", "approve", [], 1.0, b) for e, t, d, b in attempts]
    label = '{"event_id": "l", "transaction_id": %d, "labeled_at": "2026-07-%02dT00:00:00Z", "is_fraud": %s, "label_source": "s", "schema_version": "v1"}'
    labels = [("fraud-labels", 0, i, day(1), None, (label % x).encode()) for i, x in enumerate(((1, 3, "true"), (2, 3, "true"), (2, 4, "false")))]
    spark.createDataFrame(decisions, DECISION_LOG_SCHEMA).write.parquet(f"{tmp_path}/decision_log.parquet")
    spark.createDataFrame(labels, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/label_messages.parquet")
    got = streams.label_join_stream(spark, str(tmp_path))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large to broadcast
    try:
        plan = got.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2 and "reason_codes" not in plan
    assert {r.event_id: r.is_fraud for r in got.collect()} == {"a": None, "b": False, "c": None, None: None, "d": None}
