"""Texts at the edge of the event contracts, and topics without good or bad messages. All payloads are made up."""

import datetime

import pytest

from cardwise.operators import events
from cardwise.plans import events as jobs
from cardwise.plans import streams
from cardwise.sources.tables import MESSAGE_SCHEMA

EVENT = ('{"event_id": "made-up", "transaction_id": 31, "event_time": "2026-07-01T08:15:00Z", "amount": 3.5, "transaction_dt": 10, '
         '"product_cd": "H", "card_features": {"card1": 5}, "schema_version": "v1"}')
AT = datetime.datetime(2026, 7, 1, 9)


def messages(spark, payloads, topic="transaction-events"):
    return spark.createDataFrame([(topic, 0, i, AT, b"k", p.encode()) for i, p in enumerate(payloads)], MESSAGE_SCHEMA)


@pytest.mark.parametrize("change, valid", [
    (lambda e: e, True),
    (lambda e: f" {e}\n ", True),
    (lambda e: e + " tail", False),
    (lambda e: e + e, False),
    (lambda e: e + "}", False),
    (lambda e: e + ", 1", False),
    (lambda e: e.replace('"card1": 5', '"x": [1e400, "y"]'), False),
    (lambda e: e.replace('"card1": 5', '"x": [[{"deep": -9e999}]]'), False),
    (lambda e: e.replace('"card1": 5', '"x": "Infinity", "y": 1e10'), True),
    (lambda e: e.replace('"card1": 5', '"x": "1e400 \\" 2e500"'), True),
    (lambda e: e.replace("08:15:00Z", "08:15:00Z\\n"), False),
    (lambda e: e.replace("2026-07-01T08:15:00Z", "20260701T081500Z"), True),
    (lambda e: e.replace("2026-07-01T08:15:00Z", "20260701T081500"), False),
])
def test_one_strict_object(spark, change, valid):
    row = events.event_fields(events.validate_transaction_messages(messages(spark, [change(EVENT)]))).collect()
    assert len(row) == valid
    if valid:
        assert row[0].event_time.minute == 15


def test_label_and_alert_texts(spark):
    label = '{"event_id": "label-31", "transaction_id": 31, "labeled_at": "2026-07-02T00:00:00Z", "is_fraud": true, "label_source": "made_up", "schema_version": "v1"}'
    checked = events.validate_label_messages(messages(spark, [label, label + "x", label + label], "fraud-labels"))
    assert [r.valid for r in checked.orderBy("offset").collect()] == [True, False, False]
    reasons = {r.error_message for r in events.dead_letters(checked, "fraud-labels", "fraud label").collect()}
    assert reasons == {"payload is not one JSON document"}
    alerts = [("a", AT, "info", "t", "m", meta) for meta in ('{"x": 1}', '{"x": 1} y', '{"x": 1e999}', '{"x": "1e999"}')]
    df = spark.createDataFrame(alerts, "alert_id string, created_at timestamp, severity string, alert_type string, message string, metadata string")
    rule = dict(events.alert_record_rules())["metadata"]
    assert [r[0] for r in df.select(rule).collect()] == [True, False, False, True]


@pytest.mark.parametrize("payloads, stored, dead", [(["nothing good"] * 2, 0, 2), ([EVENT], 1, 0), ([], 0, 0)])
def test_topics_of_one_kind(spark, sf_small, tmp_path, payloads, stored, dead):
    for name in ("model_terms", "calibration_knots", "decision_policies"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    messages(spark, payloads).coalesce(1).write.parquet(f"{tmp_path}/txn_messages.parquet")
    assert jobs.dead_letter_rows(spark, str(tmp_path)).count() == dead
    job = streams.scoring_stream_job(spark, str(tmp_path))
    job.run(spark)
    if payloads:
        assert job.store_view(spark).count() == stored
        assert job.paths.dead_letters.read(spark).count() == dead


def test_label_rules_run_once_per_message(spark):
    """A filter on validity reads the result of the rules; made-up messages, among them none, half a document and a wrong type."""
    text = '{"event_id": "l", "transaction_id": %s, "labeled_at": "2026-07-01T00:00:00Z", "is_fraud": true, "label_source": "s", "schema_version": "v1"}'
    values = [(text % 7).encode(), (text % '"7"').encode(), (text % 7)[:-1].encode(), b"\xff", b"", None]
    rows = spark.createDataFrame([("fraud-labels", 0, i, None, None, v) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    checked = events.validate_label_messages(rows)
    got = [(r.valid, r.error_type, r.transaction_id) for r in checked.orderBy("offset").collect()]
    rejected = (False, "ValidationError", None)
    assert got == [(True, None, 7), rejected, rejected, (False, "UnicodeDecodeError", None), rejected, rejected]
    plan = checked.where("valid").select("transaction_id", "is_fraud")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.label_source, VariantType") == 1
