"""Contract rules: Spark column expressions against plain-Python checks."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwise.operators import events
from cardwise.plans import events as jobs
from cardwise.sources.tables import MESSAGE_SCHEMA, read_table
from tests import python_contracts as ref


def _messages(spark, payloads):
    rows = [("transaction-events", 0, i, pd.Timestamp("2026-06-12T00:00:00").to_pydatetime(), b"k", p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


GOOD = (b'{"event_id": "e1", "transaction_id": 7, "event_time": "2026-06-12T03:28:40Z", "amount": 42.06, '
        b'"transaction_dt": 142120.0, "product_cd": "W", "card_features": {"card1": 1681}, "address_features": {}, '
        b'"email_domain_features": {}, "identity_features": {}, "schema_version": "v1"}')

# Hand-made payloads (invented for this test), each breaking one rule.
CASES = [
    GOOD,
    GOOD.replace(b'"amount": 42.06', b'"amount": "42.06"'),
    GOOD.replace(b'"amount": 42.06', b'"amount": -1'),
    GOOD.replace(b'"amount": 42.06', b'"amount": 1e400'),
    GOOD.replace(b'"transaction_id": 7', b'"transaction_id": 0'),
    GOOD.replace(b'"transaction_id": 7', b'"transaction_id": "7"'),
    GOOD.replace(b'"transaction_id": 7', b'"transaction_id": 7.0'),
    GOOD.replace(b'"transaction_id": 7', b'"transaction_id": true'),
    GOOD.replace(b'03:28:40Z', b'03:28:40'),
    GOOD.replace(b'03:28:40Z', b'03:28:40+02:00'),
    GOOD.replace(b'"product_cd": "W"', b'"product_cd": ""'),
    GOOD.replace(b'"product_cd": "W", ', b''),
    GOOD.replace(b'"transaction_dt": 142120.0', b'"transaction_dt": null'),
    GOOD.replace(b'"transaction_dt": 142120.0', b'"transaction_dt": NaN'),
    GOOD.replace(b'"card1": 1681', b'"card1": 1681, "risk": {"score": Infinity}'),
    GOOD.replace(b'"card1": 1681', b'"card1": 1681, "risk": {"score": 1e999}'),
    GOOD.replace(b'"identity_features": {}', b'"identity_features": null'),
    GOOD.replace(b'"identity_features": {}', b'"identity_features": []'),
    GOOD.replace(b'"identity_features": {}, ', b''),
    GOOD[:-1] + b', "extra": 1}',
    GOOD[:-1] + b', "amount": 1.0}',
    GOOD[:-1] + b', "amount": -1.0}',
    GOOD[:40] + b"\xc3(",
    b"",
    b"not-json",
    b"[1, 2]",
]


def test_transaction_rules_match_python(spark):
    got = events.validate_transaction_messages(_messages(spark, CASES)).orderBy("offset").collect()
    for row, payload in zip(got, CASES):
        assert (row["valid"], row["error_type"]) == ref.transaction_event(payload), payload


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_transaction_rules_on_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    msgs = read_table(spark, data_dir, "txn_messages")
    got = {(r["partition"], r["offset"]): (r["valid"], r["error_type"])
           for r in jobs.validate_transaction_events(spark, data_dir).collect()}
    for r in msgs.collect():
        assert got[(r["partition"], r["offset"])] == ref.transaction_event(bytes(r["value"] or b"")), r["value"]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_label_rules_on_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    msgs = read_table(spark, data_dir, "label_messages")
    got = {r["offset"]: (r["valid"], r["error_type"]) for r in jobs.validate_label_events(spark, data_dir).collect()}
    for r in msgs.collect():
        assert got[r["offset"]] == ref.label_event(bytes(r["value"] or b"")), r["value"]


def test_dead_letters_carry_payload_text(spark, sf_mid):
    dl = jobs.dead_letter_rows(spark, sf_mid)
    checked = jobs.validate_transaction_events(spark, sf_mid)
    assert dl.count() == checked.where(~F.col("valid")).count()
    rows = dl.collect()
    assert len({r["dead_letter_id"] for r in rows}) == len(rows)
    msgs = {(r["partition"], r["offset"]): bytes(r["value"] or b"") for r in read_table(spark, sf_mid, "txn_messages").collect()}
    for r in rows:
        assert r["payload"] == msgs[(r["partition"], r["offset"])].decode("utf-8", "replace")
        assert 0 < len(r["error_message"]) <= 500


def test_event_features_canonical_fields_win(spark):
    payload = GOOD.replace(b'"card1": 1681', b'"card1": 1681, "TransactionAmt": 5.0, "addr1": 9.0') \
        .replace(b'"address_features": {}', b'"address_features": {"addr1": 300.0, "card1": 99}')
    fields = events.event_fields(events.validate_transaction_messages(_messages(spark, [payload]))).collect()[0]
    assert fields["TransactionAmt"] == 42.06
    assert fields["addr1"] == 300.0
    assert fields["card1"] == 99


def test_invalid_event_rate_matches_python(spark, sf_mid):
    got = {r["window_start"]: r for r in jobs.invalid_event_rate(spark, sf_mid).collect()}
    want = {}
    for r in read_table(spark, sf_mid, "txn_messages").collect():
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        ok, err = ref.transaction_event(bytes(r["value"] or b""))
        w = want.setdefault(hour, [0, 0, 0, 0])
        w[0] += 1
        w[1] += 0 if ok else 1
        w[2] += err == "UnicodeDecodeError"
        w[3] += err == "ValidationError"
    assert set(got) == set(want)
    for hour, (messages, invalid, uni, val) in want.items():
        g = got[hour]
        assert (g["messages"], g["invalid"], g["unicode_errors"], g["validation_errors"]) == (messages, invalid, uni, val)
        assert abs(g["invalid_rate"] - invalid / messages) < 1e-12
