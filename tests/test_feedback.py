"""Retraining on live events and their delayed labels."""

import math

import numpy as np
import pytest
from cardwise.operators.events import event_fields, validate_label_messages, validate_transaction_messages
from cardwise.plans import events, feedback
from cardwise.plans.inputs import tables
from cardwise.session import scratch_path


def split_by_hand(spark, data_dir):
    """Train and test rows as ``{event_id: is_fraud}``, from plain lists."""
    live, labels = {}, {}
    for r in event_fields(validate_transaction_messages(tables(spark, data_dir, "txn_messages")[0])).orderBy("timestamp", "partition", "offset").collect():
        live.setdefault(r.event_id, r)
    for r in validate_label_messages(tables(spark, data_dir, "label_messages")[0]).where("valid").collect():
        labels.setdefault(r.transaction_id, []).append((r.labeled_at, r.offset, r.is_fraud))
    rows = sorted((r for r in live.values() if r.transaction_id in labels), key=lambda r: (r.event_time, r.event_id))
    cut = math.floor(0.8 * len(rows))
    until = rows[cut].event_time
    known = {r.event_id: [v for v in labels[r.transaction_id] if v[0] < until] for r in rows[:cut]}
    return {e: max(v)[2] for e, v in known.items() if v}, {r.event_id: max(labels[r.transaction_id])[2] for r in rows[cut:]}


def test_nothing_to_learn_from(spark, sf_small):
    root = scratch_path(spark, "few-labels")
    for name in ("txn_messages", "model_terms"):
        tables(spark, sf_small, name)[0].write.parquet(f"{root}/{name}.parquet")
    tables(spark, sf_small, "label_messages")[0].limit(0).write.parquet(f"{root}/label_messages.parquet")
    for r in feedback.retrain_from_feedback(spark, root).collect():
        assert tuple(r)[1:] == (0, 0, 0, 0, None, None, None, False)


def test_equal_ranking_is_decided_by_the_brier_score():
    old = {"average_precision": 0.5, "brier": 0.04}
    assert feedback.is_better({"average_precision": 0.5, "brier": 0.03}, old) and not feedback.is_better(old, old)
    assert not feedback.is_better({"average_precision": 0.4, "brier": 0.01}, old)
    assert not feedback.is_better({"average_precision": 0.9, "brier": 0.01}, {"average_precision": None, "brier": None})
