"""Outcome jobs against statements, plain definitions and their totals."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardwise.plans import events, history, performance, streams
from cardwise.plans.inputs import joined, prediction_store
from cardwise.plans.scoring import features16
from cardwise.plans.sql import statement
from tests.compare import assert_same


def test_history_features(spark, sf_mid):
    assert_same(history.history_features(spark, sf_mid), statement("history_features"), sf_mid)


def test_unscored_events(spark, sf_mid):
    known = {r.event_id: r for r in events.valid_events(spark, sf_mid).collect()}
    scored = {r.event_id for r in spark.read.parquet(f"{sf_mid}/decision_log.parquet").select("event_id").collect()}
    reached = defaultdict(lambda: -1)
    for i in scored & set(known):
        reached[known[i].partition] = max(reached[known[i].partition], known[i].offset)
    got = {r.event_id: r.state for r in performance.unscored_events(spark, sf_mid).collect()}
    assert got == {i: "skipped" if e.offset < reached[e.partition] else "waiting" for i, e in known.items() if i not in scored}


def test_segments_add_up_and_match_by_hand(spark, sf_mid):
    got = performance.segment_performance(spark, sf_mid).collect()
    store = prediction_store(spark, sf_mid).collect()
    feats = {r.TransactionID: r for r in features16(spark, sf_mid).collect()}
    labels = {r.TransactionID: r.isFraud for r in joined(spark, sf_mid).select("TransactionID", "isFraud").collect()}
    rows = [(r, feats[r.transaction_id], labels[r.transaction_id]) for r in store if r.transaction_id in labels]
    for dimension in ("ProductCD", "P_emaildomain", "DeviceType", "missing_fields"):
        assert sum(r.rows for r in got if r.dimension == dimension) == len(rows)
    one = next(r for r in got if (r.dimension, r.segment) == ("ProductCD", "C"))
    own = [(s, y) for s, f, y in rows if f.ProductCD == "C"]
    n = Counter((s.decision, y) for s, y in own)
    frauds = sum(y for _, y in own)
    assert (one.rows, one.frauds) == (len(own), frauds)
    assert one.review_rate == pytest.approx((n["review", 0] + n["review", 1]) / len(own))
    assert one.block_recall == pytest.approx(n["block", 1] / frauds if frauds else 0)
    assert one.calibration_gap == pytest.approx(sum(s.calibrated_probability for s, _ in own) / len(own) - frauds / len(own))
    assert one.coverage == pytest.approx(sum(("fraud" if y else "legit") in s.conformal_prediction_set for s, y in own) / len(own))


def test_model_versions_are_independent(spark, sf_small, tmp_path):
    for t in ("card_txn", "card_identity", "calibration_knots", "decision_policies", "model_terms"):
        spark.read.parquet(f"{sf_small}/{t}.parquet").write.parquet(f"{tmp_path}/{t}.parquet")
    before = {r.model_version: r for r in performance.compare_model_versions(spark, sf_small).collect()}
    terms = spark.read.parquet(f"{sf_small}/model_terms.parquet")
    first = sorted(before)[0]
    broken = terms.where(F.col("model_version") == first).withColumns({"model_version": F.lit("broken"), "spread": F.lit(None).cast("double")})
    broken.write.mode("append").parquet(f"{tmp_path}/model_terms.parquet")
    after = {r.model_version: r for r in performance.compare_model_versions(spark, str(tmp_path)).collect()}
    assert after.pop("broken")[2:] == (None,) * 8
    assert {k: tuple(v)[1:] for k, v in after.items()} == {k: pytest.approx(tuple(v)[1:]) for k, v in before.items()}
    assert all(0.5 < r.roc_auc <= 1 for r in before.values())


def test_label_performance(spark, sf_mid):
    got = streams.label_performance_stream(spark, sf_mid).collect()
    store = prediction_store(spark, sf_mid).collect()
    labels = defaultdict(list)
    for r in events.validate_label_events(spark, sf_mid).where("valid").collect():
        labels[r.transaction_id].append((r.labeled_at, r.offset, r.is_fraud))
    expected = defaultdict(Counter)
    for s in store:
        c = expected[s.scored_at.date(), s.model_version]
        c["decisions"] += 1
        near = [x for x in labels[s.transaction_id] if 0 <= (x[0] - s.scored_at).total_seconds() <= 30 * 86400]
        if near:
            fraud = max(near)[2]
            c["labelled"] += 1
            c["frauds"] += fraud
            c["frauds_stopped"] += fraud and s.decision != "approve"
            c["false_blocks"] += not fraud and s.decision == "block"
            c["held"] += ("fraud" if fraud else "legit") in s.conformal_prediction_set
    assert len(got) == len(expected)
    for r in got:
        c = expected[r.day, r.model_version]
        assert all(r[k] == c[k] for k in ("decisions", "labelled", "frauds", "frauds_stopped", "false_blocks"))
        assert r.coverage == (pytest.approx(c["held"] / c["labelled"]) if c["labelled"] else None)
