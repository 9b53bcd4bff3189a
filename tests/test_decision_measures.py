"""Ranking, calibration, threshold and conformal measures against their plain definitions on random rows."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwise.operators import metrics, splits
from cardwise.plans import preparation, profiling

FRAUD, REVIEW, FALSE_BLOCK = 100.0, 5.0, 25.0


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    rng = random.Random(request.param)
    # Few distinct scores, so that ties and scores equal to a threshold occur.
    return [(round(rng.betavariate(1, 3) * 25) / 25, int(rng.random() < 0.3)) for _ in range(400)]


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "p double, y int")


def test_ranking_measures(df, rows):
    pos, neg = [p for p, y in rows if y], [p for p, y in rows if not y]
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / len(pos) / len(neg)
    assert metrics.roc_auc(df).first().roc_auc == pytest.approx(auc)
    area, recall, best = 0.0, 0.0, 0.0
    for cut in sorted({p for p, _ in rows}, reverse=True):
        taken = [y for p, y in rows if p >= cut]
        precision, now = sum(taken) / len(taken), sum(taken) / len(pos)
        area, recall = area + (now - recall) * precision, now
        best = max(best, now if precision >= 0.4 else 0)
    assert metrics.average_precision(df).first().average_precision == pytest.approx(area)
    reached = metrics.pr_curve(df).where("precision >= 0.4").agg(F.max("recall")).first()[0]
    assert reached == pytest.approx(best)


def test_calibration_error(df, rows):
    edges = [0.0, 0.24, 0.6, 1.0]
    bins = [[(p, y) for p, y in rows if (lo < p <= hi) or (lo == 0 and p == 0)] for lo, hi in zip(edges, edges[1:])]
    own = [[(p, y) for p, y in rows if (lo <= p < hi) or (hi == 1 and p == 1)] for lo, hi in zip(edges, edges[1:])]
    gap = lambda b: abs(sum(p for p, _ in b) - sum(y for _, y in b)) / len(rows)
    got = metrics.expected_calibration_error(df, "p", "y", edges=edges).first().ece
    # A score on an inner edge belongs to one side, the same for all.
    assert min(abs(got - sum(map(gap, b))) for b in (bins, own)) < 1e-12


def plain_pair(rows, a, b):
    kind = lambda p: "approve" if p <= a else "block" if p >= b else "review"
    n = Counter((kind(p), y) for p, y in rows)
    blocked, reviewed = n["block", 1] + n["block", 0], n["review", 1] + n["review", 0]
    frauds, legit = sum(y for _, y in rows), sum(1 - y for _, y in rows)
    ratio = lambda x, d: x / d if d else 0.0
    return {"expected_utility": FRAUD * n["block", 1] - FALSE_BLOCK * n["block", 0] - REVIEW * reviewed, "block_count": blocked,
            "review_rate": ratio(reviewed, len(rows)), "block_precision": ratio(n["block", 1], blocked),
            "block_recall": ratio(n["block", 1], frauds), "false_block_rate": ratio(n["block", 0], legit)}


def test_every_threshold_pair_and_its_rank(df, rows):
    approve, block = [0.04, 0.2, 0.6], [0.2, 0.48, 0.8]
    plain = {(a, b): plain_pair(rows, a, b) for a in approve for b in block if a < b}
    order = sorted(plain, key=lambda k: (-plain[k]["expected_utility"], -plain[k]["block_recall"], plain[k]["false_block_rate"], k))
    ranked = metrics.threshold_grid(df, approve_grid=approve, block_grid=block).persist()
    got = {(r.approve_threshold, r.block_threshold): r for r in ranked.collect()}
    assert sorted(got, key=lambda k: got[k]["rank"]) == order
    for k, measures in plain.items():
        assert {m: got[k][m] for m in measures} == pytest.approx(measures)
    fitting = [k for k in order if plain[k]["review_rate"] <= 0.5 and plain[k]["false_block_rate"] <= 0.15]
    pick = metrics.constrained_pick(ranked, max_false_block_rate=0.15, max_review_rate=0.5).collect()
    assert [(r.approve_threshold, r.block_threshold) for r in pick] == fitting[:1]
    one = metrics.decision_report(df, approve=0.2, block=0.48).first()
    assert {m: one[m] for m in plain[0.2, 0.48]} == pytest.approx(plain[0.2, 0.48])
    decided = df.withColumn("d", F.when(F.col("p") <= 0.2, "approve").when(F.col("p") >= 0.48, "block").otherwise("review"))
    assert metrics.logged_utility(decided, "d", "y").first().utility == plain[0.2, 0.48]["expected_utility"]


def test_profile_and_splits_of_random_transactions(spark, tmp_path):
    rng = random.Random(9)
    txn = [(i, int(rng.random() < 0.2), rng.randrange(50), float(rng.randrange(1, 400)), rng.choice("WCRHS")) for i in range(1, 238)]
    seen = rng.sample(range(1, 238), 60)
    spark.createDataFrame(txn, "TransactionID long, isFraud int, TransactionDT long, TransactionAmt double, ProductCD string").write.parquet(f"{tmp_path}/card_txn.parquet")
    spark.createDataFrame([(i, "mobile") for i in seen], "TransactionID long, DeviceType string").write.parquet(f"{tmp_path}/card_identity.parquet")
    frauds = sum(t[1] for t in txn)
    totals = profiling.profile_totals(spark, str(tmp_path)).first()
    assert (totals.row_count, totals.fraud_count) == (237, frauds)
    assert (totals.fraud_rate, totals.identity_coverage) == pytest.approx((frauds / 237, 60 / 237))
    rates = {r.ProductCD: r.fraud_rate for r in profiling.product_fraud_rates(spark, str(tmp_path)).collect()}
    assert rates == pytest.approx({c: sum(t[1] for t in txn if t[4] == c) / sum(t[4] == c for t in txn) for c in "WCRHS"})
    assert profiling.amount_summary(spark, str(tmp_path)).first()["p50"] == sorted(t[3] for t in txn)[118]
    order = [t[0] for t in sorted(txn, key=lambda t: (t[2], t[0]))]
    a, b, c = splits.cut_positions(237)
    expected = dict(zip(order, ["train"] * a + ["calibration"] * (b - a) + ["validation"] * (c - b) + ["replay"] * (237 - c)))
    assert {r.TransactionID: r.split for r in preparation.time_ordered_split(spark, str(tmp_path)).collect()} == expected
