"""Small cases worked out by hand for the decision policy, calibration curve,
features and monitoring."""

import math

import pytest
from pyspark.sql import functions as F

from cardwise.functions.features import with_features
from cardwise.operators import monitoring, scoring



@pytest.mark.parametrize("p,s,decision,uncertainty", [
    (0.2, ["legit"], "approve", "low"), (0.8, ["fraud"], "block", "low"), (0.5, ["legit", "fraud"], "review", "high"),
    (0.5, [], "review", "high"), (0.7, ["fraud"], "review", "medium"), (0.21, ["legit"], "review", "medium"),
    (1.2, ["legit"], None, None), (0.5, ["legit", "legit"], None, None), (0.5, ["maybe"], None, None)])
def test_policy_decision(spark, p, s, decision, uncertainty):
    df = spark.createDataFrame([(p, s)], "p double, s array<string>")
    r = df.select(scoring.policy_decision(F.col("p"), F.col("s"), 0.2, 0.8).alias("d")).collect()[0]["d"]
    assert (r["decision"], r["uncertainty"], r["policy_error"]) == (decision, uncertainty, decision is None)


def test_threshold_sets(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.5,), (0.8,), (0.9,)], "p double")
    got = [r["s"] for r in df.select(scoring.threshold_set(F.col("p"), 0.2, 0.8).alias("s")).collect()]
    assert got == [["legit"], ["legit"], ["legit", "fraud"], ["fraud"], ["fraud"]]


def test_piecewise_linear_clips_and_interpolates(spark):
    knots = [(0.1, 0.0), (0.3, 0.5), (0.5, 0.5), (0.9, 1.0)]
    df = spark.createDataFrame([(0.0,), (0.1,), (0.2,), (0.3,), (0.4,), (0.7,), (0.95,)], "p double")
    got = [r["q"] for r in df.select(scoring.piecewise_linear(F.col("p"), knots).alias("q")).collect()]
    assert got == pytest.approx([0.0, 0.0, 0.25, 0.5, 0.5, 0.75, 1.0])


def test_features_of_small_frame(spark):
    # 2.345 * 100 is 234.50000000000003 in doubles, so it rounds to 235.
    rows = [(1, 19.0, 86400.0, "W", 1001, 315.0, "gmail.com", "mobile", None),
            (3, 2.345, 3600.0 * 25, "C", 1003, None, None, None, None),
            (4, -5.0, None, None, 1004, float("nan"), None, None, "chrome")]
    df = spark.createDataFrame(rows, "TransactionID long, TransactionAmt double, TransactionDT double, ProductCD string, "
                                     "card1 int, addr1 double, P_emaildomain string, DeviceType string, id_31 string")
    f = {r["TransactionID"]: r for r in with_features(df, ["TransactionID"]).collect()}
    assert f[1]["TransactionAmt_log1p"] == pytest.approx(math.log(20.0)) and f[1]["TransactionAmt_cents"] == 0
    assert f[1]["has_identity"] == 1 and f[3]["has_identity"] == 0 and f[4]["has_identity"] == 1
    assert f[3]["TransactionAmt_cents"] == 35 and f[3]["transaction_day"] == 1 and f[3]["transaction_hour"] == 1
    assert f[4]["TransactionAmt_log1p"] == 0.0 and f[4]["missing_addr1"] == 1 and f[4]["addr1"] is None
    assert f[4]["transaction_day"] == 0 and f[4]["ProductCD"] == "missing"
    assert f[3]["P_emaildomain"] == "missing" and f[3]["missing_P_emaildomain"] == 1


def test_review_rate_alert(spark):
    rows = spark.createDataFrame([("a", "review"), ("b", "review"), ("c", "approve"), ("d", "block")],
                                 "event_id string, decision string")
    alert = monitoring.review_rate_alert(rows, 0.10, 2.0).collect()
    assert len(alert) == 1 and alert[0]["current_review_rate"] == 0.5
    assert alert[0]["message"] == "Review rate increased from 0.100 to 0.500"
    assert not monitoring.review_rate_alert(rows, 0.30, 2.0).collect()
    assert not monitoring.review_rate_alert(rows, 0.0, 2.0).collect()
    assert not monitoring.review_rate_alert(rows.limit(0), 0.10, 2.0).collect()


def test_categorical_drift_distance(spark):
    df = spark.createDataFrame([("reference", "W"), ("reference", "W"), ("reference", "C"), ("reference", None),
                                ("current", "C"), ("current", "H"), ("current", "H"), ("current", "H")],
                               "side string, product string")
    r = monitoring.categorical_drift(df, "side", columns=["product"]).collect()[0]
    assert r["categories"] == ["<missing>", "C", "H", "W"]
    assert r["total_variation_distance"] == pytest.approx(0.75)


def test_side_missingness(spark):
    df = spark.createDataFrame([("a", None), ("a", float("nan")), ("a", 1.0)], "side string, amount double")
    r = monitoring.side_missingness(df, "side").collect()[0]
    assert r["rate"] == pytest.approx(2 / 3)


def test_missing_model_term_gives_policy_error(spark):
    # A made-up model whose amount term lacks its spread: probabilities are
    # null and every decision is reported as a policy error.
    from pyspark.sql import Row

    terms = [Row(model_version="m", feature="intercept", level=None, impute_value=None, center=None, spread=None, weight=-2.0),
             Row(model_version="m", feature="TransactionAmt", level=None, impute_value=1.0, center=2.0, spread=None, weight=0.5)]
    df = spark.createDataFrame([(10.0,), (None,)], "TransactionAmt double")
    scored = df.select(scoring.logistic_probability(terms).alias("p"))
    assert [r["p"] for r in scored.collect()] == [None, None]
    d = scored.select(scoring.policy_decision(F.col("p"), F.array(F.lit("legit")), 0.2, 0.8).alias("d")).collect()
    assert all(r["d"]["policy_error"] and r["d"]["decision"] is None for r in d)
