"""A saved release scores like the parts it was made from."""

from pyspark.sql import functions as F

from cardwise.operators import splits
from cardwise.plans import releases
from cardwise.plans.inputs import joined


def test_release_points_and_scores(spark, sf_mid, tmp_path):
    folder = str(tmp_path / "release")
    points = {(r.score_type, r.selection): r for r in releases.release_model(spark, sf_mid, folder).collect()}
    assert set(points) == {(s, k) for s in ("raw", "calibrated") for k in ("best", "best_constrained")}
    validation = splits.time_ordered_split(joined(spark, sf_mid), extra_cols=["isFraud"]).where("split = 'validation'")
    rows, frauds = validation.agg(F.count("*"), F.sum("isFraud")).first()
    for r in points.values():
        assert (r.rows, r.frauds) == (rows, frauds)
        if r.approve_threshold is not None:
            assert abs(r.expected_utility - (500 * r.blocked_frauds - 25 * r.blocked_legit - 5 * r.reviewed)) < 1e-6
            assert r.approve_threshold < r.block_threshold
    best, limited = points["raw", "best"], points["raw", "best_constrained"]
    assert limited.expected_utility is None or limited.expected_utility <= best.expected_utility
    scored = releases.score_with_release(spark, sf_mid, folder)
    replay = splits.time_ordered_split(joined(spark, sf_mid)).where("split = 'replay'").select("TransactionID")
    assert scored.select("TransactionID").exceptAll(replay).count() == 0 == replay.exceptAll(scored.select("TransactionID")).count()
    got = scored.orderBy("fraud_probability").collect()
    assert all(a.calibrated_probability <= b.calibrated_probability + 1e-12 for a, b in zip(got, got[1:]))
    again = releases.score_with_release(spark, sf_mid, folder)
    assert again.exceptAll(scored).count() == 0
