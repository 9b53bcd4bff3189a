"""Reports of the model jobs against values worked out from their inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cardwise.operators import metrics, splits
from cardwise.plans import modelling, profiling
from cardwise.plans.inputs import joined


@pytest.fixture(scope="module")
def saved(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("model"))
    return folder + "/model", modelling.train_model(spark, sf_small, folder).first()


def plain_auc(p, y):
    above = (p[y == 1][:, None] > p[y == 0][None]).mean()
    return above + 0.5 * (p[y == 1][:, None] == p[y == 0][None]).mean()


def test_training_report(spark, sf_small, saved):
    path, report = saved
    rows = splits.time_ordered_split(joined(spark, sf_small), extra_cols=["isFraud"]).toPandas()
    for name in ("train", "validation"):
        own = rows[rows.split == name].isFraud
        assert report[f"{name}_rows"] == len(own)
        assert report[f"{name}_fraud_rate"] == pytest.approx(own.mean())
    scored = modelling.raw_scores(spark, sf_small, path)[0].where("split = 'validation'").toPandas()
    p, y = scored.p.to_numpy(), scored.y.to_numpy()
    assert report.roc_auc == pytest.approx(plain_auc(p, y))
    assert report.brier == pytest.approx(((p - y) ** 2).mean())


def test_newest_training_rows(spark, sf_small):
    rows = splits.time_ordered_split(joined(spark, sf_small), extra_cols=["isFraud"]).where("split = 'train'").toPandas()
    newest = rows.sort_values("position").tail(400)
    report = modelling.train_model(spark, sf_small, max_train_rows=400).first()
    assert report.train_rows == 400
    assert report.train_fraud_rate == pytest.approx(newest.isFraud.mean())


def test_calibration_and_coverage_of_a_saved_model(spark, sf_small, saved):
    scored = modelling.raw_scores(spark, sf_small, saved[0])[0].toPandas()
    cal, val = (scored[scored.split == s] for s in ("calibration", "validation"))
    report = modelling.calibrate_model(spark, sf_small, model_path=saved[0]).first()
    assert report.rows == len(val)
    assert report.brier_raw == pytest.approx(((val.p - val.y) ** 2).mean())
    wrong = np.sort(np.where(cal.y == 1, 1 - cal.p, 1 - (1 - cal.p)))
    t = wrong[int(np.ceil((len(cal) + 1) * 0.9)) - 1]
    summary = modelling.conformal_summary(spark, sf_small, model_path=saved[0]).first()
    assert summary.threshold == pytest.approx(t)
    legit, fraud = (1 - val.p) >= 1 - summary.threshold, val.p >= 1 - summary.threshold
    both = ~(legit | fraud)
    assert summary.coverage == pytest.approx(np.where(val.y == 1, fraud | both, legit | both).mean())


def test_attribution_covers_all_validation_rows(spark, sf_small, saved):
    ranked = modelling.global_attribution(spark, sf_small, model_path=saved[0], samples_per_row=4).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 9))
    values = [r.mean_abs_shap for r in sorted(ranked, key=lambda r: r["rank"])]
    assert values == sorted(values, reverse=True) and values[0] > 0


def test_fold_summary_picks_by_precision_then_brier(spark):
    # Made-up fold results: b and c tie on precision, c has the lower Brier score.
    folds = [(i, m, "[]", f, pr, 0.7, brier) for i, (m, pr, brier) in enumerate([("a", 0.1, 0.01), ("b", 0.3, 0.05), ("c", 0.3, 0.04)]) for f in range(3)]
    df = spark.createDataFrame(folds, "candidate int, model string, params string, fold int, pr_auc double, roc_auc double, brier double")
    assert [r.model for r in modelling.summarise_folds(df).where("is_best").collect()] == ["c"]


def test_quality_of_several_models_at_once(spark):
    rng = np.random.default_rng(5)
    n = 3000
    made = pd.DataFrame({"m": rng.integers(0, 3, n), "p": rng.random(n).round(2), "y": (rng.random(n) < 0.2).astype(int)})
    made.loc[made.m == 2, "y"] = 0  # a model without any fraud has no curve
    df = spark.createDataFrame(made)
    found = {r.m: r for r in metrics.score_quality(df, ["m"]).collect()}
    assert found[2].roc_auc is None and found[2].average_precision is None
    for m in range(3):
        own = df.where(F.col("m") == m)
        assert found[m].brier == pytest.approx(own.agg(metrics.brier(F.col("p"), F.col("y"))).first()[0])
        if m < 2:
            assert found[m].roc_auc == pytest.approx(metrics.roc_auc(own).first().roc_auc)
            assert found[m].average_precision == pytest.approx(metrics.average_precision(own).first().average_precision)


def test_approximate_counts_are_close(spark, sf_mid):
    exact = {r.column_name: r for r in profiling.categorical_cardinality(spark, sf_mid).collect()}
    number = next(c for c in profiling.categorical_cardinality(spark, sf_mid).columns if c not in ("column_name", "ordinal"))
    rough = profiling.approx_categorical_cardinality(spark, sf_mid)
    own = next(c for c in rough.columns if c not in ("column_name", "ordinal"))
    for r in rough.collect():
        assert abs(r[own] - exact[r.column_name][number]) <= max(2, 0.1 * exact[r.column_name][number])
    assert joined(spark, sf_mid).select(F.countDistinct("ProductCD")).first()[0] == exact["ProductCD"][number]
