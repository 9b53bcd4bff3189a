"""Model fits against plain numpy solutions of the same objectives."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.functions.features import CATEGORICAL, NUMERIC_FEATURES
from cardwise.operators import isotonic
from cardwise.plans import modelling
from cardwise.plans.inputs import labelled_scores
from cardwise.plans.sql import statement
from tests.compare import assert_same


def _newton_logistic(X: np.ndarray, y: np.ndarray, penalise: np.ndarray, iters: int = 100) -> np.ndarray:
    """Minimise 0.5 * sum(penalise * w^2) + sum(log-loss) by Newton's method."""
    w = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-X @ w))
        g = X.T @ (p - y) + penalise * w
        H = (X * (p * (1 - p))[:, None]).T @ X + np.diag(penalise)
        step = np.linalg.solve(H, g)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_conformal_threshold_matches_statement(spark, sf_mid):
    assert_same(modelling.conformal_threshold(spark, sf_mid), statement("conformal_threshold"), sf_mid)


def _pava(x, y, w):
    blocks = []
    for xi, yi, wi in sorted(zip(x, y, w)):
        blocks.append([yi * wi, wi, [xi]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, ww, xs = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += ww
            blocks[-1][2] += xs
    return {xi: b[0] / b[1] for b in blocks for xi in b[2]}


def test_isotonic_fit_equals_pava(spark, sf_mid):
    got = modelling.isotonic_fit(spark, sf_mid).toPandas()
    s = labelled_scores(spark, sf_mid).select(F.col("fraud_probability").alias("p"), "y").toPandas()
    h = s.groupby("p").agg(w=("y", "size"), m=("y", "mean")).reset_index()
    want = _pava(h["p"], h["m"], h["w"])
    assert len(got) == len(h)
    for r in got.itertuples():
        assert abs(r.fitted - want[r.raw_score]) < 1e-9
    assert (np.diff(got.sort_values("raw_score")["fitted"].to_numpy()) >= -1e-12).all()


def test_platt_fit_matches_newton(spark, sf_mid):
    got = modelling.platt_fit(spark, sf_mid).collect()[0]
    s = labelled_scores(spark, sf_mid).select(F.col("fraud_probability").alias("p"), "y").toPandas()
    X = np.column_stack([s["p"].to_numpy(), np.ones(len(s))])
    a, b = _newton_logistic(X, s["y"].to_numpy().astype(float), np.array([1.0, 0.0]))
    assert abs(got["slope"] - a) <= 1e-4 * max(1.0, abs(a))
    assert abs(got["intercept"] - b) <= 1e-4 * max(1.0, abs(b))


def test_train_logistic_matches_newton(spark, sf_small):
    got = modelling.train_logistic(spark, sf_small).toPandas()
    frame = modelling.split_features(spark, sf_small).where(F.col("split") == "train").toPandas()
    num = []
    for c in NUMERIC_FEATURES:
        x = frame[c].astype(float)
        med = x.median()
        if np.isnan(med):
            continue
        x = x.fillna(med)
        sd = x.std(ddof=0)
        num.append(((x - x.mean()) / (sd if sd > 0 else 1.0)).to_numpy())
    cats, names = [], []
    for c in CATEGORICAL:
        for level in sorted(frame[c].unique()):
            cats.append((frame[c] == level).astype(float).to_numpy())
            names.append((c, level))
    names += [(c, None) for c in NUMERIC_FEATURES if not np.isnan(frame[c].astype(float).median())]
    X = np.column_stack(cats + num + [np.ones(len(frame))])
    pen = np.ones(X.shape[1])
    pen[-1] = 0.0
    w = _newton_logistic(X, frame["isFraud"].to_numpy().astype(float), pen)
    want = {k: v for k, v in zip(names + [("intercept", None)], w)}
    for r in got.itertuples():
        key = (r.feature, None if pd.isna(r.level) else r.level)
        assert abs(r.weight - want[key]) <= max(0.01, 0.05 * abs(want[key])), (key, r.weight, want[key])


@pytest.mark.parametrize("few_blocks", [0, 10**6])
@pytest.mark.parametrize("slope", [-1.0, 0.0, 0.2, 1.0])
def test_isotonic_fit_of_random_rows(spark, slope, few_blocks):
    """Falling, flat and rising labels, pooled range by range and at once."""
    rng = np.random.default_rng(8)
    p = rng.random(20_000).round(4)
    y = (rng.random(20_000) < 0.5 + slope * (p - 0.5)).astype(int) if abs(slope) < 1 else (slope * (p - 0.5) > 0).astype(int)
    fit, blocks = isotonic.isotonic_fit(spark.createDataFrame(pd.DataFrame({"p": p, "y": y})), few_blocks=few_blocks)
    h = pd.DataFrame({"p": p, "y": y}).groupby("p").agg(w=("y", "size"), m=("y", "mean")).reset_index()
    want, got = _pava(h["p"], h["m"], h["w"]), fit.toPandas()
    assert len(got) == len(h) and got["weight"].sum() == 20_000
    assert max(abs(r.fitted - want[r.raw_score]) for r in got.itertuples()) < 1e-9
    corners = isotonic.knots(blocks)
    assert np.abs(np.interp(got["raw_score"], *zip(*corners, strict=True)) - got["fitted"]).max() < 1e-9


def test_isotonic_fit_of_nothing(spark):
    fit, blocks = isotonic.isotonic_fit(spark.createDataFrame([(None, 1), (0.5, None)], "p double, y int"))
    assert fit.count() == 0 and isotonic.knots(blocks) == []
