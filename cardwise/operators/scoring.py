"""Scoring with a fixed model, calibration curve and decision policy.

Model terms, calibration knots and policies are versioned artifacts that don't
grow with the data. They are read once and become constants in plain column
expressions, so scoring needs no join and no Python on the executors. The same
expressions serve batch tables and flattened stream events, which keeps the
two paths bit-identical.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.features import CATEGORICAL, NUMERIC_FEATURES

LABELS = ("legit", "fraud")


def constant(value: list | dict, kind: str) -> Column:
    """A list or map of any length as one constant, not as an expression per entry."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def load_model_terms(terms: DataFrame, model_version: str) -> list:
    rows = terms.where(F.col("model_version") == model_version).dropDuplicates(["model_version", "feature", "level"]).collect()
    if not rows:
        raise ValueError(f"no model terms for version {model_version!r}")
    return rows


def logistic_probability(terms: list, features: dict[str, Column] | None = None) -> Column:
    """fraud_probability = sigmoid of ``logistic_score``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logistic_score(terms, features)))


def logistic_score(terms: list, features: dict[str, Column] | None = None) -> Column:
    """intercept + sum_f w_f (x_f - c_f) / s_f + sum over categorical features
    of the weight of the matching level.

    Numeric x_f falls back to the term's fill value when null or NaN; a
    categorical value without a matching level adds 0.
    """
    features = features or {}

    def feat(name: str) -> Column:
        return features.get(name, F.col(name))

    def num(v) -> Column:
        # A missing term value stays missing: the probability becomes null and
        # the decision policy reports the row as an error.
        return F.lit(None).cast("double") if v is None else F.lit(float(v))

    intercept = sum(float(r["weight"]) for r in terms if r["feature"] == "intercept")
    logit = F.lit(float(intercept))
    for name in NUMERIC_FEATURES:
        for r in terms:
            if r["feature"] == name and r["level"] is None:
                x = feat(name).cast("double")
                x = F.when(x.isNull() | F.isnan(x), num(r["impute_value"])).otherwise(x)
                logit = logit + num(r["weight"]) * F.try_divide(x - num(r["center"]), num(r["spread"]))
    for name in CATEGORICAL:
        levels = [(r["level"], float(r["weight"])) for r in terms
                  if r["feature"] == name and r["level"] is not None and r["weight"] is not None]
        if not levels:
            continue
        weights = constant(dict(levels), "map<string, double>")
        logit = logit + F.coalesce(F.try_element_at(weights, feat(name)), F.lit(0.0))
    return logit


def load_knots(knots: DataFrame, model_version: str) -> list[tuple[float, float]]:
    rows = (knots.where(F.col("model_version") == model_version).select("raw_score", "calibrated_score")
            .dropDuplicates(["raw_score"]).collect())
    pts = sorted((float(r["raw_score"]), float(r["calibrated_score"])) for r in rows)
    if not pts:
        raise ValueError(f"no calibration knots for version {model_version!r}")
    return pts


def piecewise_linear(p: Column, knots: Sequence[tuple[float, float]]) -> Column:
    """Linear interpolation through the knots, clipped to the end values.

    The segment is found by bisection over the constant knots, so the cost per
    row grows with the logarithm of their number.
    """
    xs, ys = [float(k[0]) for k in knots], [float(k[1]) for k in knots]
    inner = (F.when(p.isNull(), F.lit(None).cast("double")).when(F.isnan(p), p)
             .when(p <= F.lit(xs[0]), F.lit(ys[0])).when(p >= F.lit(xs[-1]), F.lit(ys[-1])))
    if len(xs) == 1:
        return inner
    segments = constant([{"x": x, "y": y, "rise": y2 - y, "run": x2 - x} for x, x2, y, y2 in zip(xs, xs[1:], ys, ys[1:], strict=False)],
                        "array<struct<x: double, y: double, rise: double, run: double>>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range((len(xs) - 1).bit_length()))))
    # The last segment that starts at or below p; positions count from 1.
    at = F.aggregate(steps, F.lit(0), lambda i, step: F.when(
        (i + step <= len(xs) - 1) & (F.try_element_at(segments, i + step)["x"] <= p), i + step).otherwise(i))
    found = F.transform(F.array(at), lambda i: F.element_at(segments, i))
    return inner.otherwise(F.element_at(F.transform(found, lambda s: s["y"] + (p - s["x"]) * s["rise"] / s["run"]), 1))


def conformal_set(p: Column, threshold: Column | float) -> Column:
    """Split-conformal set: 'legit' if (1-p) >= (1-t); 'fraud' if p >= (1-t);
    an empty set becomes both labels. Comparisons kept exactly as written."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    q = F.lit(1.0) - t
    raw = F.filter(F.array(F.when((F.lit(1.0) - p) >= q, F.lit("legit")), F.when(p >= q, F.lit("fraud"))),
                   lambda x: x.isNotNull())
    return F.when(F.size(raw) == 0, F.array(*[F.lit(x) for x in LABELS])).otherwise(raw)


def threshold_set(p: Column, approve: Column | float, block: Column | float) -> Column:
    """Fallback set: legit at or below approve, fraud at or above block, both between."""
    a = approve if isinstance(approve, Column) else F.lit(float(approve))
    b = block if isinstance(block, Column) else F.lit(float(block))
    return (F.when(p <= a, F.array(F.lit("legit"))).when(p >= b, F.array(F.lit("fraud")))
            .otherwise(F.array(*[F.lit(x) for x in LABELS])))


def policy_decision(p: Column, pred_set: Column, approve: Column | float, block: Column | float) -> Column:
    """struct(decision, uncertainty, policy_error) of the decision policy."""
    a = approve if isinstance(approve, Column) else F.lit(float(approve))
    b = block if isinstance(block, Column) else F.lit(float(block))
    bad_p = p.isNull() | F.isnan(p) | (p < 0) | (p > 1)
    bad_set = (pred_set.isNull() | (F.size(F.array_distinct(pred_set)) != F.size(pred_set))
               | (F.size(F.array_except(pred_set, F.array(*[F.lit(x) for x in LABELS]))) > 0))
    error = bad_p | bad_set
    only_legit = (F.size(pred_set) == 1) & (F.element_at(pred_set, 1) == "legit")
    only_fraud = (F.size(pred_set) == 1) & (F.element_at(pred_set, 1) == "fraud")
    decision = (F.when(error, F.lit(None).cast("string")).when(only_legit & (p <= a), "approve")
                .when(only_fraud & (p >= b), "block").otherwise("review"))
    uncertainty = (F.when(error, F.lit(None).cast("string")).when(only_legit & (p <= a), "low")
                   .when(only_fraud & (p >= b), "low").when(F.size(pred_set) != 1, "high").otherwise("medium"))
    return F.struct(decision.alias("decision"), uncertainty.alias("uncertainty"), error.alias("policy_error"))


def load_policies(policies: DataFrame, versions: Sequence[str] | None = None) -> list:
    df = policies if versions is None else policies.where(F.col("version").isin(list(versions)))
    rows = df.collect()
    for r in rows:
        if not r["approve_threshold"] < r["block_threshold"]:
            raise ValueError(f"policy {r['version']}: approve threshold must be below block threshold")
    return rows


def policy_struct_array(rows: list) -> Column:
    """The policies as an array literal of structs (for exploding per row)."""
    return F.array(*[F.struct(F.lit(r["version"]).alias("version"), F.lit(float(r["approve_threshold"])).alias("a"),
                              F.lit(float(r["block_threshold"])).alias("b"),
                              F.lit(float(r["conformal_threshold"])).alias("t")) for r in rows])
