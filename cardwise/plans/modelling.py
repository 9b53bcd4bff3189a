"""Model jobs: fit, tune with expanding time folds, calibrate, conformal
summary, calibration/conformal fits on logged scores, and attribution."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.features import RAW_FEATURES, feature_columns
from cardwise.operators import isotonic, metrics, models, splits
from cardwise.operators.models import FittedModel
from cardwise.operators.scoring import conformal_set, piecewise_linear
from cardwise.operators.splits import TimeCuts
from cardwise.plans.inputs import joined, labelled_scores, time_cuts
from cardwise.session import scratch_path
from cardwise.sources.sinks import write_report_json

MODEL_VERSION = "risk-lr-local"


def split_features(spark: SparkSession, data_dir: str, cuts: TimeCuts | None = None) -> DataFrame:
    """16 features + label + split of every joined row, with its raw features."""
    cuts = cuts or time_cuts(spark, data_dir)
    rows = joined(spark, data_dir).withColumn("split", cuts.split())
    return rows.select("split", "isFraud", *feature_columns(rows, ["TransactionID"]),
                       *[F.col(c).alias(f"raw_{c}") for c in RAW_FEATURES if c in rows.columns])


def _newest(max_rows: int | None):
    """Cut positions of the splits, and before the newest ``max_rows`` train rows."""
    return lambda n: (*splits.cut_positions(n), max(0, splits.cut_positions(n)[0] - max_rows) if max_rows else 0)


def train_logistic(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the L2 logistic baseline on the train split; one row per coefficient."""
    frame = split_features(spark, data_dir)
    train = frame.where(F.col("split") == "train").persist()
    model = models.fit_logistic(train)
    model.save(spark, output_dir or scratch_path(spark, "logistic-model"),
               {"model_version": MODEL_VERSION, "train_rows": train.count()})
    train.unpersist()
    return spark.createDataFrame(model.coefficients(), "feature string, level string, weight double")


def train_model(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                max_train_rows: int | None = None) -> DataFrame:
    """Fit on the train split, score the validation split and report ranking
    and probability quality; saves the model bundle and a JSON summary."""
    cuts = time_cuts(spark, data_dir, positions=_newest(max_train_rows))
    frame = split_features(spark, data_dir, cuts).persist()
    train = frame.where((F.col("split") == "train") & ~cuts.before(3))
    valid = frame.where(F.col("split") == "validation")
    model = models.fit_logistic(train)
    out = output_dir or scratch_path(spark, "train-model")
    counts = frame.groupBy().agg(
        F.sum(F.when(F.col("split") == "validation", 1).otherwise(0)).alias("validation_rows"),
        F.avg(F.when(F.col("split") == "validation", F.col("isFraud"))).alias("validation_fraud_rate")).collect()[0]
    tr = train.agg(F.count(F.lit(1)).alias("n"), F.avg("isFraud").alias("rate")).collect()[0]
    m = models.score_metrics(model.predict(valid))
    model.save(spark, os.path.join(out, "model"), {"model_version": MODEL_VERSION, "train_rows": tr["n"],
                                                   "max_train_rows": max_train_rows})
    summary = spark.createDataFrame([(int(tr["n"]), int(counts["validation_rows"] or 0), float(tr["rate"] or 0.0),
                                      float(counts["validation_fraud_rate"] or 0.0), m["roc_auc"], m["average_precision"],
                                      m["brier"])],
                                    "train_rows bigint, validation_rows bigint, train_fraud_rate double, "
                                    "validation_fraud_rate double, roc_auc double, average_precision double, brier double")
    write_report_json(summary, os.path.join(out, "training_summary"))
    frame.unpersist()
    return summary


# Candidate settings per model family.
CANDIDATES = {
    "logistic_regression": [{}],
    "boosted_trees": [{"n_trees": 50, "depth": 4, "learning_rate": 0.1},
                      {"n_trees": 100, "depth": 4, "learning_rate": 0.05},
                      {"n_trees": 100, "depth": 6, "learning_rate": 0.05}],
}


def _fit(kind: str, params: dict, rows: DataFrame, prep: dict | None = None) -> FittedModel:
    fit = models.fit_logistic if kind == "logistic_regression" else models.fit_boosted_trees
    return fit(rows, prep=prep, **params)


def _fit_folds(kind: str, grid: list[dict], folds: list[DataFrame], preps: list[dict], parallel_fits: int) -> list[list[FittedModel]]:
    """The models of a family for every fold and setting."""
    if kind == "boosted_trees":
        return models.fit_all_boosted_trees(folds, preps, grid)
    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        fits = [[pool.submit(_fit, kind, params, rows, prep) for params in grid] for rows, prep in zip(folds, preps, strict=True)]
        return [[fit.result() for fit in own] for own in fits]


def fold_metrics(spark: SparkSession, data_dir: str, candidates: dict | None = None, n_splits: int = 3,
                 parallel_fits: int = 6) -> DataFrame:
    """Metrics of every candidate on every expanding time fold of the train
    split. Boosted trees of all settings and folds grow side by side in the same
    Spark jobs; other fits are jobs of their own, a few at a time."""
    candidates = candidates or CANDIDATES

    def fold_starts(n: int) -> list[int]:
        end = splits.cut_positions(n)[0]
        return [*splits.cut_positions(n), *(end - (n_splits - j) * (end // (n_splits + 1)) for j in range(n_splits)), end]

    cuts = time_cuts(spark, data_dir, positions=fold_starts)
    roles = F.array(*(F.struct(F.lit(j).alias("fold"), F.when(cuts.before(3 + j), "train").when(cuts.before(4 + j), "test").alias("role"))
                      for j in range(n_splits)))
    train = split_features(spark, data_dir, cuts).where(F.col("split") == "train").drop(*(f"raw_{c}" for c in RAW_FEATURES))
    rows = train.withColumn("f", F.explode(roles)).select("*", "f.fold", "f.role").drop("f").where("role IS NOT NULL").persist()
    parts = [[rows.where((F.col("fold") == fold) & (F.col("role") == role)) for fold in range(n_splits)] for role in ("train", "test")]
    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        # Fill values and scales depend on the fold alone; all candidates share them.
        preps = list(pool.map(models.fit_preprocessing, parts[0]))
    with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
        families = list(pool.map(lambda kind: _fit_folds(kind, candidates[kind], parts[0], preps, parallel_fits), candidates))

    named = [(kind, params, [own[k] for own in fitted]) for (kind, grid), fitted in zip(candidates.items(), families, strict=True)
             for k, params in enumerate(grid)]
    scored = [model.predict(parts[1][fold]).select(F.lit(ordinal).alias("candidate"), F.lit(fold).alias("fold"), "p", F.col("isFraud").cast("int").alias("y"))
              for ordinal, (_, _, fitted) in enumerate(named) for fold, model in enumerate(fitted)]
    found = {(r.candidate, r.fold): (r.average_precision, r.roc_auc, r.brier)
             for r in metrics.score_quality(reduce(DataFrame.unionAll, scored), ["candidate", "fold"]).collect()}
    rows.unpersist()
    out = [(ordinal, kind, str(sorted(params.items())), fold, *found.get((ordinal, fold), (None, None, None)))
           for ordinal, (kind, params, _) in enumerate(named) for fold in range(n_splits)]
    return spark.createDataFrame(out, "candidate int, model string, params string, fold int, pr_auc double, "
                                      "roc_auc double, brier double")


def summarise_folds(per_fold: DataFrame) -> DataFrame:
    """Mean fold metrics per candidate; best = max PR-AUC, then min Brier,
    first candidate on ties."""
    from pyspark.sql import Window

    agg = per_fold.groupBy("candidate", "model", "params").agg(
        F.avg("pr_auc").alias("mean_pr_auc"), F.avg("roc_auc").alias("mean_roc_auc"), F.avg("brier").alias("mean_brier"),
        F.count(F.lit(1)).alias("folds"))
    w = Window.orderBy(F.col("mean_pr_auc").desc_nulls_last(), F.col("mean_brier").asc_nulls_last(), F.col("candidate"))
    return agg.withColumn("is_best", F.row_number().over(w) == 1)


def _grid(family: str | None) -> dict:
    return CANDIDATES if family is None else {family: CANDIDATES[family]}


def cv_summary(spark: SparkSession, data_dir: str, family: str | None = None) -> DataFrame:
    """Mean expanding-fold metrics per candidate of all model families, or of one, and the best candidate."""
    return summarise_folds(fold_metrics(spark, data_dir, _grid(family)))


def tune_model_time_cv(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       family: str | None = None) -> DataFrame:
    """Grid-search candidates on expanding time folds, refit the best on all
    train rows, save it and report its validation metrics."""
    grid = _grid(family)
    summary = cv_summary(spark, data_dir, family).persist()
    best = summary.where("is_best").collect()[0]
    kind = best["model"]
    params = next(p for p in grid[kind] if str(sorted(p.items())) == best["params"])
    frame = split_features(spark, data_dir).persist()
    model = _fit(kind, params, frame.where(F.col("split") == "train"))
    m = models.score_metrics(model.predict(frame.where(F.col("split") == "validation")))
    out = output_dir or scratch_path(spark, "tuned-model")
    model.save(spark, os.path.join(out, "model"), {"model_version": MODEL_VERSION, "tuned": True})
    frame.unpersist()
    report = summary.select("candidate", "model", "params", "mean_pr_auc", "mean_roc_auc", "mean_brier", "is_best",
                            F.when(F.col("is_best"), F.lit(m["roc_auc"])).alias("refit_validation_roc_auc"),
                            F.when(F.col("is_best"), F.lit(m["average_precision"])).alias("refit_validation_pr_auc"),
                            F.when(F.col("is_best"), F.lit(m["brier"])).alias("refit_validation_brier"))
    write_report_json(report, os.path.join(out, "tuning_report"))
    return spark.read.schema(report.schema).json(os.path.join(out, "tuning_report"))


def train_boosted_trees(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the boosted-tree candidate (50 trees, depth 4, rate 0.1) on the
    train split; reports its validation metrics and saves the model."""
    frame = split_features(spark, data_dir).persist()
    model = models.fit_boosted_trees(frame.where(F.col("split") == "train"))
    m = models.score_metrics(model.predict(frame.where(F.col("split") == "validation")))
    model.save(spark, output_dir or scratch_path(spark, "boosted-trees"), {"model_version": "risk-gbt-local"})
    frame.unpersist()
    return spark.createDataFrame([("boosted_trees", 50, 4, 0.1, m["roc_auc"], m["average_precision"], m["brier"])],
                                 "model string, n_trees int, depth int, learning_rate double, validation_roc_auc double, "
                                 "validation_pr_auc double, validation_brier double")


def raw_scores(spark: SparkSession, data_dir: str, model_path: str | None = None) -> tuple[DataFrame, FittedModel]:
    """Scores of the calibration and validation splits (``split, p, y``) by a
    saved model, or by one fitted now; and the model. The scores are stored."""
    frame = split_features(spark, data_dir)
    if model_path:
        model = FittedModel.load(spark, model_path)
    else:
        frame = frame.persist()
        model = models.fit_logistic(frame.where(F.col("split") == "train"))
    path = scratch_path(spark, "raw-scores")
    scored = model.predict(frame.where(F.col("split").isin("calibration", "validation")))
    scored.select("split", "p", F.col("isFraud").alias("y")).write.parquet(path)
    frame.unpersist()
    return spark.read.parquet(path), model


def calibrate_model(spark: SparkSession, data_dir: str, method: str = "isotonic", output_dir: str | None = None,
                    model_path: str | None = None) -> DataFrame:
    """Fit isotonic or Platt calibration of the trained model's calibration-
    split scores; compare Brier and ECE on the validation split."""
    scored, _ = raw_scores(spark, data_dir, model_path)
    cal, val = (scored.where(F.col("split") == s).select("p", "y") for s in ("calibration", "validation"))
    if method == "isotonic":
        applied = val.withColumn("q", piecewise_linear(F.col("p"), isotonic.knots(isotonic.isotonic_fit(cal)[1])))
    elif method == "platt":
        ab = models.platt_fit(cal).collect()[0]
        applied = val.withColumn("q", F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(ab["slope"]) * F.col("p") + F.lit(ab["intercept"])))))
    else:
        raise ValueError("method must be 'isotonic' or 'platt'")
    base = applied.agg(F.count(F.lit(1)).alias("rows"), metrics.brier(F.col("p"), F.col("y")).alias("brier_raw"),
                       metrics.brier(F.col("q"), F.col("y")).alias("brier_calibrated"))
    er = metrics.expected_calibration_error(applied, "p", "y").select(F.col("ece").alias("ece_raw"))
    ec = metrics.expected_calibration_error(applied, "q", "y").select(F.col("ece").alias("ece_calibrated"))
    one = F.lit(1)
    out = (base.withColumn("_k", one).join(er.withColumn("_k", one), "_k").join(ec.withColumn("_k", one), "_k")
           .drop("_k").select(F.lit(method).alias("method"), "*"))
    path = os.path.join(output_dir or scratch_path(spark, "calibration-model"), "calibration_summary")
    write_report_json(out, path)
    return spark.read.schema(out.schema).json(path)


def conformal_summary(spark: SparkSession, data_dir: str, alpha: float = 0.1, output_dir: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Fit the conformal threshold on calibration-split scores of the trained
    model; report coverage and set sizes on the validation split."""
    scored, _ = raw_scores(spark, data_dir, model_path)
    cal = scored.where(F.col("split") == "calibration").select("p", "y")
    fit = models.conformal_threshold(cal, alpha=alpha).collect()[0]
    val = scored.where(F.col("split") == "validation").select("p", "y")
    sets = val.withColumn("s", conformal_set(F.col("p"), float(fit["threshold"])))
    label = F.when(F.col("y") == 1, "fraud").otherwise("legit")
    out = sets.agg(F.count(F.lit(1)).alias("validation_rows"),
                   F.avg(F.array_contains("s", label).cast("double")).alias("coverage"),
                   F.avg(F.size("s")).alias("mean_set_size"),
                   F.avg((F.size("s") == 2).cast("double")).alias("both_label_rate")).select(
        F.lit(float(alpha)).alias("alpha"), F.lit(int(fit["n"])).alias("calibration_rows"),
        F.lit(float(fit["threshold"])).alias("threshold"), "validation_rows",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"), "mean_set_size", "both_label_rate")
    path = os.path.join(output_dir or scratch_path(spark, "conformal"), "conformal_summary")
    write_report_json(out, path)
    return spark.read.schema(out.schema).json(path)


def conformal_threshold(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Split-conformal threshold from logged raw scores and true labels."""
    s = labelled_scores(spark, data_dir, columns=["fraud_probability"]).select(
        F.col("fraud_probability").alias("p"), "y")
    return models.conformal_threshold(s, alpha=alpha)


def isotonic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-decreasing least-squares map from logged raw scores to labels."""
    s = labelled_scores(spark, data_dir, columns=["fraud_probability"]).select(
        F.col("fraud_probability").alias("p"), "y")
    return isotonic.isotonic_fit(s)[0]


def platt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt scaling of logged raw scores."""
    s = labelled_scores(spark, data_dir, columns=["fraud_probability"]).select(
        F.col("fraud_probability").alias("p"), "y")
    return models.platt_fit(s)


def global_attribution(spark: SparkSession, data_dir: str, top_k: int = 20, samples_per_row: int = 8,
                       model_path: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Rank raw features by mean |Shapley value| of the model's fraud
    probability over all validation rows, each against the same
    ``samples_per_row`` training rows, taken by hashed id; saves the ranking as JSON."""
    frame = split_features(spark, data_dir)
    if model_path:
        model = FittedModel.load(spark, model_path)
    else:
        frame = frame.persist()
        model = models.fit_logistic(frame.where(F.col("split") == "train"))
    raw = [F.col(f"raw_{c}").alias(c) for c in RAW_FEATURES]
    background = frame.where(F.col("split") == "train").orderBy(F.xxhash64("TransactionID"), "TransactionID").limit(samples_per_row).select(*raw).collect()
    explained = frame.where(F.col("split") == "validation").select(F.col("TransactionID").alias("row_id"), *raw)
    ranked = models.global_importance(models.shapley_values(model, explained, background), top_k)
    path = os.path.join(output_dir or scratch_path(spark, "attribution"), "attribution_summary")
    write_report_json(ranked, path)
    frame.unpersist()
    return spark.read.schema(ranked.schema).json(path)
