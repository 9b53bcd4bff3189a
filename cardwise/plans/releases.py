"""Model releases: a trained model with its calibrator and conformal threshold,
saved together and scored with together."""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.features import feature_columns, reason_codes
from cardwise.operators import isotonic, metrics, models, scoring
from cardwise.operators.models import FittedModel
from cardwise.plans.evaluation import LIMITS, threshold_report
from cardwise.plans.inputs import joined, tables, time_cuts
from cardwise.plans.modelling import MODEL_VERSION, raw_scores
from cardwise.session import checkpoint_root
from cardwise.sources.sinks import write_report_json

COSTS = {"fraud_loss": 500.0, "review_cost": 5.0, "false_block_cost": 25.0}
APPROVE, BLOCK = (0.01, 0.02, 0.03, 0.04), (0.05, 0.08, 0.10, 0.15, 0.20, 0.30)


def default_release_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the release for these tables is kept unless the caller names a folder: it changes when their files do."""
    files = sorted(f for t in tables(spark, data_dir, "card_txn", "card_identity") for f in t.inputFiles())
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    stamps = []
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        status = path.getFileSystem(conf).getFileStatus(path)
        stamps.append((f, status.getLen(), status.getModificationTime()))
    return os.path.join(checkpoint_root(spark), "release-" + hashlib.sha256(json.dumps(stamps).encode()).hexdigest()[:24])


def _operating_points(scores: DataFrame, score_type: str, release_dir: str) -> DataFrame:
    """The best threshold pair, and the best within the limits, on validation scores ``p, y``."""
    ranked = metrics.threshold_grid(scores, approve_grid=APPROVE, block_grid=BLOCK, costs=COSTS).persist()
    write_report_json(threshold_report(scores, score_type, ranked, COSTS, LIMITS), os.path.join(release_dir, f"thresholds_{score_type}"))
    totals = scores.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("y"), F.lit(0)).cast("long").alias("frauds"))
    picks = (ranked.where("rank = 1").withColumn("selection", F.lit("best"))
             .unionByName(metrics.constrained_pick(ranked, **LIMITS).withColumn("selection", F.lit("best_constrained"))))
    selections = scores.sparkSession.createDataFrame([("best",), ("best_constrained",)], "selection string")
    both = selections.withColumn("_k", F.lit(1)).join(totals.withColumn("_k", F.lit(1)), "_k").join(picks, "selection", "left")
    blocked_frauds = F.round(F.col("block_recall") * F.col("frauds")).cast("long")
    rows = both.select(F.lit(score_type).alias("score_type"), "selection", "rows", "frauds", "approve_threshold", "block_threshold",
                       blocked_frauds.alias("blocked_frauds"), (F.col("block_count") - blocked_frauds).alias("blocked_legit"),
                       F.col("review_count").alias("reviewed"), "expected_utility")
    return rows


def release_model(spark: SparkSession, data_dir: str, release_dir: str | None = None, alpha: float = 0.1) -> DataFrame:
    """Train the model, fit calibrator and conformal threshold on the
    calibration split, save all as one release, and report the operating points
    on the validation split, for raw and for calibrated scores."""
    release_dir = release_dir or default_release_dir(spark, data_dir)
    scored, model = raw_scores(spark, data_dir)
    calibration, validation = (scored.where(F.col("split") == s).select("p", "y") for s in ("calibration", "validation"))
    knots = isotonic.knots(isotonic.isotonic_fit(calibration)[1])
    threshold = float(models.conformal_threshold(calibration, alpha=alpha).first().threshold)
    model.save(spark, os.path.join(release_dir, "model"), {"model_version": MODEL_VERSION})
    spark.createDataFrame(knots, "raw_score double, calibrated_score double").write.mode("overwrite").parquet(os.path.join(release_dir, "calibrator"))
    calibrated = validation.withColumn("p", scoring.piecewise_linear(F.col("p"), knots))
    points = _operating_points(validation, "raw", release_dir).unionByName(_operating_points(calibrated, "calibrated", release_dir))
    path = os.path.join(release_dir, "operating_points")
    points.withColumn("conformal_threshold", F.lit(threshold)).write.mode("overwrite").parquet(path)
    # Written last: a release without this file is not complete.
    meta = {"model_version": MODEL_VERSION, "alpha": alpha, "conformal_threshold": threshold, "calibrator": "isotonic"}
    write_report_json(spark.createDataFrame([(json.dumps(meta),)], "release string"), os.path.join(release_dir, "release"))
    return spark.read.parquet(path)


def _is_released(spark: SparkSession, release_dir: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(release_dir, "release", "_SUCCESS"))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def score_with_release(spark: SparkSession, data_dir: str, release_dir: str | None = None, approve: float = 0.2, block: float = 0.8) -> DataFrame:
    """Decisions for the replay split from a saved release, fitting nothing.

    Makes the release first if these tables have none. Without a calibrator the
    raw score decides; without a conformal threshold the sets come from the
    approve and block thresholds.
    """
    release_dir = release_dir or default_release_dir(spark, data_dir)
    if not _is_released(spark, release_dir):
        release_model(spark, data_dir, release_dir)
    meta = json.loads(spark.read.json(os.path.join(release_dir, "release")).first().release)
    model = FittedModel.load(spark, os.path.join(release_dir, "model"))
    replay = joined(spark, data_dir).where(time_cuts(spark, data_dir).split() == "replay")
    scored = model.predict(replay.select(reason_codes(replay).alias("reason_codes"), *feature_columns(replay, ["TransactionID"])))
    p = q = F.col("p")
    if meta.get("calibrator"):
        knots = sorted((r.raw_score, r.calibrated_score) for r in spark.read.parquet(os.path.join(release_dir, "calibrator")).collect())
        q = scoring.piecewise_linear(p, knots)
    t = meta.get("conformal_threshold")
    scored = scored.select("TransactionID", p.alias("fraud_probability"), q.alias("calibrated_probability"), "reason_codes")
    p, q = F.col("fraud_probability"), F.col("calibrated_probability")
    sets = scored.withColumn("prediction_set", scoring.threshold_set(q, approve, block) if t is None else scoring.conformal_set(p, float(t)))
    decided = sets.withColumn("d", scoring.policy_decision(q, F.col("prediction_set"), approve, block))
    return decided.select("TransactionID", "fraud_probability", "calibrated_probability", "prediction_set", "d.uncertainty", "d.decision", "reason_codes")
