"""Preparation jobs: join, check, split in time order, summarise."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.common import safe_ratio
from cardwise.operators import joins, profile, splits
from cardwise.plans.inputs import joined, tables
from cardwise.session import scratch_path
from cardwise.sources.sinks import write_partitioned, write_report_json


def split_summary_of(labelled: DataFrame, include_all: bool = False, coverage: DataFrame | None = None) -> DataFrame:
    """Per split (all four present even when empty): row_count, fraud_count,
    fraud_rate (0 when empty), dt_min, dt_max (whole numbers)."""
    spark = labelled.sparkSession
    names = spark.createDataFrame([(s, i) for i, s in enumerate(splits.SPLITS)], "split string, _ord int")
    per = labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("isFraud").alias("fraud_count"),
        F.min("TransactionDT").alias("dt_min"), F.max("TransactionDT").alias("dt_max"))
    out = names.join(per, "split", "left").select(
        "split", "_ord", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("fraud_count", F.lit(0)).cast("long").alias("fraud_count"),
        F.col("dt_min").cast("long").alias("dt_min"), F.col("dt_max").cast("long").alias("dt_max"))
    out = out.withColumn("fraud_rate", safe_ratio("fraud_count", "row_count"))
    return out.orderBy("_ord").drop("_ord").select("split", "row_count", "fraud_count", "fraud_rate", "dt_min", "dt_max")


def time_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every joined transaction to train / calibration / validation /
    replay by its position in (TransactionDT, TransactionID) order."""
    j = joined(spark, data_dir)
    return splits.time_ordered_split(j).select("TransactionID", "TransactionDT", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud count and rate, first and last TransactionDT per split."""
    j = joined(spark, data_dir)
    labelled = splits.time_ordered_split(j, extra_cols=["isFraud"])
    return split_summary_of(labelled)


def join_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions left-joined with identity records (fails on repeated keys)."""
    j = joined(spark, data_dir)
    return j.select("TransactionID", "isFraud", "TransactionDT", "TransactionAmt", "ProductCD", "card1", "addr1",
                    "P_emaildomain", "DeviceType", "id_31", "DeviceInfo")


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transactions whose TransactionID has an identity record."""
    txn, identity = tables(spark, data_dir, "card_txn", "card_identity")
    return joins.identity_coverage(txn, identity)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every input check of the preparation job as one row."""
    txn, identity = tables(spark, data_dir, "card_txn", "card_identity")
    return profile.quality_report(txn, identity)


def equal_frequency_bins(spark: SparkSession, data_dir: str, q: int = 10) -> DataFrame:
    """Time-ordered position of each transaction and its equal-frequency bin."""
    txn = tables(spark, data_dir, "card_txn")[0]
    return splits.equal_frequency_bins(txn, q=q).select("TransactionID", "position", "bin")


def expanding_folds(spark: SparkSession, data_dir: str, n_splits: int = 3) -> DataFrame:
    """Three expanding time-ordered cross-validation folds over the train split."""
    j = joined(spark, data_dir)
    train = splits.time_ordered_split(j).where(F.col("split") == "train")
    # Train rows are the first positions in time order, so their global
    # positions already run 0..n_train-1 and n_train is the first cut point.
    n_train = splits.split_cuts(F.col("n"))[0]
    train = train.select("TransactionID", "position", n_train.alias("n"))
    return splits.expanding_folds(train, n_splits)


def prepare_splits(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                   train_fraction: float = 0.60, calibration_fraction: float = 0.15,
                   validation_fraction: float = 0.15) -> DataFrame:
    """Read transactions and identity with explicit schemas, check them, join,
    split in time order, write the joined rows partitioned by split and the
    split summary as JSON; return the summary (four splits plus 'all')."""
    if train_fraction + calibration_fraction + validation_fraction >= 1.0:
        raise ValueError("train, calibration and validation fractions must sum to less than 1")
    txn, identity = tables(spark, data_dir, "card_txn", "card_identity")
    checks = profile.quality_report(txn, identity).where(
        F.col("check").isin("required_columns", "label_domain", "transaction_key_unique", "identity_key_unique")
        & ~F.col("passed")).collect()
    if checks:
        raise ValueError("input checks failed: " + "; ".join(f"{r['check']} ({r['failing_count']})" for r in checks))
    j = joins.join_identity(txn, identity, check_unique=False)
    cuts = splits.TimeCuts(txn.select("TransactionID", "TransactionDT"), lambda n: splits.cut_positions(
        n, train_fraction, calibration_fraction, validation_fraction))
    out_rows = j.withColumn("split", cuts.split())
    output_dir = output_dir or scratch_path(spark, "prepared")
    write_partitioned(out_rows, os.path.join(output_dir, "splits"), "split")

    written = spark.read.parquet(os.path.join(output_dir, "splits"))
    summary = split_summary_of(written.select("split", "isFraud", "TransactionDT")).withColumn(
        "identity_coverage", F.lit(None).cast("double"))
    cov = joins.identity_coverage(txn, identity)
    totals = written.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum("isFraud"), F.lit(0)).cast("long").alias("fraud_count"),
                         F.min("TransactionDT").cast("long").alias("dt_min"), F.max("TransactionDT").cast("long").alias("dt_max"))
    all_row = totals.withColumn("_one", F.lit(1)).join(cov.withColumn("_one", F.lit(1)), "_one").select(
        F.lit("all").alias("split"), "row_count", "fraud_count", safe_ratio("fraud_count", "row_count").alias("fraud_rate"),
        "dt_min", "dt_max", F.col("coverage").alias("identity_coverage"))
    result = summary.unionByName(all_row).select(
        "split", "row_count", "fraud_count", "fraud_rate", F.col("dt_min").alias("min_dt"), F.col("dt_max").alias("max_dt"),
        "identity_coverage")
    write_report_json(result, os.path.join(output_dir, "split_summary"))
    return spark.read.schema(result.schema).json(os.path.join(output_dir, "split_summary"))
