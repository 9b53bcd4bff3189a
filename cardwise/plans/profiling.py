"""Profiling jobs over the raw and joined transaction tables."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators import profile
from cardwise.operators.daily import DailyProfile
from cardwise.plans.inputs import joined, tables, transactions
from cardwise.session import scratch_path
from cardwise.sources.sinks import write_csv_table, write_report_json


def profile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, fraud count, fraud rate and identity coverage."""
    txn, identity = tables(spark, data_dir, "card_txn", "card_identity")
    return profile.profile_totals(txn, identity)


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean, quartiles, p95, p99 and max of transaction amounts."""
    return profile.amount_summary(tables(spark, data_dir, "card_txn")[0])


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based amount percentiles for very large inputs."""
    return profile.approx_amount_quantiles(tables(spark, data_dir, "card_txn")[0])


def product_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows, fraud count and fraud rate per product code."""
    return profile.product_fraud_rates(tables(spark, data_dir, "card_txn")[0])


def highest_risk_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product code with the highest fraud rate."""
    return profile.highest_risk_product(tables(spark, data_dir, "card_txn")[0])


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and share per column of the joined table."""
    return profile.missingness(joined(spark, data_dir))


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per text column of the joined table."""
    return profile.categorical_cardinality(joined(spark, data_dir))


def approx_categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per text column of the joined table."""
    return profile.approx_categorical_cardinality(joined(spark, data_dir))


def time_window_fraud_rates(spark: SparkSession, data_dir: str, windows: int = 6) -> DataFrame:
    """Equal-frequency time windows with size, fraud count/rate and DT range."""
    return profile.time_window_fraud_rates(tables(spark, data_dir, "card_txn")[0], windows)


def data_profile(spark: SparkSession, data_dir: str, output_dir: str | None = None, drift_windows: int = 6) -> DataFrame:
    """The full profile: totals, amount quantiles, product rates, missingness,
    cardinality, time-window rates and the leakage / serving flags. The four
    tables go to CSV and the headline facts to JSON under ``output_dir``;
    the returned DataFrame lists every fact as (section, name, value)."""
    txn, identity = tables(spark, data_dir, "card_txn", "card_identity")
    # The joined table feeds two outputs (missingness, cardinality); keep it
    # instead of joining twice. Lost blocks are recomputed from the inputs.
    j = joined(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    output_dir = output_dir or scratch_path(spark, "profile")
    totals = profile.profile_totals(txn, identity)
    amounts = profile.amount_summary(txn)
    products = profile.product_fraud_rates(txn)
    top = profile.highest_risk_product(txn)
    missing = profile.missingness(j)
    cardinality = profile.categorical_cardinality(j)
    windows = profile.time_window_fraud_rates(txn, drift_windows)
    write_csv_table(products, os.path.join(output_dir, "product_fraud_rates"))
    write_csv_table(missing, os.path.join(output_dir, "missingness"))
    write_csv_table(cardinality, os.path.join(output_dir, "categorical_cardinality"))
    write_csv_table(windows, os.path.join(output_dir, "time_window_fraud_rates"))

    leak = profile.leakage_columns(j.columns)
    serving = profile.serving_incompatible_columns(j.columns)
    facts = (
        totals.select(F.lit("totals").alias("section"), F.explode(F.array(
            *[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
              for c in ("row_count", "fraud_count", "fraud_rate", "identity_coverage")])).alias("f"))
        .unionByName(amounts.select(F.lit("amount").alias("section"), F.explode(F.array(
            *[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
              for c in amounts.columns])).alias("f")))
        .unionByName(top.select(F.lit("highest_risk_product").alias("section"), F.explode(F.array(
            F.struct(F.lit("ProductCD").alias("name"), F.col("ProductCD").alias("value")),
            F.struct(F.lit("fraud_rate").alias("name"), F.col("fraud_rate").cast("string").alias("value")))).alias("f")))
        .select("section", F.col("f.name").alias("name"), F.col("f.value").alias("value"))
    )
    flags = spark.createDataFrame(
        [("leakage_columns", "columns", ",".join(leak)), ("serving_incompatible", "columns", ",".join(serving)),
         ("columns", "profiled", str(len(j.columns)))], "section string, name string, value string")
    report = facts.unionByName(flags)
    write_report_json(report, os.path.join(output_dir, "summary"))
    j.unpersist()
    return spark.read.schema(report.schema).json(os.path.join(output_dir, "summary"))


def rolling_profile(spark: SparkSession, data_dir: str, days: int = 28, store_dir: str | None = None) -> DataFrame:
    """Volume, fraud rate, active cards and amounts of the last ``days`` days, day by day.

    With ``store_dir`` the summaries stay there, and the next run reads only the
    transactions of days that are not in it yet.
    """
    daily = DailyProfile(store_dir or scratch_path(spark, "daily-profile"))
    daily.add_days(transactions(spark, data_dir).select("TransactionDT", "isFraud", "card1", "TransactionAmt"))
    return daily.rolling(spark, days)
