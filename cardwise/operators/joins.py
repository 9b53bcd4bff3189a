"""Joining transactions with their optional identity records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.common import safe_ratio

KEY = "TransactionID"


def joined_columns(txn: DataFrame, identity: DataFrame | None) -> list[str]:
    """Columns of the joined table: transaction columns in stored order, then
    identity columns other than the key."""
    extra = [c for c in identity.columns if c != KEY] if identity is not None else []
    return list(txn.columns) + [c for c in extra if c not in txn.columns]


def _fail_on_repeats(df: DataFrame, side: str) -> DataFrame:
    """Rows of ``df``, failing at execution if the key repeats. The per-key
    count is a window partitioned by the key, so its shuffle is the one the
    following join needs anyway (the join reuses that partitioning)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    counted = df.withColumn("_per_key", n)
    ok = F.when(F.col("_per_key") > 1, F.raise_error(F.concat(
        F.lit(f"TransactionID repeats in {side}: "), F.col(KEY).cast("string")))).isNull()
    return counted.where(ok).drop("_per_key")


def join_identity(txn: DataFrame, identity: DataFrame | None, check_unique: bool = True) -> DataFrame:
    """Left-join every transaction with its identity record on TransactionID.

    Identity rows without a transaction are dropped; transactions without
    identity get null identity columns; values are copied unchanged. With
    ``check_unique`` the result fails at execution if the key repeats on
    either side (identity duplicates without a transaction included); the
    check adds no shuffle of its own.
    """
    if identity is None:
        return txn
    extra = [c for c in identity.columns if c != KEY and c not in txn.columns]
    right = identity.select(KEY, *extra)
    if check_unique:
        return _fail_on_repeats(txn, "transactions").join(_fail_on_repeats(right, "identity"), KEY, "left")
    return txn.join(right, KEY, "left")


def duplicate_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Key values that occur more than once (one row each, with the count)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def identity_coverage(txn: DataFrame, identity: DataFrame | None) -> DataFrame:
    """One row: transactions, matched (transactions whose key has an identity
    record), coverage = matched / transactions (0 when either side is empty)."""
    totals = txn.agg(F.count(F.lit(1)).alias("transactions"))
    if identity is None:
        matched = totals.select(F.lit(0).cast("long").alias("matched"))
    else:
        keys = identity.select(KEY).where(F.col(KEY).isNotNull())
        matched = txn.select(KEY).join(keys, KEY, "left_semi").agg(F.count(F.lit(1)).alias("matched"))
    both = _one_row_zip(totals, matched)
    return both.select("transactions", "matched", safe_ratio("matched", "transactions").alias("coverage"))


def _one_row_zip(a: DataFrame, b: DataFrame) -> DataFrame:
    """Put two single-row aggregates side by side (equi-join on a constant)."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")
