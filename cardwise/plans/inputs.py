"""Shared inputs of the jobs: raw tables, the joined table, the prediction
store and the labelled score set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators.joins import join_identity
from cardwise.operators.splits import TimeCuts
from cardwise.operators.store import latest_by_key
from cardwise.session import configure
from cardwise.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, data_dir, n) for n in names]


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir, "card_txn")[0]


def joined(spark: SparkSession, data_dir: str, check_unique: bool = True) -> DataFrame:
    """card_txn left-joined to card_identity; fails on a repeated key."""
    txn, identity = tables(spark, data_dir, "card_txn", "card_identity")
    return join_identity(txn, identity, check_unique=check_unique)


def time_cuts(spark: SparkSession, data_dir: str, **options) -> TimeCuts:
    """The cuts between the time splits of card_txn."""
    return TimeCuts(transactions(spark, data_dir).select("TransactionID", "TransactionDT"), **options)


def prediction_store(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The prediction store: per event_id the decision_log row with the
    greatest (batch_id, scored_at). ``columns`` narrows the row to what the
    caller reads, so the scan skips the rest (reason codes, sets...)."""
    log = tables(spark, data_dir, "decision_log")[0]
    if columns is not None:
        keep = ["event_id", "batch_id", "scored_at"] + [c for c in columns if c not in ("event_id", "batch_id", "scored_at")]
        log = log.select(*keep)
    return latest_by_key(log, ["event_id"], ["batch_id", "scored_at"])


def labelled_scores(spark: SparkSession, data_dir: str, extra_txn_cols: list[str] | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """Store rows inner-joined to card_txn on transaction_id = TransactionID,
    with y = isFraud (``columns``: store columns needed besides the key)."""
    store = prediction_store(spark, data_dir, None if columns is None else ["transaction_id", *columns])
    txn = transactions(spark, data_dir).select("TransactionID", F.col("isFraud").alias("y"), *(extra_txn_cols or []))
    return store.join(txn, store["transaction_id"] == txn["TransactionID"]).drop("TransactionID")
