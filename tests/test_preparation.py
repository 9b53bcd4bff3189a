"""Preparation job behaviour on small hand-made tables and on the test tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwise.operators import splits
from cardwise.plans import preparation
from cardwise.sources.tables import CARD_IDENTITY_SCHEMA, CARD_TXN_SCHEMA


def _txn_rows(rows):
    full = []
    for tid, dt, amt, prod, fraud in rows:
        full.append((tid, fraud, dt, amt, prod, 1000 + tid) + (None,) * 18)
    return full


def _write_tables(spark, txn, identity):
    folder = tempfile.mkdtemp(prefix="prep-")
    spark.createDataFrame(_txn_rows(txn), CARD_TXN_SCHEMA).write.parquet(os.path.join(folder, "card_txn.parquet"))
    ident = [(tid, None, None, None, None, None, id31, None, None, dev, None) for tid, dev, id31 in identity]
    spark.createDataFrame(ident, CARD_IDENTITY_SCHEMA).write.parquet(os.path.join(folder, "card_identity.parquet"))
    return folder


# Six made-up transactions with one tie in TransactionDT.
SIX = [(1, 100, 10.0, "W", 0), (2, 200, 20.0, "C", 1), (3, 200, 30.0, "W", 0), (4, 400, 40.0, "H", 0),
       (5, 500, 50.0, "W", 1), (6, 600, 60.0, "R", 0)]


def test_repeated_identity_key_fails(spark):
    folder = _write_tables(spark, SIX[:3], [(1, "mobile", None), (1, "desktop", None)])
    with pytest.raises(Exception):
        preparation.join_identity(spark, folder).collect()
    report = {r["check"]: r for r in preparation.quality_report(spark, folder).collect()}
    assert not report["identity_key_unique"]["passed"] and report["identity_key_unique"]["failing_count"] == 1
    with pytest.raises(ValueError):
        preparation.prepare_splits(spark, folder, output_dir=tempfile.mkdtemp(prefix="prep-out-"))


def test_repeated_orphan_identity_key_fails(spark):
    folder = _write_tables(spark, SIX[:3], [(99, "mobile", None), (99, "desktop", None)])
    with pytest.raises(Exception):
        preparation.join_identity(spark, folder).collect()


def test_fractions_must_leave_a_replay_split(spark, sf_small):
    with pytest.raises(ValueError):
        preparation.prepare_splits(spark, sf_small, train_fraction=0.6, calibration_fraction=0.2, validation_fraction=0.2)


def test_prepare_splits_writes_and_summarises(spark, sf_small):
    out = tempfile.mkdtemp(prefix="prep-out-")
    summary = {r["split"]: r for r in preparation.prepare_splits(spark, sf_small, output_dir=out).collect()}
    assert set(summary) == {"train", "calibration", "validation", "replay", "all"}
    written = spark.read.parquet(os.path.join(out, "splits"))
    txn = spark.read.parquet(os.path.join(sf_small, "card_txn.parquet"))
    assert written.count() == txn.count() == summary["all"]["row_count"]
    per = {r["split"]: r["count"] for r in written.groupBy("split").count().collect()}
    for s in ("train", "calibration", "validation", "replay"):
        assert per.get(s, 0) == summary[s]["row_count"]
        assert summary[s]["identity_coverage"] is None
    cov = preparation.identity_coverage(spark, sf_small).collect()[0]["coverage"]
    assert abs(summary["all"]["identity_coverage"] - cov) < 1e-12


def test_equal_frequency_bins_sizes_follow_quantile_cut(spark):
    # 590,540 rows in six bins give 98424, 4 x 98423, 98424 (checked on the formula only).
    n, q = 590540, 6
    edges = [(n - 1) * ((k * (1 / q)) * 100 / 100) for k in range(1, q)]
    sizes = [0] * q
    for i in range(n):
        sizes[sum(1 for e in edges if i > e)] += 1
    assert sizes == [98424, 98423, 98423, 98423, 98423, 98424]
    df = spark.range(n).select(F.col("id").alias("TransactionID"), F.col("id").alias("TransactionDT"))
    got = splits.equal_frequency_bins(df, q=q).groupBy("bin").count().orderBy("bin").collect()
    assert [r["count"] for r in got] == sizes
