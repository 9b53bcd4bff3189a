"""Raw tables with more or fewer columns than declared, and raw CSV values. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from cardwise.operators import scoring, splits
from cardwise.plans import preparation, profiling
from cardwise.sources.tables import read_raw_csv


@pytest.fixture
def widened(spark, sf_small, tmp_path):
    txn = spark.read.parquet(f"{sf_small}/card_txn.parquet").withColumn("target_score", F.col("TransactionAmt") * 2)
    txn.write.parquet(f"{tmp_path}/more/card_txn.parquet")
    txn.drop("ProductCD").write.parquet(f"{tmp_path}/fewer/card_txn.parquet")
    for folder in ("more", "fewer"):
        spark.read.parquet(f"{sf_small}/card_identity.parquet").write.parquet(f"{tmp_path}/{folder}/card_identity.parquet")
    return tmp_path


def test_undeclared_columns_stay(spark, widened):
    assert "target_score" in {r.column_name for r in profiling.missingness(spark, f"{widened}/more").collect()}
    report = {r.check: r for r in preparation.quality_report(spark, f"{widened}/more").collect()}
    assert report["leakage_columns"].failing_count == 1 and report["leakage_columns"].detail == "target_score"
    preparation.prepare_splits(spark, f"{widened}/more", output_dir=f"{widened}/out")
    assert "target_score" in spark.read.parquet(f"{widened}/out/splits").columns


def test_missing_required_column_stops_before_writing(spark, widened):
    report = {r.check: r for r in preparation.quality_report(spark, f"{widened}/fewer").collect()}
    assert not report["required_columns"].passed and report["required_columns"].detail == "ProductCD"
    with pytest.raises(ValueError, match="required_columns"):
        preparation.prepare_splits(spark, f"{widened}/fewer", output_dir=f"{widened}/none")
    assert not (widened / "none").exists()


def test_whole_numbers_with_a_point(spark, tmp_path):
    (tmp_path / "t.csv").write_text("TransactionID,TransactionDT,card1,ProductCD\n9007199254740993,86400.0,17.0,W\n2,NA,,C\n")
    (tmp_path / "i.csv").write_text("TransactionID,DeviceType\n2,mobile\n")
    rows = read_raw_csv(spark, str(tmp_path / "t.csv"), str(tmp_path / "i.csv"))[0].orderBy("ProductCD").collect()
    assert [(r.TransactionID, r.TransactionDT, r.card1) for r in rows] == [(2, None, None), (9007199254740993, 86400, 17)]
    (tmp_path / "t.csv").write_text("TransactionID,TransactionDT\n1,soon\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, str(tmp_path / "t.csv"), str(tmp_path / "i.csv"))[0].collect()


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 9, 37])
def test_cuts_by_key_equal_positions(spark, n):
    df = spark.range(n).select((F.col("id") * 7 % 5).alias("TransactionDT"), F.col("id").alias("TransactionID"))
    by_position = {r.TransactionID: r.split for r in splits.time_ordered_split(df).collect()}
    cuts = splits.TimeCuts(df)
    assert {r.TransactionID: r.split for r in df.withColumn("split", cuts.split()).collect()} == by_position


def test_many_knots_score_like_few(spark):
    steps = 50_000
    knots = [(i / steps, (i / steps) ** 2) for i in range(steps + 1)]
    got = spark.range(2000).select((F.col("id") / 1999).alias("p")).select("p", scoring.piecewise_linear(F.col("p"), knots).alias("q")).collect()
    assert all(abs(r.q - r.p ** 2) < 1e-9 for r in got)
