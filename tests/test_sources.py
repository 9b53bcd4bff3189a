"""Raw CSV input, split read-back and model bundle round trips."""

import os
import tempfile

import pytest
from cardwise.plans import preparation
from cardwise.sources.tables import read_raw_csv, read_split


def test_raw_csv_reads_missing_spellings_as_null(spark):
    folder = tempfile.mkdtemp(prefix="raw-csv-")
    txn_path, id_path = os.path.join(folder, "train_transaction.csv"), os.path.join(folder, "train_identity.csv")
    # Made-up rows; the second one spells missing values in several ways.
    with open(txn_path, "w") as fh:
        fh.write("TransactionID,isFraud,TransactionDT,TransactionAmt,ProductCD,card1,P_emaildomain\n")
        fh.write("1,0,86400,12.5,W,1001,mail.test\n")
        fh.write("2,NA,86401,NaN,,1002,null\n")
    with open(id_path, "w") as fh:
        fh.write("TransactionID,DeviceType,id_31\n1,mobile,N/A\n")
    txn, ident = read_raw_csv(spark, txn_path, id_path)
    rows = {r["TransactionID"]: r for r in txn.collect()}
    assert rows[1]["TransactionAmt"] == 12.5 and rows[1]["P_emaildomain"] == "mail.test"
    assert rows[2]["isFraud"] is None and rows[2]["TransactionAmt"] is None
    assert rows[2]["ProductCD"] is None and rows[2]["P_emaildomain"] is None
    assert ident.collect()[0]["id_31"] is None


def test_raw_csv_names_every_missing_file(spark):
    with pytest.raises(FileNotFoundError) as err:
        read_raw_csv(spark, "/nonexistent/a.csv", "/nonexistent/b.csv")
    assert "a.csv" in str(err.value) and "b.csv" in str(err.value)


def test_split_read_back_prunes_partitions(spark, sf_small):
    out = tempfile.mkdtemp(prefix="split-read-")
    summary = {r["split"]: r["row_count"] for r in preparation.prepare_splits(spark, sf_small, output_dir=out).collect()}
    train = read_split(spark, out, "train")
    assert train.count() == summary["train"]
    plan = train._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "split" in plan
