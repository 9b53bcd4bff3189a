"""Explicit schemas and readers for the input tables.

Every table is read as ``<data_dir>/<name>.parquet``. Tables with a known
layout are read with an explicit schema so a changed file fails loudly instead
of silently changing types. The raw transaction and identity tables keep every
column that their files have; only declared columns get a declared type.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CARD_TXN_SCHEMA = T.StructType([
    T.StructField("TransactionID", T.LongType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("TransactionDT", T.LongType()),
    T.StructField("TransactionAmt", T.DoubleType()),
    T.StructField("ProductCD", T.StringType()),
    T.StructField("card1", T.IntegerType()),
    T.StructField("card2", T.DoubleType()),
    T.StructField("card3", T.DoubleType()),
    T.StructField("card4", T.StringType()),
    T.StructField("card5", T.DoubleType()),
    T.StructField("card6", T.StringType()),
    T.StructField("addr1", T.DoubleType()),
    T.StructField("addr2", T.DoubleType()),
    T.StructField("dist1", T.DoubleType()),
    T.StructField("P_emaildomain", T.StringType()),
    T.StructField("R_emaildomain", T.StringType()),
    T.StructField("C1", T.DoubleType()),
    T.StructField("C2", T.DoubleType()),
    T.StructField("C13", T.DoubleType()),
    T.StructField("D1", T.DoubleType()),
    T.StructField("D15", T.DoubleType()),
    T.StructField("M4", T.StringType()),
    T.StructField("M6", T.StringType()),
    T.StructField("V258", T.DoubleType()),
])

CARD_IDENTITY_SCHEMA = T.StructType([
    T.StructField("TransactionID", T.LongType()),
    T.StructField("id_01", T.DoubleType()),
    T.StructField("id_02", T.DoubleType()),
    T.StructField("id_12", T.StringType()),
    T.StructField("id_19", T.DoubleType()),
    T.StructField("id_30", T.StringType()),
    T.StructField("id_31", T.StringType()),
    T.StructField("id_33", T.StringType()),
    T.StructField("id_38", T.StringType()),
    T.StructField("DeviceType", T.StringType()),
    T.StructField("DeviceInfo", T.StringType()),
])

# Raw records of a message topic (Kafka record layout).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

REASON_CODE_TYPE = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("contribution", T.DoubleType()),
])

DECISION_LOG_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("feature_schema_version", T.StringType()),
    T.StructField("decision_policy_version", T.StringType()),
    T.StructField("fraud_probability", T.DoubleType()),
    T.StructField("calibrated_probability", T.DoubleType()),
    T.StructField("conformal_prediction_set", T.ArrayType(T.StringType())),
    T.StructField("uncertainty", T.StringType()),
    T.StructField("decision", T.StringType()),
    T.StructField("reason_codes", T.ArrayType(REASON_CODE_TYPE)),
    T.StructField("latency_ms", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])

ALERT_LOG_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("severity", T.StringType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("metadata", T.StringType()),
])

MODEL_TERMS_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("impute_value", T.DoubleType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("spread", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
])

CALIBRATION_KNOTS_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("raw_score", T.DoubleType()),
    T.StructField("calibrated_score", T.DoubleType()),
])

DECISION_POLICIES_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("approve_threshold", T.DoubleType()),
    T.StructField("block_threshold", T.DoubleType()),
    T.StructField("conformal_alpha", T.DoubleType()),
    T.StructField("conformal_threshold", T.DoubleType()),
    T.StructField("valid_from", T.TimestampType()),
])

POLICY_SWITCHES_SCHEMA = T.StructType([
    T.StructField("switch_id", T.LongType()),
    T.StructField("switched_at", T.TimestampType()),
    T.StructField("version", T.StringType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("TransactionAmt", T.DoubleType()),
    T.StructField("TransactionDT", T.DoubleType()),
    T.StructField("ProductCD", T.StringType()),
    T.StructField("card1", T.LongType()),
    T.StructField("addr1", T.DoubleType()),
    T.StructField("P_emaildomain", T.StringType()),
    T.StructField("DeviceType", T.StringType()),
    T.StructField("id_31", T.StringType()),
    T.StructField("fraud_probability", T.DoubleType()),
])

SCHEMAS = {
    "card_txn": CARD_TXN_SCHEMA,
    "card_identity": CARD_IDENTITY_SCHEMA,
    "txn_messages": MESSAGE_SCHEMA,
    "label_messages": MESSAGE_SCHEMA,
    "decision_log": DECISION_LOG_SCHEMA,
    "alert_log": ALERT_LOG_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
    "calibration_knots": CALIBRATION_KNOTS_SCHEMA,
    "decision_policies": DECISION_POLICIES_SCHEMA,
    "policy_switches": POLICY_SWITCHES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}

REQUIRED_TRANSACTION_COLUMNS = ["TransactionID", "TransactionDT", "TransactionAmt", "ProductCD", "isFraud"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Tables whose files may have more columns, or fewer, than declared here.
OPEN_TABLES = ("card_txn", "card_identity")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    path, declared = table_path(data_dir, name), SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if name in OPEN_TABLES:
        types = {f.name: f.dataType for f in declared}
        declared = T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in spark.read.parquet(path).schema])
    return spark.read.schema(declared).parquet(path)


def read_raw_csv(spark: SparkSession, transactions_path: str, identity_path: str,
                 transactions_schema: T.StructType = CARD_TXN_SCHEMA,
                 identity_schema: T.StructType = CARD_IDENTITY_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Read raw transaction and identity CSV files with header rows.

    Both files must exist; the error names every missing one. The usual
    missing-value spellings of CSV exports (empty, NA, N/A, NaN, null, None)
    become NULL for text columns as well as for numbers. Columns that a file
    lacks stay out, so the input checks can name them.
    """
    from pyspark.sql import functions as F

    missing = [p for p in (transactions_path, identity_path) if not _path_exists(spark, p)]
    if missing:
        raise FileNotFoundError("missing raw input files: " + ", ".join(missing))
    na_tokens = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A", "n/a", "-NaN", "-nan"]

    def read(path: str, schema: T.StructType) -> DataFrame:
        # Header names decide the columns; every value is read as text first.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        present = set(raw.columns)
        typed = {f.name: f.dataType for f in schema.fields}
        cols = []
        for name in [f.name for f in schema.fields] + [c for c in raw.columns if c not in typed]:
            dtype = typed.get(name, T.StringType())
            if name not in present:
                continue
            c = F.col(name)
            c = F.when(c.isin(na_tokens), F.lit(None)).otherwise(c)
            if not isinstance(dtype, T.StringType):
                # Exports write whole numbers as 86400.0 as well; text that is no number is an error.
                c = (c.cast("double").cast(dtype) if isinstance(dtype, T.IntegerType)
                     else F.coalesce(c.try_cast(dtype), c.cast("double").cast(dtype)))
            cols.append(c.alias(name))
        return raw.select(*cols)

    return read(transactions_path, transactions_schema), read(identity_path, identity_schema)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_split(spark: SparkSession, prepared_dir: str, split: str) -> DataFrame:
    """One split of a prepared table (``<prepared_dir>/splits``, partitioned by
    split): the filter prunes to that split's folder."""
    from pyspark.sql import functions as F

    return spark.read.parquet(os.path.join(prepared_dir, "splits")).where(F.col("split") == split)
