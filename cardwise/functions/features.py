"""The sixteen model features: eight raw and eight derived, as plain column
expressions usable on any DataFrame that carries the raw columns (a joined
transaction table or flattened stream events)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.functions.common import missing_to_null

RAW_NUMERIC = ["TransactionAmt", "TransactionDT", "card1", "addr1"]
CATEGORICAL = ["ProductCD", "P_emaildomain", "DeviceType", "id_31"]
RAW_FEATURES = ["TransactionAmt", "TransactionDT", "card1", "addr1", "ProductCD", "P_emaildomain", "DeviceType", "id_31"]
DERIVED = ["TransactionAmt_log1p", "TransactionAmt_cents", "has_identity", "missing_addr1",
           "missing_P_emaildomain", "missing_DeviceType", "transaction_day", "transaction_hour"]
NUMERIC_FEATURES = RAW_NUMERIC + DERIVED
# Derived features by the one raw feature they need; has_identity needs both identity features.
DERIVED_FROM = {"TransactionAmt": ["TransactionAmt_log1p", "TransactionAmt_cents"], "TransactionDT": ["transaction_day", "transaction_hour"],
                "addr1": ["missing_addr1"], "P_emaildomain": ["missing_P_emaildomain"], "DeviceType": ["missing_DeviceType"]}
IDENTITY_FEATURES = ["DeviceType", "id_31"]
MISSING_CATEGORY = "missing"

RAW_TYPES = {
    "TransactionAmt": T.DoubleType(), "TransactionDT": T.DoubleType(), "card1": T.IntegerType(),
    "addr1": T.DoubleType(), "ProductCD": T.StringType(), "P_emaildomain": T.StringType(),
    "DeviceType": T.StringType(), "id_31": T.StringType(),
}


def log1p_clipped(amount: Column) -> Column:
    """ln(1 + max(amount, 0)); missing (null/NaN) stays null."""
    a = missing_to_null(amount)
    return F.log1p(F.when(a < 0, F.lit(0.0)).otherwise(a))


def cents(amount: Column) -> Column:
    """(amount, missing as 0) * 100, rounded half to even, modulo 100."""
    a = F.coalesce(missing_to_null(amount), F.lit(0.0))
    return F.pmod(F.bround(a * F.lit(100.0), 0).cast("long"), F.lit(100)).cast("int")


def day_of(dt: Column) -> Column:
    d = F.coalesce(missing_to_null(dt.cast("double")), F.lit(0.0))
    return F.floor(d / F.lit(86400.0)).cast("int")


def hour_of(dt: Column) -> Column:
    d = F.coalesce(missing_to_null(dt.cast("double")), F.lit(0.0))
    return F.pmod(F.floor(d / F.lit(3600.0)), F.lit(24)).cast("int")


def fill_category(c: Column, token: str = MISSING_CATEGORY) -> Column:
    return F.coalesce(c, F.lit(token))


def feature_columns(raw: DataFrame, key_cols: list[str] | None = None) -> list[Column]:
    """Columns of the 16-feature table (key columns first).

    ``raw`` must carry the eight raw features (absent ones are read as null).
    Numeric raw values are kept as they are apart from NaN, which counts as
    missing; categorical nulls become ``'missing'``; text is not trimmed.
    """
    key_cols = key_cols or []
    present = set(raw.columns)

    def raw_col(name: str) -> Column:
        if name in present:
            return F.col(name).try_cast(RAW_TYPES[name])  # text that is no number counts as missing
        return F.lit(None).cast(RAW_TYPES[name])

    amt = missing_to_null(raw_col("TransactionAmt"))
    dt = missing_to_null(raw_col("TransactionDT"))
    addr1 = missing_to_null(raw_col("addr1"))
    card1 = raw_col("card1")
    email, device, id31, product = (raw_col("P_emaildomain"), raw_col("DeviceType"),
                                    raw_col("id_31"), raw_col("ProductCD"))
    return [
        *[F.col(k) for k in key_cols],
        amt.alias("TransactionAmt"),
        dt.alias("TransactionDT"),
        fill_category(product).alias("ProductCD"),
        card1.alias("card1"),
        addr1.alias("addr1"),
        fill_category(email).alias("P_emaildomain"),
        fill_category(device).alias("DeviceType"),
        fill_category(id31).alias("id_31"),
        log1p_clipped(amt).alias("TransactionAmt_log1p"),
        cents(amt).alias("TransactionAmt_cents"),
        (device.isNotNull() | id31.isNotNull()).cast("int").alias("has_identity"),
        addr1.isNull().cast("int").alias("missing_addr1"),
        email.isNull().cast("int").alias("missing_P_emaildomain"),
        device.isNull().cast("int").alias("missing_DeviceType"),
        day_of(dt).alias("transaction_day"),
        hour_of(dt).alias("transaction_hour"),
    ]


def with_features(raw: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    return raw.select(*feature_columns(raw, key_cols))


def reason_codes(raw: DataFrame, max_reasons: int = 3) -> Column:
    """Fallback reason codes: present features among TransactionAmt (only when
    > 100), card1, ProductCD, P_emaildomain, DeviceType, in that order, at
    most ``max_reasons``, each pushing risk up with no contribution value."""
    present = set(raw.columns)

    def raw_col(name: str) -> Column:
        return F.col(name) if name in present else F.lit(None).cast(RAW_TYPES[name])

    def code(name: str, cond: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("feature"), F.lit("increases_risk").alias("direction"),
                                     F.lit(None).cast("double").alias("contribution")))

    amt = missing_to_null(raw_col("TransactionAmt"))
    candidates = F.array(
        code("TransactionAmt", amt.isNotNull() & (amt > 100)),
        code("card1", raw_col("card1").isNotNull()),
        code("ProductCD", raw_col("ProductCD").isNotNull()),
        code("P_emaildomain", raw_col("P_emaildomain").isNotNull()),
        code("DeviceType", raw_col("DeviceType").isNotNull()),
    )
    return F.slice(F.filter(candidates, lambda x: x.isNotNull()), 1, max_reasons)
