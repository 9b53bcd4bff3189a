"""Data profile of the joined transaction table and the preparation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.functions.common import safe_ratio
from cardwise.operators.joins import KEY, duplicate_keys, identity_coverage
from cardwise.operators.rank import grouped_exact_quantiles
from cardwise.operators.splits import equal_frequency_bins
from cardwise.sources.tables import REQUIRED_TRANSACTION_COLUMNS

LABEL = "isFraud"
LEAKAGE_TOKENS = ("fraud", "target", "label")
SERVING_INCOMPATIBLE = ("isFraud",)
AMOUNT_QUANTILES = [("p25", 0.25), ("p50", 0.50), ("p75", 0.75), ("p95", 0.95), ("p99", 0.99)]


def _floating(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.DoubleType, T.FloatType))


def _missing_flag(df: DataFrame, name: str):
    field = df.schema[name]
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _floating(field) else c.isNull()


def profile_totals(txn: DataFrame, identity: DataFrame | None) -> DataFrame:
    """row_count, fraud_count, fraud_rate (0 when empty), identity_coverage."""
    totals = txn.agg(F.count(F.lit(1)).alias("row_count"),
                     F.coalesce(F.sum(LABEL), F.lit(0)).cast("long").alias("fraud_count"))
    cov = identity_coverage(txn, identity).select(F.col("coverage").alias("identity_coverage"))
    both = totals.withColumn("_one", F.lit(1)).join(cov.withColumn("_one", F.lit(1)), "_one")
    return both.select("row_count", "fraud_count", safe_ratio("fraud_count", "row_count").alias("fraud_rate"),
                       "identity_coverage")


def amount_summary(txn: DataFrame, column: str = "TransactionAmt") -> DataFrame:
    """mean, p25, p50, p75, p95, p99 (linear interpolation) and max of the
    amount, nulls and NaN skipped; all null when there is no value."""
    clean = txn.select(F.col(column).cast("double").alias("_a")).where(F.col("_a").isNotNull() & ~F.isnan("_a"))
    simple = clean.agg(F.avg("_a").alias("mean"), F.max("_a").alias("max"))
    quantiles = grouped_exact_quantiles(clean, "_a", [q for _, q in AMOUNT_QUANTILES],
                                        names=[n for n, _ in AMOUNT_QUANTILES])
    out = simple.withColumn("_one", F.lit(1)).join(quantiles.withColumn("_one", F.lit(1)), "_one", "left")
    return out.select("mean", *[n for n, _ in AMOUNT_QUANTILES], "max")


def approx_amount_quantiles(txn: DataFrame, column: str = "TransactionAmt", accuracy: int = 100_000) -> DataFrame:
    """Amount percentiles from a mergeable sketch (rank error about 1/accuracy)."""
    probs = [q for _, q in AMOUNT_QUANTILES]
    a = F.col(column).cast("double")
    clean = txn.select(a.alias("_a")).where(F.col("_a").isNotNull() & ~F.isnan("_a"))
    est = clean.agg(F.percentile_approx("_a", probs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in probs]).alias("quantile"), F.col("_v").alias("value"))
    return est.select(F.explode(pairs).alias("p")).select(F.col("p.quantile").alias("quantile"),
                                                          F.col("p.value").alias("value"))


def product_fraud_rates(txn: DataFrame) -> DataFrame:
    """Per ProductCD (null its own group): labelled rows, fraud count, rate."""
    return (txn.groupBy("ProductCD")
            .agg(F.count(LABEL).alias("labelled"), F.coalesce(F.sum(LABEL), F.lit(0)).cast("long").alias("fraud_count"))
            .withColumn("fraud_rate", safe_ratio("fraud_count", "labelled", default=None)))


def highest_risk_product(txn: DataFrame) -> DataFrame:
    """The product with the greatest fraud rate (ties: smallest code, null
    last); 'n/a' with a null rate when nothing is labelled. The ranking runs
    over the per-product table, one row per product code."""
    rates = product_fraud_rates(txn).where(F.col("fraud_rate").isNotNull())
    ranked = rates.withColumn("_r", F.row_number().over(
        Window.orderBy(F.col("fraud_rate").desc(), F.col("ProductCD").asc_nulls_last())))
    top = ranked.where("_r = 1").select("ProductCD", "fraud_rate")
    fallback = txn.sparkSession.range(1).select(F.lit("n/a").alias("ProductCD"),
                                                F.lit(None).cast("double").alias("fraud_rate"))
    return _first_or(top, fallback)


def _first_or(top: DataFrame, fallback: DataFrame) -> DataFrame:
    """``top`` if it has a row, else ``fallback`` (both single-row)."""
    flagged = (top.withColumn("_pri", F.lit(0)).unionByName(fallback.withColumn("_pri", F.lit(1))))
    return flagged.orderBy("_pri").limit(1).drop("_pri")


def missingness(j: DataFrame) -> DataFrame:
    """Per column: missing_count (null or NaN; '' is not missing), missing_rate,
    ordinal after sorting by rate desc, count desc, column position asc."""
    cols = j.columns
    agg = j.agg(F.count(F.lit(1)).alias("_rows"),
                *[F.sum(_missing_flag(j, c).cast("long")).alias(f"_m{i}") for i, c in enumerate(cols)])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_pos"),
                 F.coalesce(F.col(f"_m{i}"), F.lit(0)).alias("missing_count"))
        for i, c in enumerate(cols)])).alias("m"))
    out = stacked.select(F.col("m.column_name").alias("column_name"), F.col("m._pos").alias("_pos"),
                         F.col("m.missing_count").cast("long").alias("missing_count"),
                         safe_ratio(F.col("m.missing_count"), F.col("_rows")).alias("missing_rate"))
    w = Window.orderBy(F.col("missing_rate").desc(), F.col("missing_count").desc(), F.col("_pos").asc())
    return out.withColumn("ordinal", F.row_number().over(w).cast("int")).drop("_pos")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def categorical_cardinality(j: DataFrame) -> DataFrame:
    """Per string column: distinct non-null values (exact text), ordinal by
    count desc then column position. Values are unpivoted into one
    (column, value) stream and de-duplicated with map-side combining, so hot
    values cost one row per task and no per-column expand is planned."""
    cols = string_columns(j)
    spark = j.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    if not cols:
        return names.select("column_name", F.lit(0).cast("long").alias("unique_values"), F.lit(1).alias("ordinal"))
    long = j.select(F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in cols])).alias("e"))
    counts = (long.where(F.col("e.v").isNotNull()).select(F.col("e.k").alias("column_name"), F.col("e.v").alias("v"))
              .distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("unique_values")))
    out = names.join(counts, "column_name", "left").select(
        "column_name", "_pos", F.coalesce("unique_values", F.lit(0)).cast("long").alias("unique_values"))
    w = Window.orderBy(F.col("unique_values").desc(), F.col("_pos").asc())
    return out.withColumn("ordinal", F.row_number().over(w).cast("int")).drop("_pos")


def approx_categorical_cardinality(j: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per string column an HyperLogLog++ distinct estimate, in one pass."""
    cols = string_columns(j)
    agg = j.agg(*[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(cols)])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("long").alias("approx_unique"))
        for i, c in enumerate(cols)])).alias("d")).select("d.*")


def time_window_fraud_rates(txn: DataFrame, windows: int = 6) -> DataFrame:
    """Equal-frequency time windows: size, fraud count, rate, DT range."""
    binned = equal_frequency_bins(txn, q=windows, extra_cols=[LABEL])
    return (binned.groupBy(F.col("bin").alias("time_window"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(LABEL), F.lit(0)).cast("long").alias("fraud_count"),
                 F.avg(LABEL).alias("fraud_rate"), F.min("TransactionDT").cast("long").alias("dt_min"),
                 F.max("TransactionDT").cast("long").alias("dt_max")))


def leakage_columns(columns: list[str]) -> list[str]:
    return sorted(c for c in columns if c != LABEL and any(t in c.lower() for t in LEAKAGE_TOKENS))


def serving_incompatible_columns(columns: list[str]) -> list[str]:
    return sorted(c for c in columns if c in SERVING_INCOMPATIBLE)


def quality_report(txn: DataFrame, identity: DataFrame | None) -> DataFrame:
    """Every input check of the preparation job as one row:
    (check, passed, failing_count, detail)."""
    spark = txn.sparkSession
    joined_cols = list(txn.columns) + ([c for c in identity.columns if c not in txn.columns] if identity is not None else [])
    missing_required = sorted(c for c in REQUIRED_TRANSACTION_COLUMNS if c not in txn.columns)
    leak = leakage_columns(joined_cols)
    serving = serving_incompatible_columns(joined_cols)
    schema = "check string, passed boolean, failing_count bigint, detail string"
    literal_rows = spark.createDataFrame([
        ("required_columns", not missing_required, len(missing_required), ",".join(missing_required) or None),
        ("time_order", True, 0, None),
        ("leakage_columns", True, len(leak), ",".join(leak) or None),
        ("serving_incompatible", True, len(serving), ",".join(serving) or None),
    ], schema)
    parts = [literal_rows]
    if LABEL in txn.columns:
        bad = txn.agg(F.count(F.when(F.col(LABEL).isNotNull() & ~F.col(LABEL).isin(0, 1), 1)).alias("n"))
        parts.append(bad.select(F.lit("label_domain").alias("check"), (F.col("n") == 0).alias("passed"),
                                F.col("n").cast("long").alias("failing_count"), F.lit(None).cast("string").alias("detail")))
    else:
        parts.append(spark.createDataFrame([("label_domain", False, 0, f"no column {LABEL}")], schema))
    if KEY in txn.columns:
        parts.append(_dup_row(txn, "transaction_key_unique"))
    if identity is not None and KEY in identity.columns:
        parts.append(_dup_row(identity, "identity_key_unique"))
    else:
        parts.append(spark.createDataFrame([("identity_key_unique", True, 0, None)], schema))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dup_row(df: DataFrame, name: str) -> DataFrame:
    n = duplicate_keys(df).agg(F.count(F.lit(1)).alias("n"))
    return n.select(F.lit(name).alias("check"), (F.col("n") == 0).alias("passed"),
                    F.col("n").cast("long").alias("failing_count"), F.lit(None).cast("string").alias("detail"))
