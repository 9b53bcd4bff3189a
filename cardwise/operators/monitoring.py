"""Monitoring: drift between two table slices, decision-rate alerts, feed
numbers, request rates and latency percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.functions.common import safe_ratio

MISSING_CATEGORY = "<missing>"
LATENCY_BUCKETS_MS = (5.0, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 1000.0)


def _floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def non_numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, T.NumericType)]


def side_missingness(df: DataFrame, side_col: str) -> DataFrame:
    """(side, column_name, rate) of null-or-NaN values, one pass per table."""
    cols = [c for c in df.columns if c != side_col]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        miss = (F.col(c).isNull() | F.isnan(c)) if _floating(df.schema[c].dataType) else F.col(c).isNull()
        aggs.append(F.sum(miss.cast("long")).alias(f"_m{i}"))
    per = df.groupBy(side_col).agg(*aggs)
    return per.select(side_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), safe_ratio(F.col(f"_m{i}"), F.col("_n")).alias("rate"))
        for i, c in enumerate(cols)])).alias("m")).select(side_col, "m.column_name", "m.rate")


def side_means(df: DataFrame, side_col: str, columns: list[str]) -> DataFrame:
    """(side, column_name, mean) over non-null, non-NaN values."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs.append(F.avg(F.when(~F.isnan(v), v)).alias(f"_a{i}"))
    per = df.groupBy(side_col).agg(*aggs) if aggs else df.groupBy(side_col).count()
    return per.select(side_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").alias("mean")) for i, c in enumerate(columns)
    ])).alias("m")).select(side_col, "m.column_name", "m.mean")


def numeric_drift(df: DataFrame, side_col: str = "side", reference: str = "reference", current: str = "current",
                  columns: list[str] | None = None) -> DataFrame:
    """Per numeric column: reference mean, current mean and their difference."""
    cols = columns if columns is not None else [c for c in numeric_columns(df) if c != side_col]
    means = side_means(df, side_col, cols)
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    both = means.groupBy("column_name").agg(F.max(F.when(F.col(side_col) == reference, F.col("mean"))).alias("reference_mean"),
                                            F.max(F.when(F.col(side_col) == current, F.col("mean"))).alias("current_mean"))
    out = names.join(both, "column_name", "left")
    return out.select("column_name", "reference_mean", "current_mean",
                      (F.col("current_mean") - F.col("reference_mean")).alias("mean_difference"), "_pos")


def categorical_drift(df: DataFrame, side_col: str = "side", reference: str = "reference", current: str = "current",
                      columns: list[str] | None = None) -> DataFrame:
    """Per text column: sorted union of categories and total variation
    distance 0.5 * sum |share_R - share_C| (null counts as '<missing>').

    Values are unpivoted once into (side, column, category) and counted with
    map-side combining; the two sides are aligned by grouping on
    (column, category) with absent shares as 0.
    """
    cols = columns if columns is not None else [c for c in non_numeric_columns(df) if c != side_col]
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    totals = df.groupBy(side_col).agg(F.count(F.lit(1)).alias("_rows"))
    long = df.select(side_col, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY)).alias("category"))
        for c in cols])).alias("e")).select(side_col, "e.column_name", "e.category")
    counts = long.groupBy(side_col, "column_name", "category").agg(F.count(F.lit(1)).alias("_c"))
    shares = counts.join(F.broadcast(totals), side_col).select(
        side_col, "column_name", "category", (F.col("_c") / F.col("_rows")).alias("share"))
    both = shares.groupBy("column_name", "category").agg(F.max(F.when(F.col(side_col) == reference, F.col("share"))).alias("r"),
                                                         F.max(F.when(F.col(side_col) == current, F.col("share"))).alias("c"))
    per_col = both.groupBy("column_name").agg(
        F.sort_array(F.collect_list("category")).alias("categories"),
        (F.lit(0.5) * F.sum(F.abs(F.coalesce("r", F.lit(0.0)) - F.coalesce("c", F.lit(0.0))))).alias("total_variation_distance"))
    out = names.join(per_col, "column_name", "left")
    return out.select("column_name", F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                      F.coalesce("total_variation_distance", F.lit(0.0)).alias("total_variation_distance"), "_pos")


def decision_rates(latest: DataFrame) -> DataFrame:
    """Per decision present: count and share among the given rows."""
    total = latest.agg(F.count(F.lit(1)).alias("_n"))
    per = latest.groupBy("decision").agg(F.count(F.lit(1)).alias("count"))
    return per.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k").select(
        "decision", "count", (F.col("count") / F.col("_n")).alias("rate"))


def review_rate_alert(latest: DataFrame, reference_review_rate: float = 0.10, threshold_multiplier: float = 2.0) -> DataFrame:
    """A warning alert row when the review share of ``latest`` reaches
    reference x multiplier; no row when there are no rows or the reference is 0.
    The id tells incidents with equal rates apart by the newest row they rest on."""
    as_of = F.max("scored_at") if "scored_at" in latest.columns else F.lit(None)
    agg = latest.agg(F.count(F.lit(1)).alias("_n"), as_of.cast("string").alias("_as_of"),
                     F.sum(F.when(F.col("decision") == "review", 1).otherwise(0)).alias("_r"))
    rate = F.coalesce(F.col("_r") / F.col("_n"), F.lit(0.0))
    ref = float(reference_review_rate)
    fire = (F.col("_n") > 0) & F.lit(ref > 0) & (rate >= F.lit(ref * float(threshold_multiplier)))
    message = F.format_string("Review rate increased from %.3f to %.3f", F.lit(ref), rate)
    out = agg.where(fire).select(
        F.lit("warning").alias("severity"), F.lit("decision_rate_shift").alias("alert_type"), message.alias("message"),
        F.lit(ref).alias("reference_review_rate"), rate.alias("current_review_rate"), "_as_of")
    alert_id = F.sha2(F.concat_ws("|", F.lit("decision_rate_shift"), F.col("message"), F.col("_as_of")), 256)
    return out.select(alert_id.alias("alert_id"), F.current_timestamp().alias("created_at"), "*").drop("_as_of")


def round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5))


def kpi_strip(rows: DataFrame) -> DataFrame:
    """approve/review/block percentages (rounded half up) and the
    nearest-rank p95 latency over a bounded set of feed rows."""
    agg = rows.agg(F.count(F.lit(1)).alias("n"),
                   *[F.sum(F.when(F.col("decision") == d, 1).otherwise(0)).alias(d) for d in ("approve", "review", "block")],
                   F.sort_array(F.collect_list("latency_ms")).alias("lat"))
    n = F.col("n")
    k = F.least(n, F.ceil(F.lit(0.95) * n))

    def pct(d: str) -> Column:
        return F.when(n > 0, round_half_up(F.lit(100.0) * F.col(d) / n)).otherwise(0).cast("int")

    p95 = F.when(n > 0, round_half_up(F.element_at(F.col("lat"), k.cast("int")))).otherwise(0).cast("long")
    return agg.select(pct("approve").alias("approve_pct"), pct("review").alias("review_pct"),
                      pct("block").alias("block_pct"), p95.alias("p95_latency_ms"))


def request_rate(requests: DataFrame, ts: str = "scored_at", window: str = "5 minutes", slide: str = "15 seconds",
                 seconds: float = 300.0) -> DataFrame:
    """Requests per second over trailing windows sliding on epoch-aligned steps.
    Requests are counted per step first; only those counts spread over the windows."""
    steps = requests.groupBy(F.window(F.col(ts), slide).alias("s")).agg(F.count(F.lit(1)).alias("c"))
    return steps.select(F.col("s.start").alias("at"), "c").groupBy(F.window("at", window, slide).alias("w")).agg(
        F.sum("c").alias("requests")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests",
        (F.col("requests") / F.lit(seconds)).alias("rate"))


def latency_histogram_p95(requests: DataFrame, ts: str = "scored_at", latency: str = "latency_ms",
                          window: str = "5 minutes", bounds=LATENCY_BUCKETS_MS, q: float = 0.95) -> DataFrame:
    """Histogram-based percentile per tumbling window: cumulative bucket
    counts, first bucket reaching rank q*n, linear inside it; the open top
    bucket reports the highest finite bound."""
    lat = F.col(latency)
    aggs = [F.count(F.lit(1)).alias("requests")]
    # cumulative count of requests with latency <= bound (first bound >= latency)
    for i, b in enumerate(bounds):
        aggs.append(F.sum(F.when(lat <= F.lit(b), 1).otherwise(0)).alias(f"_le{i}"))
    per = requests.groupBy(F.window(F.col(ts), window).alias("w")).agg(*aggs)
    rank = F.lit(q) * F.col("requests")
    expr = F.lit(float(bounds[-1]))
    for i in range(len(bounds) - 1, -1, -1):
        lower = F.lit(0.0) if i == 0 else F.lit(float(bounds[i - 1]))
        below = F.lit(0) if i == 0 else F.col(f"_le{i - 1}")
        in_bucket = F.col(f"_le{i}") - below
        value = lower + (F.lit(float(bounds[i])) - lower) * (rank - below) / in_bucket
        expr = F.when(F.col(f"_le{i}") >= rank, value).otherwise(expr)
    return per.select(F.col("w.start").alias("window_start"), "requests", expr.alias("p95_ms"))
