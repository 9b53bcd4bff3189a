"""Features from a transaction's past that never look ahead.

A card may hold a tenth of all rows, so its history is cut by day: a day's rows see
the day before as context, and older days enter as one row per card and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwise.functions.features import fill_category
from cardwise.operators.rank import grouped_exact_quantiles, ordered_positions
from cardwise.plans.inputs import time_cuts, transactions

DAY = 86_400
QUANTILES = (0.25, 0.50, 0.75, 0.95, 0.99)


def card_velocity(txn: DataFrame) -> DataFrame:
    """Per transaction: earlier ones of its card, those of the last 24 hours with their sum, and seconds since the latest."""
    rows = txn.select("TransactionID", "TransactionDT", "TransactionAmt", "card1", F.floor(F.col("TransactionDT") / DAY).alias("day"))
    by_day = rows.groupBy("card1", "day").agg(F.count(F.lit(1)).alias("n"), F.max("TransactionDT").alias("last"))
    before = Window.partitionBy("card1").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    older = by_day.select("card1", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("older"), F.max("last").over(before).alias("last"))
    # The day before counts as if a day later: it is in the last 24 hours of whoever comes no later than that.
    both = rows.withColumns({"own": F.lit(True), "at": F.col("TransactionDT")}).unionByName(
        rows.withColumns({"day": F.col("day") + 1, "own": F.lit(False), "at": F.col("TransactionDT") + DAY}))
    # Both frames only grow from row to row, so a card's day takes time in proportion to its rows.
    earlier = Window.partitionBy("card1", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    still_in = Window.partitionBy("card1", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    own, amount = F.when(F.col("own"), F.col("TransactionDT")), F.col("TransactionAmt")
    sum_of = lambda value, frame: F.coalesce(F.sum(value).over(frame), F.lit(0.0))
    seen = both.select("*", F.count(own).over(earlier).alias("today"), F.max(own).over(earlier).alias("latest"),
                       F.count(F.when(~F.col("own"), 1)).over(still_in).alias("yesterday"),
                       (sum_of(F.when(F.col("own"), amount), earlier) + sum_of(F.when(~F.col("own"), amount), still_in)).alias("card_amount_24h")).where("own")
    return seen.join(older, ["card1", "day"]).select(
        "TransactionID", (F.col("older") + F.col("today")).alias("card_prior_count"), (F.col("today") + F.col("yesterday")).alias("card_count_24h"), "card_amount_24h",
        (F.col("TransactionDT") - F.coalesce("latest", "last")).cast("long").alias("seconds_since_previous"))


def product_risk(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train rows and frauds before each second of a product, and over all of the product.

    Rows outside train come after all train rows or in the second of the last
    ones, so a lookup by second, or else the total, gives what is earlier.
    """
    seconds = train.groupBy("ProductCD", "TransactionDT").agg(F.count(F.lit(1)).alias("n"), F.sum("isFraud").alias("f"))
    ranked = ordered_positions(seconds, ["ProductCD", "TransactionDT"], sum_cols=["n", "f"])
    totals = ranked.groupBy("ProductCD").agg(F.sum("n").alias("all_n"), F.sum("f").alias("all_f"), F.max("cum_n").alias("end_n"), F.max("cum_f").alias("end_f"))
    past = ranked.join(totals, "ProductCD").select(
        "ProductCD", "TransactionDT", (F.col("cum_n") - F.col("n") - F.col("end_n") + F.col("all_n")).alias("past_n"),
        (F.col("cum_f") - F.col("f") - F.col("end_f") + F.col("all_f")).alias("past_f"))
    return past, totals.select("ProductCD", "all_n", "all_f")


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card velocity, product risk, mail-domain share and amount bin of every
    transaction; rates, shares and bins come from the train split alone."""
    txn = transactions(spark, data_dir).select("TransactionID", "TransactionDT", "TransactionAmt", "card1", "ProductCD", "P_emaildomain", "isFraud")
    train = txn.where(time_cuts(spark, data_dir).split() == "train")
    past, totals = product_risk(train)
    domain = fill_category(F.col("P_emaildomain"))
    shares = train.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("of_domain"))
    n_train = train.count()
    quantiles = grouped_exact_quantiles(train, "TransactionAmt", QUANTILES).first()
    edges = [quantiles[f"q_{i}"] for i in range(len(QUANTILES))] if quantiles else []
    amount_bin = sum((F.when(F.col("TransactionAmt") > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    n, f = F.coalesce("past_n", "all_n"), F.coalesce("past_f", "all_f")
    return (txn.withColumn("domain", domain).join(card_velocity(txn), "TransactionID")
            .join(past, ["ProductCD", "TransactionDT"], "left").join(totals, "ProductCD", "left").join(shares, "domain", "left")
            .select("TransactionID", "card_prior_count", "card_count_24h", "card_amount_24h", "seconds_since_previous",
                    F.try_divide(f.cast("double"), n.cast("double")).alias("product_prior_fraud_rate"),
                    (F.coalesce("of_domain", F.lit(0)) / F.lit(max(1, n_train))).alias("email_domain_share"),
                    amount_bin.cast("int").alias("amount_bin")))
