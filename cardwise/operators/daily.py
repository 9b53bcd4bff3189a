"""A transaction profile that grows by day.

Each day is summarised once: exact counts, a distinct-count sketch of the cards and a
quantile sketch of the amounts. Any span of days is profiled by merging its summaries,
so a new day never reads earlier transactions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.common import missing_to_null, safe_ratio
from cardwise.streaming.io import BatchLog

DAY = 86_400
CARD_SKETCH_BITS = 14  # about 0.8 % standard error
AMOUNT_SKETCH_SIZE = 1600  # ranks within about 0.2 %


def day_summaries(txn: DataFrame) -> DataFrame:
    """One row per day with exact counts and mergeable sketches."""
    return txn.groupBy(F.floor(F.col("TransactionDT") / DAY).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(F.col("isFraud").cast("long")).alias("frauds"), F.count("isFraud").alias("labelled"),
        F.hll_sketch_agg(F.col("card1").cast("long"), CARD_SKETCH_BITS).alias("cards"),
        F.kll_sketch_agg_double(missing_to_null(F.col("TransactionAmt").cast("double")), AMOUNT_SKETCH_SIZE).alias("amounts"))


class DailyProfile:
    """Summaries of complete days, kept in ``path`` with one partition per added span of days."""

    def __init__(self, path: str):
        self.log = BatchLog(path)

    def last_day(self, spark: SparkSession) -> int | None:
        return self.log.read(spark).agg(F.max("day")).first()[0] if self.log.exists(spark) else None

    def add_days(self, txn: DataFrame, through: int | None = None) -> None:
        """Summarise the days after the last stored one, up to and including ``through``; only their transactions are read.

        Repeating a call after a failure adds nothing twice: days are stored under the first day of their span.
        """
        last = self.last_day(txn.sparkSession)
        new = txn if last is None else txn.where(F.col("TransactionDT") >= (last + 1) * DAY)
        if through is not None:
            new = new.where(F.col("TransactionDT") < (through + 1) * DAY)
        self.log.write(day_summaries(new), -1 if last is None else last + 1)

    def rolling(self, spark: SparkSession, days: int = 28) -> DataFrame:
        """Per stored day the profile of the ``days`` days that end with it."""
        stored = self.log.read(spark).drop("batch_id")
        reached = stored.withColumn("day", F.explode(F.sequence(F.col("day"), F.col("day") + days - 1))).join(stored.select("day"), "day", "left_semi")
        merged = reached.groupBy("day").agg(
            F.sum("transactions").alias("transactions"), safe_ratio(F.sum("frauds"), F.sum("labelled")).alias("fraud_rate"),
            F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("active_cards"), F.kll_merge_agg_double("amounts").alias("amounts"))
        amount = lambda q: F.when(F.kll_sketch_get_n_double("amounts") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(q)))
        return merged.select("day", "transactions", "fraud_rate", "active_cards", amount(0.5).alias("median_amount"), amount(0.95).alias("p95_amount"))
