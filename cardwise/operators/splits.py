"""Time-ordered splits, equal-frequency bins and expanding folds.

All of them number rows by (TransactionDT, TransactionID) with the
distributed ranking of :mod:`cardwise.operators.rank` and compare the
position with cut points that are column expressions of the row count, so
no count travels through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.operators.rank import ordered_positions

TIME_ORDER = ["TransactionDT", "TransactionID"]
SPLITS = ["train", "calibration", "validation", "replay"]


def time_positions(df: DataFrame, extra_cols: list[str] | None = None) -> DataFrame:
    """(TransactionID, TransactionDT, extra..., position, n) in time order."""
    cols = ["TransactionID", "TransactionDT", *(extra_cols or [])]
    return ordered_positions(df.select(*cols), TIME_ORDER, total_col="n")


def split_label(position: Column, n: Column, train_fraction: float = 0.60,
                calibration_fraction: float = 0.15, validation_fraction: float = 0.15) -> Column:
    """Split name from a 0-based time position and the row count.

    Cuts: a = max(1, floor(n*f1)); b = max(a+1, floor(n*(f1+f2)));
    c = min(max(b+1, floor(n*(f1+f2+f3))), n-1); fraction sums are formed in
    double precision exactly like this.
    """
    total = train_fraction + calibration_fraction + validation_fraction
    if total >= 1.0:
        raise ValueError("train, calibration and validation fractions must sum to less than 1")
    for f in (train_fraction, calibration_fraction, validation_fraction):
        if f <= 0:
            raise ValueError("split fractions must be positive")
    a, b, c = split_cuts(n, train_fraction, calibration_fraction, validation_fraction)
    return (F.when(position < a, "train").when(position < b, "calibration")
            .when(position < c, "validation").otherwise("replay"))


def split_cuts(n: Column, train_fraction: float = 0.60, calibration_fraction: float = 0.15,
               validation_fraction: float = 0.15) -> tuple[Column, Column, Column]:
    """The three cut positions (a, b, c) as expressions of the row count."""
    nd = n.cast("double")
    total = train_fraction + calibration_fraction + validation_fraction
    a = F.greatest(F.lit(1).cast("long"), F.floor(nd * F.lit(train_fraction)))
    b = F.greatest(a + 1, F.floor(nd * F.lit(train_fraction + calibration_fraction)))
    c = F.least(F.greatest(b + 1, F.floor(nd * F.lit(total))), n - 1)
    return a, b, c


def time_ordered_split(df: DataFrame, train_fraction: float = 0.60, calibration_fraction: float = 0.15,
                       validation_fraction: float = 0.15, extra_cols: list[str] | None = None) -> DataFrame:
    """(TransactionID, TransactionDT, extra..., position, n, split) per row."""
    pos = time_positions(df, extra_cols)
    return pos.withColumn("split", split_label(F.col("position"), F.col("n"), train_fraction,
                                               calibration_fraction, validation_fraction))


def cut_positions(n: int, train_fraction: float = 0.60, calibration_fraction: float = 0.15,
                  validation_fraction: float = 0.15) -> tuple[int, int, int]:
    """The three cut positions for ``n`` rows, formed like ``split_cuts``."""
    a = max(1, math.floor(n * train_fraction))
    b = max(a + 1, math.floor(n * (train_fraction + calibration_fraction)))
    return a, b, min(max(b + 1, math.floor(n * (train_fraction + calibration_fraction + validation_fraction))), n - 1)


class TimeCuts:
    """Places in the time order of a table, each known by the key of its row.

    Only the two key columns are ranked, and only the keys at the wanted
    positions come back. Any table with these columns can then tell which of
    its rows lie before a place, without a join.
    """

    def __init__(self, keys: DataFrame, positions: Callable[[int], Sequence[int]] = cut_positions):
        ranked = time_positions(keys)
        self.n = (ranked.select("n").first() or [0])[0]
        self.positions = list(positions(self.n)) if self.n else []
        at = {r.position: (r.TransactionDT, r.TransactionID) for r in ranked.where(F.col("position").isin(self.positions)).collect()}
        self.keys = [at.get(p) for p in self.positions]
        self.types = {f.name: f.dataType for f in keys.schema.fields}

    def before(self, k: int) -> Column:
        """Whether a row lies before cut ``k``; all do when the cut is behind the last row, none when it is before the first."""
        if not self.positions:
            return F.lit(False)
        if self.keys[k] is None:
            return F.lit(self.positions[k] > 0)
        here = F.struct(*(F.col(c).cast(self.types[c]).alias(c) for c in TIME_ORDER))
        return here < F.struct(*(F.lit(v).cast(self.types[c]).alias(c) for c, v in zip(TIME_ORDER, self.keys[k], strict=True)))

    def split(self) -> Column:
        """Split name of a row; the first three cuts are those of the splits."""
        return (F.when(self.before(0), "train").when(self.before(1), "calibration")
                .when(self.before(2), "validation").otherwise("replay"))


def quantile_bin(position: Column, n: Column, q: int) -> Column:
    """Bin of a 0-based position among n rows cut into q equal-frequency bins
    the way a quantile cut of positions does: the number of k in 1..q'-1 with
    i > (n-1) * ((k * (1/q')) * 100 / 100), q' = min(q, n), in doubles."""
    qp = F.least(F.lit(q).cast("long"), n).cast("double")
    span = (n - 1).cast("double")
    terms = []
    for k in range(1, q):
        edge = span * (((F.lit(float(k)) * (F.lit(1.0) / qp)) * F.lit(100.0)) / F.lit(100.0))
        terms.append(F.when((F.lit(k) <= qp - 1) & (position.cast("double") > edge), 1).otherwise(0))
    if not terms:
        return F.lit(0)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def equal_frequency_bins(df: DataFrame, q: int = 10, extra_cols: list[str] | None = None) -> DataFrame:
    """(TransactionID, TransactionDT, extra..., position, n, bin)."""
    pos = time_positions(df, extra_cols)
    return pos.withColumn("bin", quantile_bin(F.col("position"), F.col("n"), q))


def expanding_folds(train_positions: DataFrame, splits: int = 3) -> DataFrame:
    """Expanding time-ordered folds over rows numbered 0..n-1 (``position``,
    ``n``). size = floor(n/(s+1)); fold j tests positions
    [n-(s-j)*size, n-(s-j)*size+size) and trains on every position before.
    One row per (fold, TransactionID, role)."""
    n = F.col("n")
    size = F.floor(n / F.lit(splits + 1))
    p = F.col("position")
    entries = []
    for j in range(splits):
        start = n - F.lit(splits - j) * size
        role = F.when(p < start, "train").when(p < start + size, "test")
        entries.append(F.struct(F.lit(j).alias("fold"), role.alias("role")))
    exploded = train_positions.select("TransactionID", F.explode(
        F.filter(F.array(*entries), lambda e: e["role"].isNotNull())).alias("f"))
    return exploded.select(F.col("f.fold").cast("int").alias("fold"), "TransactionID", F.col("f.role").alias("role"))
