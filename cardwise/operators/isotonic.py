"""Isotonic regression over range partitions.

The least-squares non-decreasing fit pools neighbouring scores into blocks of one
value: the steps of the lower hull of running sums. Every range partition of the
distinct scores pools its own rows. Blocks of two neighbouring ranges are pooled
again only where the fit still falls from one to the next, two ranges at a time, so
ranges that rise already are never brought together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.rank import range_partitions
from cardwise.session import checkpoint_root

BLOCK_COLUMNS = "part int, first double, last double, total double, weight long, from_part int, to_part int"
# So few blocks are pooled in one task whatever their order.
FEW_BLOCKS = 200_000


def pool(blocks: Iterable[tuple]) -> list[list]:
    """Pool (first, last, total, weight, from_part, to_part) in order of score until means rise."""
    done: list[list] = []
    for block in blocks:
        done.append(list(block))
        while len(done) > 1 and done[-2][2] * done[-1][3] >= done[-1][2] * done[-2][3]:
            _, last, total, weight, _, to_part = done.pop()
            done[-1][1], done[-1][5] = last, to_part
            done[-1][2] += total
            done[-1][3] += weight
    return done


def _block_table(part: int, blocks: list[list]) -> pa.RecordBatch:
    columns = list(zip(*blocks, strict=True)) or [()] * 6
    kinds = [pa.float64(), pa.float64(), pa.float64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array([part] * len(blocks), pa.int32()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                                      ["part", "first", "last", "total", "weight", "from_part", "to_part"])


def _own_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of one partition of ``raw_score, weight, total, part``, sorted by score."""
    part, blocks = 0, []
    for batch in batches:
        if batch.num_rows:
            x, weight, total = (batch.column(k).to_pylist() for k in range(3))
            part = batch.column(3)[0].as_py()
            blocks = pool([*blocks, *((a, a, t, w, part, part) for a, w, t in zip(x, weight, total, strict=True))])
    yield _block_table(part, blocks)


def _pooled_again(table: pa.Table) -> pa.Table:
    rows = table.sort_by("first")
    blocks = pool(zip(*(rows[c].to_pylist() for c in ("first", "last", "total", "weight", "from_part", "to_part")), strict=True))
    return pa.Table.from_batches([_block_table(rows["into"][0].as_py(), blocks)])


def joining(edges: list[tuple[int, float, float]], together: bool) -> dict[int, int]:
    """Which parts to pool with which: neighbours between which the fit falls, two at a time, or all ``together``.

    ``edges`` has part, first mean and last mean in order of score; parts that stay are not named.
    """
    falls = [high >= low for (_, _, high), (_, low, _) in zip(edges, edges[1:], strict=False)]
    if together and any(falls):
        return {part: edges[0][0] for part, _, _ in edges}
    into, k = {}, 0
    while k < len(falls):
        if falls[k]:
            into[edges[k][0]] = into[edges[k + 1][0]] = edges[k][0]
            k += 1
        k += 1
    return into


def isotonic_fit(scores: DataFrame, p: str = "p", y: str = "y", few_blocks: int = FEW_BLOCKS) -> tuple[DataFrame, DataFrame]:
    """Least-squares non-decreasing fit of ``y`` on ``p``.

    Returns ``raw_score, weight, fitted`` per distinct score, and the blocks with the
    scores ``first`` to ``last`` and their ``value``. Rows without a score or label don't count.
    """
    spark = scores.sparkSession
    checkpoint_root(spark)
    known = scores.select(F.col(p).cast("double").alias("raw_score"), F.col(y).cast("double").alias("y")).where("raw_score IS NOT NULL AND y IS NOT NULL")
    counted = known.groupBy("raw_score").agg(F.count(F.lit(1)).alias("weight"), F.sum("y").alias("total"))
    # Stored, because the borders of the ranges come from a sample.
    ranges = (counted.repartitionByRange(range_partitions(spark), "raw_score").sortWithinPartitions("raw_score")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    blocks = ranges.mapInArrow(_own_blocks, BLOCK_COLUMNS).checkpoint()
    mean = F.col("total") / F.col("weight")
    while True:
        # One row per range partition.
        rows = blocks.groupBy("part").agg(F.min_by(mean, "first").alias("low"), F.max_by(mean, "first").alias("high"), F.count(F.lit(1)).alias("n"),
                                          F.min("first").alias("at")).orderBy("at").collect()
        into = joining([(r.part, r.low, r.high) for r in rows], sum(r.n for r in rows) <= few_blocks)
        if not into:
            break
        plan = F.broadcast(spark.createDataFrame(list(into.items()), "part int, into int"))
        again = blocks.join(plan, "part").groupBy("into").applyInArrow(_pooled_again, BLOCK_COLUMNS)
        blocks = blocks.join(plan, "part", "left_anti").unionByName(again).checkpoint()

    def fitted(rows: pa.Table, own: pa.Table) -> pa.Table:
        own = own.sort_by("first")
        value = own["total"].to_numpy() / own["weight"].to_numpy()
        at = np.searchsorted(own["first"].to_numpy(), rows["raw_score"].to_numpy(), side="right") - 1
        return pa.table({"raw_score": rows["raw_score"], "weight": rows["weight"], "fitted": pa.array(value[at] if len(at) else np.empty(0))})

    reaching = blocks.withColumn("part", F.explode(F.sequence("from_part", "to_part")))
    fit = ranges.groupBy("part").cogroup(reaching.groupBy("part")).applyInArrow(fitted, "raw_score double, weight long, fitted double")
    return fit, blocks.select("first", "last", mean.alias("value"))


def knots(blocks: DataFrame) -> list[tuple[float, float]]:
    """The fit as corner points for linear interpolation: two per block, few for any number of scores with noisy labels."""
    rows = blocks.collect()
    return sorted({(x, r.value) for r in rows for x in (r["first"], r["last"])})
