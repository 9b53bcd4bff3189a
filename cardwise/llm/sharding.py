"""Sharding documents with a k-d tree over their metadata.

All documents start in one box. Each box is split along its widest metadata
dimension at a weighted median, where the weight is a document's size, until every
leaf holds its share of the bytes. Leaves are the shards: near equal in bytes, and
documents of like size, language and source lie together.

The medians come from histograms that Spark sums per box, refined inside the bin
that holds the median. The driver sees one row per box and bin, never documents.

Defined results: a null text weighs only the fixed overhead; null metadata is a
value of its own; repeated rows each take a slot; with fewer documents than shards
some shards stay empty; columns other than the named ones are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.tables import numbered_within, read_table, stored

BINS = 4096
CATEGORY_CODES = 1024


def _category(name: str, tie: Column) -> Column:
    """A category's place in [0, 1); documents inside it are spread by ``tie`` so that a large one can be split."""
    code = F.pmod(F.xxhash64(F.coalesce(F.col(name).cast("string"), F.lit("\0none"))), F.lit(CATEGORY_CODES))
    return (code + tie) / CATEGORY_CODES


def _boxes(rows: DataFrame, splits: list[dict[int, tuple[int, float]]]) -> DataFrame:
    """Add the column ``box`` after the splits made so far; one lookup of at most one row per shard for each level."""
    rows = rows.withColumn("box", F.lit(1))
    for level in splits:
        cuts = rows.sparkSession.createDataFrame([(b, d, c) for b, (d, c) in level.items()], "box int, dim int, cut double")
        rows = rows.join(F.broadcast(cuts), "box", "left").withColumn(
            "box", F.when(F.col("dim").isNull(), F.col("box")).otherwise(
                2 * F.col("box") + (F.element_at("place", F.col("dim") + 1) >= F.col("cut")).cast("int"))).drop("dim", "cut")
    return rows


def _medians(rows: DataFrame, wanted: dict[int, float], dimensions: int) -> dict[int, tuple[int, float]]:
    """Per box its widest dimension and the cut that leaves the wanted share of bytes below it."""
    box = rows.where(F.col("box").isin(list(wanted)))
    ends = box.groupBy("box").agg(F.sum("size").alias("size"), *(
        f(F.element_at("place", d + 1)).alias(f"{n}{d}") for d in range(dimensions) for f, n in ((F.min, "low"), (F.max, "high"))))
    open_, result = {}, {}
    for r in ends.collect():
        dim = max(range(dimensions), key=lambda d: r[f"high{d}"] - r[f"low{d}"])
        low, high = r[f"low{dim}"], r[f"high{dim}"]
        open_[r.box] = [dim, low, (high - low) / BINS * (1 + 1e-12) or 1.0, wanted[r.box] * r["size"]]
    for _ in range(2):
        frame = rows.sparkSession.createDataFrame([(b, d, low, step) for b, (d, low, step, _) in open_.items()],
                                                  "box int, dim int, low double, step double")
        bins = F.floor((F.element_at("place", F.col("dim") + 1) - F.col("low")) / F.col("step")).cast("int")
        sums: dict[int, list[tuple[int, int]]] = {b: [] for b in open_}
        for r in (box.join(F.broadcast(frame), "box").withColumn("bin", bins).where(F.col("bin").between(0, BINS))
                  .groupBy("box", "bin").agg(F.sum("size").alias("size")).orderBy("box", "bin").collect()):
            sums[r.box].append((r.bin, r["size"]))
        for b, (dim, low, step, left) in open_.items():
            for bin_, size in sums[b]:
                if left < size:
                    break
                left -= size
            else:
                bin_, size = sums[b][-1][0] + 1, 0
            # The nearer edge of the bin is the cut, should this be the last refinement.
            result[b] = (dim, low + step * (bin_ + (2 * left > size)))
            open_[b] = [dim, low + step * bin_, step / BINS, left]
    return result


def kd_shards(docs: DataFrame, shards: int, categories: tuple[str, ...] = ("lang", "source"), overhead: int = 16,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard from 0 to ``shards`` - 1 and a slot in it.

    Returns ``id_col, size, text_crc32, shard, slot``; ``size`` is the text's UTF-8
    bytes plus ``overhead``. For a target of bytes per shard, pass the total
    divided by it.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), *(F.col(c).alias(f"category_{i}") for i, c in enumerate(categories)))
    tie = F.pmod(F.xxhash64("id", "text_crc32"), F.lit(1 << 40)) / float(1 << 40)
    places = [F.log2(F.col("size").cast("double")) / 40 + tie * 1e-6, *(_category(f"category_{i}", tie) for i in range(len(categories)))]
    rows = stored(base.select("id", "size", "text_crc32", F.array(*places).alias("place")), "documents-by-place")
    leaves, splits = {1: (0, shards)}, []  # box -> first shard and number of shards in it
    while any(n > 1 for _, n in leaves.values()):
        split = {b: n // 2 / n for b, (_, n) in leaves.items() if n > 1}
        cuts = _medians(_boxes(rows, splits), split, len(places))
        if not cuts:
            break
        splits.append(cuts)
        for b in split:
            first, n = leaves.pop(b)
            leaves |= {2 * b: (first, n // 2), 2 * b + 1: (first + n // 2, n - n // 2)}
    names = docs.sparkSession.createDataFrame([(b, first) for b, (first, _) in leaves.items()], "box int, shard int")
    placed = _boxes(rows, splits).join(F.broadcast(names), "box").select("id", "size", "text_crc32", "shard")
    return numbered_within(placed, "shard", "slot").withColumnRenamed("id", id_col)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 40 shards of near equal bytes."""
    rows = kd_shards(read_table(spark, data_dir, "documents"), 40)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                       F.lit(None).cast("int").alias("grown_shard"))
