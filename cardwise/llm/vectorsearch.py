"""Approximate nearest neighbours by cosine with a forest of hash prefixes.

Every tree gives a vector a long string of bits, one per random hyperplane through
the centre of the data; nearby vectors share long prefixes. A tree is the sorted
array of these strings, and a subtree is a range of it.

A query descends in all trees to its longest matching prefixes and then ascends in
all of them together, one bit at a time, until their subtrees hold ``candidates``
vectors in total. These are compared exactly.

Trees are kept in blocks by their first bits, so a block fits in a task however
many vectors there are. Equal vectors count once and share their result.

Defined results: vectors that are null, zero, of another length than most, or that
hold null or non-finite components take no part; with fewer candidates than ``k``
all are returned; ties go to the smaller id; other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwise.llm.tables import read_table, stored

BITS = 48


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``id, v`` whose vector can be compared."""
    v = F.col("v")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) & F.exists(v, lambda x: x != 0))
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (sizes.n if sizes else 0))


def distinct_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """One row ``id, v, ids`` per distinct vector: its smallest id, and its ``copies`` smallest ids in order.

    Ranks inside random parts first, so copies of one vector never meet in one task in full.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(64))
    first = Window.partitionBy("v", "part").orderBy("id")
    both = Window.partitionBy("v").orderBy("id")
    few = (rows.withColumn("part", part).withColumn("r", F.row_number().over(first)).where(F.col("r") <= copies)
           .withColumn("r", F.row_number().over(both)).where(F.col("r") <= copies))
    return few.groupBy("v").agg(F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("ids"))


def _codes(trees: int, dimension: int, centre: np.ndarray, seed: int):
    """A function from vectors to one code per tree, its first bit the highest."""
    planes = np.random.default_rng(seed).standard_normal((dimension, trees * BITS))
    weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)

    def codes(x: np.ndarray) -> np.ndarray:
        unit = x / np.linalg.norm(x, axis=1, keepdims=True) - centre
        return ((unit @ planes > 0).reshape(len(x), trees, BITS) * weights).sum(axis=2, dtype=np.uint64)

    return codes


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 24, share: float = 1.0, least: int = 4096,
                       id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = 50_000, seed: int = 11) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id, rank, id_col, score``.

    ``queries`` has the same columns as ``vectors``; a query never finds the row
    with its own id. A query ascends until the subtrees of all trees together hold
    at least ``least`` vectors and ``share`` times as many as there are. The
    default share suits data without clear neighbourhoods, where the nearest
    vectors are hardly nearer than others; lower it for clustered data.
    """
    index = stored(distinct_vectors(usable_vectors(vectors, id_col, vector_col), k + 1), "vectors")
    asked = stored(usable_vectors(queries, id_col, vector_col), "queries")
    rows = index.count()
    out = f"query_id {asked.schema['id'].dataType.simpleString()}, rank int, {id_col} {index.schema['id'].dataType.simpleString()}, score double"
    if not rows:
        return asked.sparkSession.createDataFrame([], out)
    dimension = len(index.first().v)
    means = index.select(*(F.avg(F.element_at("v", i + 1) / F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))
                           for i in range(dimension))).first()
    codes = _codes(trees, dimension, np.array(means), seed)
    wanted = float(max(least, share * rows))
    top_bits = max(0, min(math.floor(math.log2(max(1, rows / block_rows))), math.floor(math.log2(max(1, trees * rows / wanted)))))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per tree."""
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                own = codes(_matrix(part.column(1)))
                repeated = pa.array(np.repeat(np.arange(part.num_rows), trees))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.tile(np.arange(trees, dtype=np.int32), part.num_rows)), pa.array((own.ravel() >> np.uint64(BITS - top_bits)).astype(np.int32)),
                     pa.array(own.ravel().astype(np.int64)), part.column(0).take(repeated), part.column(1).take(repeated)],
                    ["tree", "top", "code", "id", "v"])

    kind = index.schema["id"].dataType.simpleString()
    schema = f"tree int, top int, code long, id {kind}, v array<double>"
    forest = index.select("id", "v").mapInArrow(spread, schema)
    # Equal query vectors are searched once.
    sought = asked.groupBy("v").agg(F.min("id").alias("id"))
    probes = sought.select("id", "v").mapInArrow(spread, schema)

    def ranges(codes_: np.ndarray, code: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the subtrees at ``level`` bits lie in a sorted block."""
        shift = (BITS - level).astype(np.int64)
        low = code >> shift << shift
        return np.searchsorted(codes_, low), np.searchsorted(codes_, low + (np.int64(1) << shift))

    def measure(left: pa.Table, right: pa.Table) -> pa.Table:
        """Per query of a block: the size of its subtree at each level."""
        sorted_codes = np.sort(left["code"].to_numpy())
        code = right["code"].to_numpy()
        sizes = []
        for level in range(top_bits, BITS + 1):
            low, high = ranges(sorted_codes, code, np.full(len(code), level))
            sizes.append(high - low)
        sizes = np.stack(sizes, axis=1) if len(code) else np.empty((0, BITS + 1 - top_bits), np.int64)
        return pa.table({"id": right["id"], "sizes": pa.array(list(sizes), pa.list_(pa.int64()))})

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        """Compare each query of a block with its subtree; keep the best of the block."""
        order = np.argsort(left["code"].to_numpy(), kind="stable")
        left = left.take(pa.array(order))
        ids, found = left["id"].combine_chunks(), []
        points = _matrix(left["v"].combine_chunks())
        asks = _matrix(right["v"].combine_chunks())
        if len(ids) and len(asks):
            points /= np.linalg.norm(points, axis=1, keepdims=True)
            asks /= np.linalg.norm(asks, axis=1, keepdims=True)
            low, high = ranges(left["code"].to_numpy(), right["code"].to_numpy(), right["level"].to_numpy())
            spans = low * (len(ids) + 1) + high
            for span in np.unique(spans):
                own = np.flatnonzero(spans == span)
                a, b = low[own[0]], high[own[0]]
                for some in np.array_split(own, max(1, len(own) * int(b - a) // 4_000_000)) if b > a else ():
                    near = asks[some] @ points[a:b].T
                    best = np.argpartition(-near, min(k, b - a - 1), axis=1)[:, :k + 1]
                    found.append((np.repeat(some, best.shape[1]), (best + a).ravel()))
        q = np.concatenate([f[0] for f in found]) if found else np.empty(0, np.int64)
        p = np.concatenate([f[1] for f in found]) if found else np.empty(0, np.int64)
        return pa.table({"query": right["id"].take(pa.array(q)), "id": left["id"].take(pa.array(p))})

    sized = (forest.drop("v", "id").groupBy("tree", "top").cogroup(probes.drop("v").groupBy("tree", "top"))
             .applyInArrow(measure, f"id {kind}, sizes array<long>"))
    totals = sized.select("id", F.posexplode("sizes").alias("step", "n")).groupBy("id", "step").agg(F.sum("n").alias("n"))
    levels = totals.groupBy("id").agg((F.coalesce(F.max(F.when(F.col("n") >= wanted, F.col("step"))), F.lit(0)) + top_bits).cast("long").alias("level"))
    pairs = (forest.groupBy("tree", "top").cogroup(probes.join(levels, "id").groupBy("tree", "top"))
             .applyInArrow(search, f"query {kind}, id {kind}").distinct())
    return _ranked(pairs, index, sought, asked, k).select("query_id", "rank", F.col("found").alias(id_col), "score")


def _ranked(pairs: DataFrame, index: DataFrame, sought: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Exact scores of the candidates on the original vectors, spread to copies on both sides."""
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    scored = (pairs.join(index, "id").join(sought.select(F.col("id").alias("query"), F.col("v").alias("q")), "query")
              .withColumn("score", dot("q", "v") / (F.sqrt(dot("q", "q")) * F.sqrt(dot("v", "v")))))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    few = scored.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1)
    answers = few.groupBy("query", "q").agg(F.collect_list(F.struct("score", "ids")).alias("answers"))
    each = (asked.select(F.col("id").alias("query_id"), F.col("v").alias("q")).join(answers, "q")
            .select("query_id", F.explode("answers").alias("a")).select("query_id", "a.score", F.explode("a.ids").alias("found"))
            .where("found != query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
