"""Hard negatives for contrastive training, exact in integers.

An anchor's positives are its nearest rows of the same label. A hard negative has
another label and lies nearly as near: its score is within a stated share of the
positive's. Scores are inner products of scaled integer vectors.

Vectors are turned by a random rotation and stored as one-bit codes: the signs of
their components, and how well the vector aligns with its code. Further codes
describe what the ones before left over. The inner product of a query with a code
comes from counting bits. What no code describes is a residual of known length at
right angles to the last code, so by Cauchy and Schwarz its share in the score is
bounded, and every score has a certain interval. Only rows whose interval can still
reach the answer are scored, in integers, so the codes never decide a result.

Anchors meet the other rows block by block. A task holds two blocks of fixed size,
and sends on at most the answers' number of rows per anchor.

Defined results: rows with a null label, a null or empty vector, a null or
non-finite component, or a vector of another length than most take no part; repeated
ids count once, with their smallest label and vector; an anchor without positives,
and a positive without negatives, give no rows; other columns are not read. Scaled
components beyond 2^27 count as 2^27, so that scores fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwise.llm.tables import stored

LARGEST = 1 << 27
QUERY_BITS = 8


class Coder:
    """One-bit codes of vectors of one length, and score intervals from them."""

    def __init__(self, dimension: int, levels: int = 4, seed: int = 5):
        self.dimension, self.levels, self.words = dimension, levels, -(-dimension // 64)
        self.width = 64 * self.words
        turned, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((self.width, self.width)))
        self.rotation = turned[:dimension]

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes (level, word, row), alignments (level, row) and the length of what is left after each level."""
        rest = x @ self.rotation
        codes, aligned, left = [], [], []
        for _ in range(self.levels):
            signs = rest > 0
            along = np.abs(rest).sum(axis=1) / np.sqrt(self.width)
            rest = rest - np.where(signs, 1, -1) * (along / np.sqrt(self.width))[:, None]
            codes.append(np.packbits(signs, axis=1, bitorder="little").view("<u8").T)
            aligned.append(along)
            left.append(np.linalg.norm(rest, axis=1))
        return np.array(codes), np.array(aligned), np.array(left)

    def intervals(self, query: np.ndarray, codes: np.ndarray, aligned: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lower and upper bounds of the query's scores, from one more level of codes each time.

        In return for each pair the caller sends the positions of the rows that go on, or None for all.
        """
        turned = query @ self.rotation
        low, length = turned.min(), np.linalg.norm(turned)
        step = max((turned.max() - low) / ((1 << QUERY_BITS) - 1), 1e-300)
        whole = np.rint((turned - low) / step).astype(np.int64)
        planes = np.packbits((whole >> np.arange(QUERY_BITS)[::-1, None] & 1).astype(bool), axis=1, bitorder="little").view("<u8")
        rough, root = low + step * whole, np.sqrt(self.width)
        off = np.abs(turned - rough).sum() / root
        estimate, doubt = np.zeros(codes.shape[2]), np.full(codes.shape[2], 1e-6)
        for level in range(self.levels):
            ones, counted = np.zeros(len(estimate), np.uint32), np.zeros(len(estimate), np.uint32)
            for code, own in zip(codes[level], planes.T, strict=True):
                ones += np.bitwise_count(code)
                part = np.zeros(len(estimate), np.uint32)
                for plane in own:  # highest bits first
                    part <<= 1
                    part += np.bitwise_count(code & plane)
                counted += part
            along = (ones * (2 * low) + counted * (2 * step) - rough.sum()) / root
            estimate += aligned[level] * along
            doubt += aligned[level] * off
            across = np.sqrt(np.maximum(length ** 2 - np.maximum(np.abs(along) - off, 0) ** 2, 0))
            reach = (doubt + left[level] * across) * (1 + 1e-9) + 1e-9 * np.abs(estimate)
            on = yield estimate - reach, estimate + reach
            if on is not None:
                codes, aligned, left, estimate, doubt = (part.take(on, axis=-1) for part in (codes, aligned, left, estimate, doubt))


class Block:
    """Rows of one block, sorted by id, with their codes."""

    def __init__(self, table: pa.Table, coder: Coder):
        table = table.combine_chunks()
        self.ids, self.labels = table["id"].combine_chunks(), table["label"].combine_chunks()
        self.order = np.empty(len(table), np.int64)  # place of each row by id, for ties
        self.order[pc.sort_indices(self.ids).to_numpy()] = np.arange(len(table))
        self.v = table["v"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(table), coder.dimension)
        self.coder = coder
        self.codes = coder.encode(self.v.astype(np.float64))

    def candidates(self, query: np.ndarray, allowed: np.ndarray, wanted: int, ranges: list[tuple[float, float]]) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores; among them are the ``wanted`` best allowed rows of each range of scores.

        Ranges include their ends, and both ends fall from range to range. The ``wanted``
        highest rows of the last range are then enough to tell what no range needs.
        """
        (least, last), most = ranges[-1], ranges[0][1]
        rows, codes = np.arange(len(allowed)), self.codes
        if 2 * np.count_nonzero(allowed) < len(rows):
            rows = np.flatnonzero(allowed)
            codes, allowed = [c.take(rows, axis=-1) for c in codes], np.ones(len(rows), bool)
        steps, on = self.coder.intervals(query.astype(np.float64), *codes), None
        for _ in range(self.coder.levels):
            lower, upper = steps.send(on)
            sure = lower[allowed & (lower >= least) & (upper <= last)]
            enough = np.partition(sure, len(sure) - wanted)[len(sure) - wanted] if len(sure) >= wanted else least
            allowed = allowed & (upper >= enough) & (lower <= most)
            on = None
            if 2 * np.count_nonzero(allowed) < len(rows):  # copying fewer rows costs more than it saves
                on = np.flatnonzero(allowed)
                rows, allowed = rows[on], np.ones(len(on), bool)
        rows = rows[allowed]
        return rows, np.einsum("ij,j->i", self.v[rows], query)

    def best(self, rows: np.ndarray, scores: np.ndarray, wanted: int) -> np.ndarray:
        """Positions of the highest scores, ties by smaller id."""
        return np.lexsort((self.order[rows], -scores))[:wanted]


def labelled_vectors(vectors: DataFrame, scale: int, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id, label, v`` of all rows that take part, vectors in integers."""
    v = F.col(vector_col).cast("array<double>")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(v, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    rows = vectors.where(usable & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole.alias("v"))
    once = rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.label", "row.v")
    sizes = once.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return once.where(F.size("v") == (sizes.n if sizes else 0))


def mine_hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
                        scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                        block_rows: int = 16384, block_anchors: int = 256) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``is_anchor`` is a condition on the column ``id``. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``. A negative's score is between
    ``least_percent`` and ``most_percent`` of the positive's, ends included; the highest
    come first, ties by smaller id.
    """
    rows = stored(labelled_vectors(vectors, scale, id_col, label_col, vector_col), "labelled")
    kind = rows.schema["id"].dataType.simpleString()
    total, first = rows.count(), rows.first()
    if first is None:
        return vectors.sparkSession.createDataFrame(
            [], f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long")
    coder = Coder(len(first.v))
    anchors = rows.where(is_anchor)
    row_blocks, anchor_blocks = -(-total // block_rows), max(1, -(-anchors.count() // block_anchors))

    def block_of(column: str, blocks: int) -> F.Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    everywhere = lambda df, name, blocks: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    others = everywhere(rows.withColumn("rows", block_of("id", row_blocks)), "anchors", anchor_blocks).groupBy("rows", "anchors")

    def meeting(asked: DataFrame):
        return others.cogroup(everywhere(asked.withColumn("anchors", block_of("id", anchor_blocks)), "rows", row_blocks).groupBy("rows", "anchors"))

    def nearest_alike(left: pa.Table, right: pa.Table) -> pa.Table:
        """The best rows of the anchor's own label in this block."""
        found = {name: [] for name in ("anchor", "row", "score")}
        if len(left) and len(right):
            block = Block(left, coder)
            labels = block.labels.to_numpy(zero_copy_only=False)
            queries = right["v"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(right), -1)
            place = {i: k for k, i in enumerate(block.ids.to_pylist())}
            for k, (own, label) in enumerate(zip(right["id"].to_pylist(), right["label"].to_pylist(), strict=True)):
                alike = labels == label
                if own in place:
                    alike[place[own]] = False
                some, scores = block.candidates(queries[k], alike, positives, [(-np.inf, np.inf)])
                best = block.best(some, scores, positives)
                found["anchor"].append(np.full(len(best), k))
                found["row"].append(some[best])
                found["score"].append(scores[best])
        anchor, row, score = (np.concatenate(c).astype(np.int64) if c else np.empty(0, np.int64) for c in found.values())
        return pa.table({"anchor_id": right["id"].take(pa.array(anchor)), "positive_id": left["id"].take(pa.array(row)), "positive_score": pa.array(score)})

    def nearest_unlike(left: pa.Table, right: pa.Table) -> pa.Table:
        """Per positive of each anchor the best rows of another label with scores in its range."""
        found = {name: [] for name in ("anchor", "positive", "row", "score")}
        if len(left) and len(right):
            block = Block(left, coder)
            labels = block.labels.to_numpy(zero_copy_only=False)
            queries = right["v"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(len(right), -1)
            for k, (label, own) in enumerate(zip(right["label"].to_pylist(), right["positives"].to_pylist(), strict=True)):
                ranges = [(-(-least_percent * p["positive_score"] // 100), most_percent * p["positive_score"] // 100) for p in own]
                some, scores = block.candidates(queries[k], labels != label, negatives, ranges)
                for nth, (low, high) in enumerate(ranges):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    best = inside[block.best(some[inside], scores[inside], negatives)]
                    found["anchor"].append(np.full(len(best), k))
                    found["positive"].append(np.full(len(best), nth))
                    found["row"].append(some[best])
                    found["score"].append(scores[best])
        anchor, positive, row, score = (np.concatenate(c).astype(np.int64) if c else np.empty(0, np.int64) for c in found.values())
        return pa.table({"anchor_id": right["id"].take(pa.array(anchor)), "nth": pa.array(positive.astype(np.int32)),
                         "negative_id": left["id"].take(pa.array(row)), "negative_score": pa.array(score)})

    def ranked(df: DataFrame, keys: list[str], score: str, other: str, wanted: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)

    alike = meeting(anchors).applyInArrow(nearest_alike, f"anchor_id {kind}, positive_id {kind}, positive_score long")
    near = ranked(alike, ["anchor_id"], "positive_score", "positive_id", positives)
    of_anchor = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    asked = stored(anchors.join(of_anchor.withColumnRenamed("anchor_id", "id"), "id"), "anchors")
    unlike = meeting(asked).applyInArrow(nearest_unlike, f"anchor_id {kind}, nth int, negative_id {kind}, negative_score long")
    few = ranked(unlike, ["anchor_id", "nth"], "negative_score", "negative_id", negatives)
    return (few.join(asked.select(F.col("id").alias("anchor_id"), "positives"), "anchor_id")
            .withColumn("p", F.element_at("positives", F.col("nth") + 1))
            .select("anchor_id", "p.positive_id", "rank", "negative_id", "p.positive_score", "negative_score"))
