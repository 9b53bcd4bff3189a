"""Near-duplicates by SimHash fingerprints, found with pigeonring filtering.

A fingerprint has 64 bits, one per hash bit that is set in over half of a text's
word shingles. Two texts are linked when their fingerprints differ in at most
``max_distance`` bits. The fingerprint is a ring of four segments with d1 + .. + d4
<= max_distance differences. Some start on the ring then exists from which every
chain of l segments has at most l * max_distance / 4 differences. With 3 bits the
first segment of such a chain is equal and the second differs in one bit at most,
so one half of the second is equal as well: 24 equal bits name a candidate bucket.
Inside a bucket the whole chain is checked, then the full distance.

Equal fingerprints count once, and a bucket returns links that join its members,
not all pairs, so groups of copies of any size stay linear.

Defined results: null and empty texts, and texts of spaces, have fingerprint 0 and
are linked like any other; repeated rows keep their own rows and share a
component; other columns than the named ones are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardwise.llm.components import connected_components
from cardwise.llm.tables import read_table, stored

SEGMENTS, SEGMENT_BITS = 4, 16
SMALL_BUCKET = 64


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the whole text, ASCII letters in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))
    hashes = np.array([xxh64_intdigest(s, seed) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fp``: one row per input row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def chain_keys(fp: np.ndarray) -> np.ndarray:
    """Eight bucket keys per fingerprint: each segment with either half of the next, tagged by which."""
    segment = [(fp >> np.uint64(SEGMENT_BITS * k)) & np.uint64(0xFFFF) for k in range(SEGMENTS)]
    keys = []
    for k in range(SEGMENTS):
        following = segment[(k + 1) % SEGMENTS]
        for half in (0, 1):
            part = (following >> np.uint64(8 * half)) & np.uint64(0xFF)
            keys.append(np.uint64(2 * k + half) << np.uint64(24) | segment[k] << np.uint64(8) | part)
    return np.stack(keys, axis=1)


def within(x: np.ndarray, y: np.ndarray, max_distance: int) -> np.ndarray:
    """Whether fingerprints differ in at most ``max_distance`` bits, trying the ring's chains first."""
    differ = x ^ y
    d = np.stack([np.bitwise_count((differ >> np.uint64(SEGMENT_BITS * k)) & np.uint64(0xFFFF)) for k in range(SEGMENTS)])
    budget = np.arange(1, SEGMENTS + 1) * max_distance // SEGMENTS
    chained = np.zeros(d.shape[1:], bool)
    for start in range(SEGMENTS):
        sums = np.cumsum(np.roll(d, -start, axis=0), axis=0, dtype=np.int16)
        chained |= (sums <= budget.reshape(-1, *[1] * (d.ndim - 1))).all(axis=0)
    chained[chained] = np.bitwise_count(differ[chained]) <= max_distance
    return chained


def tree_links(fp: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join all connected members of one large bucket: a search that compares only with members not yet reached."""
    links, rest = [], fp
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            node = frontier.pop()
            near = np.bitwise_count(rest ^ node) <= max_distance
            if near.any():
                links.append((np.full(int(near.sum()), node), rest[near]))
                frontier.extend(rest[near])
                rest = rest[~near]
    return links


def bucket_links(keys: np.ndarray, fp: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within the buckets of rows sorted by key."""
    if not len(keys):
        return
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    for at, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET], strict=True):
        yield from tree_links(fp[at:at + size], max_distance)
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    keys, fp = keys[small], fp[small]
    for step in range(1, SMALL_BUCKET):
        left = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(left):
            return
        near = left[within(fp[left], fp[left + step], max_distance)]
        if len(near):
            yield fp[near], fp[near + step]


def fingerprint_links(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints in column ``fp`` lying within ``max_distance`` of each other."""
    if not 0 <= max_distance <= SEGMENTS - 1:
        raise ValueError("the chain keys lose no link for at most 3 differing bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy()
            keys = chain_keys(fp.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(fp, keys.shape[1]))], ["key", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fp = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                fp = np.concatenate([fp, batch.column(1).to_numpy()])
            # The last bucket may go on in the next batch.
            done = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            for a, b in bucket_links(keys[:done], fp[:done].view(np.uint64), max_distance):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            keys, fp = keys[done:], fp[done:]

    buckets = distinct.select("fp").mapInArrow(spread, "key long, fp long")
    return buckets.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_components(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its fingerprint in hex and its component, named by the smallest id in it."""
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("id").alias("low"))
    roots = connected_components(fingerprint_links(distinct, max_distance)).withColumnRenamed("node", "fp")
    named = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = named.groupBy("root").agg(F.min("low").alias("component_id"))
    components = named.join(lowest, "root").select("fp", "component_id")
    return marked.join(components, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_component(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate component, the one with the smallest id; of repeated rows, one."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    places = rows.select(F.struct(id_col, "_row").alias("place"), text_col)
    components = near_duplicate_components(places, shingle_words, max_distance, "place", text_col)
    return rows.join(components.select("component_id._row").distinct(), "_row", "left_semi").drop("_row")


def simhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))
