"""Near-duplicate texts by MinHash signatures, confirmed on whole shingle sets.

1. A signature has one coordinate per random order of all shingles: the first
   shingle of the text in that order. Two texts agree in a coordinate with a chance
   equal to their similarity, so links agree in at least a known number of them.
2. Every text is posted under coordinate-value pairs. Texts with t common pairs of m
   share one of the m - t + 1 rarest of each, so only these lists are merged. The
   frequent pairs, such as those of lines that many texts hold, are skipped and
   only counted for texts that met in a rare list.
3. Texts that agree often enough form groups. Inside these, links are decided on the
   full sets.

Equal sets count once. Long lists and large groups are cut into blocks, and every
two blocks meet in a task of their own. A task returns links that join what belongs
together, never all pairs, so a thousand near copies give a thousand links.

Defined results: null texts and texts without words have no shingles and stand
alone; a text of fewer words than a shingle has one, its whole word sequence; rows that
repeat an id belong together; other columns are not read; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.components import connected_components
from cardwise.llm.tables import read_table, stored
from cardwise.llm.textarrays import Texts, mixed, names_of, text_slices

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SMALL_LIST = 16
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 1 << 20
PLACES, CHUNK_PLACES = 1 << 27, 1 << 20


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of the distinct shingles of each text in rising order, and where each text's begin; ASCII letters in lower case."""
    lowered = Texts(LOWER[texts.data], texts.bounds, texts.first)
    hashes, owner, counts = lowered.word_hashes, lowered.text_of_word, np.diff(lowered.word_bounds)
    names, owners = [], []
    for width in range(1, words + 1):
        if len(hashes) >= width:
            inside = owner[width - 1:] == owner[:len(owner) - width + 1]
            if width < words:
                inside &= counts[owner[:len(inside)]] == width
            names.append(names_of(hashes, width)[inside])
            owners.append(owner[:len(inside)][inside])
    name, own = (np.concatenate(p) if p else np.empty(0, t) for p, t in ((names, np.uint64), (owners, np.int64)))
    order = np.lexsort((name, own))
    name, own = name[order], own[order]
    new = np.ones(len(name), bool)
    new[1:] = (name[1:] != name[:-1]) | (own[1:] != own[:-1])
    name, own = name[new], own[new]
    return name, np.searchsorted(own, np.arange(len(texts) + 1))


def least_matches(coordinates: int, similarity: float, missed: float = 1e-7) -> int:
    """The greatest number of common coordinates that texts this similar fall short of with a chance below ``missed``."""
    chance = lambda n: comb(coordinates, n) * similarity ** n * (1 - similarity) ** (coordinates - n)
    below, n = 0.0, 0
    while below + chance(n) < missed:
        below, n = below + chance(n), n + 1
    return max(1, n)


def signatures(docs: DataFrame, words: int, coordinates: int, id_col: str, text_col: str, seed: int = 3) -> DataFrame:
    """``id, n, name, name2, pairs``: number of shingles, a 128-bit name of their set, and the coordinate-value pairs."""
    rng = np.random.default_rng(seed)
    turn, factor, place = (rng.integers(1, 1 << 63, coordinates, np.uint64) for _ in range(3))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                names, starts = shingle_sets(texts, words)
                sizes = np.diff(starts)
                used = np.flatnonzero(sizes)
                pairs = np.zeros((len(used), coordinates), np.uint64)
                whole = np.zeros((2, len(texts)), np.uint64)
                if len(used):
                    for k in range(coordinates):
                        pairs[:, k] = np.minimum.reduceat((names ^ turn[k]) * (factor[k] | np.uint64(1)), starts[used]) + place[k]
                    for k, salt in enumerate((np.uint64(0), np.uint64(0x5851F42D4C957F2D))):
                        whole[k, used] = np.add.reduceat(mixed(names ^ salt), starts[used])
                offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, coordinates, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(sizes), pa.array(whole[0].view(np.int64)), pa.array(whole[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(pairs.ravel().view(np.int64)))], ["id", "n", "name", "name2", "pairs"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n long, name long, name2 long, pairs array<long>")


def in_blocks(rows: DataFrame, blocks: F.Column) -> DataFrame:
    """Each row once for every two of its group's blocks that include its own: columns ``one`` and ``two`` name them."""
    own = F.pmod(F.xxhash64("id"), blocks)
    meets = F.transform(F.sequence(F.lit(0), (blocks - 1).cast("int")), lambda k: F.struct(F.least(k, own).cast("int").alias("one"), F.greatest(k, own).cast("int").alias("two")))
    return rows.select("*", F.explode(meets).alias("_meet")).select(*rows.columns, "_meet.one", "_meet.two")


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Sorted rows cut so that rows with equal first ``keys`` columns stay together."""
    kept: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is None:
            if kept:
                yield pa.Table.from_batches(kept)
        elif batch.num_rows:
            last = np.ones(batch.num_rows, bool)
            for k in range(keys):
                column = batch.column(k).to_numpy()
                last &= column == column[-1]
            first = int(np.argmax(last))
            same = first == 0 and kept and all(kept[-1].column(k)[-1] == batch.column(k)[0] for k in range(keys))
            if same:
                kept.append(batch)
                continue
            if kept or first:
                yield pa.Table.from_batches([*kept, batch.slice(0, first)])
            kept = [batch.slice(first)]


def _group_starts(table: pa.Table, keys: int) -> np.ndarray:
    """Where groups begin, and the number of rows."""
    new = np.ones(len(table) + 1, bool)
    new[1:-1] = False
    for k in range(keys):
        column = table.column(k).to_numpy()
        new[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def tree(n: int, near: Callable[[int], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join everything connected: ``near`` marks the neighbours of one of ``n`` items, and only new ones are returned."""
    left = np.ones(n, bool)
    for first in range(n):
        if left[first]:
            left[first], waiting = False, [first]
            while waiting and left.any():
                item = waiting.pop()
                found = np.flatnonzero(near(item) & left)
                if len(found):
                    left[found] = False
                    waiting.extend(found.tolist())
                    yield item, found


def candidate_links(marked: DataFrame, matches: int, least_percent: int) -> DataFrame:
    """Links ``a, b`` that join all texts of similar size with at least ``matches`` common pairs."""
    coordinates = F.size("pairs")
    posted = marked.select("id", F.explode("pairs").alias("pair"))
    shared = posted.groupBy("pair").agg(F.count("*").alias("texts")).where("texts > 1")
    # Pairs of one text only are its rarest; they take up places but meet nobody.
    rarest = (posted.join(shared, "pair").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("texts", "pair"))).alias("shared"))
              .join(marked.select("id", "n", "pairs"), "id")
              .withColumn("places", F.lit(1 - matches) + F.size("shared"))
              .where("places > 0").select("id", "n", "pairs", F.explode(F.slice("shared", 1, F.col("places"))).alias("list"))
              .select("id", "n", "pairs", F.col("list.pair").alias("pair"), F.col("list.texts").alias("texts")))
    lists = in_blocks(rarest, F.ceil(F.col("texts") / BLOCK_ROWS)).select("pair", "one", "two", "id", "n", "pairs")
    kind = marked.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, 3):
            starts = _group_starts(table, 3)
            sizes = np.diff(starts)
            ids, n = table["id"].combine_chunks(), table["n"].to_numpy()
            pairs = table["pairs"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            left, right = [], []
            alike = lambda a, b: ((100 * np.minimum(n[a], n[b]) >= least_percent * np.maximum(n[a], n[b]))
                                  & (np.count_nonzero(pairs[a] == pairs[b], axis=-1) >= matches))
            group = np.repeat(np.where(sizes <= SMALL_LIST, np.arange(len(sizes)), -1), sizes)
            for step in range(1, min(SMALL_LIST, len(table))):
                at = np.flatnonzero((group[step:] == group[:-step]) & (group[step:] >= 0))
                at = at[alike(at, at + step)]
                left.append(at)
                right.append(at + step)
            for g in np.flatnonzero(sizes > SMALL_LIST):
                own = np.arange(starts[g], starts[g + 1])
                for item, found in tree(len(own), lambda k, own=own: alike(own[k], own)):
                    left.append(np.full(len(found), own[item]))
                    right.append(own[found])
            a, b = (np.concatenate(p).astype(np.int64) if p else np.empty(0, np.int64) for p in (left, right))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])

    return (lists.repartition("pair", "one", "two").sortWithinPartitions("pair", "one", "two")
            .mapInArrow(run, f"a {kind}, b {kind}").where("a != b").distinct())


def place_of(id_col: str) -> F.Column:
    return F.pmod(F.xxhash64(id_col), F.lit(PLACES))


def id_places(ids: DataFrame) -> np.ndarray:
    """One bit for every place that some id falls on, 16 MB for any number of ids.

    Texts whose place is free need no second look. Others may share a place by chance;
    a join by id sorts these out.
    """

    def packed(places: pa.Table) -> pa.Table:
        bits = np.zeros(CHUNK_PLACES, bool)
        bits[places["place"].to_numpy() % CHUNK_PLACES] = True
        return pa.table({"chunk": places["chunk"][:1], "bits": pa.array([zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)], pa.binary())})

    places = ids.select(place_of(ids.columns[0]).alias("place")).distinct().withColumn("chunk", F.floor(F.col("place") / CHUNK_PLACES))
    found = np.zeros(PLACES // 8, np.uint8)
    for row in places.groupBy("chunk").applyInArrow(packed, "chunk long, bits binary").collect():
        found[row.chunk * CHUNK_PLACES // 8:(row.chunk + 1) * CHUNK_PLACES // 8] = np.frombuffer(zlib.decompress(row.bits), np.uint8)
    return found


def confirmed_links(docs: DataFrame, groups: DataFrame, words: int, least_percent: int, id_col: str, text_col: str) -> DataFrame:
    """Links ``a, b`` that join all texts of a group whose full sets are similar enough; ``groups`` has ``node, root, n``."""
    kind = groups.schema["node"].dataType.simpleString()
    sizes = groups.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    number = F.xxhash64("root")  # groups that share a number are compared together, which adds no link

    wanted = docs.sparkSession.sparkContext.broadcast(id_places(groups.select("node")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(1).to_numpy()
            own = batch.filter(pa.array(wanted.value[place >> 3] >> (place & 7) & 1 == 1))
            for texts in text_slices(own.column(2)):
                names, starts = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0).slice(texts.first, len(texts)), pa.LargeListArray.from_arrays(pa.array(starts), pa.array(names.view(np.int64))).cast(pa.list_(pa.int64()))],
                    ["id", "names"])

    texts = docs.select(F.col(id_col).alias("id"), place_of(id_col).alias("place"), F.col(text_col).cast("string").alias("text"))
    members = (groups.join(sizes, "root").select(F.col("node").alias("id"), number.alias("number"), "blocks")
               .join(texts.mapInArrow(sets, f"id {kind}, names array<long>"), "id"))
    met = in_blocks(members, F.col("blocks")).select("number", "one", "two", "id", "names")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, 3):
            starts = _group_starts(table, 3)
            left, right = [], []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                column = table["names"].slice(a, b - a).combine_chunks()
                for item, found in similar_sets(column.flatten().to_numpy(), column.value_lengths().to_numpy().astype(np.int64), least_percent):
                    left.append(np.full(len(found), a + item))
                    right.append(a + found)
            x, y = (pa.array(np.concatenate(p).astype(np.int64) if p else np.empty(0, np.int64)) for p in (left, right))
            ids = table["id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(x), ids.take(y)], ["a", "b"])

    return (met.repartition("number", "one", "two").sortWithinPartitions("number", "one", "two")
            .mapInArrow(run, f"a {kind}, b {kind}").where("a != b").distinct())


def similar_sets(names: np.ndarray, sizes: np.ndarray, least_percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join sets with 100 * intersection >= least_percent * union; ``names`` holds the sets one after another."""
    order = np.argsort(sizes, kind="stable")
    starts = np.cumsum(sizes) - sizes
    n = sizes[order]
    ends = np.cumsum(n)
    element = np.repeat(starts[order] - ends + n, n) + np.arange(n.sum())
    _, codes = np.unique(names[element], return_inverse=True)
    marked = np.zeros(codes.max(initial=-1) + 1, bool)

    def near(item: int) -> np.ndarray:
        """Compares with sets of similar size, which lie side by side."""
        low, high = np.searchsorted(100 * n, least_percent * n[item]), np.searchsorted(least_percent * n, 100 * n[item], side="right")
        own = codes[ends[item] - n[item]:ends[item]]
        marked[own] = True
        first = ends[low] - n[low]
        common = np.add.reduceat(marked[codes[first:ends[high - 1]]], ends[low:high] - n[low:high] - first, dtype=np.int64)
        marked[own] = False
        found = np.zeros(len(n), bool)
        found[low:high] = 100 * common >= least_percent * (n[item] + n[low:high] - common)
        return found

    for item, found in tree(len(n), near):
        yield order[item], order[found]


def near_duplicate_groups(docs: DataFrame, words: int = 5, least_percent: int = 80, coordinates: int = 32,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``id_col, n_shingles, component_id``: the smallest id among all texts it is linked with, directly or through others.

    Texts are linked when their sets of ``words``-word shingles have a Jaccard similarity
    of ``least_percent`` percent. A link can be missed with a chance of 1e-7 at most.
    """
    marked = stored(signatures(docs, words, coordinates, id_col, text_col), "signatures")
    name = ["n", "name", "name2"]
    sets = stored(marked.where("n > 0").groupBy(*name).agg(F.min("id").alias("low")), "sets")
    once = marked.where("n > 0").join(sets.select(*name, F.col("low").alias("id")), [*name, "id"]).dropDuplicates([*name, "id"]).select("id", "n", "pairs")
    roots = connected_components(candidate_links(stored(once, "distinct"), least_matches(coordinates, least_percent / 100), least_percent))
    groups = stored(roots.join(once.groupBy("id").agg(F.max("n").alias("n")).withColumnRenamed("id", "node"), "node"), "groups")
    links = confirmed_links(docs, groups, words, least_percent, id_col, text_col)
    linked = connected_components(links).select(F.col("node").alias("low"), "root")
    components = sets.join(linked, "low", "left").select(*name, F.coalesce("root", "low").alias("component_id"))
    found = marked.select("id", *name).join(components, name, "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def minhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all documents by 4-word shingles; ``kept`` marks one document of each component."""
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
