"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized, closed with a separator id, and cut only where they are
longer than a sequence. How pieces share sequences is planned on the histogram of
piece lengths alone, so planning costs the same for any number of documents:

1. Enumerate the patterns of one to three lengths that fill a sequence exactly.
2. Fit a non-negative number of repeats per pattern to the histogram by least
   squares, and round it without using more pieces than there are.
3. Put what remains into the fullest sequence that still has room (best fit).

Pieces then find their place by their number among the pieces of equal length.

Defined results: a null text counts as empty, and an empty document is one piece
that holds only the separator; repeated rows are packed each by itself; columns
other than the named ones are not read; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cardwise.llm.tables import read_table, stored, tokenizer_file
from cardwise.llm.textarrays import Texts, text_slices

LETTERS, SIGNS = (np.isin(np.arange(256), np.frombuffer(kind.encode(), np.uint8)) for kind in (string.ascii_letters, string.punctuation))
LOWER = np.where(LETTERS, np.arange(256) | 0x20, np.arange(256)).astype(np.uint8)
LENGTH_SHIFT = 1 << 44


class SpacedTexts(Texts):
    """Texts in parts that a vocabulary without white space encodes each by itself.

    Parts end at spaces and line feeds; the vocabulary reads other white space itself.
    ASCII letters and the signs after them are two parts. Behind other letters signs stay,
    for some of these become a letter and a mark, which goes with the signs. Case doesn't
    matter in ASCII letters, so such words are brought to lower case.
    """

    def __init__(self, texts: Texts):
        super().__init__(texts.data.copy(), texts.bounds, texts.first)

    @cached_property
    def space(self) -> np.ndarray:
        return (self.data == 0x20) | (self.data == 0x0A)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = super().words
        letters, signs = (np.concatenate([[0], np.cumsum(kind[self.data])]) for kind in (LETTERS, SIGNS))
        n_letters, n_signs = letters[ends] - letters[starts], signs[ends] - signs[starts]
        cut = starts + n_letters
        plain = (n_letters + n_signs == ends - starts) & (letters[cut] - letters[starts] == n_letters)
        inside = np.flatnonzero(~self.space)[np.repeat(plain, ends - starts)]
        self.data[inside] = LOWER[self.data[inside]]
        two = np.flatnonzero(plain & (n_letters > 0) & (n_signs > 0))
        return np.insert(starts, two + 1, cut[two]), np.insert(ends, two, cut[two])


class WordTokenizer:
    """Token ids of texts for a vocabulary that ignores white space.

    Each distinct word is encoded once by the library; texts are put together from the
    remembered ids. Beyond ``memo_size`` words the memory starts anew.
    """

    def __init__(self, path: str, memo_size: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memo_size = memo_size
        self._forget()
        if len(self.tokenizer.encode(" a \n B ", add_special_tokens=False).ids) != 2 or self._encode(["A"]) != self._encode(["a"]):
            raise ValueError("the vocabulary keeps white space or case; words cannot be looked up one by one")

    def _forget(self) -> None:
        self.names = np.empty(0, np.uint64)  # hashes of known words in rising order, then where their ids lie
        self.starts, self.lengths, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, texts: Texts, names: np.ndarray, words: np.ndarray) -> None:
        """Remember the words with these numbers, in order of their ``names``."""
        starts, ends = (edge[words] for edge in texts.words)
        sizes = ends - starts + 1
        until = np.cumsum(sizes)
        letters = texts.data[np.minimum(np.repeat(starts - until + sizes, sizes) + np.arange(until[-1]), len(texts.data) - 1)]
        letters[until - 1] = 0x20
        encoded = self._encode(letters[:-1].tobytes().decode().split(" "))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        at = np.searchsorted(self.names, names)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths, self.names = np.insert(self.lengths, at, lengths), np.insert(self.names, at, names)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32, lengths.sum())])

    def encode(self, texts: Texts, separator: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each closed with the separator, and where each text's begin."""
        _ = texts.words  # brings words to lower case before they are hashed
        names, first, number = np.unique(texts.word_hashes, return_index=True, return_inverse=True)
        if len(self.names) > self.memo_size:
            self._forget()
        at = np.searchsorted(self.names, names)
        new = self.names[np.minimum(at, len(self.names) - 1)] != names if len(self.names) else np.ones(len(names), bool)
        if new.any():
            self._learn(texts, names[new], first[new])
            at = np.searchsorted(self.names, names)
        word = at[number]
        lengths = self.lengths[word]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[word] - ends + lengths, lengths) + np.arange(lengths.sum())]
        bounds = np.concatenate([[0], ends])[texts.word_bounds]
        return np.insert(ids, bounds[1:], separator), bounds + np.arange(len(bounds))


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, separator: int = 0,
                     id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece; ``task`` and ``nth`` number the pieces of equal length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = WordTokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch, texts in ((b, t) for b in batches for t in text_slices(b.column(1))):
            rows, pieces = [], []
            ids, bounds = tokenizer.encode(SpacedTexts(texts), separator)
            for k, (first, last) in enumerate(pairwise(bounds.tolist())):
                for piece, at in enumerate(range(first, last, capacity)):
                    part = ids[at:min(at + capacity, last)]
                    length = len(part)
                    rows.append((texts.first + k, piece, at - first, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
                    if with_ids:
                        pieces.append(part.astype(np.int32))
            table = np.array(rows, np.int64).reshape(-1, 7)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                 *(pa.array(table[:, c]) for c in range(2, 7)), *([pa.array(pieces, pa.list_(pa.int32()))] if with_ids else [])],
                [f.name for f in schema])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "task", "nth")),
                           *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else [])])
    return rows.mapInArrow(run, schema)


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of three lengths, largest first and 0 for none, that fill a sequence and occur in ``counts``."""
    capacity = len(counts) - 1
    found = []
    for c in range(capacity // 3 + 1):
        b = np.arange(c, (capacity - c) // 2 + 1)
        found.append(np.stack([capacity - b - c, b, np.full_like(b, c)], axis=1))
    patterns = np.concatenate(found)
    there = np.concatenate([[True], counts[1:] > 0])
    return patterns[there[patterns].all(axis=1)]


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative least squares for repeats x with A x = counts, by multiplicative updates."""
    target = counts.astype(float)
    target[0] = 0
    used = patterns > 0
    pull = target[patterns].sum(axis=1)
    x = np.full(len(patterns), target.sum() / max(1, used.sum()))
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), np.repeat(x, 3) * used.ravel(), len(counts))
        made[0] = 0
        x *= pull / np.maximum(made[patterns].sum(axis=1), 1e-12)
    return x


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Groups of equal sequences: how many, and the runs (length, times) in each. ``counts`` is by length, from 0."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[int, list[tuple[int, int]]]] = []
    patterns = exact_patterns(left)
    if len(patterns):
        # Rounding the running sum keeps the rounded repeats of each length near its fitted total.
        whole = np.diff(np.floor(np.cumsum(fit_repeats(patterns, left)) + 0.5), prepend=0).astype(np.int64)
        for lengths, repeats in zip(patterns[whole > 0].tolist(), whole[whole > 0].tolist(), strict=True):
            runs = [(n, lengths.count(n)) for n in sorted(set(lengths), reverse=True) if n]
            repeats = min(repeats, *(int(left[n]) // times for n, times in runs), repeats)
            if repeats > 0:
                plan.append((repeats, runs))
                for n, times in runs:
                    left[n] -= repeats * times
    return plan + best_fit(left)


def best_fit(left: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best fit of pieces in falling length, on groups of equal sequences instead of single ones."""
    capacity = len(left) - 1
    rooms: list[list[tuple[int, list[tuple[int, int]]]]] = [[] for _ in range(capacity + 1)]
    open_rooms = np.zeros(capacity + 1, bool)
    for n in range(capacity, 0, -1):
        todo = int(left[n])
        while todo:
            room = n + int(np.argmax(open_rooms[n:]))
            if open_rooms[room]:
                size, runs = rooms[room].pop()
                open_rooms[room] = bool(rooms[room])
            else:
                room, runs, size = capacity, [], -(-todo // (capacity // n))
            each = min(room // n, todo)
            filled = min(size, todo // each)
            todo -= filled * each
            for group, own, rest in ((filled, [*runs, (n, each)], room - each * n), (size - filled, runs, room)):
                if group:
                    rooms[rest].append((group, own))
                    open_rooms[rest] = True
    return [group for at in rooms for group in at if group[1]]


def place_table(plan: list[tuple[int, list[tuple[int, int]]]]) -> np.ndarray:
    """Where the pieces of each length go, sorted by key: (length and first number, first sequence, offset, times, length)."""
    rows, used, sequence = [], {}, 0
    for size, runs in plan:
        offset = 0
        for n, times in runs:
            first = used.get(n, 0)
            rows.append((n * LENGTH_SHIFT + first, sequence, offset, times, n))
            used[n] = first + size * times
            offset += n * times
        sequence += size
    table = np.array(rows, np.int64).reshape(-1, 5)
    return table[np.argsort(table[:, 0])]


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, separator: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize all documents and give every piece its sequence and offset.

    Returns ``id_col, piece, start, length, ids_crc32, sequence_id, offset`` and,
    with ``with_ids``, the token ids of the piece. The plan read by all tasks has
    at most about capacity² / 4 rows, whatever the number of documents.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_path, capacity, separator, id_col, text_col, with_ids), "pieces")
    by_task = pieces.groupBy("task", "length").count()
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row.length] = row.n
    places = docs.sparkSession.sparkContext.broadcast(place_table(plan_sequences(counts)))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        for batch in batches:
            column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            key = column["length"].to_numpy() * LENGTH_SHIFT + column["number"].to_numpy()
            at = table[np.searchsorted(table[:, 0], key, side="right") - 1] if len(key) else table[:0]
            bin_, slot = np.divmod(key - at[:, 0], at[:, 3])
            column |= {"sequence_id": pa.array(at[:, 1] + bin_), "offset": pa.array(at[:, 2] + slot * at[:, 4])}
            yield pa.RecordBatch.from_arrays([column[f.name] for f in schema], [f.name for f in schema])

    numbered = (pieces.join(firsts, ["task", "length"]).withColumn("number", F.col("first") + F.col("nth"))
                .drop("task", "first", "nth"))
    kept = [f for f in pieces.schema if f.name not in ("task", "nth")]
    schema = T.StructType([*kept, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(place, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
