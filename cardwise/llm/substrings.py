"""Removal of byte strings that occur twice, by sampled prefix doubling.

A byte goes when some string of ``length`` bytes that covers it also starts anywhere
else in the corpus. Positions are ranked by names instead of sorted suffixes: the
name of a longer string is made from the pair of names at its start and at a growing
offset, inside the task that holds the text. Spark then ranks names across the
corpus, and a position drops out as soon as its name is unique:

1. Each window of ``length`` bytes is ranked by one shorter string in it, chosen by
   its content, so equal windows choose alike and few strings are exchanged.
2. Neighbouring windows with the same choice are ranked together as one longer
   string. If that occurs again, all its windows do.
3. Windows left over, at the edges of what repeats, are ranked one by one, together
   with those of one long string for each choice they share.

Defined results: null texts count as empty; overlapping occurrences count, and so do
repeated rows, which lose what they share; other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwise.llm.repeats import Repeated, chunk_of, each_slice, in_chunks, in_order, kept_bytes, repeated_marks, runs_of, slices_of, spans_by_text, window_marks
from cardwise.llm.tables import read_table, stored
from cardwise.llm.textarrays import BYTE_VALUES, Texts, names_of, paired

PLACES = "mark long, name long, _row long, start int, n int, seen int"


def byte_windows(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the windows that start at each byte, and the marks once per place."""
    if len(texts.data) < length:
        return (np.empty(0, np.uint64),) * 2
    inside = np.ones(len(texts.data) - length + 1, bool)
    for start, end in zip(texts.bounds[:-1], texts.bounds[1:], strict=True):
        inside[max(start, end - length + 1):end] = False
    part = max(1, length - length // 6)
    return window_marks(names_of(BYTE_VALUES[texts.data], part), inside, length - part + 1)


def _places(chunk: pa.Table, mark: np.ndarray, name: np.ndarray, text: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.Table:
    """Rows to be ranked: equal names of a chunk send one row that counts double, the others are settled."""
    order = np.argsort(name, kind="stable")
    same = np.zeros(len(name), bool)
    same[1:] = name[order][1:] == name[order][:-1]
    seen = np.ones(len(name), np.int32)
    seen[order[np.concatenate([same[1:], [False]])[:len(name)] | same]] = 2
    row = chunk["_row"].to_numpy()[text]
    settled = order[same]
    own = paired(row[settled].astype(np.uint64), start[settled].astype(np.uint64))
    mark, name = mark.copy(), name.copy()
    mark[settled] = name[settled] = own
    return pa.table({"mark": pa.array(mark.view(np.int64)), "name": pa.array(name.view(np.int64)), "_row": pa.array(row), "start": pa.array(start.astype(np.int32)),
                     "n": pa.array(n.astype(np.int32)), "seen": pa.array(seen)})


def _joined(parts: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    kinds = (np.uint64, np.uint64, np.int64, np.int64, np.int64)
    return [np.concatenate([np.empty(0, k), *(p[i] for p in parts)]).astype(k) for i, k in enumerate(kinds)]


def repeated_windows(chunks: DataFrame, length: int, text_col: str) -> DataFrame:
    """Windows that occur twice: ``_row, start, n``, the windows at n bytes from ``start`` on."""
    hot, blocks = repeated_marks(chunks, lambda texts: byte_windows(texts, length)[1], max(1, length // 12), text_col)

    def together(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        """Neighbouring windows with one mark, named by all their bytes."""
        repeated, found = Repeated(answers, blocks), []
        for texts in slices_of(chunk, text_col):
            marks, _ = byte_windows(texts, length)
            at, sizes = runs_of(marks)
            keep = repeated(marks[at])
            at, sizes = at[keep], sizes[keep]
            text = np.searchsorted(texts.bounds, at, side="right") - 1
            found.append((marks[at], texts.hashes(at, at + sizes - 1 + length), text + texts.first, at - texts.bounds[text], sizes))
        return _places(chunk, *_joined(found))

    def one_by_one(chunk: pa.Table, left: pa.Table) -> pa.Table:
        found = []
        for texts, text, start, n in each_slice(chunk, text_col, spans_by_text(chunk, left)):
            window = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            text = np.repeat(text, n)
            at = texts.bounds[text] + window
            name = texts.hashes(at, at + length)
            found.append((name, name, text + texts.first, window, np.ones(len(at), np.int64)))
        return _places(chunk, *_joined(found))

    texts = chunks.select("_chunk", "_row", text_col).groupBy("_chunk")
    by_mark, by_name = Window.partitionBy("mark"), Window.partitionBy("mark", "name")
    places = (texts.cogroup(hot.groupBy("_chunk")).applyInArrow(lambda c, h: together(in_order(c), h), PLACES).repartition("mark")
              .withColumn("again", F.sum("seen").over(by_name) > 1)
              .withColumn("nth", F.row_number().over(by_name.orderBy("_row", "start")))
              .withColumn("open", ~F.min("again").over(by_mark) & (F.col("nth") == 1)))
    runs = stored(places.select("_row", "start", "n", "again", "open"), "repeated-runs")
    left = runs.where("open").select(chunk_of().alias("_chunk"), "_row", "start", "n")
    single = texts.cogroup(left.groupBy("_chunk")).applyInArrow(lambda c, x: one_by_one(in_order(c), x), PLACES)
    found = single.select("_row", "start", "n", (F.sum("seen").over(Window.partitionBy("name")) > 1).alias("again"))
    return runs.drop("open").unionByName(found).where("again").drop("again")


def remove_repeated_bytes(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col, n_bytes, n_removed, n_spans, kept``, the bytes that stay as binary."""
    chunks = in_chunks(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")))
    spans = repeated_windows(chunks, length, "text").withColumn("_chunk", chunk_of())

    def cut(chunk: pa.Table, spans: pa.Table) -> pa.Table:
        chunk, kept, counts = in_order(chunk), [], []
        for texts, text, start, n in each_slice(chunk, "text", spans_by_text(chunk, spans)):
            steps = np.zeros(len(texts.data) + 1, np.int32)
            np.add.at(steps, texts.bounds[text] + start, 1)
            np.add.at(steps, texts.bounds[text] + start + n - 1 + length, -1)
            gone = np.cumsum(steps[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[texts.bounds[:-1][texts.bounds[:-1] < len(gone)]] = gone[texts.bounds[:-1][texts.bounds[:-1] < len(gone)]]
            kept.append(kept_bytes(texts, ~gone).cast(pa.binary()))
            counts.append(np.stack([np.diff(texts.bounds), texts.count(gone), texts.count(begins)]))
        numbers = np.concatenate([np.empty((3, 0), np.int64), *counts], axis=1).astype(np.int64)
        return pa.table({"id": chunk["id"], "n_bytes": numbers[0], "n_removed": numbers[1], "n_spans": numbers[2], "kept": pa.chunked_array(kept, pa.binary())})

    schema = f"id {chunks.schema['id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"
    return chunks.drop("_size").groupBy("_chunk").cogroup(spans.groupBy("_chunk")).applyInArrow(cut, schema).withColumnRenamed("id", id_col)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without byte strings of 200 that occur twice: counts and a digest of what stays."""
    cut = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
