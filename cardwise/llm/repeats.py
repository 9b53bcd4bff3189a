"""Finding windows that occur twice anywhere in a corpus, without comparing texts in pairs.

Texts are stored once in chunks of up to 2,048 rows and 64 MB. Every window of a text is
marked by the smallest name of the shorter windows in it, so equal windows carry
equal marks and a mark stands for many windows. Each chunk sends a sketch: per
block of the hash space, the counter cells that its marks fall in. Merged counters
can only overestimate, so a window whose cell counts less than two is certainly
unique. The cells that count more go back to the chunks that sent them.

What is exchanged follows the input, nothing is collected or broadcast, and a mark
that fills a third of the corpus costs each chunk one cell.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.tables import scratch_path
from cardwise.llm.textarrays import Texts, mixed, text_slices

CHUNK_BITS = 11  # rows of a chunk of short texts
SHORT_BITS = 15  # bytes of a short text; twice as long texts come half as many to a chunk
CLASS_BITS = 4
BLOCK_MARKS = 250_000


def chunk_of(row: str = "_row") -> Column:
    """The chunk of a text from its ``_row``, whose last bits tell how often the text's length doubles that of a short one."""
    length_class = F.col(row).bitwiseAND((1 << CLASS_BITS) - 1)
    low = (F.lit(CHUNK_BITS + CLASS_BITS) - length_class).cast("int")
    return F.call_function("shiftleft", F.call_function("shiftright", F.col(row), low), low).bitwiseOR(length_class)


def in_chunks(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_row``, ``_chunk`` and ``_size``, stored bucketed by chunk.

    Later steps bring their small results to the texts instead of moving the texts.
    Texts of one chunk are of like length, so it holds no more than 64 MB, or one text.
    The table stays in the catalog and the checkpoint folder, as results are read from it.
    """
    spark = docs.sparkSession
    rows = docs.withColumn("_size", F.coalesce(F.octet_length(text_col), F.lit(0)))
    length_class = sum(((F.col("_size") > (1 << SHORT_BITS + k)).cast("long") for k in range(CHUNK_BITS)), F.lit(0))
    rows = rows.withColumn("_row", F.shiftleft(F.monotonically_increasing_id(), CLASS_BITS).bitwiseOR(length_class)).withColumn("_chunk", chunk_of())
    name = f"chunks_{uuid.uuid4().hex}"
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)  # Spark's own bound for buckets
    rows.write.bucketBy(buckets, "_chunk").option("path", scratch_path(spark, "chunks")).saveAsTable(name)
    return spark.table(name)


def sliding(op: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every ``width`` consecutive values."""
    step = 1
    while step * 2 <= width:
        x, step = op(x[:-step], x[step:]), step * 2
    return op(x[:len(x) - (width - step)], x[width - step:]) if width > step else x


def window_marks(names: np.ndarray, inside: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of windows that hold ``width`` names each, and the marks once per place.

    ``inside`` tells which windows lie in one text; the others get mark 0.
    """
    marks = np.where(inside, sliding(np.minimum, names, width), np.uint64(0))
    around = np.zeros(len(marks) + 2 * (width - 1), np.uint64)
    around[width - 1:width - 1 + len(marks)] = marks
    return marks, names[(sliding(np.maximum, around, width) == names) & (names > 0)]


def runs_of(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal marks, without mark 0."""
    if not len(marks):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    starts = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
    sizes = np.diff(np.append(starts, len(marks)))
    return starts[marks[starts] > 0], sizes[marks[starts] > 0]


def _cells(marks: np.ndarray, blocks: int) -> np.ndarray:
    """Where marks are counted: the block in the upper half, its cell in the lower."""
    spread = mixed(marks)
    return (spread % np.uint64(blocks)) << np.uint64(32) | spread >> np.uint64(32)


class Repeated:
    """The marks of one chunk that may occur twice in the corpus."""

    def __init__(self, answers: pa.Table, blocks: int):
        parts = [np.frombuffer(c.as_py(), np.uint32).astype(np.uint64) | np.uint64(b.as_py()) << np.uint64(32)
                 for b, c in zip(answers["block"], answers["cells"], strict=True)]
        self.cells, self.blocks = np.sort(np.concatenate(parts)) if parts else np.empty(0, np.uint64), blocks

    def __call__(self, marks: np.ndarray) -> np.ndarray:
        if not len(self.cells):
            return np.zeros(len(marks), bool)
        cells = _cells(marks, self.blocks)
        at = np.minimum(np.searchsorted(self.cells, cells), len(self.cells) - 1)
        return self.cells[at] == cells


def in_order(chunk: pa.Table) -> pa.Table:
    return chunk.take(pa.array(np.argsort(chunk["_row"].to_numpy())))


def slices_of(chunk: pa.Table, text_col: str, size: int = 1 << 20) -> list[Texts]:
    return list(text_slices(chunk[text_col].combine_chunks(), size)) if len(chunk) else []


def repeated_marks(chunks: DataFrame, places: Callable[[Texts], np.ndarray], bytes_per_mark: int, text_col: str = "text") -> tuple[DataFrame, int]:
    """Per chunk the cells of its marks that count two or more: ``_chunk, block, cells``; and the number of blocks.

    ``places`` gives the marks of some texts, once per place where they occur.
    """
    total = chunks.agg(F.sum("_size")).first()[0] or 0
    blocks = max(1, int(total) // bytes_per_mark // BLOCK_MARKS)

    def sketch(chunk: pa.Table) -> pa.Table:
        marks = [places(texts) for texts in slices_of(chunk, text_col)]
        cells, counts = np.unique(_cells(np.concatenate(marks), blocks) if marks else np.empty(0, np.uint64), return_counts=True)
        edges = np.searchsorted(cells, np.arange(blocks + 1, dtype=np.uint64) << np.uint64(32))
        used = np.flatnonzero(np.diff(edges))
        low = cells.astype(np.uint32)
        pick = lambda keep: [low[a:b][keep[a:b]].tobytes() for a, b in zip(edges[used], edges[used + 1], strict=True)]
        return pa.table({"_chunk": pa.array(np.full(len(used), chunk["_chunk"][0].as_py() if len(chunk) else 0)), "block": pa.array(used),
                         "cells": pa.array(pick(counts > 0), pa.binary()), "twice": pa.array(pick(counts > 1), pa.binary())})

    def merge(block: pa.Table) -> pa.Table:
        sent = [np.frombuffer(c.as_py(), np.uint32) for c in block["cells"]]
        cells, counts = np.unique(np.concatenate(sent), return_counts=True)
        twice = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in block["twice"]])
        often = np.union1d(cells[counts > 1], twice)
        back = [own[np.isin(own, often, assume_unique=True)].tobytes() for own in sent]
        return pa.table({"_chunk": block["_chunk"], "block": block["block"], "cells": pa.array(back, pa.binary())})

    sketches = chunks.select("_chunk", text_col).groupBy("_chunk").applyInArrow(sketch, "_chunk long, block long, cells binary, twice binary")
    merged = sketches.groupBy("block").applyInArrow(merge, "_chunk long, block long, cells binary")
    return merged.where(F.octet_length("cells") > 0), blocks


def spans_by_text(chunk: pa.Table, spans: pa.Table, at: str = "start", length: str = "n") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For spans that name a ``_row``: the text's number in the ordered chunk, start and length, sorted by text."""
    text = np.searchsorted(chunk["_row"].to_numpy(), spans["_row"].to_numpy())
    order = np.argsort(text, kind="stable")
    return text[order], spans[at].to_numpy()[order].astype(np.int64), spans[length].to_numpy()[order].astype(np.int64)


def each_slice(chunk: pa.Table, text_col: str, spans: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """Slices of an ordered chunk, each with the spans of its texts; texts are numbered from 0 in the slice."""
    text, start, length = spans
    for texts in slices_of(chunk, text_col):
        a, b = np.searchsorted(text, [texts.first, texts.first + len(texts)])
        yield texts, text[a:b] - texts.first, start[a:b], length[a:b]


def kept_bytes(texts: Texts, keep: np.ndarray) -> pa.Array:
    """The texts with only the marked bytes, as a binary column."""
    bounds = np.concatenate([[0], np.cumsum(keep)])[texts.bounds].astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(texts.data[keep])])
