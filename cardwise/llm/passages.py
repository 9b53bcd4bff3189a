"""Removal of passages that occur earlier in the corpus.

A word is removed when a window of ``width`` consecutive words that covers it starts
earlier as well: in a document with a smaller id, or further up in the same one.
A count-min prefilter (see ``repeats``) leaves out windows that are certainly
unique; only the others are grouped exactly, by the name of their word sequence.
Within a chunk all but the first of equal windows are settled at once, so a passage
in every document costs one row per chunk.

Defined results: null texts stay null; of rows with the same id the one stored first
counts as earlier; texts shorter than a window are left alone; other columns too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cardwise.llm.repeats import Repeated, chunk_of, each_slice, in_chunks, in_order, kept_bytes, repeated_marks, runs_of, slices_of, spans_by_text, window_marks
from cardwise.llm.tables import read_table
from cardwise.llm.textarrays import Texts, covered, names_of, paired

BYTES_PER_MARK = 25


def word_windows(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of word windows, their marks, and the marks once per place."""
    words, text = texts.word_hashes, texts.text_of_word
    if len(words) < width:
        return (np.empty(0, np.uint64),) * 3
    part = max(1, 2 * width // 5)
    marks, places = window_marks(names_of(words, part), text[width - 1:] == text[:len(text) - width + 1], width - part + 1)
    return names_of(words, width), marks, places


def later_windows(chunks: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Starts of windows that occur earlier: ``_row, start, n``, n windows from that word on."""
    hot, blocks = repeated_marks(chunks, lambda texts: word_windows(texts, width)[2], BYTES_PER_MARK, text_col)

    def estimated(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        """Windows estimated repeated: the first of each name in the chunk, and runs of others."""
        repeated, names, texts_, starts = Repeated(answers, blocks), [], [], []
        for texts in slices_of(chunk, text_col):
            own, marks, _ = word_windows(texts, width)
            at, sizes = runs_of(marks)
            keep = repeated(marks[at])
            at, sizes = at[keep], sizes[keep]
            window = np.repeat(at - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            text = texts.text_of_word[window]
            names.append(own[window])
            texts_.append(text + texts.first)
            starts.append(window - texts.word_bounds[text])
        join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
        name, text, start = join(names, np.uint64), join(texts_, np.int64), join(starts, np.int64)
        # Texts in order of id, then of row: what comes first is earlier.
        by_id = pc.sort_indices(pa.table({"id": chunk["id"], "row": chunk["_row"]}), sort_keys=[("id", "ascending"), ("row", "ascending")], null_placement="at_start")
        place_of = np.empty(len(chunk), np.int64)
        place_of[by_id.to_numpy()] = np.arange(len(chunk))
        order = np.lexsort((place_of[text] << 32 | start, name))
        first = np.ones(len(name), bool)
        first[1:] = name[order][1:] != name[order][:-1]
        lead, later = order[first], np.sort(order[~first])
        run = np.flatnonzero(np.concatenate([[True], (np.diff(start[later]) != 1) | (np.diff(text[later]) != 0)])) if len(later) else later
        rows = np.concatenate([text[lead], text[later][run]])
        # Runs are settled; they only need a name of their own.
        spread = paired(chunk["_row"].to_numpy()[text[later][run]].astype(np.uint64), start[later][run].astype(np.uint64))
        return pa.table({
            "name": pa.array(np.concatenate([name[lead], spread]).view(np.int64)), "id": chunk["id"].take(pa.array(rows)), "_row": chunk["_row"].take(pa.array(rows)),
            "start": pa.array(np.concatenate([start[lead], start[later][run]]).astype(np.int32)),
            "n": pa.array(np.concatenate([np.zeros(len(lead), np.int32), np.diff(np.append(run, len(later))).astype(np.int32)]))})

    texts = chunks.select("_chunk", "_row", F.col(id_col).alias("id"), text_col)
    kind = texts.schema["id"].dataType.simpleString()
    windows = (texts.groupBy("_chunk").cogroup(hot.groupBy("_chunk"))
               .applyInArrow(lambda chunk, answers: estimated(in_order(chunk), answers), f"name long, id {kind}, _row long, start int, n int"))
    order = F.row_number().over(Window.partitionBy("name").orderBy("id", "_row", "start"))
    return windows.withColumn("nth", order).where("nth > 1 or n > 0").select("_row", "start", F.greatest("n", F.lit(1)).alias("n"))


def remove_repeated_passages(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text",
                             counts: tuple[str, str] | None = None) -> DataFrame:
    """``docs`` with later repeated passages cut from the text, words with the space after them.

    ``counts`` names two more columns: words before, and words removed.
    """
    chunks = in_chunks(docs.withColumn(text_col, F.col(text_col).cast("string")), text_col)
    later = later_windows(chunks, width, id_col, text_col).withColumn("_chunk", chunk_of())
    fields = [*docs.withColumn(text_col, F.col(text_col).cast("string")).schema, *(T.StructField(c, T.LongType()) for c in counts or ())]

    kept_columns = docs.columns

    def cut(chunk: pa.Table, spans: pa.Table) -> pa.Table:
        chunk, texts_, words, removed = in_order(chunk), [], [], []
        for texts, text, start, n in each_slice(chunk, text_col, spans_by_text(chunk, spans)):
            starts, ends = texts.words
            first = texts.word_bounds[text] + start
            window = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            gone = covered(window, width, len(starts))
            # A removed word goes up to the next word of its text.
            until = ends.copy()
            same = texts.text_of_word[1:] == texts.text_of_word[:-1]
            until[:-1][same] = starts[1:][same]
            steps = np.zeros(len(texts.data) + 1, np.int32)
            np.add.at(steps, starts[gone], 1)
            np.add.at(steps, until[gone], -1)
            texts_.append(kept_bytes(texts, np.cumsum(steps[:-1]) == 0).cast(pa.large_string()))
            words.append(np.diff(texts.word_bounds))
            removed.append(np.bincount(texts.text_of_word[gone], minlength=len(texts)))
        text = pc.if_else(chunk[text_col].is_valid(), pa.chunked_array(texts_, pa.large_string()), None)
        columns = {name: chunk[name] for name in kept_columns} | {text_col: text.cast(pa.string())}
        columns |= dict(zip(counts or (), (pa.array(np.concatenate(c)) for c in (words, removed)), strict=False)) if texts_ else {c: pa.array([], pa.int64()) for c in counts or ()}
        return pa.table(columns)

    return chunks.drop("_size").groupBy("_chunk").cogroup(later.groupBy("_chunk")).applyInArrow(cut, T.StructType(fields))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated 20-word passages: word counts and a digest of the words that stay."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = remove_repeated_passages(docs, counts=("n_words", "n_removed"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
