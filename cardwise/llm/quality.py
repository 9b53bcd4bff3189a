"""Quality rules over documents as a ledger of bit masks.

Every rule is evaluated once per document. The ledger keeps the measurements and
one integer whose bit k is set when rule k fails. A policy is a versioned set of
rules, so applying another version, or asking what a rule removes alone, is bit
arithmetic on the ledger and reads no text again.

Defined results: a null text counts as empty and fails the length rule; repeated
rows are judged each by itself; columns other than the named ones are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.tables import read_table
from cardwise.llm.textarrays import Texts, covered, paired, text_slices

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_letters", "n_capitals", "n_bare_words", "n_top_word")

# Rule k sets bit k when its condition holds. The order is fixed: new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "10 * n_capitals > 3 * n_letters",
    "bare_signs": "10 * n_bare_words > 2 * n_words",
    "one_word_text": "10 * n_top_word > 3 * n_words",
}
BASE_RULES = ("few_words", "repeated_phrases")
# Policy versions: the rules that remove a document.
POLICIES = {
    "base": BASE_RULES,
    "v1": (*BASE_RULES, "word_length", "symbols", "repeated_lines"),
    "v2": tuple(RULES),
}

SYMBOLS, CAPITALS, LETTERS, CONTINUED = (np.zeros(256, bool) for _ in range(4))
SYMBOLS[list(b"#*$%&|<>")] = True
CAPITALS[65:91] = True
LETTERS[65:91] = LETTERS[97:123] = True
CONTINUED[0x80:0xC0] = True


def mask_of(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(r) for r in rules)


def _repeats(text: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For names within texts: the sort order, group starts in it, and group sizes."""
    keys = paired(text.astype(np.uint64), names)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return order, starts, np.diff(np.append(starts, len(keys)))


def measure(texts: Texts) -> np.ndarray:
    """One row of ``MEASURES`` per text."""
    n, (starts, ends), text = len(texts), texts.words, texts.text_of_word
    word_byte = ~texts.space
    # Lines: cut at line feeds and text ends; only lines with a word count.
    breaks = np.flatnonzero(texts.data == 10)
    line_starts = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(texts.data)]
    line_ends = np.append(line_starts[1:], len(texts.data))[:len(line_starts)]
    line_ends = line_ends - (texts.data[line_ends - 1] == 10)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    text_of_line = np.searchsorted(texts.bounds, line_starts, side="right") - 1
    order, firsts, _ = _repeats(text_of_line, texts.hashes(line_starts, line_ends))
    n_lines = np.bincount(text_of_line, minlength=n)
    distinct_lines = np.bincount(text_of_line[order[firsts]], minlength=n)
    # Words in three-word windows that occur twice or more in their text.
    names = texts.word_hashes
    window = np.flatnonzero(text[2:] == text[:-2]) if len(text) > 2 else np.empty(0, np.int64)
    order, firsts, sizes = _repeats(text[window], paired(paired(names[window], names[window + 1]), names[window + 2]))
    repeated = np.sort(window[order[np.repeat(sizes > 1, sizes)]])
    n_repeat = np.bincount(text[covered(repeated, 3, len(text))], minlength=n)
    order, firsts, sizes = _repeats(text, names)
    top = np.zeros(n, np.int64)
    np.maximum.at(top, text[order[firsts]], sizes)
    # Words without an ASCII letter or a byte of a longer character.
    lettered = np.concatenate([[0], np.cumsum(LETTERS[texts.data] | (texts.data >= 0x80))])
    bare = np.bincount(text[lettered[ends] == lettered[starts]], minlength=n)
    return np.stack([np.diff(texts.word_bounds), texts.count(word_byte & ~CONTINUED[texts.data]), texts.count(SYMBOLS[texts.data]),
                     n_lines - distinct_lines, n_repeat, n_lines, texts.count(LETTERS[texts.data]), texts.count(CAPITALS[texts.data]), bare, top], axis=1)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its measurements and ``failed_rules``, one bit per rule."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(texts) for texts in text_slices(batch.column(1))]
            table = np.concatenate(parts) if parts else np.empty((0, len(MEASURES)), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in table.astype(np.int64).T)], ["id", *MEASURES])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{m} long" for m in MEASURES)
    bits = " + ".join(f"if({rule}, {1 << k}, 0)" for k, rule in enumerate(RULES.values()))
    return rows.mapInArrow(run, schema).withColumn("failed_rules", F.expr(f"cast({bits} as long)")).withColumnRenamed("id", id_col)


def apply_policy(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """Add ``kept``: whether no rule of the policy fails."""
    return ledger.withColumn("kept", F.col("failed_rules").bitwiseAND(F.lit(mask_of(POLICIES[policy]))) == 0)


def ablation(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes."""
    mask = mask_of(POLICIES[policy])
    masks = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed")).count()
    rules = [(r, 1 << k) for k, r in enumerate(RULES) if mask >> k & 1]
    each = masks.select("failed", "count", F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(b).cast("long").alias("bit")) for r, b in rules))).alias("r"))
    return each.groupBy("r.rule").agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
                                      F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("removed_alone"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents under the newest policy, with the verdict of the base rules beside it."""
    ledger = apply_policy(rule_ledger(read_table(spark, data_dir, "documents")))
    return ledger.select("doc_id", *MEASURES[:5], (F.col("failed_rules").bitwiseAND(F.lit(mask_of(BASE_RULES))) != 0).alias("base_failed"),
                         "kept", "failed_rules")
