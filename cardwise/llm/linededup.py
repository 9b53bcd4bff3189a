"""Removal of repeated lines by winnowing, in DataFrame operations only.

A window is two neighbouring lines, or one line that has two words with letters or
at least ``long_line`` characters. Shorter lines, such as "}" or "Yes.", say too
little to count alone. Each window selects the smallest of its line hashes as its fingerprint,
so equal windows are certain to share one. Windows whose fingerprint occurs only
once drop out; the others look up the first place of the same window. Every later
place is a match, and matches that touch are extended into runs of lines, which are
deleted. The first place of each window stays.

"First" is by document id, then by place in the text. Blank lines never match by
themselves; they go with a deleted run around them.

Defined results: null texts stay null; repeated rows (same id and text) count as one
document and keep the same lines; a copy under another id loses all its lines and
keeps its row with an empty text; other columns are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwise.llm.tables import read_table, stored

# Per text its lines with a word: number in the text, hash, and whether the line counts alone.
LINES = r"""filter(transform(split(text, '\n'), (x, i) ->
    named_struct('i', i, 'h', xxhash64(x), 'long', length(x) >= {long_line} or x rlike '\\pL\\S*\\s+\\S*\\pL', 'worded', x rlike '\\S')), x -> x.worded)"""
# Windows of a text: fingerprint, name, first and last line.
WINDOWS = """concat(
    transform(filter(lines, x -> x.long), x -> named_struct('mark', x.h, 'name', xxhash64(x.h), 'a', x.i, 'b', x.i)),
    zip_with(slice(lines, 1, greatest(size(lines) - 1, 0)), slice(lines, 2, greatest(size(lines) - 1, 0)),
        (x, y) -> named_struct('mark', least(x.h, y.h), 'name', xxhash64(x.h, y.h), 'a', x.i, 'b', y.i)))"""


def repeated_runs(docs: DataFrame, long_line: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of lines that occur earlier: ``id, digest, runs`` per text, each run with its first and last line number."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    lines = texts.select("id", F.xxhash64("text").alias("digest"), F.expr(LINES.format(long_line=int(long_line))).alias("lines"))
    windows = stored(lines.select("id", "digest", F.explode(F.expr(WINDOWS)).alias("w")).select("id", "digest", "w.*"), "line-windows")
    place = F.struct("id", "digest", "a")
    # One row per task and fingerprint is shuffled, however common a line is. Both lookup tables are stored, so
    # that the joins stand alone after their shuffles and adaptive execution can split a common line's rows.
    repeated = stored(windows.groupBy("mark").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                      .where("low != high").select("mark"), "repeated-marks")
    matched = windows.join(repeated, "mark", "left_semi")
    firsts = stored(matched.groupBy("name").agg(F.min(place).alias("first")), "first-places")
    later = matched.join(firsts, "name").where(place > F.col("first"))
    gone = later.select("id", "digest", F.explode(F.sequence("a", "b")).alias("line")).distinct()
    inside = Window.partitionBy("id", "digest").orderBy("line")
    runs = (gone.withColumn("run", F.col("line") - F.row_number().over(inside)).groupBy("id", "digest", "run")
            .agg(F.min("line").alias("a"), F.max("line").alias("b")))
    return runs.groupBy("id", "digest").agg(F.collect_list(F.struct("a", "b")).alias("runs"))


def remove_repeated_lines(docs: DataFrame, long_line: int = 12, id_col: str = "doc_id", text_col: str = "text",
                          removed_col: str | None = None) -> DataFrame:
    """``docs`` with later repeated runs of lines deleted from the text; ``removed_col`` adds the number of deleted lines."""
    runs = repeated_runs(docs, long_line, id_col, text_col).select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), F.col("runs").alias("_runs"))
    text = F.col(text_col).cast("string")
    joined = docs.join(runs, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_digest")), "left")
    left = F.filter(F.split(text, "\n"), lambda x, i: ~F.exists("_runs", lambda r: i.between(r["a"], r["b"])))
    cleaned = joined.withColumn(text_col, F.when(F.col("_runs").isNull(), text).otherwise(F.array_join(left, "\n")))
    if removed_col:
        count = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["b"] - r["a"] + 1)
        cleaned = cleaned.withColumn(removed_col, F.coalesce(count, F.lit(0)).cast("long"))
    return cleaned.drop("_id", "_digest", "_runs")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with repeated lines removed, and how many lines went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, removed_col="n_removed_lines")
