"""From raw documents to packed training sequences.

Toxic documents go first, so that no later step learns from them. Repeated lines go
before near-duplicates are compared, because shared boilerplate makes different
documents look alike. Passages that several of the remaining documents share go
last, and what is left is tokenized and packed; the result holds the token ids.

Every stage works on all that its predecessor kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.linededup import remove_repeated_lines
from cardwise.llm.packing import pack_documents
from cardwise.llm.passages import remove_repeated_passages
from cardwise.llm.simhash import one_per_component
from cardwise.llm.tables import read_table, stored, tokenizer_file
from cardwise.llm.toxicity import fit_toxicity, learning_labels, with_toxicity

TOXIC = 0.7


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the length column in line with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_toxicity(docs, learning_labels(read_table(spark, sf_dir, "labels")))
    return with_toxicity(docs, model, name="_toxicity").where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured(remove_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_per_component(docs, shingle_words=3, max_distance=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _measured(remove_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
