import re

from pyspark.sql import functions as F

from cardwise.llm.passages import remove_repeated_passages
from cardwise.llm.repeats import chunk_of, in_chunks
from tests.llm.test_passages import by_hand


def test_chunks_are_bounded_by_bytes(spark):
    sizes = [0, 10, 1 << 15, (1 << 15) + 1, 300_000, 1_000_000]
    docs = spark.range(0, 600, 1, 2).withColumn("size", F.element_at(F.array(*map(F.lit, sizes)), (F.col("id") % len(sizes) + 1).cast("int")))
    chunks = in_chunks(docs.select("id", F.when(F.col("size") > 0, F.repeat(F.lit("x"), F.col("size"))).alias("text")))
    assert chunks.where(F.col("_chunk") != chunk_of()).count() == 0 and chunks.select("_row").distinct().count() == 600
    held = chunks.groupBy("_chunk").agg(F.sum("_size").alias("size"), F.count("*").alias("n")).collect()
    assert max(c.size for c in held) <= 64 << 20 and max(c.n for c in held) <= 2048
    # Rows keep their order, whatever the length of their texts.
    assert [r.id for r in chunks.orderBy("_row").select("id").collect()] == list(range(600))


def test_passages_shared_by_short_and_very_long_texts(spark):
    shared = " ".join(f"s{i}" for i in range(30))
    rows = [(i, " ".join(f"{i}w{k}" for k in range(n)) + " " + shared) for i, n in enumerate([5, 20_000, 100, 200_000, 5_000, 0, 40_000])]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), counts=("n", "gone"))
    assert {r.doc_id: (r.n, r.gone, " ".join(re.findall(r"\S+", r.text))) for r in got.collect()} == by_hand(rows, 20)
