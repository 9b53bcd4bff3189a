import os
import zlib
from collections import defaultdict

from cardwise.llm.sharding import kd_shards


def loads(rows):
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    return {s: sum(r.size for r in own) for s, own in by_shard.items()}


def test_shards_are_near_equal_and_whole(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    got = kd_shards(docs, 7).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    for r in got:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    size = loads(got)
    mean = sum(size.values()) / 7
    assert set(size) == set(range(7))
    assert max(size.values()) < 1.1 * mean and min(size.values()) > 0.9 * mean


def test_one_source_with_most_rows_nulls_and_repeats(spark):
    rows = [(i, "w" * 20, "en", "hot" if i % 3 else None, 1) for i in range(3000)] + [(1, "w" * 20, "en", "hot", 1), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int")
    got = kd_shards(df, 5).collect()
    assert len(got) == len(rows)
    size = loads(got)
    assert max(size.values()) < 1.02 * min(size.values()) + 200
    assert kd_shards(df.limit(0), 5).count() == 0
    assert len(kd_shards(df.limit(2), 5).collect()) == 2
