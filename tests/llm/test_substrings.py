import hashlib
import os
import random
from collections import Counter

from cardwise.llm.substrings import documents_without_repeated_bytes, remove_repeated_bytes


def by_hand(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(hash(t[k:k + length]) for _, t in texts for k in range(len(t) - length + 1))
    result = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[hash(t[k:k + length])] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        result.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(result, key=str)


def test_overlaps_periods_and_odd_rows(spark):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [some(60), some(45), some(24)]
    rows = [(i, some(rng.randrange(80)) + rng.choice([*shared, ""]) + some(rng.randrange(50)) + rng.choice([*shared, ""])) for i in range(120)]
    rows += [(200, "x" * 900), (201, "xyz" * 40), (202, ""), (203, None), (204, shared[0][:24]), (205, shared[0][3:50]), (None, some(99)), (7, rows[7][1])]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_bytes int").repartition(5)
    got = remove_repeated_bytes(df, length=24).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == by_hand(rows, 24)
    assert remove_repeated_bytes(df.limit(0)).count() == 0


def test_real_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text")
    expected = {r[0]: r[1:] for r in by_hand([tuple(r) for r in docs.collect()], 200)}
    for r in documents_without_repeated_bytes(spark, sf_small).collect():
        n, gone, spans, kept = expected[r.doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (n, gone, spans, hashlib.sha256(kept).hexdigest())
