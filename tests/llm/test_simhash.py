import os
import random

import numpy as np
import pytest
import xxhash

from cardwise.llm.simhash import fingerprint, fingerprint_links, near_duplicate_components, one_per_component
from tests.llm.test_components import roots_by_hand


def plain_fingerprint(text, width=3):
    words = [w for w in text.encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))).split()]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(fps):
    links = [(i, j) for i in fps for j in fps if i < j and (fps[i] ^ fps[j]).bit_count() <= 3]
    return {i: i for i in fps} | roots_by_hand(links)


@pytest.mark.parametrize("text", ["", "  \n", "One", "two WORDS", "a b c", "É A é a x y z É", "w " * 500])
def test_fingerprint(text):
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_links_lose_no_component(spark):
    rng = random.Random(5)
    fps = [rng.getrandbits(64) for _ in range(60)]
    for base in list(fps):
        fps.append(base ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4]))))
    dense = rng.getrandbits(64)
    fps += [dense ^ (1 << i) ^ (1 << j) for i in range(20) for j in range(20, 34)]
    fps = sorted({int(np.array(f, np.uint64).view(np.int64)) for f in fps})
    expected = components_by_hand({f: f & (1 << 64) - 1 for f in fps})
    links = fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long")).collect()
    assert len(links) < 20 * len(fps)
    got = {f: f for f in fps} | roots_by_hand([(r.a, r.b) for r in links])
    groups = lambda roots: {frozenset(x for x in fps if roots[x] == r) for r in set(roots.values())}
    assert groups(got) == groups(expected)


def test_real_and_odd_rows(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(9001, None), (9002, ""), (9003, " \n"), (9004, "x y"), (9004, "x y")], "doc_id long, text string")
    both = docs.union(odd)
    texts = {r.doc_id: r.text or "" for r in both.collect()}
    fps = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = components_by_hand(fps)
    got = near_duplicate_components(both.selectExpr("doc_id", "text", "'other' as fp")).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert r.fingerprint == f"{fps[r.doc_id]:016x}"
        assert r.component_id == expected[r.doc_id]
    assert near_duplicate_components(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(3, text), (2, text), (2, text), (5, "other words here"), (None, "no id at all"), (5, "same id but another text"), (7, None), (8, "")]
    df = spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, component_id int")
    got = one_per_component(df)
    assert got.columns == df.columns
    kept = sorted((str(r.doc_id), r.text or "") for r in got.collect())
    assert kept == sorted([("2", text), ("5", rows[3][1]), ("None", rows[4][1]), ("5", rows[5][1]), ("7", "")])
