import os
from collections import defaultdict

import numpy as np

from cardwise.llm.vectorsearch import nearest_neighbours


def brute_force(rows, queries, k=5):
    usable = {i: np.array(v, float) for i, v in rows if v is not None and len(v) == len(rows[0][1]) and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    result = {}
    for q in queries:
        if q in usable:
            score = lambda v, q=q: float(usable[q] @ v / np.sqrt(usable[q] @ usable[q]) / np.sqrt(v @ v))
            result[q] = sorted(((-round(score(v), 9), i) for i, v in usable.items() if i != q))[:k]
    return result


def collected(df):
    got = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        got[r.query_id].append((-round(r.score, 9), r.vec_id))
        assert r.rank == len(got[r.query_id])
    return dict(got)


def test_few_vectors_are_searched_exactly(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(6).tolist()) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(20)] + [(130, [2 * x for x in rows[3][1]])]
    rows += [(200, None), (201, []), (202, [0.0] * 6), (203, [float("nan")] * 6), (204, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (205, [1.0]), (206, [float("inf")] * 6)]
    df = spark.createDataFrame([(i, v, "other") for i, v in rows], "vec_id long, embedding array<double>, rank string")
    queries = [0, 3, 100, 119, 130, 200, 203, 205]
    got = collected(nearest_neighbours(df, df.where(df.vec_id.isin(queries))))
    assert got == brute_force(rows, queries)
    few = df.where("vec_id in (1, 2, 200)")
    assert {q: len(v) for q, v in collected(nearest_neighbours(few, few)).items()} == {1: 1, 2: 1}
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_recall_on_partial_search(spark, sf_mid):
    df = spark.read.parquet(os.path.join(os.path.dirname(sf_mid), "sf0.1", "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    queries = [i for i, _ in rows if i % 50 == 0]
    got = collected(nearest_neighbours(df, df.where("vec_id % 50 = 0"), least=100, block_rows=500))
    expected = brute_force(rows, queries)
    hits = sum(len({i for _, i in got[q]} & {i for _, i in expected[q]}) for q in queries)
    assert hits >= 0.9 * 5 * len(queries)
