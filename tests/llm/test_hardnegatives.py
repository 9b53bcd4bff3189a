import math
import random

import numpy as np
import pytest

from cardwise.llm.hardnegatives import Coder, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def plain_negatives(rows, positives=5, negatives=3):
    """All rows compared with every anchor."""
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][0], whole[b][0], strict=True))
    found = []
    for a in (i for i in whole if i % 10 == 0):
        ranked = sorted((-score(a, i), i) for i in whole if i != a)
        for s, p in [(-s, i) for s, i in ranked if whole[i][1] == whole[a][1]][:positives]:
            hard = [(i, -t) for t, i in ranked if whole[i][1] != whole[a][1] and 50 * s <= -100 * t <= 95 * s]
            found += [(a, p, k + 1, i, s, t) for k, (i, t) in enumerate(hard[:negatives])]
    return sorted(found)


@pytest.mark.parametrize(("dimension", "levels"), [(3, "few"), (70, "many")])
def test_equals_comparing_all(spark, dimension, levels):
    rng = random.Random(dimension)
    # Few different components give many equal scores.
    draw = (lambda: rng.choice([-1.0, 0.0, 0.5, 1.0])) if levels == "few" else (lambda: rng.gauss(0.2, 1))
    rows = [(i, [draw() for _ in range(dimension)], rng.choice([1, 1, 1, 2, 3])) for i in range(230)]
    rows += [(500 + i, rows[i][1], 2) for i in range(20)]
    odd = [(900, None, 1), (910, [1.0], 1), (920, [None] * dimension, 1), (930, [math.inf] * dimension, 1), (940, [1.0] * dimension, None), (950, [], 2)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:3]], SCHEMA)
    found = mine_hard_negatives(frame, "id % 10 = 0", block_rows=64, block_anchors=8)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_no_rows_and_no_partners(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, "x"), (1, [1.0, 2.0], 2, "x")], SCHEMA)
    assert mine_hard_negatives(one, "id = 0").count() == 0
    assert mine_hard_negatives(one.where("false"), "id = 0").columns == mine_hard_negatives(one, "id = 7").columns


@pytest.mark.parametrize("dimension", [1, 64, 100])
def test_intervals_hold_every_score(dimension):
    rng = np.random.default_rng(1)
    rows = np.concatenate([rng.integers(-400, 400, (300, dimension)), np.zeros((1, dimension), int), rng.integers(-2, 2, (50, dimension)) * (1 << 26)])
    coder = Coder(dimension)
    codes = coder.encode(rows.astype(float))
    for query in rows[::25]:
        steps, exact = coder.intervals(query.astype(float), *codes), rows.astype(object) @ query.astype(object)
        for _ in range(coder.levels):
            lower, upper = next(steps)
            assert (lower <= exact).all() and (exact <= upper).all()
