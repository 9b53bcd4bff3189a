import random

import pytest

from cardwise.llm import minhash
from cardwise.llm.minhash import least_matches, near_duplicate_groups

WORDS = [f"w{k}" for k in range(4000)]


def plain_groups(rows, words, percent):
    """All pairs of shingle sets."""
    sets = {}
    for i, text in rows:
        own = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets[i] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    low = {i: i for i in sets}

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                low[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def edited(rng, words, share):
    return [rng.choice(WORDS) if rng.random() < share else w for w in words]


@pytest.fixture(scope="module")
def rows():
    """Families of copies with more and more edits, under a passage that all texts hold."""
    rng = random.Random(4)
    notice = rng.sample(WORDS, 30)
    texts = [None, "", " \t\n", "one", "One", "one two three", "one two three four", "one two three  four", "É É", "é é", "Á b c d", "á b c d"]
    for _ in range(12):
        base = rng.choices(WORDS, k=rng.randrange(5, 150))
        texts += [" ".join(notice * rng.randrange(2) + edited(rng, base, rng.choice([0, 0.01, 0.03, 0.06]))) for _ in range(rng.randrange(1, 30))]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [2048, 20])
def test_equals_comparing_all(spark, monkeypatch, rows, block):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", block)
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n long").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(frame, words=4).collect()}
    assert found == plain_groups(rows, 4, 80)


def test_no_rows_and_repeated_rows(spark):
    frame = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (7, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_groups(frame).collect())) == [(5, 1, 5), (5, 1, 5), (7, 0, 7)]
    assert near_duplicate_groups(frame.where("false")).count() == 0


def test_fewer_matches_are_asked_than_links_have():
    assert [least_matches(m, 0.8) for m in (1, 20, 32, 64)] == [1, 5, 12, 33]
    assert least_matches(32, 1.0) == 32
