import hashlib
import os
import random
import re

from cardwise.llm.passages import documents_without_repeated_passages, remove_repeated_passages


def by_hand(rows, width):
    seen, result = set(), {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            if window in seen:
                gone |= set(range(k, k + width))
            seen.add(window)
        result[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return result


def test_shared_passages_periods_and_odd_rows(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("ab cd ef é gh ij kl mn op q".split())
    shared = [" ".join(word() for _ in range(30)) for _ in range(4)]
    rows = [(i, "\n".join(" ".join(word() for _ in range(rng.randrange(40))) + " " + rng.choice([*shared, ""]) for _ in range(3))) for i in range(150)]
    rows += [(200, "x " * 300), (201, "x y z " * 20), (202, ""), (203, None), (204, " \n "), (205, "q" * 5000), (None, shared[0]), (206, rows[0][1]), (207, rows[0][1])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, start string").repartition(6)
    got = remove_repeated_passages(df, width=8, counts=("n", "gone"))
    assert got.columns == ["doc_id", "text", "start", "n", "gone"]
    found = {r.doc_id: (r.n, r.gone, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in got.collect()}
    assert found == by_hand(rows, 8)
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_repeated_rows_keep_the_first(spark):
    text = " ".join(f"w{i}" for i in range(40))
    df = spark.createDataFrame([(1, text)] * 3, "doc_id long, text string")
    assert sorted(r.text for r in remove_repeated_passages(df).collect()) == ["", "", text]


def test_real_documents(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "text")
    expected = by_hand([tuple(r) for r in docs.collect()], 20)
    for r in documents_without_repeated_passages(spark, sf_mid).collect():
        n, gone, kept = expected[r.doc_id]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (n, gone, hashlib.sha256(kept.encode()).hexdigest())
