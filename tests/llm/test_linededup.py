import os
import re

from cardwise.llm.linededup import remove_repeated_lines


def by_hand(rows, long_line):
    """Scan all windows in order of id and place; those seen before mark their lines."""
    seen, out = {}, []
    texts = {}
    for i, text in sorted({r[:2] for r in rows if r[1] is not None}):
        lines = text.split("\n")
        worded = [k for k, x in enumerate(lines) if x.split()]
        windows = [(k, k) for k in worded if len(lines[k]) >= long_line or re.search(r"[^\W\d_]\S*\s+\S*[^\W\d_]", lines[k])] + list(zip(worded, worded[1:]))
        gone = set()
        for a, b in sorted(windows):
            name = (lines[a],) if a == b else (lines[a], lines[b])
            if name in seen:
                gone |= set(range(a, b + 1))
            seen.setdefault(name, (i, a))
        texts[i, text] = "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone)
    for i, text, *_ in rows:
        out.append((i, *texts.get((i, text), (None, 0))))
    return sorted(out, key=str)


def test_runs_by_hand(spark):
    common = "a very common line that is long enough to count"
    rows = [(1, f"one\ntwo\nthree\n{common}"), (2, f"{common}\n\nnine"), (3, "zero\ntwo\nthree\nfour"), (4, "two\nother\nthree"),
            (5, "again\nagain\nagain\nagain"), (6, f"one\ntwo\n \nthree\n{common}"), (7, ""), (8, None), (9, "\n\n"), (10, "x"), (11, "x")]
    rows += [(20 + i, f"{common}\nown {i}") for i in range(200)] + [(1, rows[0][1])]
    df = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id long, text string, runs string, id int").repartition(5)
    got = remove_repeated_lines(df, removed_col="n")
    assert got.columns == ["doc_id", "text", "runs", "id", "n"]
    assert sorted(((r.doc_id, r.text, r.n) for r in got.collect()), key=str) == by_hand(rows, 12)
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_real_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    got = remove_repeated_lines(docs, removed_col="n")
    assert sorted(((r.doc_id, r.text, r.n) for r in got.collect()), key=str) == by_hand(rows, 12)


def test_short_lines_between_others(spark):
    rows = [(i, f"own {i} a\n{line}\nown {i} b") for i, line in enumerate(["All rights reserved.", "And so.", "}", "Chapter 2"] * 2)]
    got = {r.doc_id: r.text.split("\n")[1:-1] for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(4, 8)] == [[], [], ["}"], ["Chapter 2"]]
