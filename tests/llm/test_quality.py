import os
import re
from collections import Counter

from cardwise.llm.quality import POLICIES, ablation, apply_policy, mask_of, rule_ledger


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(i, i + 3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_of_odd_and_real_texts(spark, sf_small):
    odd = ["", None, " \n\t", "a", "a\n\na\n a", "x y x y x y", "é ü\x0b§ #*$ <b>|", "one two three\r\none two three\r", "w " * 4000, "no\x85break\xa0here\x1cword"]
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text")
    df = docs.union(spark.createDataFrame([(9000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in df.collect()}
    got = rule_ledger(df.selectExpr("doc_id", "text", "1 as n_words")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.doc_id]), r.doc_id
    assert rule_ledger(df.limit(0)).count() == 0


def test_policies_follow_good_and_bad_labels(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    judged = apply_policy(rule_ledger(docs)).join(labels, "doc_id").where("n_words >= 50").groupBy("quality", "kept").count().collect()
    n = {(r.quality, r.kept): r["count"] for r in judged}
    assert n.get((1, True), 0) >= 0.97 * (n.get((1, True), 0) + n.get((1, False), 0))
    assert n.get((0, False), 0) >= 0.9 * (n.get((0, True), 0) + n.get((0, False), 0))


def test_ablation_counts(spark):
    rows = [(0,), (1,), (1,), (3,), (2,), (4,)]
    ledger = spark.createDataFrame(rows, "failed_rules long")
    got = {r.rule: (r.failing, r.removed_alone) for r in ablation(ledger, "base").collect()}
    assert got == {"few_words": (3, 2), "repeated_phrases": (2, 1)}
    assert mask_of(POLICIES["base"]) == 3
