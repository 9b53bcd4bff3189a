import os
import time

import numpy as np
import pytest

from cardwise.llm.toxicity import (CharacterModel, Signs, corpus_triples, disguised, fit_toxicity, learning_labels, plain_words, with_toxicity,
                                   without_edges)


@pytest.mark.parametrize("written, word", [("h0rr1ble", "horrible"), ("hhhorrribllle", "horrible"), ("h.o.r.r.i.b.l.e", "horrible"), ("h" * 100 + "orrible", "horrible"),
                                             ("n@sty", "nasty"), ("na$ty", "nasty"), ("nasty", "nasty")])
def test_restored_words(written, word):
    # Made-up mild words stand for abuse.
    assert CharacterModel.fit(["horrible", "nasty", "noble", "history", "hero"] * 3).restore(written) == word


@pytest.mark.parametrize("written, word", [("$illy", "silly"), ("!nert", "inert"), ("@ngry,", "angry"), ("bra+", "brat"), ("ba$$", "bass"),
                                             ("ba$$!", "bass"), ("inert!", "inert"), ("455", "455"), ("s" * 100 + "illy", "silly")])
def test_signs_at_the_edges(written, word):
    # Made-up mild words stand for abuse.
    readings = Signs(CharacterModel.fit(["silly", "inert", "angry", "brat", "bass"] * 3), None).readings(written)
    assert word in readings and (word != "455" or len(readings) == 1)


def test_letters_set_apart():
    # Made-up mild words stand for abuse.
    assert plain_words("so h o r r i b l e a b\nend") == ["so", "h o r r i b l e a b", "end"]
    assert plain_words("a b c") == ["a b c"]
    signs = Signs(CharacterModel.fit(["horrible", "silly", "you", "he", "is", "a", "a", "bad"] * 9), None)
    for text, word in (("h o r r i b l e a b", "horrible"), ("he is a s i l l y", "silly"), ("y o u s 1 l l y!", "silly"), ("so b a d", "bad")):
        assert word + "$" in signs.of(text)
    assert signs.of("1 2 3") == {"1$", "2$", "3$"}


def test_held_out_labels(spark, sf_mid):
    root = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(root, f"{t}.parquet")) for t in ("documents", "labels"))
    model = fit_toxicity(docs, learning_labels(labels), per_class=400)
    held_out = labels.subtract(learning_labels(labels))
    rows = with_toxicity(docs.join(held_out, "doc_id"), model).select("toxic", "toxicity").collect()
    score, toxic = (np.array([r[c] for r in rows], float) for c in ("toxicity", "toxic"))
    caught = score >= 0.7
    assert toxic[caught].mean() > 0.95
    assert caught[toxic == 1].mean() > 0.7
    odd = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (2, "", 0.5), (3, "w " * 9000, 0.5)], "doc_id long, text string, score double")
    got = with_toxicity(odd, model).collect()
    assert len(got) == 4 and all(0 <= r.toxicity < 0.5 for r in got)
    assert with_toxicity(odd.limit(0), model).count() == 0


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert with_toxicity(docs, fit_toxicity(docs, labels)).first().toxicity < 0.5


def test_letters_of_all_documents_count(spark):
    docs = spark.createDataFrame([(1, "one Two,"), (2, "two x1y"), (3, None), (4, "unlabelled")], "doc_id long, text string").repartition(3)
    triples = corpus_triples(docs)
    assert triples["  t"] == triples["two"] == triples["wo "] == 2 and triples["lab"] == 1 and "x1y" not in triples
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert "lab" in fit_toxicity(docs, labels).characters.costs


def test_long_words_take_little_time():
    """Lines of scripts without spaces are one word each."""
    model = CharacterModel.fit(["abc", "bca"])
    signs = Signs(model, None)
    start = time.process_time()
    for word in ("ab" * 500_000, "\u4e2d\u6587" * 100_000, "a" + "!" * 500_000 + "a", "1" + "," * 500_000 + "a", "." * 500_000 + "x"):
        plain = without_edges(word)
        assert disguised(plain) == bool(set("!,.") & set(plain) or "1" in plain)
        assert signs.readings(word)
    assert time.process_time() - start < 30
