import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardwise.llm.packing import SpacedTexts, WordTokenizer, best_fit, pack_documents, plan_sequences
from cardwise.llm.tables import tokenizer_file
from cardwise.llm.textarrays import text_slices

PATH = tokenizer_file("word_bpe_49k.json")
# Made-up texts with marks, rare white space and strings that look like special tokens.
ODD = ["", " \n ", "It's 2 o'clock!!! don't", "éá. é", "Größe; ΣΑΣ. x y\x1cz", "a<|endoftext|>b <|startoftext|>", "́ ²x.", "word " * 5000, "İstanbul, ok.",
       "<|ENDOFTEXT|> A<|endoftext|> HE'LL 'Tis ROCK' n' 's S'S 3rd \x0b a\x0cb c\td\r\n E=MC2 (X) x--Y..."]


def check_layout(rows, capacity):
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def same_as_library(texts, memo_size=500_000):
    library, own = Tokenizer.from_file(PATH), WordTokenizer(PATH, memo_size)
    expected = library.encode_batch(texts, add_special_tokens=False)
    for part in text_slices(pa.array(texts), 1 << 10):
        ids, bounds = own.encode(SpacedTexts(part), 7)
        for k in range(len(part)):
            text = texts[part.first + k]
            assert ids[bounds[k]:bounds[k + 1]].tolist() == [*expected[part.first + k].ids, 7], ascii(text)


@pytest.mark.parametrize("memo_size", [3, 500_000])
def test_memo_equals_library(memo_size):
    same_as_library(ODD * 3, memo_size)


def test_every_letter_before_signs():
    """Some letters are normalised to a letter and a mark, which the vocabulary keeps with the signs."""
    letters = [chr(c) for c in range(0x80, 0x20000) if chr(c).isalpha() and not 0x3400 <= c < 0xD7A4]
    same_as_library([f"{c}, x{c}=! {c}x." for c in letters] + ["\u0924\u0930\u092b\u093c, \u0924\u0930\u095e,", "\u0130="])


def test_pieces_hold_all_tokens(spark):
    rows = [(i, t, "other") for i, t in enumerate(ODD)] + [(None, None, None), (3, ODD[3], "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    got = pack_documents(df, PATH, capacity=64, with_ids=True).collect()
    check_layout(got, 64)
    library = Tokenizer.from_file(PATH)
    docs = defaultdict(list)
    for r in got:
        docs[r.doc_id].append(r)
        assert r.length == len(r.ids) <= 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in enumerate(ODD):
        if i != 3:
            pieces = sorted(docs[i], key=lambda r: r.piece)
            assert [r.start for r in pieces] == [64 * k for k in range(len(pieces))]
            assert [t for r in pieces for t in r.ids] == [*library.encode(text, add_special_tokens=False).ids, 0]
    assert len(docs[3]) == 2 and [r.ids for r in docs[None]] == [[0]]
    assert pack_documents(df.limit(0), PATH, capacity=64).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_every_piece_and_few_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(4 + seed / 2, 1, 20_000).astype(int), 1, 512)
    counts = np.bincount(lengths, minlength=513)
    plan = plan_sequences(counts)
    used = np.zeros(513, int)
    for size, runs in plan:
        assert sum(n * times for n, times in runs) <= 512
        for n, times in runs:
            used[n] += size * times
    assert (used == counts).all()
    assert sum(size for size, _ in plan) <= 1.01 * max(lengths.sum() / 512, (lengths > 256).sum()) + 1


def test_best_fit_small_case():
    counts = np.zeros(11, int)
    counts[[7, 6, 4, 3]] = 1
    assert sum(size for size, _ in best_fit(counts)) == 2


def test_real_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    got = pack_documents(docs, PATH).collect()
    assert {r.doc_id for r in got} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert check_layout(got, 2048) <= 1.02 * sum(r.length for r in got) / 2048 + 1
