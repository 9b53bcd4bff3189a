import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwise.llm.sentencepiece_bpe import PieceEncoder, encode_texts, round_trip_digests
from cardwise.llm.tables import tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")
# Made-up texts with odd white space, control signs, rare letters and marks that look like special pieces.
ODD = ["", " ", "   ", "\n", "\n\n x", " a  b ", "a\tb\x00c", "▁x ▁", "é́ ﬁ", "<s> </s> <0x41> <unk>",
       "\r\n x", "snake_case __init__ a_{1}", "日本 語\U0001f600", "1234 5 67.8", "Das Größte, schon!", "x" * 3000, "ab " * 2000]


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(MODEL, memo_size=50)


def test_agenda_alone_equals_library(encoder):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in filter(None, ODD):
        own = [i for part in encoder.parts.findall(" " + text.replace("▁", " ")) for i in encoder.merge(part)]
        assert own == library.encode(text), text


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_any_text_equals_library(text):
    assert PROPERTY_ENCODER.encode(text).tolist() == PROPERTY_ENCODER.library.encode(text)


PROPERTY_ENCODER = PieceEncoder(MODEL, check_every=1)


@pytest.mark.parametrize("part", [" wrong", "\n", " words"])
def test_any_wrong_part_is_noticed(part):
    class Faulty(PieceEncoder):
        def merge(self, own):
            return [7, 7] if own == part else super().merge(own)

    with pytest.raises(ValueError, match="encodes these words otherwise"):
        Faulty(MODEL).encode("one of many\n words is wrong here, the others are right")


def test_rows_nulls_repeats_and_empty_table(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = [(i, t, "kept out") for i, t in enumerate(ODD)] + [(1, " ", "twice"), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = round_trip_digests(df, MODEL).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(ODD):
        ids = library.encode(text)
        assert by_id[i].n_tokens == len(ids)
        assert by_id[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert by_id[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert by_id[None].n_tokens == 0
    assert {r.doc_id: r.piece_ids for r in encode_texts(df, MODEL).collect()}[5] == library.encode(ODD[5])
    assert round_trip_digests(df.limit(0), MODEL).count() == 0


def test_real_documents_equal_library(spark, sf_small):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    for r in encode_texts(docs, MODEL).collect():
        assert r.piece_ids == library.encode(texts[r.doc_id] or "")
