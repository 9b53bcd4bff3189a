"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is encoded by an agenda of adjacent symbol pairs: the pair whose merged
piece has the best score is merged first (ties: leftmost), its new neighbours
join the agenda, until no pair forms a piece. Characters without a piece become
byte pieces.

No piece of such a vocabulary joins the end of one word with the start of the
next, so a text is cut into words first and each distinct word is merged once
per worker. Every newly merged word is checked against the sentencepiece library,
many words per call.

Defined results: a null text counts as empty; an empty text has no ids and
decodes to the empty text; repeated rows are encoded each by itself; columns of
the input other than the named ones are not read.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.tables import read_table, tokenizer_file

SPACE = "▁"
WORDS = re.compile(r" *[^ ]+| +")
# Parts of a word that are merged apart from each other: letters, signs, single digits, line breaks.
PARTS = re.compile(r"\n| *[^\W\d_²³¹]+| *(?:[^\w \n]|[_²³¹])+| *\d| +")
NO_PAIR = 1 << 62


class PieceEncoder:
    """Encodes texts with one model.

    ``memo_size`` bounds the remembered words. Newly merged word parts are encoded
    by the library as well, all of them unless ``check_every`` is above 1; a difference
    is an error, because it means that the model is not a merge-type one.
    """

    def __init__(self, model_path: str, memo_size: int = 500_000, check_every: int = 1):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = lambda i: lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i)
        self.ids = {lib.id_to_piece(i): i for i in range(lib.vocab_size()) if not special(i)}
        by_score = {s: r for r, s in enumerate(sorted({lib.get_score(i) for i in self.ids.values()}, reverse=True))}
        self.rank = {piece: by_score[lib.get_score(i)] for piece, i in self.ids.items()}
        plain = [piece.replace(SPACE, " ") for piece in self.ids]
        self.parts = next((p for p in (PARTS, WORDS) if all(len(p.findall(x)) == 1 for x in plain)), None)
        if self.parts is None:
            raise ValueError("the vocabulary has pieces that span words")
        # (left id, right id) -> (rank, merged id), both packed into one integer.
        self.pairs = {left << 32 | right: self.rank[piece] << 32 | i
                      for piece, i in self.ids.items() for cut in range(1, len(piece))
                      if (left := self.ids.get(piece[:cut])) is not None and (right := self.ids.get(piece[cut:])) is not None}
        merged = {i & 0xFFFFFFFF: i >> 32 for i in self.pairs.values()}
        scores = Counter(merged.values())
        self.ties = any(scores[r] > 1 and SPACE * 2 not in self.library.id_to_piece(i) for i, r in merged.items())
        self.memo_size, self.check_every = memo_size, check_every
        self.known_words: dict[str, bytes] = {}
        self.known_parts: dict[str, bytes] = {}

    def merge(self, part: str) -> list[int]:
        """Ids of one word part by the agenda of adjacent pairs."""
        if len(part) <= 64 and "  " not in part and not self.ties:
            ids = self._merge_short(part)
            if min(ids) >= 0:
                return ids
        ids = []
        for s in self._merge_long(list(part.replace(" ", SPACE))):
            if s in self.ids:
                ids.append(self.ids[s])
            else:
                ids.extend(self.byte_ids[b] for b in s.encode())
        return ids

    def _merge_short(self, part: str) -> list[int]:
        """The agenda as a plain list of packed pair ranks, quickest for usual words; -1: no piece for a character."""
        pair, own = self.pairs.get, self.ids.get
        symbols = [own(c, -1) for c in part.replace(" ", SPACE)]
        agenda = [pair(x << 32 | y, NO_PAIR) for x, y in zip(symbols, symbols[1:], strict=False)]
        while agenda and (best := min(agenda)) < NO_PAIR:
            i = agenda.index(best)
            symbols[i] = merged = best & 0xFFFFFFFF
            del agenda[i], symbols[i + 1]
            if i:
                agenda[i - 1] = pair(symbols[i - 1] << 32 | merged, NO_PAIR)
            if i < len(agenda):
                agenda[i] = pair(merged << 32 | symbols[i + 1], NO_PAIR)
        return symbols

    def _merge_long(self, symbols: list[str | None]) -> list[str]:
        """The agenda as a heap over linked symbols: long runs stay near-linear."""
        rank, n = self.rank.get, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(r, i) for i in range(n - 1) if (r := rank(symbols[i] + symbols[i + 1])) is not None]
        heapify(agenda)
        while agenda:
            r, i = heappop(agenda)
            j = after[i]
            if symbols[i] is None or j >= n or rank(pair := symbols[i] + symbols[j]) != r:
                continue
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (r := rank(pair + symbols[k])) is not None:
                    heappush(agenda, (r, i))
            if (h := before[i]) >= 0 and (r := rank(symbols[h] + pair)) is not None:
                heappush(agenda, (r, h))
        return [s for s in symbols if s is not None]

    def _remember(self, known: dict[str, bytes], new: dict[str, bytes]) -> None:
        """Words that come early are the frequent ones; when the memo is full, later words are merged anew each time."""
        if len(known) + len(new) <= self.memo_size:
            known.update(new)

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words, made from their parts; a word is named without the one space before it."""
        parts = {w: self.parts.findall(" " + w) for w in words}
        merged = {p: self.merge(p) for p in set().union(*parts.values()).difference(self.known_parts)}
        self._check([p for k, p in enumerate(merged) if k % self.check_every == 0], merged)
        new = {p: array("I", ids).tobytes() for p, ids in merged.items()}
        old = self.known_parts
        learned = {w: b"".join([new[p] if p in new else old[p] for p in own]) for w, own in parts.items()}
        self._remember(self.known_parts, new)
        self._remember(self.known_words, learned)
        return learned

    def _check(self, parts: list[str], merged: dict[str, list[int]]) -> None:
        """Compare with the library: all parts as lines of one text."""
        line_break = self.byte_ids[10]
        expected = self.library.encode("\n" + "\n".join(parts))
        own = [i for p in parts for i in (line_break, *merged[p])]
        if parts and expected[expected.index(line_break):] != own:
            raise ValueError("the sentencepiece library encodes these words otherwise; is this a merge-type model?")

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text."""
        if not text:
            return np.empty(0, np.uint32)
        text = " " + text.replace(SPACE, " ")
        words = [w[1:] for w in WORDS.findall(text)] if "  " in text else text.split(" ")[1:]
        known = self.known_words
        learned = self._learn(new) if (new := set(words).difference(known)) else {}
        return np.frombuffer(b"".join([known[w] if w in known else learned[w] for w in words]), np.uint32)


def encode_texts(df: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``df``: its id and the piece ids of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path)
        for batch in batches:
            ids = [encoder.encode(t.as_py()).astype(np.int32) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["id", "piece_ids"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece_ids array<int>").withColumnRenamed("id", id_col)


def round_trip_digests(df: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text; per row the token count and digests of ids and decoded text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_path)
        decode = encoder.library.decode
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py()).tolist()
                counts.append(len(ids))
                id_digests.append(hashlib.sha256(str(ids)[1:-1].replace(" ", "").encode()).hexdigest())
                text_digests.append(hashlib.sha256((decode(ids) if ids else "").encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def sentencepiece_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents with the 32k merge vocabulary."""
    return round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
