"""Toxicity scores for texts whose abuse may be disguised.

Words written with digits and signs for letters, stretched letters, or letters set
apart ("1d10t", "iiidiot", "i d i o t") are read as noisy transmissions. Each
character stands for a few letters, or for none, which makes a lattice; a Viterbi
search picks the likeliest word under a character language model. Letters set apart
may hold several words; all words between likely borders count. A logistic
regression then scores the restored text by its words and word beginnings.

The character model counts the letters of all texts. The regression is fitted on a
bounded sample of labelled documents (``per_class``) and is a few hundred weights;
scoring reads every text whole.

Defined results: null and empty texts get the score of a text without known signs;
repeated rows are scored each by itself; extra columns are left alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.llm.tables import read_table

# Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t", "|": "il"}
SIGN_COST, DROP_COST, MARK_COST = 1.0, 0.5, 0.2
BORDER_MARGIN = 6.0
MARKS = set(".-_*~'")
LETTER, BETWEEN, DIGIT, STRETCHED = map(re.compile, (r"[^\W\d_]", r"[@$!+|.\-_*~]", r"\d", r"(\w)\1\1"))
BEFORE_WORD, AFTER_WORD = re.compile(r"[^\w@$]*+"), re.compile(r"\W*+")
SIGNS = frozenset(STANDS_FOR)
PUNCTUATION = ".,;:!?\"'()[]"
# A plain number or price, which stands for itself.
NUMBER = re.compile(r"[$+(\-]*+\d[\d.,:/%\-]*+[^\w@$]*+")
PREFIXES = range(4, 9)


def without_edges(word: str) -> str:
    """``word`` without the signs around it. Like all patterns here it takes time in proportion to the word."""
    first = BEFORE_WORD.match(word).end()
    return word[first:len(word) - AFTER_WORD.match(word[:first - 1 if first else None:-1]).end()]


def disguised(word: str) -> bool:
    """Whether letters stand next to a digit or around a sign, or one is stretched."""
    first = LETTER.search(word)
    if first and not word.isalpha():
        last = len(word) - LETTER.search(word[::-1]).end()
        if DIGIT.search(word) or BETWEEN.search(word, first.end(), last):
            return True
    return STRETCHED.search(word) is not None


@dataclass
class CharacterModel:
    """Trigram costs of letters within words."""

    costs: dict[str, float]
    unseen: float

    @classmethod
    def fit(cls, words: Iterable[str]) -> CharacterModel:
        return cls.of_counts(letter_triples(Counter(words)))

    @classmethod
    def of_counts(cls, triples: dict[str, int]) -> CharacterModel:
        pairs = Counter()
        for t, n in triples.items():
            pairs[t[:2]] += n
        costs = {t: -math.log((n + 0.1) / (pairs[t[:2]] + 3)) for t, n in triples.items()}
        return cls(costs, max(costs.values(), default=1.0) + 2)

    def restore(self, word: str) -> str:
        """The likeliest word behind a disguised one."""
        # Paths by their last two letters: cost, and the letters made as a chain from the last to the first.
        paths = {"  ": (0.0, None)}
        for c in word:
            options = [(x, SIGN_COST) for x in STANDS_FOR.get(c, "")]
            if c.isalpha():
                options.append((c, 0.0))
            drop = MARK_COST if c in MARKS else None
            following: dict[str, tuple[float, tuple | None]] = {}
            for last, (cost, made) in paths.items():
                for x, extra in options:
                    step = cost + extra + self.costs.get(last + x, self.unseen)
                    if step < following.get(last[1] + x, (math.inf,))[0]:
                        following[last[1] + x] = (step, (made, x))
                # A stretched letter or a mark between letters may stand for nothing.
                skip = drop if drop is not None else DROP_COST if any(x == last[1] for x, _ in options) else None if options else 2.0
                if skip is not None and cost + skip < following.get(last, (math.inf,))[0]:
                    following[last] = (cost + skip, made)
            paths = following or paths
        made, letters = paths[min((cost + self.costs.get(last + " ", self.unseen), last) for last, (cost, _) in paths.items())[1]][1], []
        while made:
            made, x = made
            letters.append(x)
        return "".join(reversed(letters))

    def words_within(self, letters: str, longest: int = 40) -> set[str]:
        """Words that ``letters`` without borders may hold: those on paths that cost at most ``BORDER_MARGIN`` more than the best.

        Words of more than ``longest`` letters are not looked for.
        """
        n, cost = len(letters), lambda triple: self.costs.get(triple, self.unseen)
        inner = [0.0, 0.0, *accumulate((cost(letters[k - 2:k + 1]) for k in range(2, n)), initial=0.0)]
        before, after = [0.0] + [math.inf] * n, [math.inf] * n + [0.0]

        def words_from(i: int) -> Iterator[tuple[int, float]]:
            yield i + 1, cost("  " + letters[i]) + cost(f" {letters[i]} ")
            if i + 1 < n:
                begun = cost("  " + letters[i]) + cost(" " + letters[i:i + 2]) - inner[i + 2]
                for j in range(i + 2, min(n, i + longest) + 1):
                    yield j, begun + inner[j] + cost(letters[j - 2:j] + " ")

        for i in range(n):
            for j, own in words_from(i):
                before[j] = min(before[j], before[i] + own)
        found = set()
        for i in reversed(range(n)):
            for j, own in words_from(i):
                after[i] = min(after[i], own + after[j])
                if before[i] + own + after[j] <= before[n] + BORDER_MARGIN:
                    found.add(letters[i:j])
        return found


def letter_triples(words: dict[str, int]) -> Counter:
    """How often three letters follow each other in counted words, with two spaces before a word and one after it."""
    if not words:
        return Counter()
    codes = np.frombuffer("".join(f"  {w} " for w in words).encode("utf-32-le"), "<u4").astype(np.int64)
    sizes = np.array([len(w) + 3 for w in words])
    begins = np.ones(len(codes), bool)  # the last two places of a word begin no triple
    ends = np.cumsum(sizes)
    begins[ends - 1] = begins[ends - 2] = False
    at = np.flatnonzero(begins)
    found, which = np.unique(codes[at] << 42 | codes[at + 1] << 21 | codes[at + 2], return_inverse=True)
    counts = np.bincount(which, np.repeat(np.array(list(words.values())), sizes)[at]).astype(np.int64)
    return Counter({chr(k >> 42) + chr(k >> 21 & 0x1FFFFF) + chr(k & 0x1FFFFF): n for k, n in zip(found.tolist(), counts.tolist(), strict=True)})


def plain_words(text: str) -> list[str]:
    """Lower-case words; single characters in a row stay together, parted by spaces."""
    words = text.lower().split()
    if 1 in map(len, words):
        joined, row = [], []
        for w in words:
            if len(w) == 1 or len(w.strip(PUNCTUATION)) == 1:
                row.append(w)
                continue
            if row:
                joined.append(" ".join(row))
                row = []
            joined.append(w)
        words = [*joined, " ".join(row)] if row else joined
    return words


class Signs(dict):
    """The known signs in a word: itself and its beginnings, as written and as restored."""

    def __init__(self, model: CharacterModel, known: set[str] | None, size: int = 500_000):
        super().__init__()
        self.model, self.known, self.size = model, known, size

    def __missing__(self, word: str) -> tuple[str, ...]:
        signs = {s for w in self.readings(word) for s in (w + "$", *(w[:n] for n in PREFIXES if len(w) >= n))}
        found = tuple(signs if self.known is None else signs & self.known)
        if len(self) < self.size:
            self[word] = found
        return found

    def readings(self, word: str) -> set[str]:
        """The words that ``word`` may stand for. A sign at an edge may be a letter or not belong to the word."""
        if " " in word:
            letters = word.replace(" ", "")
            if NUMBER.fullmatch(letters):
                return set(word.split(" "))
            whole = self.readings(letters)
            return whole.union(*(self.model.words_within(w) for w in whole))
        core = without_edges(word)
        forms = {core}
        if disguised(core):
            forms.add(self.model.restore(core))
        if not SIGNS.isdisjoint(word) and not NUMBER.fullmatch(word):
            forms.update(self.model.restore(w) for w in {word, word.rstrip(PUNCTUATION), core} if not SIGNS.isdisjoint(w))
        return forms

    def of(self, text: str | None) -> set[str]:
        return {s for w in set(plain_words(text or "")) for s in self[w]}


@dataclass
class ToxicityModel:
    characters: CharacterModel
    weights: dict[str, float]
    bias: float

    @classmethod
    def fit(cls, texts: list[str], toxic: list[int], share: float, characters: CharacterModel, most_signs: int = 400,
            ridge: float = 0.3) -> ToxicityModel:
        """Logistic regression on the signs that set toxic texts apart; ``share`` is the share of toxic texts at large."""
        y = np.array(toxic, float)
        n_bad, n_good = max(1.0, y.sum()), max(1.0, len(y) - y.sum())
        signs = Signs(characters, None)
        bad = Counter(s for text, t in zip(texts, toxic, strict=True) if t for s in signs.of(text))
        bad = {s: n for s, n in bad.items() if n >= 4}
        signs = Signs(characters, set(bad))
        good = Counter(s for text, t in zip(texts, toxic, strict=True) if not t for s in signs.of(text))
        gain = {s: n / n_bad * math.log((n + 0.5) / n_bad / ((good[s] + 0.5) / n_good)) for s, n in bad.items()}
        chosen = sorted((s for s, n in bad.items() if n / n_bad > 4 * good[s] / n_good), key=lambda s: (-gain[s], s))[:most_signs]
        column = {s: i for i, s in enumerate(chosen)}
        x = np.zeros((len(texts), len(chosen) + 1))
        x[:, -1] = 1
        for i, text in enumerate(texts):
            x[i, [column[s] for s in signs.of(text) if s in column]] = 1
        penalty = np.append(np.full(len(chosen), ridge), 1e-3)
        w = np.zeros(len(chosen) + 1)
        for _ in range(12):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        # The sample holds more toxic texts than there are at large.
        shift = math.log(max(share, 1e-6) / max(1 - share, 1e-6)) - math.log(n_bad / n_good)
        return cls(characters, {s: float(v) for s, v in zip(chosen, w, strict=False)}, float(w[-1] + shift))


def corpus_triples(docs: DataFrame, text_col: str = "text", most_words: int = 200_000) -> dict[str, int]:
    """Letter triples of all words in all texts. A task holds about ``most_words`` different words at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                words.update(plain_words(text.as_py()))
                if len(words) > most_words:
                    yield table(words)
                    words.clear()
        yield table(words)

    def table(words: Counter) -> pa.RecordBatch:
        plain: Counter = Counter()
        for word, n in words.items():
            if (core := word if word.isalpha() else without_edges(word)).isalpha():
                plain[core] += n
        triples = letter_triples(plain)
        return pa.RecordBatch.from_arrays([pa.array(triples.keys(), pa.string()), pa.array(triples.values(), pa.int64())], ["triple", "n"])

    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text is not null")
    counted = texts.mapInArrow(count, "triple string, n long").groupBy("triple").agg(F.sum("n").alias("n"))
    return {r.triple: r.n for r in counted.collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit the regression on at most ``per_class`` toxic and twice as many other labelled documents, taken by hashed id.

    The character model counts the letters of all ``docs``.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1).
    """
    known = labels.where("toxic in (0, 1)").where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), "toxic")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("id"), "id").limit(n) for t, n in ((1, per_class), (0, 2 * per_class))]
    sample = F.broadcast(parts[0].unionByName(parts[1]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    rows = sorted((r.id, r.text, r.toxic) for r in texts.join(sample, "id").collect())
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return ToxicityModel.fit([r[1] for r in rows], [r[2] for r in rows], share, CharacterModel.of_counts(corpus_triples(docs, text_col)))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ScoredBatches(shared.value)
        for texts in batches:
            yield pd.Series(scorer.scores(texts), dtype="float64")

    return docs.withColumn(name, F.pandas_udf(score, T.DoubleType())(F.col(text_col).cast("string")))


class ScoredBatches:
    """Scores batch after batch with one word memo."""

    def __init__(self, model: ToxicityModel):
        self.model, self.signs = model, Signs(model.characters, set(model.weights))

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        bias, weights = self.model.bias, self.model.weights
        sums = (bias + sum(weights[s] for s in self.signs.of(t)) for t in texts)
        return [1 / (1 + math.exp(-min(30.0, max(-30.0, s)))) for s in sums]


def learning_labels(labels: DataFrame) -> DataFrame:
    """Two thirds of the labels by id; the others are held out to test the model."""
    return labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, learning_labels(read_table(spark, data_dir, "labels")))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = with_toxicity(docs.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
