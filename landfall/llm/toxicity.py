"""Toxicity scores from subword-bag embeddings.

A word is the bag of its character n-grams. Their embeddings are averaged and go
through a linear softmax; embeddings and softmax are trained together. Misspelt and
inflected forms share n-grams with known words, so they are caught without having
been seen. An average over a whole document would bury one insult in thousands of
words. Labels stand for documents, though, so in training a document counts as toxic
if any of its words is (their odds are combined), and its score is that of its most
toxic word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import WORD_BYTES, double, map_texts, text_bytes

BUCKETS = 1 << 18
GRAMS = (3, 4, 5, 6)
SIZE = 8  # numbers in an embedding
SAMPLE = 3000  # training documents of each class
ROUNDS = 120


def words_of(text: bytes) -> set[bytes]:
    return set(text.translate(WORD_BYTES).split())


def grams_of(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the words (with marked ends), and the word of each."""
    text = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), size)
    buckets, owners = [], []
    for n in GRAMS:
        code = np.zeros(max(0, len(text) - n + 1), np.uint64)
        for i in range(n):
            code = (code ^ text[i : len(code) + i]) * np.uint64(0x100000001B3)
        inside = np.flatnonzero(word[: len(code)] == word[n - 1 :][: len(code)])
        buckets.append((code[inside] ^ code[inside] >> np.uint64(29)) % np.uint64(BUCKETS))
        owners.append(word[inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


@dataclass
class Toxicity:
    """The trained model: for each n-gram what its embedding adds to the log-odds of
    the softmax, and their constant part."""

    odds: np.ndarray
    constant: float

    def words(self, words: list[bytes]) -> np.ndarray:
        """Log-odds of each word."""
        gram, word = grams_of(words)
        n = np.maximum(np.bincount(word, minlength=len(words)), 1)
        return np.bincount(word, self.odds[gram], len(words)) / n + self.constant


def train(texts: list[bytes], toxic: list[int], seed: int = 1) -> Toxicity:
    """Embeddings and softmax fitted to labelled documents by gradient descent (Adam)."""
    own = [words_of(t) for t in texts]
    words = sorted(set().union(*own)) or [b""]
    number = {w: i for i, w in enumerate(words)}
    doc = np.repeat(np.arange(len(own)), [len(x) for x in own])
    has = np.fromiter((number[w] for x in own for w in sorted(x)), np.int64, len(doc))
    used, gram = np.unique((found := grams_of(words))[0], return_inverse=True)
    word = found[1]
    n = np.maximum(np.bincount(word, minlength=len(words)), 1)
    positive = np.array(toxic) == 1
    rng = np.random.default_rng(seed)
    vectors, softmax, constant = rng.normal(0, 0.1, (len(used), SIZE)), rng.normal(0, 1, SIZE), np.array([-6.0])
    steps = [(np.zeros_like(x), np.zeros_like(x)) for x in (vectors, softmax, constant)]
    for r in range(1, ROUNDS + 1):
        odds = np.bincount(word, (vectors @ softmax)[gram], len(words)) / n + constant[0]
        share = 1 / (1 + np.exp(-odds))
        none = np.bincount(doc, np.logaddexp(0, odds)[has], len(own))  # -log of the odds that no word is toxic
        slope = np.where(positive, -1 / np.expm1(np.clip(none, 1e-4, 50)), 1.0) / max(len(own), 1)
        by_word = np.bincount(has, slope[doc], len(words)) * share
        by_gram = np.bincount(gram, (by_word / n)[word], len(used))
        slopes = (np.outer(by_gram, softmax) + 1e-7 * vectors, by_gram @ vectors + 1e-4 * softmax, by_word.sum()[None])
        for value, grad, (mean, square) in zip((vectors, softmax, constant), slopes, steps):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            value -= 0.05 * (mean / (1 - 0.9**r)) / (np.sqrt(square / (1 - 0.99**r)) + 1e-9)
    odds = np.zeros(BUCKETS, np.float32)
    odds[used] = vectors @ softmax
    return Toxicity(odds, float(constant[0]))


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Toxicity:
    """The model fitted to at most ``sample`` documents of each class.

    ``labels`` has doc_id and toxic (0, 1 or null). The documents are chosen by a
    hash of their id; one task trains on them.
    """
    chosen = [
        labels.filter(F.col("toxic") == kind).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id")).limit(sample)
        for kind in (0, 1)
    ]
    known = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += text_bytes(batch.column(0))
            toxic += batch.column(1).to_pylist()
        model = train(texts, toxic)
        yield pa.RecordBatch.from_pydict({"odds": [model.odds.tobytes()], "constant": [model.constant]})

    few = known.select(F.col("text").cast("binary"), "toxic").limit(3 * sample)  # ids can repeat
    row = few.repartition(1).mapInArrow(fit, "odds binary, constant double").first()
    return Toxicity(np.frombuffer(bytes(row[0]), np.float32), row[1]) if row else Toxicity(np.zeros(BUCKETS, np.float32), -6.0)


def toxicity_scores(docs: DataFrame, model: Toxicity) -> DataFrame:
    """One row per document: doc_id and score, the odds (0 to 1) that its text is toxic.

    Null and empty texts get the score of a word without n-grams. Repeated rows get
    a row each.
    """
    known: dict[bytes, float] = {}

    def score(texts: list[bytes]) -> list:
        own = [words_of(t) for t in texts]
        if len(known) > 500_000:
            known.clear()
        new = list(set().union(*own).difference(known))
        known.update(zip(new, model.words(new).tolist() if new else []))
        top = np.array([max(map(known.__getitem__, x), default=model.constant) for x in own])
        return [1 / (1 + np.exp(-top))]

    return map_texts(docs, score, [double("score")], ["doc_id"])
