"""Toxicity from subword-bag embeddings and a linear softmax, trained jointly in numpy.

A word is the bag of its character n-grams.  Their vectors are averaged and go
through a linear softmax over two classes, so a misspelling that was never seen
shares most of its vectors with the word it stands for.  A document is as toxic
as its words make it: the logits of its distinct words meet in a soft maximum,
which does not fade in long texts as a plain average would.

Only training sees a bounded sample of labelled documents.  The trained model
is one number per n-gram bucket, whatever the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadline.llm.labelled import labelled_sample
from threadline.llm.words import Words, mix, seeds, slices

BUCKETS = 1 << 18
DIMENSIONS = 8
LENGTHS = (4,)
SHARPNESS = 3.0


def _lower() -> np.ndarray:
    table = np.arange(256)
    table[65:91] += 32
    return table


def subword_bags(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word, and for each the word's number.  Words carry end marks and count whole as well."""
    length = ends - starts + 2
    first = np.cumsum(length) - length
    word = np.repeat(np.arange(len(starts)), length)
    inside = np.arange(int(length.sum())) - first[word]
    marked = _lower()[data[np.minimum(starts[word] + np.maximum(inside - 1, 0), max(len(data) - 1, 0))]]
    marked[first], marked[first + length - 1] = 256, 257
    values = seeds(258, 31)[marked]
    buckets, owners = [], []
    for n in LENGTHS:
        total = max(0, len(values) - n + 1)
        hashed = np.zeros(total, np.uint64)
        for k, factor in enumerate(seeds(n, 40 + n) | np.uint64(1)):
            hashed += values[k : k + total] * factor
        whole = inside[:total] + n <= length[word[:total]]
        buckets.append(hashed[whole])
        owners.append(word[:total][whole])
    powers = np.multiply.accumulate(np.full(int(length.max(initial=1)), 0x2545F4914F6CDD1D, np.uint64))
    buckets.append(np.add.reduceat(values * powers[inside], first) if len(first) else np.empty(0, np.uint64))
    owners.append(np.arange(len(starts)))
    return (mix(np.concatenate(buckets)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """``weights``: for each bucket, its vector times the difference of the two softmax rows."""

    weights: np.ndarray
    bias: float

    def word_logits(self, buckets: np.ndarray, owners: np.ndarray, words: int) -> np.ndarray:
        return np.bincount(owners, self.weights[buckets], words) / np.maximum(np.bincount(owners, minlength=words), 1)


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of distinct words, and the distinct (text, word) pairs."""
    _, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    text = np.repeat(np.arange(len(words)), words.counts())
    pairs = np.unique(text * max(len(at), 1) + inverse)
    return at, pairs // max(len(at), 1), pairs % max(len(at), 1)


def _pool(logits: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Soft maximum of the word logits of each text, and each word's share in it."""
    top = np.zeros(texts)  # as if every text held one word of logit 0, so that none is without
    np.maximum.at(top, text, logits)
    raised = np.exp(SHARPNESS * (logits - top[text]))
    whole = np.bincount(text, raised, texts) + np.exp(-SHARPNESS * top)
    return top + np.log(whole) / SHARPNESS, raised / whole[text]


def train(texts: list[str | None], toxic: np.ndarray, epochs: int = 40, rate: float = 1.0, seed: int = 1) -> ToxicityModel:
    """Fit vectors and softmax together by full-batch AdaGrad on the log loss of whole documents."""
    toxic = np.asarray(toxic, dtype=np.float64)
    if not len(toxic) or toxic.min() == toxic.max():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    words = Words(pa.array(texts, pa.string()))
    at, text, word = _distinct(words)
    buckets, owners = subword_bags(words.data, words.starts[at], words.ends[at])
    sizes = np.maximum(np.bincount(owners, minlength=len(at)), 1)
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.01, (BUCKETS, DIMENSIONS))
    rows = draw.normal(0, 1, (2, DIMENSIONS))
    bias = -2.0
    seen_vectors, seen_rows, seen_bias = np.full(BUCKETS, 1e-8), np.full(rows.shape, 1e-8), 1e-8
    for _ in range(epochs):
        direction = rows[1] - rows[0]
        weights = vectors @ direction
        logits = np.bincount(owners, weights[buckets], len(at)) / sizes
        pooled, shares = _pool(logits[word], text, len(toxic))
        error = (1 / (1 + np.exp(-(pooled + bias))) - toxic) / len(toxic)
        to_word = np.bincount(word, error[text] * shares, len(at)) / sizes
        to_bucket = np.bincount(buckets, to_word[owners], BUCKETS)
        to_rows = to_bucket @ vectors
        seen_vectors += to_bucket**2 * (direction @ direction)
        vectors -= rate * (to_bucket / np.sqrt(seen_vectors))[:, None] * direction / np.sqrt(direction @ direction)
        for row, sign in ((0, -1), (1, 1)):
            seen_rows[row] += to_rows**2
            rows[row] -= 0.1 * rate * sign * to_rows / np.sqrt(seen_rows[row])
        seen_bias += error.sum() ** 2
        bias -= rate * error.sum() / np.sqrt(seen_bias)
    return ToxicityModel((vectors @ (rows[1] - rows[0])).astype(np.float32), float(bias))


def score_texts(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Chance that each text is toxic."""
    words = Words(column)
    at, text, word = _distinct(words)
    logits = model.word_logits(*subword_bags(words.data, words.starts[at], words.ends[at]), len(at))
    pooled, _ = _pool(logits[word], text, len(words))
    return 1 / (1 + np.exp(-(pooled + model.bias)))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1_500) -> ToxicityModel:
    """Train on at most ``per_class`` documents of each class, picked by a hash of their id.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``toxic`` (0 or 1).  Null labels are ignored; with one class only, the
            model gives every text the same score.
    """
    rows = labelled_sample(docs, labels, "toxic", per_class).select("text", "label").orderBy(F.xxhash64("text"), "label").toArrow()
    return train(rows.column("text").to_pylist(), rows.column("label").to_numpy())


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Chance from 0 to 1 that ``text`` is toxic; null and empty texts get that of a text without toxic words."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        return pa.array(np.concatenate([np.empty(0), *(score_texts(model, part.column("text")) for part in slices([batch], "text"))]))

    return score(text)
