"""Document quality from histogram gradient-boosted trees over document statistics.

The statistics describe form, not words: lengths, repetition, and shares of
character classes.  They are computed on the executors, so only a bounded
sample of statistics reaches the driver for training.  Trees are perfect binary
trees flattened into arrays; a batch of documents walks all of them at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadline.llm.labelled import labelled_sample
from threadline.llm.words import Words, slices

BINS = 64
STATISTICS = (
    "words", "bytes", "mean_length", "spread_of_length", "longest_word", "distinct_words", "same_as_last", "short_words", "lines",
    "upper", "digits", "ends_of_sentence", "commas", "symbols", "bars", "other_bytes",
)


def _classes() -> np.ndarray:
    """Bytes by class: line feeds, capitals, digits, ends of sentences, commas, other symbols, bars, bytes of longer characters."""
    out = np.zeros((256, 8))
    out[10, 0] = 1
    out[65:91, 1] = 1
    out[48:58, 2] = 1
    out[[33, 46, 63], 3] = 1
    out[44, 4] = 1
    symbols = [c for c in range(33, 127) if not chr(c).isalnum() and c not in (33, 46, 63, 44, 124)]
    out[symbols, 5] = 1
    out[124, 6] = 1
    out[128:, 7] = 1
    return out


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text; an empty or null text has zeros."""
    words = Words(column)
    length = (words.ends - words.starts).astype(np.float64)
    out = np.zeros((len(words), len(STATISTICS)))
    classes = _classes()
    for i, (at, end, first, last) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
        if end == at:
            continue
        own, hashes, n = length[at:end], words.hashes[at:end], end - at
        out[i, :8] = (
            np.log1p(n), np.log1p(last - first), own.mean(), own.std(), own.max(), len(np.unique(hashes)) / n,
            np.count_nonzero(hashes[1:] == hashes[:-1]) / n, np.count_nonzero(own <= 3) / n,
        )
        shares = np.bincount(words.data[first:last], minlength=256) @ classes
        out[i, 8:] = shares / np.array([n, last - first, last - first, n, n, n, n, last - first])
    return out


@dataclass
class Trees:
    """``feature`` and ``limit`` by tree and inner node (children of ``k``: ``2k+1``, ``2k+2``), ``value`` by tree and leaf."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        inner, total = self.feature.shape[1], np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, least: int = 5, ridge: float = 1.0) -> Trees:
    """Boost trees on the log loss; each split is the best border between the bins of one statistic."""
    inner, leaves = 2**depth - 1, 2**depth
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), start)
    if not len(y) or y.min() == y.max():
        return model
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(b, column, side="left") for b, column in zip(borders, x.T)], axis=1)
    flat = bins + np.arange(x.shape[1]) * BINS
    total = np.full(len(y), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, curve = y - chance, chance * (1 - chance)
        members = {0: np.arange(len(y))}
        for node in range(inner):
            own = members.pop(node)
            side = np.zeros(len(own), bool)
            if len(own) >= 2 * least:
                at = flat[own].ravel()
                sums = [np.bincount(at, np.repeat(v[own], x.shape[1]), x.shape[1] * BINS).reshape(-1, BINS).cumsum(axis=1) for v in (gradient, curve, np.ones(len(y)))]
                (g, h, n), (g0, h0, n0) = sums, [s[0, -1] for s in sums]
                gain = g**2 / (h + ridge) + (g0 - g) ** 2 / (h0 - h + ridge) - g0**2 / (h0 + ridge)
                gain[(n < least) | (n0 - n < least)] = 0
                feature, border = np.unravel_index(gain.argmax(), gain.shape)
                if gain[feature, border] > 1e-9:
                    model.feature[tree, node], model.limit[tree, node] = feature, borders[feature][border]
                    side = bins[own, feature] > border
            members[2 * node + 1], members[2 * node + 2] = own[~side], own[side]
        for node, own in members.items():
            value = rate * gradient[own].sum() / (curve[own].sum() + ridge)
            model.value[tree, node - inner] = value
            total[own] += value
    return model


def _rows(column: pa.Array) -> np.ndarray:
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    return np.concatenate([np.empty((0, len(STATISTICS))), *(statistics(part.column("text")) for part in slices([batch], "text"))])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def document_statistics(column: pa.Array) -> pa.Array:
    """``STATISTICS`` of each text."""
    values = _rows(column)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS), values.ravel())


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 10_000) -> Trees:
    """Train on the statistics of at most ``per_class`` documents of each class, picked by a hash of their id.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``quality`` (0 or 1).  Null labels are ignored; with one class only, the
            model gives every text the same score.
    """
    rows = labelled_sample(docs, labels, "quality", per_class).select(document_statistics("text").alias("x"), "label")
    rows = rows.orderBy("x", "label").toArrow()
    return train(rows.column("x").combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS)), rows.column("label").to_numpy().astype(np.float64))


def quality(model: Trees, text: Column) -> Column:
    """Chance from 0 to 1 that ``text`` is of good quality, empty and null texts included."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.predict(_rows(column)))

    return score(text)
