"""Quality classifier: histogram gradient-boosted trees over statistics of a document."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.llm.labelled import labelled_sample
from retailwx.llm.words import WHITE, split_words, text_chunks

FEATURES = (
    "log_words", "mean_word_bytes", "longest_word_bytes", "distinct_words", "distinct_pairs",
    "top_word_share", "upper", "digits", "sentence_marks", "other_marks", "line_ends", "beyond_ascii",
)
_CLASSES = {
    "upper": range(0x41, 0x5B), "digits": range(0x30, 0x3A), "sentence_marks": map(ord, ".,;:?'\"-()"),
    "line_ends": [0x0A], "beyond_ascii": range(0x80, 0x100),
}
_TABLE = np.zeros((256, 6), np.int64)
for _i, _codes in enumerate(_CLASSES.values()):
    _TABLE[list(_codes), _i] = 1
_TABLE[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) not in ".,;:?'\"-()"], 5] = 1


def document_statistics(texts: pa.Array) -> np.ndarray:
    """The ``FEATURES`` of each text as a matrix; a null or empty text is a row of zeros."""
    rows = np.zeros((len(texts), len(FEATURES)))
    for where, data, offsets in text_chunks(texts):
        words = split_words(data, offsets, WHITE)
        part = rows[where]
        sizes = np.maximum(np.diff(offsets), 1)
        counts = np.zeros((len(part), 6))
        for i in range(6):
            totals = np.concatenate([[0], np.cumsum(_TABLE[data, i])])
            counts[:, i] = np.diff(totals[offsets]) / sizes
        part[:, [6, 7, 8, 10, 11, 9]] = counts
        for i, (start, stop) in enumerate(zip(words.first[:-1], words.first[1:])):
            n = int(stop - start)
            if not n:
                continue
            own, lengths = words.hashes[start:stop], words.lengths[start:stop]
            _, times = np.unique(own, return_counts=True)
            pairs = np.unique(own[:-1] * np.uint64(3) + own[1:])
            part[i, :6] = (np.log1p(n), lengths.mean(), lengths.max(), len(times) / n,
                           (len(pairs) + 1) / n, times.max() / n)
    return rows


class Trees(NamedTuple):
    """Boosted trees of equal depth, flattened: children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray
    value: np.ndarray  # (trees, leaves)
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 of each row; all rows go down a tree together."""
        score, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(score, -40, 40)))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
    rate: float = 0.15, smoothing: float = 1.0, least: float = 5.0,
) -> Trees:
    """Gradient boosting on the log loss with features cut into ``bins`` quantile ranges."""
    share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    cut = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], 1)
    inner, features = (1 << depth) - 1, x.shape[1]
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    score = np.full(len(x), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curve = p - y, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            slot = ((node - first) * bins)[:, None] + cut
            g = np.stack([np.bincount(slot[:, f], gradient, width * bins) for f in range(features)])
            h = np.stack([np.bincount(slot[:, f], curve, width * bins) for f in range(features)])
            n = np.stack([np.bincount(slot[:, f], minlength=width * bins) for f in range(features)])
            g, h, n = (a.reshape(features, width, bins).cumsum(2) for a in (g, h, n))
            all_g, all_h, all_n = g[..., -1:], h[..., -1:], n[..., -1:]
            gain = (g**2 / (h + smoothing) + (all_g - g) ** 2 / (all_h - h + smoothing)
                    - all_g**2 / (all_h + smoothing))
            gain[(n < least) | (all_n - n < least)] = 0
            for i in range(width):
                f, b = np.unravel_index(np.argmax(gain[:, i]), gain[:, i].shape)
                if gain[f, i, b] > 1e-9 and b < len(edges[f]):
                    feature[t, first + i], threshold[t, first + i] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, curve, inner + 1)
        value[t] = -rate * g / (h + smoothing)
        score += value[t, leaf]
    return Trees(feature, threshold, value, start)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = 20_000
) -> Trees | None:
    """Trees fitted on a sample of at most ``most_rows`` labelled documents; None without any.

    Only statistics of the sample reach the driver.
    """

    usable = F.lit(True) if usable is None else usable

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = document_statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(x), pa.list_(pa.float64())), batch.column("label").cast(pa.float64())], ["x", "y"]
            )

    sample = labelled_sample(docs, labels, "quality", usable, most_rows)
    rows = sample.mapInArrow(measure, "x array<double>, y double").toArrow().sort_by("y")
    if not rows.num_rows:
        return None
    x = np.asarray(rows["x"].combine_chunks().flatten()).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the same model whatever order the tasks ended in
    return fit_trees(x[order], np.asarray(rows["y"])[order])


def with_quality(docs: DataFrame, model: Trees | None) -> DataFrame:
    """The rows of ``docs`` as ``doc``, each with ``score``: the chance of good quality.

    A null text counts as empty.  Without a model every document scores 1: nothing
    speaks against it.  Repeated rows score alike; other columns are not read.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    if model is None:
        return rows.withColumn("score", F.lit(1.0))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(document_statistics(texts)))

    return rows.withColumn("score", score("doc.text"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.7, **options) -> DataFrame:
    """The rows of ``docs`` whose quality score is at least ``least``."""
    return with_quality(docs, fit_quality_model(docs, labels, **options)).where(F.col("score") >= least).select("doc.*")
