"""Toxicity classifier learnt from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.llm.labelled import labelled_sample
from retailwx.llm.tables import unit_hash
from retailwx.llm.words import NOT_LETTER, split_words, text_chunks

BUCKETS = 1 << 20  # words are hashed to so many numbers
SELECTED = 2048  # of which the classifier weighs those that tell most
LEAST_SEEN = 3


def word_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed words (runs of letters) of each text; none for a null text."""
    for _, data, offsets in text_chunks(texts):
        words = split_words(data, offsets, NOT_LETTER)
        buckets = (words.hashes % np.uint64(BUCKETS)).astype(np.int32)
        for start, stop in zip(words.first[:-1], words.first[1:]):
            yield np.unique(buckets[start:stop])


class WordWeights(NamedTuple):
    """A linear classifier: one weight for each bucket (mostly zero) and a constant."""

    buckets: np.ndarray
    weights: np.ndarray
    constant: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        table = np.zeros(BUCKETS)
        table[self.buckets] = self.weights
        score = np.array([table[own].sum() for own in word_buckets(texts)]) + self.constant
        return 1 / (1 + np.exp(-np.clip(score, -40, 40)))


class _Examples(NamedTuple):
    """Selected words of several texts, as pairs of row and column."""

    row: np.ndarray
    column: np.ndarray
    n: int

    def scores(self, w: np.ndarray, c: float) -> np.ndarray:
        return np.bincount(self.row, w[self.column], self.n) + c

    def gradient(self, slope: np.ndarray, columns: int) -> tuple[np.ndarray, float]:
        """Gradient of a mean over the texts, from its slope in each score."""
        slope = slope / self.n
        return np.bincount(self.column, slope[self.row], columns), float(slope.sum())


def fit_word_weights(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
    steps: int = 400, rate: float = 0.1, decay: float = 1e-4,
) -> WordWeights:
    """Minimise the non-negative positive-unlabelled risk of the logistic loss.

    Unlabelled text holds toxic documents at the rate ``prior``, so the risk on clean
    text is that on unlabelled text less ``prior`` times that on toxic examples taken
    as clean.  Where this estimate falls below zero the model fits the sample rather
    than the classes, and the step goes the other way.
    """
    seen = np.bincount(np.concatenate(toxic), minlength=BUCKETS)
    common = np.bincount(np.concatenate(unlabelled), minlength=BUCKETS)
    p, u = seen / len(toxic), (common + 0.5) / (len(unlabelled) + 1)
    surplus = (p - u) / np.sqrt(u * (1 - np.minimum(u, 0.999)) / len(toxic) + u / len(unlabelled))
    surplus[(seen < LEAST_SEEN) | (p < 2 * u)] = 0
    chosen = np.argsort(-surplus, kind="stable")[:SELECTED]
    chosen = np.sort(chosen[surplus[chosen] > 3])
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))

    def examples(texts: list[np.ndarray]) -> _Examples:
        column = place[np.concatenate(texts)]
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        return _Examples(row[column >= 0], column[column >= 0], len(texts))

    positive, rest = examples(toxic), examples(unlabelled)
    w, c = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        on_positive, on_rest = positive.scores(w, c), rest.scores(w, c)
        as_toxic = 1 / (1 + np.exp(-np.clip(on_positive, -40, 40)))
        rest_toxic = 1 / (1 + np.exp(-np.clip(on_rest, -40, 40)))
        clean_risk = np.logaddexp(0, on_rest).mean() - prior * np.logaddexp(0, on_positive).mean()
        up_w, up_c = positive.gradient(prior * as_toxic, len(w))
        all_w, all_c = rest.gradient(rest_toxic, len(w))
        clean = np.append(all_w - up_w, all_c - up_c)
        if clean_risk >= 0:
            down_w, down_c = positive.gradient(prior * (as_toxic - 1), len(w))
            move = clean + np.append(down_w, down_c)
        else:
            move = -clean
        move[:-1] += decay * w
        mean, square = 0.9 * mean + 0.1 * move, 0.99 * square + 0.01 * move**2
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, c = w - change[:-1], c - change[-1]
    return WordWeights(chosen, w, c)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_rows: int = 10_000
) -> WordWeights | None:
    """A classifier from at most ``most_rows`` toxic and as many unlabelled texts.

    Of the labels it uses the toxic examples and the share of toxic ones; the
    unlabelled texts are a sample of all documents that ``usable`` allows, chosen by
    a hash of the id.  Returns None without a toxic example.
    """

    usable = F.lit(True) if usable is None else usable

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(word_buckets(batch.column("text"))), pa.list_(pa.int32()))], ["words"]
            )

    def words_of(texts: DataFrame) -> list[np.ndarray]:
        rows = texts.select("text").mapInArrow(read, "words array<int>").toArrow()["words"]
        # Sorted, so that the same sample gives the same model in any order of tasks.
        return sorted((np.asarray(r.values, np.int32) for r in rows), key=lambda r: (len(r), r.tobytes()))

    share = labels.where(usable & F.col("toxic").isNotNull()).agg(F.avg("toxic").alias("share")).first()["share"]
    toxic = words_of(labelled_sample(docs, labels.where("toxic = 1"), "toxic", usable, most_rows)) if share else []
    ids = docs.where(usable & F.col("doc_id").isNotNull()).select("doc_id")
    some = ids.orderBy(unit_hash(F.col("doc_id"), seed=6), "doc_id").limit(most_rows).distinct()
    unlabelled = words_of(docs.join(F.broadcast(some), "doc_id")) if toxic else []
    if not toxic or not unlabelled:
        return None
    return fit_word_weights(toxic, unlabelled, float(min(max(share, 0.001), 0.9)))


def with_toxicity(docs: DataFrame, model: WordWeights | None) -> DataFrame:
    """The rows of ``docs`` as ``doc``, each with ``score``: the chance of being toxic.

    A null or empty text gets the score of a text without telling words.  Without a
    model every document scores 0.  Repeated rows score alike.
    """
    rows = docs.select(F.struct("*").alias("doc"))
    if model is None:
        return rows.withColumn("score", F.lit(0.0))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(texts))

    return rows.withColumn("score", score("doc.text"))
