"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.llm.tables import unit_hash


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document, from its id written as text."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents, chosen by a hash of their id.

    ``usable`` says which label rows may be learnt from.  Ids with two different
    labels are left out.  The sample's ids are few enough to send to every task, so
    no text is moved.
    """
    known = (
        labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other").select(F.col("doc_id").alias("labelled_id"), "label")
        .orderBy(unit_hash(F.col("labelled_id"), seed=5), "labelled_id").limit(most)
    )
    return docs.select("doc_id", "text").join(
        F.broadcast(known), F.col("doc_id") == F.col("labelled_id")
    ).select("text", "label")
