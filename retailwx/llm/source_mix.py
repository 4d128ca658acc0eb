"""Mixing the documents of several sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailwx.llm.tables import WORD, stored, text_or_empty, unit_hash
from retailwx.session import broadcast_if_small


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3
) -> DataFrame:
    """Words that the mix should hold of each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  The sources, in code-point order with
    null last, take the weights in turn, and the words of all sources are shared
    out by weight.  No target exceeds ``most_repeats`` times its source; what is
    cut off goes to the others by weight, until none is above.

    Capped sources are those with the least limit per unit of weight, so sorting
    by that ratio and running sums give the final share in one step.  The windows
    see one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"),
    )
    per_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
    )
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (
        per_source.withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            F.least("limit", F.col("level") * F.col("weight")).alias("target"),
        )
    )


def with_copies(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_repeats: float = 3,
    seed: int = 17,
) -> DataFrame:
    """Each document with the number of times that the mix takes it.

    Returns ``doc`` (the whole input row), ``size`` (its words), ``source_size``,
    ``target`` and ``copies``.  The repetition rate of a source is its target over
    its size; a document comes floor(rate) times, and once more with a probability
    of the rest, drawn from a hash of its id and text.  Reruns therefore agree.

    A null text has no words; a null source is a source of its own; rows without
    an id are drawn by their text.  Repeated rows get the same draw.  Without
    documents the result is empty.
    """
    sized = docs.select(F.struct("*").alias("doc")).withColumn(
        "size", word_count(F.coalesce("doc.text", F.lit("")))
    )
    sizes = docs.select("source", word_count(text_or_empty()).alias("size"))
    targets = stored(source_targets(sizes, weights, most_repeats), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = unit_hash(F.col("doc.doc_id"), F.col("doc.text"), seed=seed)
    return (
        sized.join(
            broadcast_if_small(targets.withColumnRenamed("source", "of_source"), max_rows=100_000),
            F.col("doc.source").eqNullSafe(F.col("of_source")),
        )
        .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")))
        .select("doc", "size", "source_size", "target", "copies")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``with_copies`` says."""
    taken = with_copies(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.expr("sequence(1, copies)"))).select("doc.*")
