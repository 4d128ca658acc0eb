"""Each operator over a folder of tables, with its result as a table of plain columns."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from retailwx.llm import (
    conversation_repair, exact_dedup, near_dedup, packing, page_text, periodic, personal_data, quality_model, quality_rules,
    secret_scan, source_mix, toxicity, url_filter,
)
from retailwx.llm.labelled import fold
from retailwx.llm.spans import count_kind, written
from retailwx.llm.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=2, percent=80)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return source_mix.with_copies(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places and counts of personal data in each document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places and counts of secrets in each document."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.withColumn("base", base).select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of each document and the verdict of the current quality policy."""
    return quality_rules.rule_ledger(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v2").alias("kept"), "failures",
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return page_text.extract_pages(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which web pages to read and which to leave, judged by their addresses."""
    return url_filter.judge_pages(read_table(spark, folder, "pages"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: their number, the one with most periods, and digests."""
    runs, best = F.col("runs"), F.col("best")
    line = F.transform(runs, lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    most_periods = F.aggregate(
        runs, F.get(runs, F.lit(0)),
        lambda top, r: F.when(r["length"] * top["period"] > top["length"] * r["period"], r).otherwise(top),
    )
    return periodic.periodic_runs(docs).withColumn("best", most_periods).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"),
        *[best[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def conversation_repairs(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and repair of each conversation in ``ids`` (``conv_id``), with a digest of its repaired turns.

    One without turns is sound and empty.
    """
    repaired = conversation_repair.repair_conversations(conversations)
    digests = conversation_repair.conversation_digests(repaired.turns)
    rows = ids.select("conv_id").distinct()
    for part in (repaired.report, digests):
        part = part.withColumnRenamed("conv_id", "found")
        rows = rows.join(part, F.col("conv_id").eqNullSafe(F.col("found")), "left").drop("found")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return rows.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


@F.arrow_udf(LongType())
def _ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each row's ids as little-endian 32-bit numbers."""
    numbers, cuts = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(numbers[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.int64())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' token pieces in sequences of 1024 tokens, with a digest of their ids."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(docs, os.environ["TOKENIZER_DIR"]).select(
        "doc_id", "piece", "start", "length", _ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def _scored(scored: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scored.select("doc.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic; a fifth of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = toxicity.fit_toxicity_model(docs, read_table(spark, folder, "labels"), ~held_out)
    return _scored(toxicity.with_toxicity(docs, model), held_out, 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality; a quarter of the labels is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = quality_model.fit_quality_model(docs, read_table(spark, folder, "labels"), ~held_out)
    return _scored(quality_model.with_quality(docs, model), held_out, 0.7)
