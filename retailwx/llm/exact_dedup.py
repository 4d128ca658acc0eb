"""Exact duplicate texts, found with an extendible-hash index on shared files."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.llm.tables import WHITE_SPACE, stored, text_or_empty

_COMBINE_BYTES = 16 << 20


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space."""
    return F.regexp_replace(text, WHITE_SPACE, " ")


def split_buckets(counts: Sequence[int], capacity: int) -> list[int]:
    """First slots of the buckets that an extendible hash directory ends up with.

    ``counts`` has the keys of each slot, a slot being the values of the leading
    hash bits.  One bucket holds everything at first.  A bucket above ``capacity``
    splits by its next bit, and when it is as deep as the directory, that doubles,
    up to one slot for each entry of ``counts``.
    """
    totals = np.concatenate([[0], np.cumsum(counts)])
    bits = int(math.log2(len(counts)))
    directory, depth = [(0, 0)], 0  # of each slot: first slot at full depth, and bucket depth
    while True:
        width = len(counts) >> depth
        full = {
            b for b in directory
            if totals[b[0] + (len(counts) >> b[1])] - totals[b[0]] > capacity and b[1] < bits
        }
        if not full:
            return sorted({start for start, _ in directory})
        if any(own == depth for _, own in full):
            directory = [b for b in directory for _ in (0, 1)]
            depth, width = depth + 1, width // 2
        for i, (start, own) in enumerate(directory):
            if (start, own) in full:
                half = len(counts) >> (own + 1)
                upper = i * width >= start + half
                directory[i] = (start + half * upper, own + 1)


def _combined(rows: list[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row for each owner, key and content of the batches."""
    table = pa.Table.from_batches(rows).group_by(
        ["owner", "key", "digest", "content"], use_threads=False
    ).aggregate([("keep_id", "min"), ("copies", "sum")])
    table = table.rename_columns([n.removesuffix("_min").removesuffix("_sum") for n in table.column_names])
    yield from table.select(schema.names).cast(schema).to_batches()


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of the index from rows sorted by key.

    Contents that share a key form a chain.  A row joins the link whose content
    equals its own byte by byte, or starts a new one.
    """
    last, chain = None, {}

    def entries() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"key": last, "link": i, "digest": d, "keep_id": k, "group_size": n}
             for i, (d, k, n) in enumerate(chain.values())],
            pa.schema([("key", pa.int64()), ("link", pa.int32()), ("digest", pa.binary()),
                       ("keep_id", pa.int64()), ("group_size", pa.int64())]),
        )

    done: list[pa.RecordBatch] = []
    for batch in batches:
        for key, digest, content, keep, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if key != last:
                if chain:
                    done.append(entries())
                last, chain = key, {}
            _, kept, n = chain.get(content, (digest, None, 0))
            ids = [i for i in (kept, keep) if i is not None]
            chain[content] = (digest, min(ids, default=None), n + copies)
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done = []
    if chain:
        yield entries()


def build_index(
    docs: DataFrame, key_of: Callable[[Column], Column] = F.xxhash64
) -> tuple[DataFrame, DataFrame]:
    """The stored fingerprints of all rows and the stored index of their distinct texts.

    Fingerprints: ``doc_id, digest`` (SHA-256 of the normalised text).  Index:
    ``key, link, digest, keep_id, group_size``, one row for each distinct text.

    The directory is built from counts of leading hash bits, a few for each owner
    task, so its size follows the cluster and not the data.  Tasks combine their
    copies of a text before the exchange, so a text that a third of all rows share
    reaches its owner as a few rows for each task.
    """
    spark = docs.sparkSession
    owners = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    content = normalised(text_or_empty())
    entries = docs.select(F.col("doc_id").cast("long").alias("keep_id"), content.alias("content"))
    entries = entries.withColumn("key", key_of(F.col("content")).cast("long")).withColumn(
        "digest", F.unhex(F.sha2("content", 256))
    )
    prints = stored(
        entries.select(F.col("keep_id").alias("doc_id"), "key", "digest"), "fingerprints"
    )

    bits = max(1, math.ceil(math.log2(owners))) + 4
    slot = F.shiftrightunsigned("key", 64 - bits)
    found = {
        r["slot"]: r["n"]
        for r in prints.select("key").distinct().groupBy(slot.alias("slot"))
        .agg(F.count("*").alias("n")).collect()
    }
    counts = [found.get(i, 0) for i in range(1 << bits)]
    capacity = max(1, math.ceil(sum(counts) / (8 * owners)))
    starts = split_buckets(counts, capacity)
    # An owner takes neighbouring buckets, a range of keys with its share of the texts.
    totals = np.concatenate([[0], np.cumsum(counts)])
    owner_of = [min(owners - 1, int(totals[s]) * owners // max(1, int(totals[-1]))) for s in starts]

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("owner", pa.int32()), ("key", pa.int64()), ("digest", pa.binary()),
                            ("content", pa.string()), ("keep_id", pa.int64()), ("copies", pa.int64())])
        held, size = [], 0
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False).astype(np.uint64)
            bucket = np.searchsorted(starts, keys >> np.uint64(64 - bits), "right") - 1
            columns = {
                "owner": pa.array(np.asarray(owner_of, np.int32)[bucket]),
                "copies": pa.array(np.ones(len(keys), np.int64)),
            }
            held.append(pa.RecordBatch.from_arrays(
                [columns[n] if n in columns else batch.column(n).cast(schema.field(n).type)
                 for n in schema.names], schema=schema))
            size += batch.nbytes
            if size > _COMBINE_BYTES:
                yield from _combined(held, schema)
                held, size = [], 0
        if held:
            yield from _combined(held, schema)

    combined = entries.mapInArrow(
        combine, "owner int, key long, digest binary, content string, keep_id long, copies long"
    )
    index = (
        combined.repartitionById(owners, F.col("owner"))
        .select("key", "digest", "content", "keep_id", "copies")
        .sortWithinPartitions("key")
        .mapInArrow(_chained, "key long, link int, digest binary, keep_id long, group_size long")
    )
    return prints.select("doc_id", "digest"), stored(index, "text-index")


def duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """For each row: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when they match after every run of ASCII white space became one
    space; a null text counts as empty.  Of equal texts the smallest ``doc_id``
    stays.  Rows without an id give way to any row that has one.  Repeated rows with
    the same id and text all carry the same verdict (``drop_duplicates`` keeps one).
    An empty table gives an empty result; further columns are not looked at.
    """
    prints, index = build_index(docs, **options)
    return prints.join(index.select("digest", "keep_id", "group_size"), "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest",
    )


def drop_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that stay: one for each distinct text, with all its columns."""
    kept = duplicate_groups(docs, **options).where("kept")
    kept = kept.select(F.struct("doc_id", "digest").alias("which")).distinct()
    rows = docs.select(F.struct("*").alias("doc")).withColumn(
        "which",
        F.struct(
            F.col("doc.doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(normalised(F.coalesce("doc.text", F.lit(""))), 256)).alias("digest"),
        ),
    )
    return rows.join(kept, "which", "left_semi").dropDuplicates(["which"]).select("doc.*")
