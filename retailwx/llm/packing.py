"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import base64
import bisect
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailwx.llm.tables import stored
from retailwx.session import broadcast_if_small

# How byte-level BPE cuts a text before merging: contractions, letters, numbers, signs, spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Written as such in a text, this is one token of its own and the text is cut there.
SPECIAL_TOKEN, SPECIAL_ID = "<|endoftext|>", 50256
_CACHED_WORDS = 200_000
_LONGEST_CACHED = 40
_BATCH_BYTES = 8 << 20  # ids handed to Spark at once


class WordTokenizer:
    """Byte-level BPE ids of whole texts, as little-endian unsigned 32-bit bytes.

    A space followed by a visible character always starts a new piece of the split
    pattern, so a text can be cut there, and the ids of each part are remembered.
    """

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(k): int(v) for k, v in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._known: dict[str, bytes] = {}

    def _ids(self, part: str) -> bytes:
        return np.asarray(self._bpe.encode_ordinary(part), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        special = np.asarray([SPECIAL_ID], "<u4").tobytes()
        return special.join(map(self._encode_plain, text.split(SPECIAL_TOKEN)))

    def _encode_plain(self, text: str) -> bytes:
        held, *parts = text.split(" ")
        known, out = self._known, []
        if len(known) > _CACHED_WORDS:
            known.clear()
        for part, ids in zip(parts, [known.get(p) for p in parts]):
            if ids is None:
                if not part or part[0].isspace():
                    held += " " + part  # inside a run of white space: no cut here
                    continue
                if part[-1].isspace():
                    if held:
                        out.append(self._ids(held))
                    held = " " + part
                    continue
                ids = known.get(part) or self._ids(" " + part)
                if len(part) <= _LONGEST_CACHED:
                    known[part] = ids
            if held:
                out.append(self._ids(held))
                held = ""
            out.append(ids)
        if held:
            out.append(self._ids(held))
        return b"".join(out)


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token pieces of every document, stored: at most ``capacity`` tokens each.

    A document is its ids followed by ``end_id``; a null text counts as empty.  Only
    longer documents are cut, so that all pieces but the first are full.  Returns
    ``doc_id, piece, start, length, ids`` with the writing task and the piece's rank
    among that task's pieces of its length (``task``, ``task_rank``).
    """
    rank_file = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
              ("length", pa.int64()), ("task", pa.int32()), ("task_rank", pa.int64())]
    schema = pa.schema([*fields, ("ids", pa.list_(pa.int32()))])
    end = np.asarray([end_id], "<u4").tobytes()

    def rows(docs: list[tuple[int | None, bytes]], task: int, ranks: Counter) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in fields]
        for doc_id, ids in docs:
            total = len(ids) // 4
            stops = range(total % capacity or capacity, total + 1, capacity)
            for piece, stop in enumerate(stops if total > capacity else [total]):
                start = max(0, stop - capacity) if piece else 0
                row = (doc_id, piece, start, stop - start, task, ranks[stop - start])
                ranks[stop - start] += 1
                for column, value in zip(columns, row):
                    column.append(value)
        # The pieces follow each other without gaps, so their lengths alone cut the joined ids.
        cuts = np.cumsum([0, *columns[3]]).astype(np.int32)
        ids = pa.array(np.frombuffer(b"".join(ids for _, ids in docs), "<i4"))
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, kind) for c, (_, kind) in zip(columns, fields)), pa.ListArray.from_arrays(cuts, ids)],
            schema=schema,
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, ranks = WordTokenizer(rank_file), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            held, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc_id, tokenizer.encode(text.as_py() or "") + end))
                size += len(held[-1][1])
                if size > _BATCH_BYTES:
                    yield rows(held, task, ranks)
                    held, size = [], 0
            if held:
                yield rows(held, task, ranks)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, task int, task_rank long, ids array<int>"
    )
    return stored(pieces, "token-pieces")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first.

    Pieces of one length are alike, and so are sequences with the same gap, so a
    round places a whole class at once: all pieces of the next length look for the
    smallest gap that holds them, ranks decide which of them get the gaps there
    are, the gaps shrink, and those left over look again.  Without a gap they open
    new sequences.

    Returns runs ``(length, first_rank, n, first_sequence, offset)``: the pieces of
    that length with ranks from ``first_rank`` go to consecutive sequences.
    """
    runs, gaps, sequences = [], {}, 0  # gaps: size -> runs of sequences (first, n)
    sizes: list[int] = []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                n = -(-left // (capacity // length))
                first, gap = sequences, capacity
                sequences += n
            else:
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if n > left:
                    gaps[gap].append((first + left, n - left))
                    n = left
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            n = min(n, left)
            runs.append((length, rank, n, first, capacity - gap))
            rank, left = rank + n, left - n
            if gap > length:
                if gap - length not in gaps:
                    gaps[gap - length] = []
                    bisect.insort(sizes, gap - length)
                gaps[gap - length].append((first, n))
    return runs


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, **options) -> DataFrame:
    """``token_pieces`` with a place for each: ``sequence_id`` and ``offset`` in it.

    A sequence is the ``ids`` of its pieces in the order of their offsets.

    The driver sees one count for each length up to ``capacity``.  Each piece finds
    its run by its length and its rank in the whole table, which is its rank in its
    task plus the pieces of that length in earlier tasks.

    Repeated rows are packed as often as they come, rows without an id too; an empty
    text is one token; an empty table gives no sequences.  Ties are broken by the
    order in which tasks wrote the pieces, which is kept on disk.
    """
    pieces = token_pieces(docs, tokenizer_dir, capacity, **options)
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select(
        "task", F.struct("length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n")).alias("before")
    )
    # One row for each task: lists take a fraction of the room that a row for each length would.
    offsets = before.groupBy("task").agg(F.collect_list("before").alias("b")).select(
        "task", F.col("b.length").alias("lengths"), F.col("b.n").alias("before")
    )
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(
        best_fit(counts, capacity),
        "length long, first_rank long, n long, first_sequence long, offset long",
    )
    rank = F.element_at("before", F.array_position("lengths", F.col("length")).cast("int")) + F.col("task_rank")
    # Kept small where possible, so that the ids stay where they are.
    placed = pieces.join(broadcast_if_small(offsets), "task").withColumn("rank", rank)
    return (
        placed.join(
            # A few runs for each length at most, whatever the number of documents.
            F.broadcast(runs.withColumnRenamed("length", "run_length")),
            (F.col("length") == F.col("run_length"))
            & (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("first_rank") + F.col("n")),
        )
        .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
        .drop("task", "task_rank", "lengths", "before", "rank", "run_length", "first_rank", "n", "first_sequence")
    )
