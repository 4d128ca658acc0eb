"""Near-duplicate documents: MinHash bands, odd sketches and a check on whole shingle sets.

1. Each text becomes the set of its word shingles, and that a MinHash sample.  The
   sample gives band keys and an odd sketch, a bitmap that keeps the parity of the
   sample values in each place.  Two sketches differ in few places when the sets
   are alike, and their XOR tells how alike.
2. Equal sets form a class with one representative, so copies cost nothing further.
3. Representatives that share a band bucket meet in the family of the bucket's hub,
   its best-connected member.  Families are cut into blocks of bounded size.
4. In each block the sketches say which pairs can be similar enough; only their
   texts are fetched, and links are confirmed on the whole sets.
5. Members of a large family that its hub's component has not taken up meet the
   other blocks as well.  Most members are connected by then, so the pairs within a
   large group of copies are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.llm.components import connected_components
from retailwx.llm.tables import stored
from retailwx.llm.words import mix64, split_words, text_chunks
from retailwx.session import broadcast_if_small

BANDS, ROWS = 48, 7  # a pair at similarity 0.8 shares no band once in 80,000 times
SKETCH_BITS = 1024
MARGIN = 0.15  # five standard deviations of a sketch's estimate near 0.8
BLOCK = 256  # documents of a family that meet in one task

_random = np.random.default_rng(7)
_FACTOR = (_random.integers(0, 2**32, BANDS * ROWS, np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFT = _random.integers(0, 2**32, BANDS * ROWS, np.uint64).astype(np.uint32)[:, None]
_ODD = _random.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The set of hashed word shingles of each text, sorted.

    A text with fewer words is one shingle; one without words has none.
    """
    for _, data, offsets in text_chunks(texts):
        split = split_words(data, offsets)
        n = len(split.hashes)
        joined = np.zeros(max(0, n - words + 1), np.uint64)
        for i in range(words):
            joined = joined + split.hashes[i : i + len(joined)] * _ODD[i]
        joined = mix64(joined)
        for start, stop in zip(split.first[:-1], split.first[1:]):
            if stop - start >= words:
                yield np.unique(joined[start : stop - words + 1])
            else:
                few = split.hashes[start:stop]
                yield mix64((few * _ODD[: len(few)]).sum(keepdims=True) + np.uint64(len(few)))[: len(few)]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    low = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 4096):
        np.minimum(low, (values[start : start + 4096] * _FACTOR + _SHIFT).min(1), out=low)
    return low


def band_keys(sample: np.ndarray) -> np.ndarray:
    keys = (sample.astype(np.uint64) * _ODD).reshape(BANDS, ROWS).sum(1)
    return mix64(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(sample: np.ndarray) -> bytes:
    """Bitmap with the parity of the number of sample values in each place."""
    places = mix64(sample + _ODD) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def estimated_similarity(sketches: np.ndarray) -> np.ndarray:
    """Similarity of all pairs of sketches (rows of unsigned 64-bit words)."""
    differing = np.zeros((len(sketches), len(sketches)))
    for word in sketches.T:
        differing += np.bitwise_count(word[:, None] ^ word)
    free = np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * BANDS * ROWS) * np.log(free)


def exact_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of pairs with ``100 * intersection >= percent * union``."""
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times[column] > 1
    row, (_, column) = row[shared], np.unique(column[shared], return_inverse=True)
    common = np.zeros((len(sets), len(sets)))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        first, last = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[row[first:last], column[first:last] - start] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes - common
    return 100 * common >= percent * union


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows of sorted batches, one table for each value of the first ``keys`` columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)], 1)
        borders = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1), len(values)]
        for start, stop in zip(borders[:-1], borders[1:]):
            now = tuple(values[start])
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            last = now
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, set size and identity, band keys and sketch of each document, stored."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, a, b, bands, sketches = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                size.append(len(shingles))
                a.append(int(shingles.sum().view(np.int64)) if len(shingles) else 0)
                b.append(int(mix64(shingles).sum().view(np.int64)) if len(shingles) else 0)
                sample = min_hashes(shingles) if len(shingles) else None
                bands.append(None if sample is None else band_keys(sample))
                sketches.append(None if sample is None else odd_sketch(sample))
            columns = [batch.column("doc_id"), size, a, b, bands, sketches]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)],
                schema=schema,
            )

    return stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            describe,
            "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary",
        ),
        "shingle-sketches",
    )


def _families(reps: DataFrame) -> DataFrame:
    """``hub, doc`` of the documents that share a band bucket with others, stored."""
    bands = reps.select(F.col("doc_id").alias("doc"), F.explode("bands").alias("band"))
    buckets = (
        bands.groupBy("band").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("size"))
        .where("low <> high").select("band", "size")
    )
    members = stored(bands.join(buckets, "band"), "band-buckets")
    ties = members.groupBy("doc").agg(F.sum("size").alias("ties"))
    hubs = (
        members.join(ties, "doc").groupBy("band")
        .agg(F.max(F.struct("ties", (-F.col("doc")).alias("minus"))).alias("top"))
        .select("band", (-F.col("top.minus")).alias("hub"))
    )
    return stored(members.join(hubs, "band").select("hub", "doc").distinct(), "families")


def _links(meetings: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between components of documents that meet under the same ``hub, part``.

    ``meetings`` also has ``doc``, its ``sketch`` and its ``component`` so far (itself
    at first).  A link stands for a pair of documents confirmed on their whole sets.
    """

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 2):
            sketches = np.stack([np.frombuffer(s, np.uint64) for s in group["sketch"].to_pylist()])
            component = group["component"].to_numpy()
            likely = estimated_similarity(sketches) >= percent / 100 - MARGIN
            likely &= component[:, None] != component
            yield from group.filter(pa.array(likely.any(1))).drop(["sketch"]).to_batches()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 2):
            component = group["component"].to_numpy().copy()
            linked = exact_links(list(shingle_sets(group["text"].combine_chunks(), words)), percent)
            before = component.copy()
            for i, j in zip(*np.nonzero(np.triu(linked, 1) & (component[:, None] != component))):
                if component[i] != component[j]:
                    low, high = sorted((component[i], component[j]))
                    component[component == high] = low
            # One link from each component taken up to the smallest one it now belongs to.
            moved = np.unique(np.stack([before, component], 1)[before != component], axis=0)
            if len(moved):
                yield pa.RecordBatch.from_arrays([pa.array(moved[:, 0]), pa.array(moved[:, 1])], ["a", "b"])

    place = "hub long, part long, doc long, component long"
    likely = stored(
        meetings.select("hub", "part", "doc", "component", "sketch")
        .repartition("hub", "part").sortWithinPartitions("hub", "part").mapInArrow(screen, place),
        "likely-pairs",
    )
    # Few documents have a likely partner; where their ids fit, the others' texts never leave their task.
    wanted = broadcast_if_small(likely.select("doc").distinct())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").join(wanted, "doc", "left_semi")
    return stored(
        likely.join(texts, "doc").select("hub", "part", "doc", "component", "text")
        .repartition("hub", "part").sortWithinPartitions("hub", "part").mapInArrow(confirm, "a long, b long"),
        "near-links",
    )


def _part(doc: Column, parts: Column) -> Column:
    return F.pmod(F.xxhash64(doc), parts)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For each row: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when ``100 * intersection >= percent * union`` of their
    sets of ``words``-word shingles (A-Z read as a-z).  ``component_id`` is the
    smallest id that links lead to, the document's own included, and the document
    with that id is kept.

    Documents without a word, null texts included, are linked with nothing.  Rows
    without an id are linked with nothing and kept.  Rows that share an id count as
    one document and get the same verdict.  An empty table gives an empty result.
    """
    described = _describe(docs, words)
    identity = ["n_shingles", "set_a", "set_b"]
    has_set = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(has_set.groupBy(*identity).agg(F.min("doc_id").alias("doc_id")), "equal-sets")
    reps = has_set.join(classes, [*identity, "doc_id"])
    families = _families(reps)

    blocks = F.ceil(F.col("size") / BLOCK)
    sizes = families.groupBy("hub").agg(F.count("*").alias("size")).withColumn("parts", blocks)
    sketches = reps.select(F.col("doc_id").alias("doc"), "sketch").dropDuplicates(["doc"])
    placed = families.join(sizes, "hub").join(sketches, "doc").withColumn("own", _part(F.col("doc"), F.col("parts")))
    # The hub meets every block of its family.
    everywhere = F.expr("CASE WHEN doc = hub THEN sequence(0L, parts - 1) ELSE array(own) END")
    first = placed.select("hub", F.explode(everywhere).alias("part"), "doc", F.col("doc").alias("component"), "sketch")
    links = _links(first, docs, words, percent)
    components = connected_components(links)

    large = placed.where("parts > 1")
    if not large.isEmpty():
        known = components.select(F.col("node").alias("doc"), "component")
        now = stored(
            large.join(known, "doc", "left").withColumn("component", F.coalesce("component", "doc")), "large-families"
        )
        at_hub = now.where("doc = hub").select("hub", F.col("component").alias("hub_component"))
        apart = now.join(at_hub, "hub").where("component <> hub_component")
        probes = apart.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("probe_parts"))
        probe_part = _part(F.col("doc"), F.col("probe_parts"))
        met = now.join(probes, "hub").select(
            "hub", F.explode(F.expr("sequence(0L, probe_parts - 1)")).alias("p"), F.col("own").alias("q"),
            "parts", "doc", "component", "sketch",
        ).unionByName(
            apart.join(probes, "hub").select(
                "hub", probe_part.alias("p"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("q"),
                "parts", "doc", "component", "sketch",
            )
        )
        again = met.select("hub", (F.col("p") * F.col("parts") + F.col("q")).alias("part"), "doc", "component", "sketch")
        more = _links(again.distinct(), docs, words, percent)
        components = connected_components(links.unionByName(more))

    groups = classes.withColumnRenamed("doc_id", "class_id").join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left"
    ).select(*identity, F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return described.select("doc_id", *identity).join(groups, identity, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without the documents that a near-duplicate with a smaller id replaces."""
    gone = near_duplicates(docs, **options).where("NOT kept").select(F.col("doc_id").alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(gone, F.col("doc.doc_id") == F.col("gone"), "left_anti").select("doc.*")
