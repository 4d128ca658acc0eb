import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retailwx.llm import exact_dedup, near_dedup
from retailwx.llm.components import connected_components

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    words = SPLIT.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(*(words[i:] for i in range(n)))) if len(words) >= n else frozenset([tuple(words)] if words else [])


def components_by_all_pairs(rows, n, percent):
    sets = {i: shingles(t, n) for i, t, _ in rows if i is not None}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[:x]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_all_pairs(docs, rows, words):
    got = near_dedup.near_duplicates(docs, words=words).collect()
    want = components_by_all_pairs(rows, words, 80)
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == want[r.doc_id]
            assert r.kept == (r.component_id == r.doc_id)


def test_near_duplicates_in_blocks(spark, monkeypatch, tmp_path):
    """A large group with varied edits, cut into many blocks, gives the components of all pairs."""
    monkeypatch.setattr(near_dedup, "BLOCK", 16)
    rng = np.random.default_rng(3)
    base = [f"word{i}" for i in range(150)]
    made = []
    for i in range(160):
        words = list(base)
        for at in rng.integers(0, len(words), rng.integers(0, 22)):
            words[at] = f"edit{rng.integers(0, 10**6)}"
        made.append((i, " ".join(words), None))
    frame = spark.createDataFrame([(i, t) for i, t, _ in made], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(frame, words=2).collect()}
    assert got == {i: c for i, (_, c) in components_by_all_pairs(made, 2, 80).items()}
    assert 1 < len(set(got.values())) < 160


def test_near_duplicates_dropped(docs, rows, no_docs):
    kept = near_dedup.drop_near_duplicates(docs, words=2)
    assert kept.columns == docs.columns
    want = components_by_all_pairs(rows, 2, 80)
    expected = Counter(i for i, _, _ in rows if i is None or want[i][1] == i)
    assert Counter(r.doc_id for r in kept.select("doc_id").collect()) == expected
    assert near_dedup.drop_near_duplicates(no_docs).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    for shared in (600, 800, 900, 960):
        pool = rng.integers(0, 2**63, 2000 - shared).astype(np.uint64)
        a, b = np.sort(pool[:1000]), np.sort(pool[1000 - shared :])
        pair = np.stack([np.frombuffer(near_dedup.odd_sketch(near_dedup.min_hashes(s)), np.uint64) for s in (a, b)])
        truth = shared / len(pool)
        assert abs(near_dedup.estimated_similarity(pair)[0, 1] - truth) < near_dedup.MARGIN


def test_shingles_do_not_depend_on_the_batch():
    texts = ["a b c", None, "", "x", "A B  c\n", "é b", "b c"]
    together = [s.tolist() for s in near_dedup.shingle_sets(pa.array(texts), 2)]
    alone = [s.tolist() for t in texts for s in near_dedup.shingle_sets(pa.array([t], pa.string()), 2)]
    assert together == alone
    assert together[0] == together[4] and together[1] == together[2] == [] and len(together[3]) == 1


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def exact_by_hand(rows):
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {
        text: (min((i for i in ids if i is not None), default=None), len(ids)) for text, ids in groups.items()
    }


@pytest.mark.parametrize("key", [F.xxhash64, lambda c: F.length(c) % 3])
def test_exact_duplicates(docs, rows, key):
    """With a poor hash most texts share a chain, and the result stays the same."""
    groups = exact_by_hand(rows)
    want = Counter()
    for i, text, _ in rows:
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        keep, size = groups[plain]
        want[i, keep, size, i == keep, hashlib.sha256(plain.encode()).hexdigest()] += 1
    got = exact_dedup.duplicate_groups(docs, key_of=key).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in got) == want


def test_exact_duplicates_dropped(docs, rows, no_docs):
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(k for k, _ in exact_by_hand(rows).values())
    assert exact_dedup.drop_duplicates(no_docs).count() == 0


def test_directory_splits_only_full_buckets():
    counts = [0] * 16
    counts[0], counts[1], counts[12] = 5, 5, 4
    assert exact_dedup.split_buckets(counts, 100) == [0]
    assert exact_dedup.split_buckets(counts, 9) == [0, 1, 2, 4, 8]
    assert exact_dedup.split_buckets([3] * 16, 6) == list(range(0, 16, 2))
