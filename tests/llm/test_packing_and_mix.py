import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from retailwx.llm import packing, queries, source_mix

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")


def test_ids_equal_those_of_the_reference_tokenizer(rows, tokenizer):
    own = packing.WordTokenizer(f"{FOLDER}/byte_bpe_50k.tiktoken")
    spaces = ["a  b", "a \n b", " a", "a ", "a\n  b", "\n\n a  \n\nb\t c ", "it's  5 o'clock  x", "<|endoftext|> a", "a <|endoftext|>b",
              "<|endoftext|><|endoftext|>  b", "a<|endoftext|> \n",
              "a\n b \n", "  ", "", "x  y", "a \x1cb \x1c c"]
    for text in [t or "" for _, t, _ in rows] + spaces:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("capacity", [64, 1024])
def test_packing_holds_every_token_once(docs, rows, tokenizer, capacity):
    got = packing.pack(docs, FOLDER, capacity).collect()
    want = Counter(
        (i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])) for i, t, _ in rows
    )
    pieces = defaultdict(list)
    for r in got:
        assert r.length == len(r.ids)
        pieces[r.doc_id].append(r)
    for doc_id, n in Counter(i for i, _, _ in rows).items():
        if n == 1:
            own = sorted(pieces[doc_id], key=lambda r: r.piece)
            ids = [x for r in own for x in r.ids]
            assert (doc_id, tuple(ids)) in want
            assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
            assert all(r.length == capacity for r in own[1:])
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    total = sum(len(ids) * n for (_, ids), n in want.items())
    assert sum(r.length for r in got) == total
    assert len(sequences) <= total / capacity * 1.03 + 2


def test_digests_are_those_of_the_packed_ids(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = queries.packed_documents(spark, scratch).collect()
    want = Counter(
        (r.doc_id, r.piece, r.start, r.length, zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        for r in packing.pack(docs, FOLDER).collect()
    )
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want


def test_last_stage_gives_whole_sequences(spark, tokenizer):
    """The sequences of the corpus, put together from its last stage alone, hold the texts."""
    texts = ["one two three", "", "four " * 1500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sequences = defaultdict(list)
    for r in sorted(corpus_pipeline.STAGES[-1][1](spark, docs, "").collect(), key=lambda r: (r.sequence_id, r.offset)):
        sequences[r.sequence_id] += r.ids
    want = [i for t in texts for i in [*tokenizer.encode(t, add_special_tokens=False).ids, 2]]
    assert Counter(i for ids in sequences.values() for i in ids) == Counter(want)
    assert max(map(len, sequences.values())) == 1024


def test_all_stages_together(spark, data_dir, scratch):
    """The pipeline keeps good texts once each, up to near copies, and packs them whole."""
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    copies = table.limit(20).withColumn("doc_id", table.doc_id + 10_000_000)
    table.unionByName(copies).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    texts = {r.doc_id: r.text for r in table.collect()}
    sequences, starts = defaultdict(list), defaultdict(Counter)
    for r in corpus_pipeline.run(spark, scratch).collect():
        assert r.doc_id in texts and len(r.ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        starts[r.doc_id][r.start] += 1
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(starts) > len(texts) / 4
    assert len({" ".join(texts[i].split()) for i in starts}) == len(starts)
    assert all(len(set(times.values())) == 1 for times in starts.values())  # every piece as often as the text


def test_best_fit_is_as_good_as_one_by_one():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 3000)
    runs = packing.best_fit(Counter(lengths.tolist()), 100)
    used = max(first + n for _, _, n, first, _ in runs)
    gaps = []
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 100) - length)
    assert used == len(gaps)


def test_no_documents(no_docs):
    assert packing.pack(no_docs, FOLDER).count() == 0
    assert source_mix.mix_sources(no_docs).count() == 0


def targets_by_rounds(sizes, weights, most):
    """Share by weight, cap, and share the excess again until no target is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        target = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: most * sizes[s] for s in free if target[s] > most * sizes[s]}
        if not above:
            return {**capped, **target}
        capped.update(above)


def test_mix_meets_targets(docs, rows):
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = targets_by_rounds(sizes, (1, 2, 3), 3)
    got = source_mix.with_copies(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.doc.source]
        assert r.target == pytest.approx(want[r.doc.source])
        assert 0 <= r.copies <= 3
        rate = r.target / r.source_size if r.source_size else 0
        assert abs(r.copies - rate) < 1
    again = source_mix.with_copies(docs.repartition(5)).collect()
    assert Counter((r.doc.doc_id, r.copies) for r in got) == Counter((r.doc.doc_id, r.copies) for r in again)
    mixed = source_mix.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in got)
