import re

import numpy as np
import pytest

from retailwx.llm import periodic

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_hand(words):
    """Stretches that agree at a distance, each with its smallest one."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(24, 3 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((s, p, e) for (s, e), p in found.items())


def test_nested_and_touching_runs():
    """Texts of repeated, cut and nested passages over few words, several in one chunk."""
    rng = np.random.default_rng(1)
    for _ in range(300):
        texts = []
        for _ in range(rng.integers(1, 5)):
            parts = [np.zeros(0, np.int64)]
            for _ in range(rng.integers(0, 6)):
                part = np.tile(rng.integers(0, rng.integers(1, 5), rng.integers(1, 20)), rng.integers(1, 9))
                if rng.random() < 0.4:
                    part = np.tile(np.append(part, 9), rng.integers(1, 5))
                parts.append(part[: rng.integers(0, len(part) + 1)] if rng.random() < 0.5 else part)
            texts.append(np.concatenate(parts))
        cuts = np.cumsum([0, *map(len, texts)])
        got = periodic.find_runs(np.concatenate(texts), cuts)
        want = [(s + cut, p, e + cut) for text, cut in zip(texts, cuts) for s, p, e in runs_by_hand(text.tolist())]
        assert list(zip(got.start.tolist(), got.period.tolist(), got.end.tolist())) == want


def test_long_uniform_text():
    got = periodic.find_runs(np.zeros(500_000, np.int64), np.array([0, 250_000, 500_000]))
    assert list(zip(*map(np.ndarray.tolist, got))) == [(0, 250_000, 1), (250_000, 500_000, 1)]


def test_runs_of_documents(docs, rows):
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic.periodic_runs(docs).collect()]
    want = []
    for doc_id, text, _ in rows:
        words = SPLIT.findall(text or "")
        if len(words) > 20_000:  # one long uniform text with another last word
            runs = [(0, len(words) - 1, 1)]
        else:
            runs = [(s, e - s, p) for s, p, e in runs_by_hand(words)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_nothing_to_search(no_docs):
    assert periodic.periodic_runs(no_docs).count() == 0
    with pytest.raises(ValueError):
        periodic.find_runs(np.zeros(9, np.int64), np.array([0, 9]), least_words=10)
