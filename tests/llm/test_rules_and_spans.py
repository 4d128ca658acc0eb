import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailwx.llm import personal_data, quality_rules, queries, secret_scan, spans

SPLIT = re.compile(r"[^\x20\x09-\x0D]+")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def personal_by_hand(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append(("email", m.start(), m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def test_exact_personal_data(docs, rows):
    got = personal_data.find_personal_data(docs).collect()
    want = Counter((i, tuple(personal_by_hand(t or ""))) for i, t, _ in rows)
    assert Counter((r.doc_id, tuple((s.kind, s.start, s.end) for s in r.base)) for r in got) == want
    assert any(spans for _, spans in want)
    for r in got:
        assert set(r.base) <= set(r.spans)


def test_weak_labels_add_spelt_addresses(spark):
    """Made-up contact lines: spans near telling words are accepted, and no exact one is lost."""
    texts = [f"please mail ann{i}@site{i}.org or call +49 30 1234{i:04d}" for i in range(40)]
    texts += [f"contact mail bob{i} (at) host{i} (dot) com today" for i in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(frame).collect()}
    assert all(len(got[i].base) == 2 for i in range(40))
    for i in range(40, 80):
        assert not got[i].base
        assert [texts[i][s.start : s.end] for s in got[i].spans] == [f"bob{i - 40} (at) host{i - 40} (dot) com"]


def test_reliability_is_recovered():
    """Votes with known reliabilities: two good labelers and one that guesses."""
    patterns = {}
    for truth, weight in ((1, 600), (0, 400)):
        for a in (0, 1):
            for b in (0, 1):
                for c in (0, 1):
                    p = (0.9 if a == truth else 0.1) * (0.85 if b == truth else 0.15) * 0.5
                    patterns[a, b, c] = patterns.get((a, b, c), 0) + weight * p
    found = personal_data.estimate_reliability(patterns, rounds=500)
    assert found.on_true[0] - found.on_false[0] > 0.6
    assert abs(found.on_true[2] - found.on_false[2]) < 0.1


def secrets_by_hand(text):
    found = []
    assign = r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    for order, (kind, pattern, least, group) in enumerate(
        [("assign", assign, 8, 2), ("access", "AKIA[A-Z0-9]+", 16, 0), ("hex", "[0-9a-f]+", 32, 0)]
    ):
        found += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def test_secrets(docs, rows):
    got = secret_scan.find_secrets(docs).collect()
    want = Counter((i, tuple(secrets_by_hand(t or ""))) for i, t, _ in rows)
    base = ("assign", "access", "hex")
    assert Counter(
        (r.doc_id, tuple((s.start, s.order, s.end, s.kind) for s in r.spans if s.kind in base)) for r in got
    ) == want
    assert any(spans for _, spans in want)


def test_ledger_scans_only_what_is_new(spark):
    """The credentials here are made up for the test."""
    key = "token = " + "abcd1234" * 3
    docs = spark.createDataFrame([(1, key), (2, key), (3, "nothing")], "doc_id long, text string")
    rules = secret_scan.RULES[:3]
    ledger = secret_scan.scan_unseen(docs, rules=rules)
    assert ledger.count() == 2
    assert secret_scan.scan_unseen(docs, ledger, rules).count() == 0
    more = docs.union(spark.createDataFrame([(4, "AKIA" + "A" * 12)], docs.schema))
    assert secret_scan.scan_unseen(more, ledger, rules).count() == 1
    raised = [rules[0]._replace(version=2), *rules[1:]]
    again = secret_scan.scan_unseen(docs, ledger, raised)
    assert {tuple(r.rules) for r in again.collect()} == {("assign@2",)}
    found = {r.doc_id: [s.rule for s in r.spans] for r in secret_scan.find_secrets(more, ledger, raised).collect()}
    assert found == {1: ["assign@2"], 2: ["assign@2"], 3: [], 4: ["access@1"]}


def digest(found):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in found).encode()).hexdigest()


def test_columns_of_the_span_queries(spark, docs, rows, scratch):
    """Counts and digests of the exact spans, which are all among the written ones."""
    docs.write.parquet(f"{scratch}/documents.parquet")

    def personal(text):
        return personal_by_hand(text), personal_data.KINDS

    def secrets(text):
        return [(kind, start, end) for start, _, end, kind in secrets_by_hand(text)], ("assign", "access", "hex")

    for query, by_hand in ((queries.personal_data_spans, personal), (queries.secret_spans, secrets)):
        want = Counter()
        for doc_id, text, _ in rows:
            found, kinds = by_hand(text or "")
            want[(doc_id, *(sum(f[0] == k for f in found) for k in kinds), digest(found))] += 1
        got = query(spark, scratch).collect()
        assert Counter(tuple(r)[:-1] for r in got) == want
        written = {r.doc_id: set(r.spans.split(",")) for r in got}
        for doc_id, text, _ in rows:
            if [i for i, _, _ in rows].count(doc_id) == 1:
                assert {":".join(map(str, f)) for f in by_hand(text or "")[0]} <= written[doc_id]


def test_texts_full_of_matches(spark):
    """A hundred thousand made-up addresses and hashes in one text, each found in its place."""
    hosts = [f"10.0.{i // 250 % 250}.{i % 250}" for i in range(100_000)]
    hashes = [f"{i:040x}" for i in range(100_000)]
    docs = spark.createDataFrame([(1, ", ".join(hosts)), (2, ", ".join(hashes))], "doc_id long, text string")
    for find, doc_id, parts in ((personal_data.find_personal_data, 1, hosts), (secret_scan.find_secrets, 2, hashes)):
        found = next(r.spans for r in find(docs).collect() if r.doc_id == doc_id)
        at, places = 0, []
        for part in parts:
            places.append((at, at + len(part)))
            at += len(part) + 2
        assert [(s.start, s.end) for s in found if s.kind in ("ip", "hex")] == places


def test_spans_apart_from_others(spark):
    draw = random.Random(4)

    def some(n):
        cuts = sorted(draw.sample(range(6 * n + 2), 2 * n))
        return list(zip(cuts[::2], cuts[1::2]))

    cases = [(some(n), some(m)) for n, m in ((0, 0), (0, 3), (3, 0), (5, 5), (40, 9), (700, 300), (300, 700), (256, 256))]
    kind = "array<struct<start:long,end:long>>"
    frame = spark.createDataFrame(cases, f"a {kind}, b {kind}")
    for r in frame.select("a", "b", spans.apart_from(F.col("a"), F.col("b")).alias("free")).collect():
        assert r.free == [x for x in r.a if not any(y.start < x.end and x.start < y.end for y in r.b)]


def measured_by_hand(text):
    words = SPLIT.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if SPLIT.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines),
            len(lines) - len(set(lines)), len(inside))


def test_measurements(docs, rows):
    ledger = quality_rules.rule_ledger(docs)
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    got = ledger.withColumn("ok", quality_rules.passes("base")).collect()
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in got) == Counter(
        (i, *measured_by_hand(t or "")) for i, t, _ in rows
    )
    for r in got:
        assert r.ok == (r.n_words >= 10 and 100 * r.n_repeat_words <= 20 * r.n_words)


def test_symbols_tell_table_debris_from_prose(spark, scratch):
    """Made-up texts: cells of a table, and prose that names a price and a share."""
    words = "the shop sold more umbrellas than ever before while rain fell on every day of that long week in spring".split()
    texts = [" | ".join(words), " ".join(words) + " for $9 or 5% less", " ".join(words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id: r.kept for r in queries.rule_verdicts(spark, scratch).collect()} == {0: False, 1: True, 2: True}
    old = quality_rules.rule_ledger(docs).where(quality_rules.passes("v1"))
    assert {r.doc_id for r in old.collect()} == {0, 1, 2}


@pytest.mark.parametrize("policy", ["v1", "v2"])
def test_ablation_counts_rules(docs, policy):
    ledger = quality_rules.rule_ledger(docs).cache()
    own = quality_rules.policy_mask(quality_rules.POLICIES[policy])
    rejected = [r.failures & own for r in ledger.where(~quality_rules.passes(policy)).collect()]
    for r in quality_rules.ablation(ledger, policy).collect():
        bit = quality_rules.policy_mask([r.rule])
        assert r.n_failed == sum(bool(x & bit) for x in rejected)
        assert r.n_only == sum(x == bit for x in rejected)


@pytest.mark.parametrize("find", [personal_data.find_personal_data, secret_scan.find_secrets, quality_rules.rule_ledger])
def test_no_documents(no_docs, find):
    assert find(no_docs.select("text", "doc_id", F.lit("x").alias("spans"))).count() == 0
