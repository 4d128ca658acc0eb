"""Quality rules kept as a ledger of measurements and failure bits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.llm.tables import WHITE_SPACE, let, text_or_empty

WINDOW = 5  # words in a window that counts as repeated when it comes twice
SYMBOLS = "#*$%&|<>"

# Every rule fails on its condition.  The place in this mapping is the rule's bit, so new
# rules go to the end and the bits of stored ledgers keep their meaning.
RULES: Mapping[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "mostly_symbols": "2 * n_symbols > n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
    "many_symbols": "10 * n_symbols > n_words",
}
# A policy names the rules that reject a document.
POLICIES: Mapping[str, Sequence[str]] = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "mostly_symbols", "odd_word_length", "repeated_lines"),
    # Debris of tables has about one symbol for two words, prose hardly any.
    "v2": ("too_few_words", "repeated_windows", "many_symbols", "odd_word_length", "repeated_lines"),
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(hashes: Column) -> Column:
    """Words in windows that occur twice or more, from the hash of each window in order."""
    marked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeats(rows: Column) -> Column:
        def same(i: Column, x: Column) -> Column:
            return F.coalesce(F.get(rows, i)["h"] == x["h"], F.lit(False))

        return F.filter(rows, lambda x, i: same(i - 1, x) | same(i + 1, x))

    places = F.array_sort(F.transform(let(marked, repeats), lambda x: x["i"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        places,
        start,
        lambda acc, p: F.struct(
            p.alias("last"), (acc["n"] + F.least(p - acc["last"], F.lit(WINDOW))).alias("n")
        ),
        lambda acc: acc["n"],
    )


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of every document: ``doc_id`` and counts as long.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier line) and
    ``n_repeat_words`` (words inside 5-word windows that the text holds twice or
    more).  A null text counts as empty and measures zero everywhere.
    """
    text = F.col("text")
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(_without(x, " \t\u000b\f\r")) > 0)
    windows = let(
        F.col("words"),
        lambda w: F.transform(
            F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW))
        ),
    )
    measured = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .select(
            "doc_id",
            F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
            F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"),
            F.length(_without(text, " \t\n\u000b\f\r")).alias("word_chars"),
            (F.length(text) - F.length(_without(text, SYMBOLS))).alias("n_symbols"),
        )
        .withColumn("windows", F.when(F.size("words") >= WINDOW, windows))
    )
    # Sorting the windows is only needed where some repeat.
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return measured.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(has_repeats, _repeated_words(F.col("windows")))
        .otherwise(F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def rule_ledger(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """``measure`` with ``failures``: bit i is set when the i-th rule fails.

    One row for each input row, repeated rows and rows without an id included.
    Store the result once and apply any number of policies to it.
    """
    bits = [F.when(F.expr(cond), F.lit(1 << i)).otherwise(F.lit(0)) for i, cond in enumerate(rules.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures.cast("long"))


def policy_mask(names: Sequence[str], rules: Mapping[str, str] = RULES) -> int:
    return sum(1 << list(rules).index(name) for name in names)


def passes(policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> Column:
    """Whether a ledger row has none of the policy's failures."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policies[policy]))) == 0


def ablation(ledger: DataFrame, policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """What each rule of a policy does: ``rule, n_failed, n_only`` (rejected by no other rule).

    The ledger is first counted by failure mask, so at most 2^rules rows are compared.
    """
    own = F.col("failures").bitwiseAND(F.lit(policy_mask(policies[policy])))
    masks = ledger.groupBy(own.alias("mask")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask([name])).cast("long").alias("bit"))
        for name in policies[policy]
    ]))
    failed = F.col("mask").bitwiseAND(F.col("rule.bit")) != 0
    return (
        masks.select("mask", "n", rules.alias("rule"))
        .groupBy(F.col("rule.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("mask") == F.col("rule.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
        )
    )
