"""Secrets in texts, scanned once for each distinct content and rule version."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.llm.spans import spans_of_kind
from retailwx.llm.tables import stored, text_or_empty


class Rule(NamedTuple):
    """A named pattern.  Raise ``version`` with any change, so that stored texts are scanned anew."""

    name: str
    version: int
    pattern: str
    hint: str
    keep: Callable[[Column], Column] | None = None

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


_ASSIGN = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
_VALUE = "[A-Za-z0-9+/_.=-]"
_NAMES = "(?i)password|passwd|secret|token|api_?key"

RULES: Sequence[Rule] = (
    Rule("assign", 1, f"{_ASSIGN}{_VALUE}+", _NAMES,
         lambda m: F.length(F.regexp_extract(m, f"^{_ASSIGN}({_VALUE}+)", 1)) >= 8),
    # Runs that are long enough: a shorter run fails as a whole.
    Rule("access", 1, "AKIA[A-Z0-9]{12,}", "AKIA"),
    Rule("hex", 1, "[0-9a-f]{32,}", "[0-9a-f]{32}"),
    Rule("private_key", 1, "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", "-----BEGIN "),
    Rule("code_host", 1, "gh[pousr]_[A-Za-z0-9]{36,}", "gh[pousr]_"),
    Rule("chat", 1, "xox[abprs]-[A-Za-z0-9-]{10,}", "xox[abprs]-"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", r"eyJ"),
)


def content_id(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the texts that the ledger has not seen under the current rules.

    ``versions`` has one row for each stored version of a document, with its
    ``text``.  Equal texts are scanned once.  Returns new ledger rows, stored:
    ``blob`` (content id), ``rules`` (those applied now) and ``spans``.  Append them
    to the ledger's table; scanning the same versions again then returns no rows.
    """
    blobs = (
        versions.select(text_or_empty().alias("text")).select(content_id(F.col("text")).alias("blob"), "text").distinct()
    )
    keys = F.array(*[F.lit(r.key) for r in rules])
    if ledger is None:
        blobs = blobs.withColumn("todo", keys)
    else:
        done = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        todo = F.array_except(keys, F.coalesce("done", F.array().cast("array<string>")))
        blobs = blobs.join(done, "blob", "left").withColumn("todo", todo).where(F.size("todo") > 0)
    spans = [
        F.when(
            F.array_contains("todo", rule.key),
            spans_of_kind(F.col("text"), rule.name, order, rule.pattern, rule.hint, rule.keep),
        ).otherwise(F.array().cast("array<struct<order:int,start:long,end:long,kind:string,match:string>>"))
        for order, rule in enumerate(rules)
    ]
    placed = F.transform(
        F.concat(*spans),
        lambda s: F.struct(s["start"], s["order"], s["end"], s["kind"],
                           F.element_at(keys, s["order"] + 1).alias("rule")),
    )
    return stored(blobs.select("blob", F.col("todo").alias("rules"), placed.alias("spans")), "secret-ledger")


def find_secrets(
    docs: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Secrets of each document: ``doc_id, spans`` sorted by place and then by rule.

    A span is ``start, order, end, kind, rule`` (code points, end exclusive).  The
    texts that are new to ``ledger`` are scanned first; its findings and the new ones
    then go back to every row with that text.

    A null text counts as empty and has no spans.  Repeated rows and rows without an
    id are answered as they come; an empty table gives an empty result.
    """
    new = scan_unseen(docs, ledger, rules)
    known = new if ledger is None else new.unionByName(ledger)
    current = F.filter("spans", lambda s: s["rule"].isin(*[r.key for r in rules]))
    findings = (
        known.select("blob", F.explode(current).alias("span")).distinct()
        .groupBy("blob").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    )
    paths = docs.select("doc_id", content_id(text_or_empty()).alias("blob"))
    nothing = F.array().cast(findings.schema["spans"].dataType)
    return paths.join(findings, "blob", "left").select("doc_id", F.coalesce("spans", nothing).alias("spans"))
