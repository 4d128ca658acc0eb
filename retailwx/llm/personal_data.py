"""Personal data in texts: exact patterns, plus spans accepted by weak supervision."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.llm.spans import apart_from, spans_of_kind, text_before
from retailwx.llm.tables import let, stored, text_or_empty

KINDS = ("email", "ip", "card", "phone")

# A match of these starts right after the last one or at the start of a run, which spares the
# search from trying every character of a long run.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Looser forms, which need more evidence: addresses spelt out, and numbers without a country code.
SPELT_EMAIL = (
    r"(?<![A-Za-z0-9_%+-])(?<![A-Za-z0-9_%+-]\.)[A-Za-z0-9_%+-]++(?:\.[A-Za-z0-9_%+-]++)*+\x20?[\[(]at[\])]\x20?"
    r"[A-Za-z0-9-]++(?:(?:\x20?[\[(]dot[\])]\x20?|\.)[A-Za-z0-9-]++)++"
)
LOCAL_PHONE = r"(?<![0-9+().-])\(?[0-9]{3,5}\)?[\x20./-][0-9]{3,4}[\x20./-][0-9]{3,4}(?![0-9.-])"

MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "de", "fr", "es", "uk")
CONTEXT = r"(?i)(?:\b(?:e-?mail|mail|contact|write|tel|phone|call|fax|mobile|cell|reach)\b)[^\n]{0,24}$"
_AROUND = 40
# Signs in a match that the classifier looks at, all 128 combinations of them.
MARKS = ("+", "(", "-", "/", " ", "@", "[")


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit of a string of digits is right."""

    def value(i: Column) -> Column:
        digit = F.substr(number, F.length(number) - i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return F.when(i % 2 == 1, doubled).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(number) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans of the exact patterns, by kind as in ``KINDS`` and then by place."""
    return F.concat(
        spans_of_kind(text, "email", 0, EMAIL, "@"),
        spans_of_kind(text, "ip", 1, IP, r"[0-9]\.[0-9]", lambda m: m.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        spans_of_kind(
            text, "card", 2, CARD, r"[0-9][\x20-]?[0-9]",
            lambda m: let(digits(m), lambda d: F.length(d).between(13, 19) & passes_luhn(d)),
        ),
        spans_of_kind(text, "phone", 3, PHONE, r"\+[0-9]", lambda m: F.length(digits(m)).between(9, 15)),
    )


def _judged(text: Column, spans: Column, exact: bool) -> Column:
    """Spans with one vote of each labeler (1 yes, 0 no, -1 abstains) and the classifier's features."""

    def judge(s: Column, before: Column) -> Column:
        is_mail, n = s["kind"] == "email", F.length(digits(s["match"]))
        ending = F.lower(F.regexp_extract(s["match"], "([A-Za-z]+)[^A-Za-z]*$", 1))
        votes = [
            F.lit(int(exact)),
            F.when(is_mail, ending.isin(*MAIL_ENDINGS).cast("int")).otherwise(-1),
            F.when(before.rlike(CONTEXT), 1).otherwise(F.lit(0 if not exact else -1)),
            F.when(is_mail, -1).otherwise((n.between(10, 13)).cast("int")),
        ]
        features = [
            F.concat(F.lit("kind:"), s["kind"]),
            F.concat(F.lit("marks:"), *[F.when(s["match"].contains(mark), mark).otherwise("") for mark in MARKS]),
            F.concat(F.lit("context:"), before.rlike(CONTEXT).cast("string")),
            F.concat(F.lit("digits:"), F.least(n, F.lit(16)).cast("string")),
        ]
        return F.struct(
            s["order"].alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
            F.array_join(F.array(*[v.cast("string") for v in votes]), ",").alias("votes"),
            F.array(*features).alias("features"), F.lit(exact).alias("exact"),
        )

    return text_before(text, _AROUND, lambda before: F.transform(spans, lambda s: judge(s, before(s["start"]))))


class Reliability(NamedTuple):
    """Chance of a yes vote of each labeler on true and on false spans, and the share of true ones."""

    on_true: list[float]
    on_false: list[float]
    share: float

    def posterior(self, votes: tuple[int, ...]) -> float:
        odds = math.log(self.share / (1 - self.share))
        for vote, yes, no in zip(votes, self.on_true, self.on_false):
            if vote >= 0:
                odds += math.log(yes / no) if vote else math.log((1 - yes) / (1 - no))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> Reliability:
    """Expectation-maximisation over the counts of vote patterns, without any true labels."""
    n = len(next(iter(patterns)))
    now = Reliability([0.8] * n, [0.3] * n, 0.5)
    for _ in range(rounds):
        true, false = [[1.0, 1.0] for _ in range(n)], [[1.0, 1.0] for _ in range(n)]
        mass = total = 0.0
        for votes, count in patterns.items():
            p = now.posterior(votes)
            mass, total = mass + p * count, total + count
            for i, vote in enumerate(votes):
                if vote >= 0:
                    true[i][vote] += p * count
                    false[i][vote] += (1 - p) * count
        now = Reliability(
            [yes / (no + yes) for no, yes in true], [yes / (no + yes) for no, yes in false],
            (mass + 1) / (total + 2),
        )
    return now


def train_span_classifier(candidates: DataFrame) -> Callable[[Column], Column]:
    """Gives the log-odds that a span is personal data from the column of its features.

    ``candidates`` has ``votes`` and ``features``.  Only counts by vote pattern and by
    feature value reach the driver; both are bounded by the rules above (at most 81
    patterns and 151 values), whatever the number of texts.  The classifier is naive Bayes on the
    estimated labels, so it also judges spans on which most labelers abstain.
    """
    patterns = {
        tuple(map(int, r["votes"].split(","))): r["n"]
        for r in candidates.groupBy("votes").agg(F.count("*").alias("n")).collect()
    }
    if not patterns:
        return lambda features: F.lit(-1.0)
    reliability = estimate_reliability(patterns)
    posterior = F.create_map(*[
        F.lit(x) for votes in patterns for x in (",".join(map(str, votes)), reliability.posterior(votes))
    ])
    counted = (
        candidates.select(posterior[F.col("votes")].alias("p"), F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("p").alias("true"), F.sum(1 - F.col("p")).alias("false"))
        .collect()
    )
    share = sum(reliability.posterior(v) * n for v, n in patterns.items()), sum(patterns.values())
    prior = (share[0] + 1) / (share[1] - share[0] + 1)
    values = {r["feature"]: math.log((r["true"] + 1) / (r["false"] + 1) / prior) for r in counted}
    weights = F.create_map(*[F.lit(x) for item in values.items() for x in item])
    return lambda features: F.lit(math.log(prior)) + F.aggregate(
        features, F.lit(0.0), lambda total, f: total + F.coalesce(weights[f], F.lit(0.0))
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of each document: ``doc_id, base, spans``.

    ``base`` has the spans of the exact patterns (``order, start, end, kind``, code
    points, end exclusive), which always stay.  ``spans`` adds looser matches that
    the trained classifier accepts and that overlap no exact one; both are sorted by
    kind and place.

    A null text counts as empty and gives empty lists.  Repeated rows and rows
    without an id are answered as they come.  Without any candidate in the table no
    classifier is trained and nothing is added.
    """
    text = F.col("text")
    loose = F.concat(
        spans_of_kind(text, "email", 0, SPELT_EMAIL, r"[\[(]at[\])]"),
        spans_of_kind(text, "phone", 3, LOCAL_PHONE, r"[0-9]{3}\)?[\x20./-][0-9]{3}"),
    )
    found = stored(
        docs.select("doc_id", text_or_empty().alias("text"))
        .select("doc_id", "text", base_spans(text).alias("exact"), loose.alias("loose"))
        .select("doc_id", F.concat(_judged(text, F.col("exact"), True), _judged(text, F.col("loose"), False)).alias("all")),
        "personal-data-candidates",
    )
    candidates = found.select(F.explode("all").alias("s")).select("s.votes", "s.features")
    score = train_span_classifier(candidates)

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["order"], s["start"], s["end"], s["kind"]))

    accepted = apart_from(plain(F.filter("all", lambda s: ~s["exact"] & (score(s["features"]) > 0))), F.col("base"))
    return (
        found.withColumn("base", plain(F.filter("all", lambda s: s["exact"])))
        .select("doc_id", "base", F.array_sort(F.concat("base", accepted)).alias("spans"))
    )
