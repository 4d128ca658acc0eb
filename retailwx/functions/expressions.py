"""Column expressions: temperature bands, rain flag, percent change and text helpers.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperature range labels shared by the reports and the findings.
COOL = "Cool (< 25°C)"
MODERATE = "Moderate (25-30°C)"
HOT = "Hot (> 30°C)"
UNKNOWN = "Unknown"

# Label order used to break ties: binary text order for product findings,
# bin order for store sizes.
LABEL_TEXT_ORDER = [COOL, HOT, MODERATE, UNKNOWN]
BIN_ORDER = [COOL, MODERATE, HOT]

# Messages of the rain-impact findings.
INSUFFICIENT_IMPACT = "Insufficient data to determine rain impact"
INSUFFICIENT_NOTE = "Missing data for either rainy or non-rainy conditions"


def rain_flag(rain: Column) -> Column:
    """True when rain fell (``rain > 0``); false otherwise, including null rain."""
    return F.when(rain > 0, F.lit(True)).otherwise(F.lit(False))


def report_band(t: Column) -> Column:
    """Band of the sales reports: below 25 Cool, 25 to 30 inclusive Moderate, else Hot.

    Null temperatures and anything above 30 fall into Hot.
    """
    return (
        F.when(t < 25, F.lit(COOL))
        .when(t.between(25, 30), F.lit(MODERATE))
        .otherwise(F.lit(HOT))
    )


def binned_band(t: Column, null_label: str | None = None) -> Column:
    """Right-closed bins (0, 25], (25, 30], (30, 100] of the insight jobs.

    A null temperature gets ``null_label`` (``Unknown`` for products, none for
    stores).  Values at or below 0 and above 100 get null, and callers drop them.
    """
    expr = F.when(t.isNull(), F.lit(null_label)) if null_label is not None else None
    bins = [
        ((t > 0) & (t <= 25), COOL),
        ((t > 25) & (t <= 30), MODERATE),
        ((t > 30) & (t <= 100), HOT),
    ]
    for cond, label in bins:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_ordinal(band: Column) -> Column:
    """Position of a band in bin order (Cool 0, Moderate 1, Hot 2) for tie-breaks."""
    return F.array_position(F.array(*[F.lit(b) for b in BIN_ORDER]), band)


def percent_change(new: Column, base: Column) -> Column:
    """``(new - base) / base * 100``; null when either side is null or base is 0."""
    return F.when(base != 0, (new - base) / base * 100)


def percent_text(x: Column) -> Column:
    """``|x|`` rounded half up to two decimals, as text without a sign (``12.50``)."""
    return F.format_string("%.2f", F.round(F.abs(x), 2))


def impact_message(pct: Column) -> Column:
    """``Sales increase/decrease by X% on rainy days``; zero reads as a decrease."""
    return F.concat(
        F.lit("Sales "),
        F.when(pct > 0, F.lit("increase")).otherwise(F.lit("decrease")),
        F.lit(" by "),
        percent_text(pct),
        F.lit("% on rainy days"),
    )


def slug(city: Column) -> Column:
    """City slug: lower case with every space replaced by ``_``."""
    return F.replace(F.lower(city), F.lit(" "), F.lit("_"))


def sale_timestamp(text: Column) -> Column:
    """Parse a sale time written as ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or with ``T``.

    Any other text, and impossible dates or times, give null.
    """
    shape = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z")
    return F.when(shape, text.try_cast("timestamp"))


def sale_date(text: Column) -> Column:
    """Calendar date of a valid sale time, null for invalid text."""
    return F.to_date(sale_timestamp(text))


def money(x: Column) -> Column:
    """Exact two-decimal money value."""
    return x.cast("decimal(18,2)")


def exact_sum(x: Column) -> Column:
    """Sum of money values, exact at two decimals, kept as ``decimal(18,2)``."""
    return F.sum(money(x)).cast("decimal(18,2)")


def mean_of_money(x: Column) -> Column:
    """Mean of money values computed from the exact sum, returned as double."""
    return F.sum(money(x)).cast("double") / F.count(x)
