"""Data-quality audits: unmatched sales, city matching, weather coverage, loads.

These explain where rows go missing between the raw extracts and the
findings: sales without weather, stores whose city is spelt differently,
city-days without usable weather, and the row and money flow of the sales load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.functions.expressions import exact_sum, sale_date
from retailwx.operators import ingest
from retailwx.operators.weather import DEFAULT_END, DEFAULT_START
from retailwx.session import broadcast_if_small

VALID_LABELS = ["High", "medium", "low"]


def normalised_city(c: Column) -> Column:
    """City text with surrounding white space removed (Unicode rules), lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def city_lookup(cities: DataFrame, small: bool | None) -> tuple[DataFrame, DataFrame]:
    """Exact city names and the normalised form of each, ready to join."""
    names = cities.select(F.col("city").alias("_city")).filter(F.col("_city").isNotNull()).distinct()
    exact = broadcast_if_small(names.select("_city", F.lit(True).alias("_exact")), small)
    near = broadcast_if_small(
        names.groupBy(normalised_city(F.col("_city")).alias("_norm"))
        .agg(F.min("_city").alias("_suggested")),
        small,
    )
    return exact, near


def unmatched_sales_diagnosis(
    fact: DataFrame, weather: DataFrame, small: bool | None = None
) -> DataFrame:
    """Per store, the fact sales that found no weather, and why."""
    unmatched = fact.filter(F.col("is_rainy").isNull()).groupBy("store_id", "location").agg(
        F.count(F.lit(1)).alias("unmatched_rows"),
        F.sum("total_sales").cast("decimal(18,2)").alias("unmatched_sales"),
    )
    exact, near = city_lookup(weather, small)
    joined = (
        unmatched.join(exact, F.col("location") == F.col("_city"), "left")
        .join(near, normalised_city(F.col("location")) == F.col("_norm"), "left")
    )
    reason = (
        F.when(F.col("location").isNull(), F.lit("no city"))
        .when(F.col("_exact").isNull() & F.col("_suggested").isNotNull(), F.lit("near match"))
        .when(F.col("_exact").isNull(), F.lit("unknown city"))
        .otherwise(F.lit("missing days"))
    )
    return joined.select(
        "store_id", "location", "unmatched_rows", "unmatched_sales", reason.alias("reason")
    )


def store_city_match_audit(
    stores: DataFrame, locations: DataFrame, small: bool | None = None
) -> DataFrame:
    """Stores whose city matches no weather location exactly, with a suggestion."""
    exact, near = city_lookup(locations, small)
    joined = (
        stores.select("store_id", "location")
        .join(exact, F.col("location") == F.col("_city"), "left")
        .filter(F.col("_exact").isNull())
        .join(near, normalised_city(F.col("location")) == F.col("_norm"), "left")
    )
    reason = (
        F.when(F.col("location").isNull(), F.lit("no city"))
        .when(F.col("_suggested").isNotNull(), F.lit("case or spaces"))
        .otherwise(F.lit("unknown city"))
    )
    return joined.select(
        "store_id", "location", F.col("_suggested").alias("suggested_city"), reason.alias("reason")
    )


def weather_coverage_gaps(
    responses: DataFrame,
    locations: DataFrame,
    collected: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """City-days of the span without usable weather, with the reason."""
    days = F.when(
        F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))
    plan = locations.select("city", F.explode(days).alias("date"))
    fetched = responses.groupBy("city", F.col("request_date").alias("date")).agg(
        F.bool_or(F.col("status") == 200).alias("_ok")
    )
    usable = collected.select(
        "city", "date",
        (F.col("temperature_max").isNotNull() | F.col("temperature_min").isNotNull()
         | F.col("rain_sum").isNotNull() | F.col("precipitation_hours").isNotNull())
        .alias("_usable"),
    )
    joined = plan.join(fetched, ["city", "date"], "left").join(usable, ["city", "date"], "left")
    reason = (
        F.when(F.col("_ok").isNull(), F.lit("not fetched"))
        .when(~F.col("_ok"), F.lit("failed"))
        .when(~F.col("_usable"), F.lit("empty"))
    )
    return joined.select("city", "date", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def weather_fetch_quality(
    responses: DataFrame, locations: DataFrame, small: bool | None = None
) -> DataFrame:
    """Per city: responses, successes, failures, coverage and refetched days."""
    per_day = responses.groupBy("city", "request_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("status") == 200).alias("_ok"),
    )
    per_city = per_day.groupBy("city").agg(
        F.sum("_n").alias("responses"),
        F.sum("_ok").alias("successes"),
        (F.sum("_n") - F.sum("_ok")).alias("failures"),
        F.count(F.lit(1)).alias("days_requested"),
        F.count_if(F.col("_ok") > 0).alias("days_with_success"),
        F.count_if(F.col("_ok") >= 2).alias("refetched_days"),
    )
    known = broadcast_if_small(
        locations.select(F.col("city").alias("_city")).distinct(), small
    )
    return per_city.join(known, F.col("city") == F.col("_city"), "left").select(
        "city", "responses", "successes", "failures", "days_requested", "days_with_success",
        "refetched_days", F.col("_city").isNotNull().alias("known_location"),
    )


def _stages(df: DataFrame, stages: list[tuple[str, Column]], quantity: str,
            sales: str) -> DataFrame:
    """Rows, quantity and sales of several subsets of ``df`` in one aggregate pass.

    ``stages`` pairs each stage name with the condition selecting its rows; the
    one-row result is unpivoted into one row per stage.
    """
    q = F.coalesce(F.col(quantity).cast("long"), F.lit(0))
    m = F.coalesce(F.col(sales).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    aggs = []
    for i, (_, cond) in enumerate(stages):
        aggs += [
            F.count_if(cond).alias(f"r{i}"),
            F.coalesce(F.sum(F.when(cond, q)), F.lit(0)).cast("long").alias(f"q{i}"),
            F.coalesce(F.sum(F.when(cond, m)), F.lit(0)).cast("decimal(18,2)").alias(f"s{i}"),
        ]
    totals = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(f"r{i}").alias("rows"),
                 F.col(f"q{i}").alias("quantity"), F.col(f"s{i}").alias("sales"))
        for i, (name, _) in enumerate(stages)
    ])
    return totals.select(F.inline(rows))


def load_reconciliation(lines: DataFrame, ranked: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows, quantity and sales at each stage from raw till lines to the fact.

    ``ranked`` is the ``ranked_merge`` of the lines (merged rows with reason and
    rank) and ``fact`` the fact built from its accepted rows.  Three aggregate
    passes (raw lines, merged rows, fact) give all nine stages; each is a
    global aggregate combined map-side, so nothing is gathered in one place.
    """
    keys = F.coalesce(ingest.merge_keys_present(), F.lit(False))
    reason = F.col("reason")
    rank = F.col("_rank")
    line_stages = _stages(lines, [("raw", F.lit(True)), ("null key", ~keys)],
                          "quantity", "line_total")
    merged_stages = _stages(ranked, [
        ("merged", F.lit(True)),
        ("bad date", F.coalesce(reason == "bad date", F.lit(False))),
        ("unknown store", F.coalesce(reason == "unknown store", F.lit(False))),
        ("unknown product", F.coalesce(reason == "unknown product", F.lit(False))),
        ("duplicate", F.coalesce(rank > 1, F.lit(False))),
        ("accepted", F.coalesce(rank == 1, F.lit(False))),
    ], "quantity", "total_amount")
    fact_stage = _stages(fact, [("fact", F.lit(True))], "quantity", "total_sales")
    return line_stages.unionByName(merged_stages).unionByName(fact_stage)


def sensitivity_label_audit(products: DataFrame) -> DataFrame:
    """Products whose sensitivity labels are not exactly ``High``, ``medium`` or ``low``."""
    labels = products.select(
        "product_id",
        F.explode(F.array(
            F.struct(F.lit("temperature_sensitivity").alias("label"),
                     F.col("temperature_sensitivity").alias("value")),
            F.struct(F.lit("rainfall_sensitivity").alias("label"),
                     F.col("rainfall_sensitivity").alias("value")),
        )).alias("l"),
    ).select("product_id", "l.label", "l.value")
    valid = [v.lower() for v in VALID_LABELS]
    near = F.coalesce(
        F.lower(F.regexp_replace(F.col("value"), r"(?U)^\s+|\s+$", "")).isin(valid), F.lit(False)
    )
    return labels.filter(~F.coalesce(F.col("value").isin(VALID_LABELS), F.lit(False))).select(
        "product_id", "label", "value", near.alias("near_valid")
    )


def product_name_collisions(products: DataFrame) -> DataFrame:
    """Product names held by two or more product ids (compared exactly)."""
    return (
        products.filter(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("category").alias("categories"),
        )
        .filter(F.col("products") >= 2)
    )


def ingestion_lag_profile(lines: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per sale date: lines, late lines, largest lag in days and ingestion span."""
    dated = lines.select(sale_date(F.col("sale_time")).alias("date"), "ingested_at").filter(
        F.col("date").isNotNull()
    )
    cutoff = F.date_add(F.col("date"), late_after_days).cast("timestamp_ntz")
    return dated.groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("ingested_at") >= cutoff).alias("late_lines"),
        F.max(F.datediff(F.to_date("ingested_at"), F.col("date"))).cast("int").alias("max_lag_days"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
