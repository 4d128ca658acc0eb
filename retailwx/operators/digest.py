"""The final report: a findings digest and three written conclusions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.functions.ordering import number_rows

DIGEST_COLUMNS = [
    "section", "position", "subject", "impact", "best_temperature", "worst_temperature",
    "sales_difference_percentage", "average_sales_no_rain", "average_sales_with_rain", "note",
    "date_generated",
]

# Titles and opening words of the three conclusions.
REGION_TITLE = "Weather Impact by Region"
PRODUCT_TITLE = "Weather-Sensitive Products"
SIZE_TITLE = "Store Performance by Size in Different Weather Conditions"
REGION_PREFIX = "Regional analysis: "
PRODUCT_PREFIX = "Weather-sensitive products: "
SIZE_PREFIX = "Store performance by size: "


def _none(t: str = "string") -> Column:
    return F.lit(None).cast(t)


def date_text(date_generated: dt.date | str | None) -> Column:
    """``yyyy-MM-dd`` text of the given date, or of today when none is given."""
    if date_generated is None:
        return F.date_format(F.current_date(), "yyyy-MM-dd")
    return F.date_format(F.lit(str(date_generated)).cast("date"), "yyyy-MM-dd")


def findings_digest(
    region_impact: DataFrame,
    temperature_findings: DataFrame,
    rain_findings: DataFrame,
    size_findings: DataFrame,
    date_generated: dt.date | str | None = None,
    head: int = 3,
) -> DataFrame:
    """All region and store-size findings and the first ``head`` of each product list."""
    regional = number_rows(region_impact, [F.col("region")]).select(
        F.lit("regional_findings").alias("section"), "position",
        F.col("region").alias("subject"), "impact", _none().alias("best_temperature"),
        _none().alias("worst_temperature"), _none().alias("sales_difference_percentage"),
        "average_sales_no_rain", "average_sales_with_rain", "note",
    )
    temperature = temperature_findings.filter(F.col("position") <= head).select(
        F.lit("temperature_sensitive_products").alias("section"), "position",
        F.col("product").alias("subject"), _none().alias("impact"), "best_temperature",
        "worst_temperature", "sales_difference_percentage",
        _none("double").alias("average_sales_no_rain"),
        _none("double").alias("average_sales_with_rain"), _none().alias("note"),
    )
    rain = rain_findings.filter(F.col("position") <= head).select(
        F.lit("rainfall_sensitive_products").alias("section"), "position",
        F.col("product").alias("subject"), F.col("performs_better_on").alias("impact"),
        _none().alias("best_temperature"), _none().alias("worst_temperature"),
        "sales_difference_percentage", _none("double").alias("average_sales_no_rain"),
        _none("double").alias("average_sales_with_rain"), _none().alias("note"),
    )
    sizes = number_rows(size_findings, [F.col("store_size")]).select(
        F.lit("store_size_findings").alias("section"), "position",
        F.col("store_size").alias("subject"), F.col("rainy_days_impact").alias("impact"),
        F.col("best_temperature_range").alias("best_temperature"),
        F.col("worst_temperature_range").alias("worst_temperature"),
        _none().alias("sales_difference_percentage"), "average_sales_no_rain",
        "average_sales_with_rain", "note",
    )
    return (
        regional.unionByName(temperature).unionByName(rain).unionByName(sizes)
        .withColumn("position", F.col("position").cast("int"))
        .withColumn("date_generated", date_text(date_generated))
        .select(*DIGEST_COLUMNS)
    )


def _signed(pct: Column) -> Column:
    sign = F.when(pct < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, F.format_string("%.2f", F.round(F.abs(pct), 2)))


def _opt(cond: Column, text: Column) -> Column:
    return F.when(cond, text).otherwise(F.lit(""))


def findings_conclusions(
    region_impact: DataFrame,
    temperature_findings: DataFrame,
    rain_findings: DataFrame,
    size_findings: DataFrame,
    north: str = "North",
    south: str = "South",
    central: str = "Central",
    small: str = "Small",
    large: str = "Large",
) -> DataFrame:
    """Three ``(title, content)`` rows; a missing finding leaves its clause out.

    Each conclusion is one global aggregate over its findings, which returns
    exactly one row even when the findings are empty.
    """
    def pct_of(name: str) -> Column:
        return F.max(F.when(F.col("region") == name, F.col("sales_change_pct")))

    regions = region_impact.agg(*[pct_of(n).alias(f"_r{i}") for i, n in
                                  enumerate([north, south, central])])
    region_text = F.concat(F.lit(REGION_PREFIX), *[
        _opt(F.col(f"_r{i}").isNotNull(),
             F.concat(F.lit(f"{n}: "), _signed(F.col(f"_r{i}")), F.lit("% on rainy days. ")))
        for i, n in enumerate([north, south, central])
    ])
    region_row = regions.select(F.lit(REGION_TITLE).alias("title"), region_text.alias("content"))

    firsts = temperature_findings.select(
        F.lit("t").alias("_list"), "position", "product", "best_temperature", "worst_temperature",
        _none().alias("performs_better_on"), "sales_difference_percentage",
    ).unionByName(rain_findings.select(
        F.lit("r").alias("_list"), "position", "product", _none().alias("best_temperature"),
        _none().alias("worst_temperature"), "performs_better_on", "sales_difference_percentage",
    )).filter(F.col("position") == 1)

    def first_of(lst: str, c: str) -> Column:
        return F.max(F.when(F.col("_list") == lst, F.col(c))).alias(f"_{lst}_{c}")

    cols = ["product", "best_temperature", "worst_temperature", "performs_better_on",
            "sales_difference_percentage"]
    heads = firsts.agg(*[first_of("t", c) for c in cols], *[first_of("r", c) for c in cols],
                       F.count_if(F.col("_list") == "t").alias("_t"),
                       F.count_if(F.col("_list") == "r").alias("_r"))
    product_text = F.concat(
        F.lit(PRODUCT_PREFIX),
        _opt(F.col("_t") > 0, F.concat(
            F.col("_t_product"), F.lit(" has the best sales in "), F.col("_t_best_temperature"),
            F.lit(" conditions and the lowest in "), F.col("_t_worst_temperature"),
            F.lit(" conditions, with a difference of "), F.col("_t_sales_difference_percentage"),
            F.lit(". "))),
        _opt(F.col("_r") > 0, F.concat(
            F.col("_r_product"), F.lit(" performs better on "), F.col("_r_performs_better_on"),
            F.lit(" with a difference of "), F.col("_r_sales_difference_percentage"), F.lit("."))),
    )
    product_row = heads.select(F.lit(PRODUCT_TITLE).alias("title"), product_text.alias("content"))

    def size_val(name: str, c: str) -> Column:
        return F.max(F.when(F.col("store_size") == name, F.col(c)))

    sizes = size_findings.agg(
        size_val(small, "sales_change_pct").alias("_sp"),
        size_val(large, "sales_change_pct").alias("_lp"),
        size_val(small, "rainy_days_impact").alias("_si"),
        size_val(large, "rainy_days_impact").alias("_li"),
        size_val(small, "best_temperature_range").alias("_sb"),
        size_val(large, "best_temperature_range").alias("_lb"),
    )
    size_text = F.concat(
        F.lit(SIZE_PREFIX),
        _opt(F.col("_sp").isNotNull() & F.col("_lp").isNotNull(), F.concat(
            F.lit("Small stores have "), F.col("_si"), F.lit(" while large stores have "),
            F.col("_li"), F.lit(". "))),
        _opt(F.col("_sb").isNotNull() & F.col("_lb").isNotNull(), F.concat(
            F.lit("Small stores perform best in "), F.col("_sb"),
            F.lit(" temperature conditions, while large stores perform best in "), F.col("_lb"),
            F.lit(" conditions."))),
    )
    size_row = sizes.select(F.lit(SIZE_TITLE).alias("title"), size_text.alias("content"))
    return region_row.unionByName(product_row).unionByName(size_row)
