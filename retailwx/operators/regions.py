"""Regional analysis: how rain changes average daily sales per region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.functions.expressions import (
    INSUFFICIENT_IMPACT,
    INSUFFICIENT_NOTE,
    impact_message,
    percent_change,
)


def region_daily_sales(fact: DataFrame) -> DataFrame:
    """Sales and mean weather per region and day; ``had_rain`` if any sale met rain.

    ``bool_or`` ignores nulls, so sales without weather do not make a day dry.
    """
    return fact.groupBy("region", "date").agg(
        F.sum("total_sales").cast("decimal(18,2)").alias("daily_sales"),
        F.avg("temperature_max").alias("avg_max_temp"),
        F.avg("temperature_min").alias("avg_min_temp"),
        F.avg("rain_sum").alias("avg_rain"),
        F.bool_or("is_rainy").alias("had_rain"),
    )


def region_rain_summary(region_daily: DataFrame) -> DataFrame:
    """Mean, total and count of region-day sales by region and ``had_rain``."""
    return (
        region_daily.filter(F.col("region").isNotNull() & F.col("had_rain").isNotNull())
        .groupBy("region", "had_rain")
        .agg(
            (F.sum("daily_sales").cast("double") / F.count(F.lit(1))).alias("average_daily_sales"),
            F.sum("daily_sales").cast("decimal(18,2)").alias("total_sales"),
            F.count(F.lit(1)).alias("number_of_days"),
        )
    )


def rain_impact(summary: DataFrame, key: str, flag: str, impact_name: str) -> DataFrame:
    """Rainy-against-dry change of ``average_daily_sales`` per ``key``, with a message.

    Shared by the region and store-size findings.  Needs both a dry and a rainy
    mean and a non-zero dry mean; otherwise the row reports insufficient data.
    """
    pivoted = summary.groupBy(key).agg(
        F.max(F.when(~F.col(flag), F.col("average_daily_sales"))).alias("_dry"),
        F.max(F.when(F.col(flag), F.col("average_daily_sales"))).alias("_rainy"),
    )
    pct = percent_change(F.col("_rainy"), F.col("_dry"))
    ok = pct.isNotNull()

    def if_ok(c: Column) -> Column:
        return F.when(ok, c)

    return pivoted.select(
        key,
        F.when(ok, impact_message(pct)).otherwise(F.lit(INSUFFICIENT_IMPACT)).alias(impact_name),
        if_ok(F.col("_dry")).alias("average_sales_no_rain"),
        if_ok(F.col("_rainy")).alias("average_sales_with_rain"),
        pct.alias("sales_change_pct"),
        F.when(~ok, F.lit(INSUFFICIENT_NOTE)).alias("note"),
    )


def region_rain_impact(summary: DataFrame) -> DataFrame:
    """Per region, percent change of average daily sales on rainy against dry days."""
    return rain_impact(summary, "region", "had_rain", "impact")


def rain_impact_by_country_category(fact: DataFrame) -> DataFrame:
    """Rain impact on average daily sales per store region and product category."""
    days = (
        fact.filter(F.col("region").isNotNull() & F.col("category").isNotNull())
        .groupBy("region", "category", "date")
        .agg(F.sum("total_sales").alias("_sales"), F.bool_or("is_rainy").alias("_rain"))
        .filter(F.col("_rain").isNotNull())
    )
    out = days.groupBy("region", "category").agg(
        F.count_if(~F.col("_rain")).alias("dry_days"),
        F.count_if(F.col("_rain")).alias("rainy_days"),
        (F.sum(F.when(~F.col("_rain"), F.col("_sales"))).cast("double")
         / F.count_if(~F.col("_rain"))).alias("average_sales_no_rain"),
        (F.sum(F.when(F.col("_rain"), F.col("_sales"))).cast("double")
         / F.count_if(F.col("_rain"))).alias("average_sales_with_rain"),
    )
    return out.withColumn(
        "sales_change_pct",
        percent_change(F.col("average_sales_with_rain"), F.col("average_sales_no_rain")),
    )
