"""The three sales reports over the fact and the weather coverage profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailwx.functions.expressions import mean_of_money, report_band


def report_sort(df: DataFrame, keys: list[str]) -> DataFrame:
    """Ascending sort on ``keys`` with nulls last (false sorts before true)."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def sales_by_region_weather(fact: DataFrame) -> DataFrame:
    """Report 1: total and mean fact-row sales by region and rain flag; null groups kept."""
    return fact.groupBy("region", "is_rainy").agg(
        F.sum("total_sales").cast("decimal(18,2)").alias("total_sales"),
        mean_of_money(F.col("total_sales")).alias("avg_sales"),
    )


def product_sales_by_temperature(fact: DataFrame) -> DataFrame:
    """Report 2: sales and quantity by category, product name and report band."""
    return (
        fact.withColumn("temperature_range", report_band(F.col("temperature_max")))
        .groupBy("category", "product_name", "temperature_range")
        .agg(
            F.sum("total_sales").cast("decimal(18,2)").alias("total_sales"),
            F.sum("quantity").cast("long").alias("total_quantity"),
        )
    )


def store_sales_by_size_weather(fact: DataFrame) -> DataFrame:
    """Report 3: sales, distinct sale days and sales per day by store size and rain flag.

    Distinct days are counted per group after a map-side de-duplication of
    (group, date), so the count never gathers a group's rows in one place.
    """
    per_day = fact.groupBy("store_size", "is_rainy", "date").agg(
        F.sum("total_sales").alias("_day_sales")
    )
    return per_day.groupBy("store_size", "is_rainy").agg(
        F.sum("_day_sales").cast("decimal(18,2)").alias("total_sales"),
        F.count(F.lit(1)).alias("number_of_days"),
    ).withColumn(
        "avg_daily_sales", F.col("total_sales").cast("double") / F.col("number_of_days")
    )


def weather_coverage_profile(fact: DataFrame) -> DataFrame:
    """One-row profile of the fact's weather columns.

    Quantiles are exact with linear interpolation at position (n - 1) q.  Spark's
    exact percentile keeps one counter per distinct value, and temperatures have
    one decimal, so its state stays small however many rows there are.
    """
    t = F.col("temperature_max")
    return fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("is_rainy").alias("rain_flags"),
        F.count_if(t.isNull()).alias("null_temperature"),
        F.avg(t).alias("mean"),
        F.stddev_samp(t).alias("stddev"),
        F.min(t).alias("min"),
        F.percentile(t, 0.25).alias("p25"),
        F.percentile(t, 0.5).alias("p50"),
        F.percentile(t, 0.75).alias("p75"),
        F.max(t).alias("max"),
    )
