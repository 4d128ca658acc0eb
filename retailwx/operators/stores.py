"""Store analysis: how rain and temperature move store-day sales by store size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailwx.functions.expressions import band_ordinal, binned_band, percent_change
from retailwx.operators.regions import rain_impact


def store_daily_sales(fact: DataFrame) -> DataFrame:
    """Sales and units per store and day, with the day's rain flag and maximum temperature."""
    return fact.groupBy(
        "store_id", "location", "region", "store_size", "date", "is_rainy", "temperature_max"
    ).agg(
        F.sum("total_sales").cast("decimal(18,2)").alias("daily_sales"),
        F.sum("quantity").cast("long").alias("daily_units"),
    )


def size_rain_summary(store_daily: DataFrame) -> DataFrame:
    """Store-day sales and units by store size and rain flag."""
    n = F.count(F.lit(1))
    return (
        store_daily.filter(F.col("store_size").isNotNull() & F.col("is_rainy").isNotNull())
        .groupBy("store_size", "is_rainy")
        .agg(
            (F.sum("daily_sales").cast("double") / n).alias("average_daily_sales"),
            F.sum("daily_sales").cast("decimal(18,2)").alias("total_sales"),
            n.alias("store_days"),
            (F.sum("daily_units").cast("double") / n).alias("average_daily_units"),
            F.sum("daily_units").cast("long").alias("total_units"),
        )
    )


def size_band_means(store_daily: DataFrame) -> DataFrame:
    """Mean store-day sales by store size and band; no ``Unknown`` band."""
    banded = store_daily.withColumn("temperature_range", binned_band(F.col("temperature_max")))
    return (
        banded.filter(F.col("store_size").isNotNull() & F.col("temperature_range").isNotNull())
        .groupBy("store_size", "temperature_range")
        .agg((F.sum("daily_sales").cast("double") / F.count(F.lit(1))).alias("avg_sales"))
    )


def size_rain_impact(summary: DataFrame) -> DataFrame:
    """Per store size, percent change of average store-day sales on rainy against dry days."""
    return rain_impact(summary, "store_size", "is_rainy", "rainy_days_impact")


def size_temperature_extremes(band_means: DataFrame) -> DataFrame:
    """Best and worst band per store size; ties go to the band earlier in bin order."""
    order = band_ordinal(F.col("temperature_range"))
    return band_means.groupBy("store_size").agg(
        F.min_by("temperature_range", F.struct(-F.col("avg_sales"), order))
        .alias("best_temperature_range"),
        F.min_by("temperature_range", F.struct(F.col("avg_sales"), order))
        .alias("worst_temperature_range"),
    )


def store_size_findings(impact: DataFrame, extremes: DataFrame) -> DataFrame:
    """Rain impact per store size with its best and worst band, when it has one."""
    return impact.join(extremes, "store_size", "left")


def store_rain_impact(store_daily: DataFrame) -> DataFrame:
    """Per store, mean daily sales on rainy and dry days and the percent change."""
    rows = store_daily.filter(F.col("is_rainy").isNotNull())
    rainy = F.col("is_rainy")
    # location and size depend on the store alone, so grouping by them adds no split
    out = rows.groupBy("store_id", "location", "store_size").agg(
        F.count_if(~rainy).alias("dry_days"),
        F.count_if(rainy).alias("rainy_days"),
        (F.sum(F.when(~rainy, F.col("daily_sales"))).cast("double") / F.count_if(~rainy))
        .alias("average_sales_no_rain"),
        (F.sum(F.when(rainy, F.col("daily_sales"))).cast("double") / F.count_if(rainy))
        .alias("average_sales_with_rain"),
    )
    return out.withColumn(
        "sales_change_pct",
        percent_change(F.col("average_sales_with_rain"), F.col("average_sales_no_rain")),
    )
