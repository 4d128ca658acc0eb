"""Product analysis: which products sell differently by temperature and rain.

Daily product rows are summarised per product *name*, so products that share
a name merge.  Findings need sensitivity labels equal to ``High`` exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailwx.functions.expressions import (
    UNKNOWN,
    binned_band,
    percent_change,
    percent_text,
)
from retailwx.functions.ordering import number_rows
from retailwx.session import broadcast_if_small

HIGH = "High"


def high_sensitivity_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows whose sensitivity label in ``column`` is exactly ``High`` (case and spaces matter)."""
    return df.filter(F.col(column) == HIGH)


def product_daily_sales(
    fact: DataFrame, products: DataFrame, small_products: bool | None = None
) -> DataFrame:
    """Quantity and sales per product, day, rain flag and maximum temperature.

    A product-date splits into several rows when its stores had different weather.
    The sums are taken per product id first (combined map-side), and the
    product's name, category and labels, which depend on the id alone, are
    joined to the much smaller result, so the shuffle carries no text columns.
    """
    sums = fact.groupBy("product_id", "date", "is_rainy", "temperature_max").agg(
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum("total_sales").cast("decimal(18,2)").alias("total_sales"),
    )
    labels = broadcast_if_small(products.select(
        "product_id", "product_name", "category", "temperature_sensitivity",
        "rainfall_sensitivity",
    ), small_products)
    return sums.join(labels, "product_id", "inner").select(
        "product_id", "product_name", "category", "temperature_sensitivity",
        "rainfall_sensitivity", "date", "is_rainy", "temperature_max", "total_quantity",
        "total_sales",
    )


def _measures():
    n = F.count(F.lit(1))
    return [
        (F.sum("total_quantity").cast("double") / n).alias("average_daily_quantity"),
        F.sum("total_quantity").cast("long").alias("total_quantity"),
        (F.sum("total_sales").cast("double") / n).alias("average_daily_sales"),
        F.sum("total_sales").cast("decimal(18,2)").alias("total_sales"),
    ]


def product_temperature_summary(product_daily: DataFrame) -> DataFrame:
    """Average and total daily quantity and sales by name, category, label and band."""
    banded = product_daily.withColumn(
        "temperature_range", binned_band(F.col("temperature_max"), UNKNOWN)
    )
    kept = banded.filter(
        F.col("temperature_range").isNotNull() & F.col("product_name").isNotNull()
        & F.col("category").isNotNull() & F.col("temperature_sensitivity").isNotNull()
    )
    return kept.groupBy(
        "product_name", "category", "temperature_sensitivity", "temperature_range"
    ).agg(*_measures())


def product_rain_summary(product_daily: DataFrame) -> DataFrame:
    """Average and total daily quantity and sales by name, category, label and rain flag."""
    kept = product_daily.filter(
        F.col("product_name").isNotNull() & F.col("category").isNotNull()
        & F.col("rainfall_sensitivity").isNotNull() & F.col("is_rainy").isNotNull()
    )
    return kept.groupBy("product_name", "category", "rainfall_sensitivity", "is_rainy").agg(
        *_measures()
    )


def product_band_means(product_daily: DataFrame) -> DataFrame:
    """Mean daily sales of temperature-``High`` products by name and band."""
    banded = high_sensitivity_filter(product_daily, "temperature_sensitivity").withColumn(
        "temperature_range", binned_band(F.col("temperature_max"), UNKNOWN)
    )
    return (
        banded.filter(F.col("temperature_range").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_name", "temperature_range")
        .agg((F.sum("total_sales").cast("double") / F.count(F.lit(1))).alias("avg_sales"))
    )


def product_rain_means(product_daily: DataFrame) -> DataFrame:
    """Mean daily sales of rainfall-``High`` products by name and rain flag."""
    return (
        high_sensitivity_filter(product_daily, "rainfall_sensitivity").filter(
            F.col("product_name").isNotNull() & F.col("is_rainy").isNotNull()
        )
        .groupBy("product_name", "is_rainy")
        .agg((F.sum("total_sales").cast("double") / F.count(F.lit(1))).alias("avg_sales"))
    )


def product_temperature_spread(band_means: DataFrame) -> DataFrame:
    """Per product name, highest minus lowest band mean.

    Empty unless the band means hold at least two distinct bands overall; a
    one-band product then gets 0.  The guard is a one-row aggregate joined back
    on a constant key, so no rows are gathered anywhere.
    """
    spread = band_means.groupBy("product_name").agg(
        (F.max("avg_sales") - F.min("avg_sales")).alias("max_diff"),
        F.lit(1).alias("_k"),
    )
    guard = (
        band_means.agg(F.count_distinct("temperature_range").alias("_bands"))
        .filter(F.col("_bands") >= 2)
        .select(F.lit(1).alias("_k"))
    )
    return spread.join(F.broadcast(guard), "_k", "left_semi").select("product_name", "max_diff")


def top_temperature_products(spread: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest spreads, ties to the earlier name, numbered from 1."""
    top = spread.orderBy(F.desc("max_diff"), F.asc("product_name")).limit(k)
    w = Window.orderBy(F.desc("max_diff"), F.asc("product_name"))
    return top.select(F.row_number().over(w).alias("position"), "product_name", "max_diff")


def top_product_band_sales(band_means: DataFrame, top: DataFrame) -> DataFrame:
    """Band means of the top products (chart data)."""
    return band_means.join(F.broadcast(top.select("product_name")), "product_name", "left_semi")


def product_temperature_findings(band_means: DataFrame, top: DataFrame) -> DataFrame:
    """Best and worst band of each top product, with their percent difference.

    Ties go to the label first in text order.  A product whose worst mean is
    not above 0 is dropped after the top products are chosen, and positions are
    renumbered in top order.
    """
    rows = band_means.join(F.broadcast(top.select("position", "product_name")), "product_name")
    best_key = F.struct(-F.col("avg_sales"), F.col("temperature_range"))
    worst_key = F.struct(F.col("avg_sales"), F.col("temperature_range"))
    ext = rows.groupBy("position", "product_name").agg(
        F.min_by("temperature_range", best_key).alias("best_temperature"),
        F.min_by("temperature_range", worst_key).alias("worst_temperature"),
        F.max("avg_sales").alias("_best"),
        F.min("avg_sales").alias("_worst"),
    ).filter(F.col("_worst") > 0)
    pct = percent_change(F.col("_best"), F.col("_worst"))
    w = Window.orderBy("position")
    return ext.select(
        F.row_number().over(w).cast("int").alias("position"),
        F.col("product_name").alias("product"),
        "best_temperature", "worst_temperature",
        pct.alias("sales_difference_pct"),
        F.concat(percent_text(pct), F.lit("%")).alias("sales_difference_percentage"),
    )


def product_rain_findings(rain_means: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Rain-sensitive products whose rainy and dry means differ by more than ``threshold`` %."""
    pivoted = rain_means.groupBy("product_name").agg(
        F.max(F.when(~F.col("is_rainy"), F.col("avg_sales"))).alias("_dry"),
        F.max(F.when(F.col("is_rainy"), F.col("avg_sales"))).alias("_rainy"),
    )
    change = percent_change(F.col("_rainy"), F.col("_dry"))
    kept = pivoted.filter((F.col("_dry") > 0) & F.col("_rainy").isNotNull()).withColumn(
        "_change", change
    ).filter(F.abs(F.col("_change")) > threshold)
    return number_rows(kept, [F.col("product_name")]).select(
        "position",
        F.col("product_name").alias("product"),
        F.when(F.col("_change") > 0, F.lit("rainy days")).otherwise(F.lit("non-rainy days"))
        .alias("performs_better_on"),
        F.abs(F.col("_change")).alias("sales_difference_pct"),
        F.concat(percent_text(F.col("_change")), F.lit("%")).alias("sales_difference_percentage"),
    )


def product_sensitivity_insights(temperature: DataFrame, rain: DataFrame) -> DataFrame:
    """Both product findings lists as one table with a ``list`` column."""
    t = temperature.select(
        F.lit("temperature").alias("list"), "position", "product", "best_temperature",
        "worst_temperature", F.lit(None).cast("string").alias("performs_better_on"),
        "sales_difference_pct", "sales_difference_percentage",
    )
    r = rain.select(
        F.lit("rainfall").alias("list"), "position", "product",
        F.lit(None).cast("string").alias("best_temperature"),
        F.lit(None).cast("string").alias("worst_temperature"), "performs_better_on",
        "sales_difference_pct", "sales_difference_percentage",
    )
    return t.unionByName(r)
