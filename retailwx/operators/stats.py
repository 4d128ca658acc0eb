"""Statistics over the fact: approximate counts and quantiles, and regressions.

Approximate aggregates keep small fixed-size sketches per group (HyperLogLog++
for distinct counts, Greenwald-Khanna summaries for quantiles), so their state
does not grow with the rows of a group.  Least-squares fits are solved from
per-group sums of centred cross products.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.functions.expressions import rain_flag
from retailwx.session import broadcast_if_small, size_flag

# Relative standard deviation of the distinct-count sketch; 1% keeps the error
# well inside 5% while each sketch stays a few kilobytes.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most about 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_region_rain(
    transactions: DataFrame,
    stores: DataFrame,
    weather: DataFrame,
    small: bool | Mapping[str, bool] | None = None,
) -> DataFrame:
    """Transactions and approximate distinct customers by store region and rain flag.

    Each transaction takes its store's region and the rain flag of the store
    city's weather that day (null without weather), exactly as the weather is
    attached to stores.  Both joins go to dimension-sized tables (stores, and
    weather keyed by city and day), which are broadcast when their size allows.
    """
    dims = broadcast_if_small(stores.select("store_id", "region", "location"),
                              size_flag(small, "stores"))
    wx = broadcast_if_small(weather.select(
        F.col("date").alias("_wx_date"), F.col("city").alias("_wx_city"),
        rain_flag(F.col("rain_sum")).alias("is_rainy"),
    ), size_flag(small, "weather"))
    rows = transactions.join(dims, "store_id", "left").join(
        wx, (F.col("date") == F.col("_wx_date")) & (F.col("location") == F.col("_wx_city")), "left"
    )
    return rows.groupBy("region", "is_rainy").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("distinct_customers"),
    )


def _quantiles(c: Column, qs: list[float]) -> Column:
    return F.percentile_approx(c, qs, QUANTILE_ACCURACY)


def approx_store_day_sales_quantiles(store_daily: DataFrame) -> DataFrame:
    """Approximate quartiles and 90th percentile of store-day sales by size and rain flag."""
    qs = [0.25, 0.5, 0.75, 0.9]
    out = (
        store_daily.filter(F.col("store_size").isNotNull() & F.col("is_rainy").isNotNull())
        .groupBy("store_size", "is_rainy")
        .agg(F.count(F.lit(1)).alias("days"),
             _quantiles(F.col("daily_sales").cast("double"), qs).alias("_q"))
    )
    return out.select(
        "store_size", "is_rainy", "days",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])],
    )


def approx_temperature_quantiles_by_region(fact: DataFrame) -> DataFrame:
    """Approximate deciles of the sale-day maximum temperature per region."""
    qs = [0.1, 0.5, 0.9]
    out = (
        fact.filter(F.col("region").isNotNull() & F.col("temperature_max").isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("rows"), _quantiles(F.col("temperature_max"), qs).alias("_q"))
    )
    return out.select(
        "region", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])]
    )


def least_squares_two(df: DataFrame, keys: list[str], y: str, x1: str, x2: str) -> DataFrame:
    """Per key, the least-squares fit ``y ~ intercept + b1 * x1 + b2 * x2`` and its r².

    One aggregation: Spark's covariances are updated around running means, which
    keeps the normal equations well conditioned.  Rows with a null value are left
    out.  A fit that is not unique (fewer than three rows, or collinear inputs)
    gives null coefficients; r² is null when y does not vary.
    """
    rows = df.select(*keys, F.col(y).cast("double").alias("_y"), F.col(x1).cast("double").alias("_x1"),
                     F.col(x2).cast("double").alias("_x2")).na.drop(subset=["_y", "_x1", "_x2"])
    s = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(c).alias(f"m{c}") for c in ("_y", "_x1", "_x2")],
        F.covar_pop("_x1", "_x1").alias("v11"), F.covar_pop("_x2", "_x2").alias("v22"),
        F.covar_pop("_x1", "_x2").alias("v12"), F.covar_pop("_x1", "_y").alias("v1y"),
        F.covar_pop("_x2", "_y").alias("v2y"), F.covar_pop("_y", "_y").alias("vyy"),
    )
    scale = F.col("v11") * F.col("v22")
    det = scale - F.col("v12") * F.col("v12")
    unique = (F.col("n") >= 3) & (scale > 0) & (det > scale * F.lit(1e-10))
    b1 = F.when(unique, (F.col("v22") * F.col("v1y") - F.col("v12") * F.col("v2y")) / det)
    b2 = F.when(unique, (F.col("v11") * F.col("v2y") - F.col("v12") * F.col("v1y")) / det)
    explained = F.col("b1") * F.col("v1y") + F.col("b2") * F.col("v2y")
    return s.withColumns({"b1": b1, "b2": b2}).select(
        *keys, "n", (F.col("m_y") - F.col("b1") * F.col("m_x1") - F.col("b2") * F.col("m_x2")).alias("intercept"),
        "b1", "b2", F.when(F.col("vyy") > 0, 1 - (F.col("vyy") - explained) / F.col("vyy")).alias("r2"),
    )


def sales_weather_regression(region_daily: DataFrame) -> DataFrame:
    """Per region, least squares of daily sales on mean rain and mean maximum temperature."""
    rows = region_daily.filter(
        F.col("region").isNotNull() & F.col("avg_rain").isNotNull()
        & F.col("avg_max_temp").isNotNull()
    )
    fit = least_squares_two(rows, ["region"], "daily_sales", "avg_rain", "avg_max_temp")
    return fit.select(
        "region", F.col("n").alias("days"), "intercept", F.col("b1").alias("rain_coef"),
        F.col("b2").alias("temp_coef"), F.when(F.col("b1").isNotNull(), F.col("r2")).alias("r2"),
    )
