"""When customers come: visits by hour, customer and weather, and store-days that stand out.

A visit is one invoice, or one customer's day, at a store; what was bought does not matter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailwx.functions.expressions import rain_flag, sale_date
from retailwx.session import broadcast_if_small, dealt, is_small, size_flag, stored


def selling_days(
    visits: DataFrame, stores: DataFrame, weather: DataFrame, small: bool | Mapping[str, bool] | None = None,
    tasks: Sequence[int] = (),
) -> DataFrame:
    """``store_id, date, is_rainy`` of each store's days with a visit and a weather record."""
    places = broadcast_if_small(stores.select("store_id", "location"), size_flag(small, "stores"))
    flags = broadcast_if_small(
        weather.select("date", F.col("city").alias("location"), rain_flag(F.col("rain_sum")).alias("is_rainy")),
        size_flag(small, "weather"),
    )
    days = dealt(visits.select("store_id", "date"), tasks, "store_id", "date").distinct().join(places, "store_id").join(flags, ["date", "location"])
    return stored(days.select("store_id", "date", "is_rainy"), "selling-days")


def _on_days(visits: DataFrame, days: DataFrame, tasks: Sequence[int]) -> DataFrame:
    """``visits`` with the columns of their store's day."""
    if is_small(days, None):
        return visits.join(F.broadcast(days), ["store_id", "date"])
    return dealt(visits, tasks, "store_id", "date").join(days, ["store_id", "date"])


def customer_weather_segments(
    transactions: DataFrame, stores: DataFrame, weather: DataFrame,
    small: bool | Mapping[str, bool] | None = None, least_visits: int = 10, limit: float = 1.96,
    tasks: Sequence[int] = (),
) -> DataFrame:
    """Whether each customer shops on rainy days more often than the stores' weather suggests.

    If weather did not matter, a visit would be rainy with the store's share of rainy
    days; ``z`` is the distance from that in standard deviations.  ``tasks`` (see
    ``tasks_for``) is the number of tasks for groups of transactions.
    """
    key = ["customer_id", "store_id", "date"]
    visits = stored(dealt(transactions.select(*key), tasks, *key).distinct(), "customer-days")
    days = selling_days(visits, stores, weather, small, tasks)
    shares = days.groupBy("store_id").agg((F.count_if("is_rainy") / F.count("*")).alias("share"))
    days = days.join(F.broadcast(shares) if size_flag(small, "stores") else shares, "store_id")
    spread = F.sqrt("_variance")
    z = F.when(spread > 0, (F.col("rainy_visits") - F.col("expected_rainy_visits")) / spread)
    segment = (
        F.when(F.col("visits") < least_visits, "too few visits")
        .when(F.col("z") > limit, "rainy days").when(F.col("z") < -limit, "dry days").otherwise("any weather")
    )
    return (
        dealt(_on_days(visits, days, tasks), tasks, "customer_id").groupBy("customer_id")
        .agg(
            F.count("*").alias("visits"), F.count_if("is_rainy").alias("rainy_visits"),
            F.sum("share").alias("expected_rainy_visits"),
            F.sum(F.col("share") * (1 - F.col("share"))).alias("_variance"),
        )
        .withColumn("z", z).withColumn("segment", segment).drop("_variance")
    )


def store_hourly_visits_by_rain(
    lines: DataFrame, transactions: DataFrame, stores: DataFrame, weather: DataFrame,
    small: bool | Mapping[str, bool] | None = None, tasks: Sequence[int] = (),
) -> DataFrame:
    """Invoices for each hour of a store's average rainy and dry day.

    The hour is that of the invoice's first line with a time; invoices without one
    have a null hour.  Days without a visit in an hour count as 0.  ``tasks`` (see
    ``tasks_for``) is the number of tasks for groups of transactions.
    """
    key = ["transaction_id", "store_id", "date"]
    visits = stored(dealt(transactions.select(*key), tasks, *key).distinct(), "invoices")
    days = selling_days(visits, stores, weather, small, tasks)
    # Read from the text, so that no time zone can move it.
    hour = F.substring("sale_time", 12, 2).try_cast("int")
    timed = (
        lines.where(F.length("sale_time") > 10)
        .select(F.col("invoice_id").alias("transaction_id"), "store_id", sale_date(F.col("sale_time")).alias("date"),
                hour.alias("hour"))
        .where("date IS NOT NULL")
    )
    hours = dealt(timed, tasks, *key).groupBy(*key).agg(F.min("hour").alias("hour"))
    counted = (
        _on_days(dealt(visits, tasks, *key).join(hours, key, "left"), days, tasks)
        .groupBy("store_id", "is_rainy", "hour").agg(F.count("*").alias("visits"))
    )
    return counted.join(
        days.groupBy("store_id", "is_rainy").agg(F.count("*").alias("days")), ["store_id", "is_rainy"]
    ).select("store_id", "is_rainy", "hour", "visits", "days", (F.col("visits") / F.col("days")).alias("visits_per_day"))


def _median(ordered: Column) -> Column:
    """Exact median of a sorted array of decimals: half the sum of the middle two."""
    n = F.size(ordered)
    middle = F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))
    return middle * F.lit(0.5).cast("decimal(2,1)")


def _median_and_spread(values: Column) -> Column:
    """Array of one struct: the median of ``values`` and their median distance from it."""
    return F.transform(
        F.transform(F.array(F.sort_array(values)), lambda v: F.struct(v.alias("v"), _median(v).alias("m"))),
        lambda x: F.struct(
            x["m"].alias("_expected"),
            _median(F.sort_array(F.transform(x["v"], lambda s: F.abs(s - x["m"])))).alias("_spread"),
        ),
    )


def unusual_store_days(
    store_daily: DataFrame, store_weather: DataFrame, days_back: int = 90, least_days: int = 10,
    spreads: int = 5, silent_percent: int = 10,
) -> DataFrame:
    """Store-days with sales far from what the store sold on recent days of such weather.

    Each day is compared with the store's rainy or dry days of the last ``days_back``
    days, by median and median deviation, so earlier unusual days hardly matter.  A day
    without any sale stands out where the store is seldom silent.
    """
    sales = store_daily.select("store_id", "date", "daily_sales")
    spans = sales.groupBy("store_id").agg(F.min("date").alias("_first"))
    latest = sales.agg(F.max("date").alias("_latest"))  # one row
    days = (
        store_weather.select("store_id", "date", "is_rainy").join(spans, "store_id").join(F.broadcast(latest))
        .where("date BETWEEN _first AND _latest").join(sales, ["store_id", "date"], "left")
        .withColumn("_day", F.unix_date("date"))
    )
    # At most one row for each of the days before.
    recent = Window.partitionBy("store_id", "is_rainy").orderBy("_day").rangeBetween(-days_back, -1)
    compared = days.select(
        "store_id", "date", "is_rainy", "daily_sales", F.collect_list("daily_sales").over(recent).alias("_sales"),
        F.count("*").over(recent).alias("_all"),
    ).where(F.size("_sales") >= least_days)
    # As rows of their own the medians are computed once, however often they are read.
    compared = compared.select("*", F.inline(_median_and_spread(F.col("_sales"))))
    silent = F.col("_all") - F.size("_sales")
    distance = F.col("daily_sales") - F.col("_expected")
    kind = (
        F.when(F.col("daily_sales").isNull(), F.when(100 * silent <= silent_percent * F.col("_all"), "no sales"))
        .when(distance > spreads * F.col("_spread"), "high").when(-distance > spreads * F.col("_spread"), "low")
    )
    return compared.select(
        "store_id", "date", "is_rainy", F.coalesce("daily_sales", F.lit(0)).cast("decimal(18,2)").alias("daily_sales"),
        F.size("_sales").cast("long").alias("comparison_days"), F.col("_expected").cast("double").alias("expected_sales"),
        F.col("_spread").cast("double").alias("spread"), kind.alias("kind"),
    ).where("kind IS NOT NULL")
