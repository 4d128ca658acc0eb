"""The daily sales fact: store-product-day sales with the store city's weather."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailwx import schemas
from retailwx.functions.expressions import rain_flag
from retailwx.session import broadcast_if_small, dealt, size_flag


def daily_store_product_sales(transactions: DataFrame, tasks: Sequence[int] = ()) -> DataFrame:
    """Quantity and sales per date, store and product.

    Aggregated before any join so that the joins see one row per grain.  ``tasks``
    (see ``tasks_for``) keeps the groups of a task few however many there are.
    """
    key = ["date", "store_id", "product_id"]
    return dealt(transactions, tasks, *key).groupBy(*key).agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_sales"),
    )


def sales_weather_fact(
    transactions: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    weather: DataFrame,
    small_dims: bool | Mapping[str, bool] | None = None,
    tasks: Sequence[int] = (),
) -> DataFrame:
    """One row per date, store and product sold, with the store city's weather.

    Daily sales are joined to the loaded stores and products, then left-joined
    to the weather record whose city equals the store's location exactly on the
    same date.  Sales without weather keep null metrics and a null rain flag.
    Stores and the weather table are dimension-sized and are broadcast when the
    size check allows; products are broadcast under the same check.
    ``small_dims`` is the caller's size decision, one for all three or one per
    dimension (``stores``, ``products``, ``weather``); when None each side is
    counted.  ``tasks`` is the number of tasks for the daily sums.
    """
    daily = daily_store_product_sales(transactions, tasks)
    store_dim = broadcast_if_small(stores.select(
        "store_id", "location", "region", F.col("size").alias("store_size")
    ), size_flag(small_dims, "stores"))
    product_dim = broadcast_if_small(
        products.select("product_id", "product_name", "category"), size_flag(small_dims, "products")
    )
    wx = broadcast_if_small(weather.select(
        F.col("date").alias("_wx_date"), F.col("city").alias("_wx_city"),
        "temperature_max", "temperature_min", "rain_sum", "precipitation_hours",
        F.lit(True).alias("_wx_found"),
    ), size_flag(small_dims, "weather"))
    joined = (
        daily.join(store_dim, "store_id", "inner")
        .join(product_dim, "product_id", "inner")
        .join(wx, (F.col("date") == F.col("_wx_date")) & (F.col("location") == F.col("_wx_city")),
              "left")
    )
    return joined.select(
        *[c for c in schemas.FACT_COLUMNS if c != "is_rainy"],
        F.when(F.col("_wx_found"), rain_flag(F.col("rain_sum"))).alias("is_rainy"),
    )


def daily_sales_within_lateness(lines: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Daily store-product sales of till lines that arrived in time (batch form).

    A line counts when its sale time is valid, store and product are present
    and it was ingested before midnight at the start of sale date + 1 +
    ``lateness_days``.  Exact repeated rows count once.
    """
    from retailwx.functions.expressions import exact_sum, sale_date

    dated = lines.withColumn("date", sale_date(F.col("sale_time"))).filter(
        F.col("date").isNotNull() & F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    )
    deadline = F.date_add(F.col("date"), 1 + lateness_days).cast("timestamp_ntz")
    on_time = dated.filter(F.col("ingested_at") < deadline).distinct()
    return on_time.groupBy("date", "store_id", "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(exact_sum(F.col("line_total")), F.lit(0).cast("decimal(18,2)"))
        .alias("total_sales"),
        F.count(F.lit(1)).alias("line_count"),
    )
