"""Small builders of made-up extract rows for the tests."""

from __future__ import annotations

import datetime as dt

from retailwx import schemas
from retailwx.sources.extracts import conform

TILL_DDL = (
    "invoice_id string, line_no int, sale_time string, store_id bigint, product_id bigint, "
    "customer_id bigint, quantity int, unit_price double, line_total double, currency string, "
    "ingested_at timestamp_ntz"
)
STORES_DDL = (
    "store_id bigint, store_name string, city string, country string, num_employees int, "
    "zip_code string"
)
PRODUCTS_DDL = (
    "product_id bigint, description_en string, category string, production_cost double, "
    "temperature_sensitivity string, rainfall_sensitivity string"
)
WEATHER_DDL = (
    "date date, city string, region string, temperature_max double, temperature_min double, "
    "rain_sum double, precipitation_hours double"
)
ARRIVED = dt.datetime(2024, 3, 7, 8, 0, 0)


def till(spark, rows):
    """Till lines from (invoice, sale_time, store, product, customer, quantity, total) tuples."""
    full = [(inv, i + 1, t, s, p, c, q, None, a, "EUR", ARRIVED)
            for i, (inv, t, s, p, c, q, a) in enumerate(rows)]
    return conform(spark.createDataFrame(full, TILL_DDL), schemas.TILL_LINES)


def shops(spark, rows):
    return conform(spark.createDataFrame(rows, STORES_DDL), schemas.SHOP_SITES)


def catalog(spark, rows):
    return conform(spark.createDataFrame(rows, PRODUCTS_DDL), schemas.PRODUCT_CATALOG)


def rows_of(df, order=None):
    cols = order or df.columns
    return sorted([tuple(r) for r in df.select(*cols).collect()], key=str)
