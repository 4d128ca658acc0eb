"""Declared schemas of the raw extracts and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Raw extracts, by column name.  Readers select these names and cast to these
# types, so extra columns and a different column order do not matter.
SHOP_SITES = {
    "store_id": T.LongType(),
    "store_name": T.StringType(),
    "city": T.StringType(),
    "country": T.StringType(),
    "num_employees": T.IntegerType(),
    "zip_code": T.StringType(),
}

PRODUCT_CATALOG = {
    "product_id": T.LongType(),
    "description_en": T.StringType(),
    "category": T.StringType(),
    "production_cost": T.DoubleType(),
    "temperature_sensitivity": T.StringType(),
    "rainfall_sensitivity": T.StringType(),
}

# Values of columns that an extract may lack.
DEFAULTS = {"temperature_sensitivity": "medium", "rainfall_sensitivity": "medium"}

TILL_LINES = {
    "invoice_id": T.StringType(),
    "line_no": T.IntegerType(),
    "sale_time": T.StringType(),
    "store_id": T.LongType(),
    "product_id": T.LongType(),
    "customer_id": T.LongType(),
    "quantity": T.IntegerType(),
    "unit_price": T.DoubleType(),
    "line_total": T.DoubleType(),
    "currency": T.StringType(),
    "ingested_at": T.TimestampNTZType(),
}

# Headers of the shop system's own CSV extracts, with the columns they hold.
SHOP_HEADERS = {
    "shop_sites": {
        "Store ID": "store_id", "Store Name": "store_name", "City": "city", "Country": "country",
        "Number of Employees": "num_employees", "ZIP Code": "zip_code",
    },
    "product_catalog": {
        "Product ID": "product_id", "Description EN": "description_en", "Category": "category",
        "Production Cost": "production_cost", "Temperature Sensitivity": "temperature_sensitivity",
        "Rainfall Sensitivity": "rainfall_sensitivity",
    },
    "till_lines": {
        "Invoice ID": "invoice_id", "Date": "sale_time", "Store ID": "store_id", "Product ID": "product_id",
        "Quantity": "quantity", "Line Total": "line_total", "Customer ID": "customer_id",
    },
}

CITY_LOCATIONS = {
    "city": T.StringType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "region": T.StringType(),
    "timezone": T.StringType(),
}

WEATHER_RESPONSES = {
    "response_id": T.LongType(),
    "city": T.StringType(),
    "request_date": T.DateType(),
    "status": T.IntegerType(),
    "fetched_at": T.TimestampNTZType(),
    "body": T.StringType(),
}

ALERT_RESPONSES = {
    "response_id": T.LongType(),
    "area_code": T.StringType(),
    "fetched_at": T.TimestampNTZType(),
    "body": T.StringType(),
}

POINT_RESPONSES = {
    "response_id": T.LongType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "fetched_at": T.TimestampNTZType(),
    "body": T.StringType(),
}

FORECAST_RESPONSES = {
    "response_id": T.LongType(),
    "url": T.StringType(),
    "fetched_at": T.TimestampNTZType(),
    "body": T.StringType(),
}

EXTRACTS = {
    "shop_sites": SHOP_SITES,
    "product_catalog": PRODUCT_CATALOG,
    "till_lines": TILL_LINES,
    "city_locations": CITY_LOCATIONS,
    "weather_responses": WEATHER_RESPONSES,
    "alert_responses": ALERT_RESPONSES,
    "point_responses": POINT_RESPONSES,
    "forecast_responses": FORECAST_RESPONSES,
}

# JSON bodies, declared rather than inferred.
DAILY_BODY = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("temperature_2m_min", T.ArrayType(T.DoubleType())),
        T.StructField("rain_sum", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation_hours", T.ArrayType(T.DoubleType())),
    ])),
])

ALERT_PROPERTIES = T.StructType([
    T.StructField("event", T.StringType()),
    T.StructField("areaDesc", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("instruction", T.StringType()),
])

ALERTS_BODY = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", ALERT_PROPERTIES),
    ]))),
])

POINTS_BODY = T.StructType([
    T.StructField("properties", T.StructType([T.StructField("forecast", T.StringType())])),
])

FORECAST_PERIOD = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("temperature", T.IntegerType()),
    T.StructField("temperatureUnit", T.StringType()),
    T.StructField("windSpeed", T.StringType()),
    T.StructField("windDirection", T.StringType()),
    T.StructField("detailedForecast", T.StringType()),
])

FORECAST_BODY = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("periods", T.ArrayType(FORECAST_PERIOD)),
    ])),
])

# Stored tables.
WEATHER_COLUMNS = [
    "date", "city", "region", "temperature_max", "temperature_min", "rain_sum",
    "precipitation_hours",
]

FACT_COLUMNS = [
    "date", "store_id", "location", "region", "store_size", "product_id", "product_name",
    "category", "quantity", "total_sales", "temperature_max", "temperature_min", "rain_sum",
    "precipitation_hours", "is_rainy",
]

TRANSACTION_COLUMNS = [
    "transaction_id", "date", "store_id", "product_id", "quantity", "total_amount", "customer_id",
]

# Length limits of the stores and products tables, in characters, in column order.
STORE_LIMITS = [
    ("store_name", 100), ("location", 100), ("region", 50), ("size", 20), ("opening_date", 20),
]
PRODUCT_LIMITS = [
    ("product_name", 100), ("category", 50), ("temperature_sensitivity", 20),
    ("rainfall_sensitivity", 20),
]
