"""Daily weather: request planning, response decoding and the weather table.

Responses of the daily weather service are stored as rows; decoding keeps the
latest successful response per city and day and reads the first element of
each daily array.  The weather table is replaced one day at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailwx import schemas
from retailwx.functions.expressions import rain_flag, slug
from retailwx.session import broadcast_if_small

DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2025, 6, 30)
# Public endpoint of the daily weather service the requests are planned for.
DEFAULT_BASE_URL = "https://api.open-meteo.com/v1/forecast"
# Daily metrics requested from the service, in request order.
DAILY_METRICS = "temperature_2m_max,temperature_2m_min,rain_sum,precipitation_hours"
# Record stored for a day without weather while the weather table is still empty.
PLACEHOLDER = ("Unknown", "Unknown", 25.0, 15.0, 0.0, 0.0)

METRICS = {
    "temperature_max": "temperature_2m_max",
    "temperature_min": "temperature_2m_min",
    "rain_sum": "rain_sum",
    "precipitation_hours": "precipitation_hours",
}


def _request_url(base_url: str, start: F.Column, end: F.Column) -> F.Column:
    """Address of a location's daily weather from ``start`` to ``end``."""
    return F.concat(
        F.lit(base_url), F.lit("?latitude="), F.col("latitude").cast("string"),
        F.lit("&longitude="), F.col("longitude").cast("string"),
        F.lit(f"&daily={DAILY_METRICS}&timezone="), F.col("timezone"),
        F.lit("&start_date="), F.date_format(start, "yyyy-MM-dd"),
        F.lit("&end_date="), F.date_format(end, "yyyy-MM-dd"),
    )


def weather_request_plan(
    locations: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
    base_url: str = DEFAULT_BASE_URL,
) -> DataFrame:
    """One request per location and date from ``start`` to ``end`` inclusive.

    An empty or reversed range gives no rows.
    """
    days = F.when(
        F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    ).otherwise(F.array().cast("array<date>"))
    url = _request_url(base_url, F.col("date"), F.col("date"))
    return (
        locations.select("city", "region", "latitude", "longitude", "timezone",
                         F.explode(days).alias("date"))
        .select("city", "region", "latitude", "longitude", slug(F.col("city")).alias("city_slug"),
                "date", url.alias("url"))
    )


def weather_backfill_plan(gaps: DataFrame, locations: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One request per city and unbroken run of days in ``gaps`` (``city, date``).

    A date less its running number in the city is the same throughout a run.
    """
    number = F.row_number().over(Window.partitionBy("city").orderBy("date"))
    runs = (
        gaps.select("city", "date").distinct().withColumn("_run", F.date_sub("date", number))
        .groupBy("city", "_run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"))
    )
    return runs.join(locations, "city").select(
        "city", "start_date", "end_date", "days", "latitude", "longitude",
        _request_url(base_url, F.col("start_date"), F.col("end_date")).alias("url"),
    )


def decode_daily_body(body: F.Column) -> F.Column:
    """Struct of the four metrics: the first element of each daily array, NaN as null."""
    parsed = F.from_json(body, schemas.DAILY_BODY)
    fields = []
    for out, name in METRICS.items():
        x = F.get(parsed.getField("daily").getField(name), 0)
        fields.append(F.when(~F.isnan(x), x).alias(out))
    return F.struct(*fields)


def weather_payload_decode(
    responses: DataFrame, locations: DataFrame, small_locations: bool | None = None
) -> DataFrame:
    """Every status-200 response decoded: response id, date, city, region and metrics.

    Other statuses give no row.  A body without the daily arrays, an empty
    array or a null element gives null metrics.
    """
    regions = broadcast_if_small(locations.select("city", F.col("region")), small_locations)
    decoded = responses.filter(F.col("status") == 200).select(
        "response_id", "fetched_at", F.col("request_date").alias("date"), "city",
        decode_daily_body(F.col("body")).alias("m"),
    )
    return decoded.join(regions, "city", "left").select(
        "response_id", "fetched_at", "date", "city", "region",
        *[F.col(f"m.{c}").alias(c) for c in METRICS],
    )


def latest_success(responses: DataFrame) -> DataFrame:
    """Per city and request date, the body of the latest status-200 response.

    Latest is the largest ``fetched_at``, then the larger ``response_id``.  The
    choice is an aggregate, so it is combined map-side before the shuffle.
    """
    return (
        responses.filter(F.col("status") == 200)
        .groupBy("city", "request_date")
        .agg(F.max_by("body", F.struct("fetched_at", "response_id")).alias("body"))
    )


def weather_collect_daily(
    responses: DataFrame, locations: DataFrame, small_locations: bool | None = None
) -> DataFrame:
    """One weather record per city and day with a successful response."""
    regions = broadcast_if_small(locations.select("city", F.col("region")), small_locations)
    decoded = latest_success(responses).select(
        F.col("request_date").alias("date"), "city",
        decode_daily_body(F.col("body")).alias("m"),
    )
    return decoded.join(regions, "city", "left").select(
        "date", "city", "region", *[F.col(f"m.{c}").alias(c) for c in METRICS]
    )


def weather_by_store(
    weather: DataFrame, stores: DataFrame, small_stores: bool | None = None
) -> DataFrame:
    """Every store located in the weather city, with that day's metrics and rain flag.

    The match is exact: case and spaces matter.
    """
    located = broadcast_if_small(
        stores.filter(F.col("location").isNotNull()).select("store_id", "location"), small_stores
    )
    return weather.join(located, weather["city"] == located["location"], "inner").select(
        "date", "store_id", "city", "temperature_max", "temperature_min", "rain_sum",
        "precipitation_hours", rain_flag(F.col("rain_sum")).alias("is_rainy"),
    )


def weather_replace_day(current: DataFrame, batch: DataFrame, day: dt.date) -> DataFrame:
    """Weather table with ``day`` replaced by ``batch``; other dates are kept.

    A non-empty batch deletes every row dated ``day`` and inserts its rows
    dated ``day``.  An empty batch changes nothing.  The emptiness test reads at
    most one row of the batch.
    """
    batch_day = batch.filter(F.col("date") == F.lit(day)).select(*schemas.WEATHER_COLUMNS)
    if batch_day.isEmpty():
        return current.select(*schemas.WEATHER_COLUMNS)
    kept = current.filter(~F.col("date").eqNullSafe(F.lit(day))).select(*schemas.WEATHER_COLUMNS)
    return kept.unionByName(batch_day)


def weather_replay_result(collected: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The weather table after replacing every day from ``start`` to ``end`` in order.

    Starting from an empty table, day D's batch is D's collected records: a
    non-empty batch replaces day D, an empty one changes nothing except that the
    placeholder is inserted while the table is still empty.  The table can be
    empty only before the first insert, so the result is every collected record
    in the span, plus the placeholder dated ``start`` when ``start`` has no
    records.  This closed form needs one pass instead of one job per day.
    """
    span = collected.filter(F.col("date").between(F.lit(start), F.lit(end))).select(
        *schemas.WEATHER_COLUMNS
    )
    if start > end:
        return span
    city, region, tmax, tmin, rain, hours = PLACEHOLDER
    first_day = span.filter(F.col("date") == F.lit(start))
    marker = first_day.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0)
    placeholder = marker.select(
        F.lit(start).alias("date"), F.lit(city).alias("city"), F.lit(region).alias("region"),
        F.lit(tmax).alias("temperature_max"), F.lit(tmin).alias("temperature_min"),
        F.lit(rain).alias("rain_sum"), F.lit(hours).alias("precipitation_hours"),
    )
    return span.unionByName(placeholder)


def placeholder_row(spark, day: dt.date) -> DataFrame:
    """The one-row placeholder record for ``day``."""
    city, region, tmax, tmin, rain, hours = PLACEHOLDER
    return spark.createDataFrame(
        [(day, city, region, tmax, tmin, rain, hours)],
        "date date, city string, region string, temperature_max double, "
        "temperature_min double, rain_sum double, precipitation_hours double",
    )


def weather_placeholder(current: DataFrame, day: dt.date) -> DataFrame:
    """The weather table with the placeholder for ``day`` added when the table is empty.

    Used when a day's weather is missing: an empty table gets one ``Unknown``
    record so that later steps have a row; a table with any rows is returned
    unchanged.  The emptiness test is a one-row aggregate, not a driver action.
    """
    city, region, tmax, tmin, rain, hours = PLACEHOLDER
    rows = current.select(*schemas.WEATHER_COLUMNS)
    marker = rows.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0)
    placeholder = marker.select(
        F.lit(day).alias("date"), F.lit(city).alias("city"), F.lit(region).alias("region"),
        F.lit(tmax).alias("temperature_max"), F.lit(tmin).alias("temperature_min"),
        F.lit(rain).alias("rain_sum"), F.lit(hours).alias("precipitation_hours"),
    )
    return rows.unionByName(placeholder)


def duplicate_city_days(batch: DataFrame) -> DataFrame:
    """Rows of a weather batch whose (date, city) occurs more than once."""
    counts = batch.groupBy("date", "city").count().filter(F.col("count") > 1).drop("count")
    return batch.join(counts, ["date", "city"], "left_semi")
