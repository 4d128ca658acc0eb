"""Weather for sales whose store city is misspelt or lacks a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx import schemas
from retailwx.functions.expressions import rain_flag
from retailwx.operators.quality import city_lookup, normalised_city
from retailwx.operators.weather import METRICS
from retailwx.session import broadcast_if_small, stored

EARTH_RADIUS_KM = 6371


def distance_km(from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    across, along = (F.radians(b - a) / 2 for a, b in ((from_lat, to_lat), (from_lon, to_lon)))
    h = F.pow(F.sin(across), 2) + F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat)) * F.pow(F.sin(along), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(h))


def repaired_weather(
    needed: DataFrame, weather: DataFrame, locations: DataFrame, small_locations: bool | None = None
) -> DataFrame:
    """A usable weather record for each ``date, location`` of ``needed`` that can have one.

    It is the record of the city of that very name (``own``), of the known city that
    differs in case and outer spaces only (``respelt``), or of the known city nearest
    to that one with a record for the day (``nearest``).  Only days without a record of
    their own are compared with the other cities.
    """
    metrics = F.struct(*METRICS)
    usable = weather.where("temperature_max IS NOT NULL AND rain_sum IS NOT NULL").select("date", "city", metrics.alias("m"))
    exact, near = city_lookup(locations, small_locations)
    homes = (
        needed.select("location").distinct().join(exact, F.col("location") == F.col("_city"), "left")
        .join(near, normalised_city(F.col("location")) == F.col("_norm"), "left")
        .select("location", F.coalesce("_city", "_suggested").alias("home"))
    )
    source = F.when(F.col("own").isNotNull(), "own").when(F.col("respelt").isNotNull(), "respelt")
    first = stored(
        needed.join(homes, "location", "left")
        .join(usable.select("date", F.col("city").alias("location"), F.col("m").alias("own")), ["date", "location"], "left")
        .join(usable.select("date", F.col("city").alias("home"), F.col("m").alias("respelt")), ["date", "home"], "left")
        .select("date", "location", "home", F.coalesce("own", "respelt").alias("m"), source.alias("weather_source")),
        "own-weather",
    )
    places = broadcast_if_small(locations.select("city", "latitude", "longitude"), small_locations)
    start = places.select(F.col("city").alias("home"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    away = distance_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude"))
    nearest = (
        first.where("m IS NULL").select("date", "location", "home").join(start, "home")
        .join(usable.join(places, "city"), "date").withColumn("distance_km", away)
        .groupBy("date", "location")
        .agg(F.min_by(F.struct("m", "distance_km"), F.struct("distance_km", "city")).alias("best"))
        .select("date", "location", "best.m", F.lit("nearest").alias("weather_source"), "best.distance_km")
    )
    return first.where("m IS NOT NULL").select(
        "date", "location", "m", "weather_source", F.lit(0.0).alias("distance_km")
    ).unionByName(nearest)


def repaired_weather_fact(
    fact: DataFrame, weather: DataFrame, locations: DataFrame, small_locations: bool | None = None
) -> DataFrame:
    """The fact with weather from ``repaired_weather``; rows it can't help stay as they are."""
    needed = fact.select("date", "location").where("location IS NOT NULL").distinct()
    found = stored(repaired_weather(needed, weather, locations, small_locations), "repaired-weather")
    repaired = {c: F.when(F.col("m").isNotNull(), F.col(f"m.{c}")).otherwise(F.col(c)) for c in METRICS}
    repaired["is_rainy"] = F.when(F.col("m").isNotNull(), rain_flag(F.col("m.rain_sum"))).otherwise(F.col("is_rainy"))
    return fact.join(broadcast_if_small(found), ["date", "location"], "left").select(
        *[repaired.get(c, F.col(c)).alias(c) for c in schemas.FACT_COLUMNS], "weather_source", "distance_km"
    )
