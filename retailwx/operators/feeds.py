"""Alert and forecast feeds: stored service responses turned into rows and digests.

Bodies are parsed with declared schemas; per-element formatting runs inside
``transform`` and ``array_join``, so each response is handled in its own row
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailwx import schemas
from retailwx.functions.ordering import number_rows

# Texts of the alert and forecast digests.
ALERT_DEFAULTS = {
    "event": "Unknown",
    "areaDesc": "Unknown",
    "severity": "Unknown",
    "description": "No description available",
    "instruction": "No specific instructions provided",
}
ALERTS_UNAVAILABLE = "Unable to fetch alerts or no alerts found."
NO_ACTIVE_ALERTS = "No active alerts for this state."
POINT_FAILURE = "Unable to fetch forecast data for this location."
FORECAST_FAILURE = "Unable to fetch detailed forecast."
SEPARATOR = "\n---\n"


def _alert_fields(element: Column) -> dict[str, Column]:
    props = element.getField("properties")
    return {k: F.coalesce(props.getField(k), F.lit(v)) for k, v in ALERT_DEFAULTS.items()}


def alerts_flatten(responses: DataFrame) -> DataFrame:
    """One row per alert of every response, defaults filling missing or null fields."""
    parsed = responses.select(
        "response_id", "area_code", "fetched_at",
        F.from_json("body", schemas.ALERTS_BODY).getField("features").alias("features"),
    )
    rows = parsed.select(
        "response_id", "area_code", "fetched_at", F.posexplode("features").alias("pos", "f")
    )
    fields = _alert_fields(F.col("f"))
    return rows.select(
        "response_id", "area_code", "fetched_at", (F.col("pos") + 1).cast("int").alias("position"),
        fields["event"].alias("event"), fields["areaDesc"].alias("area"),
        fields["severity"].alias("severity"), fields["description"].alias("description"),
        fields["instruction"].alias("instruction"),
    )


# From mild to worst; any other severity counts as the first.
SEVERITIES = ["Unknown", "Minor", "Moderate", "Severe", "Extreme"]
_BLOCK = 10_000


def _joined_runs(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Runs ``first, last, worst`` within ``keys``, joined where one begins right after another."""
    order = Window.partitionBy(*keys).orderBy("first")
    new = F.coalesce(F.col("first") > F.lag("last").over(order) + 1, F.lit(True))
    return (
        parts.withColumn("_new", new.cast("long")).withColumn("_run", F.sum("_new").over(order))
        .groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("worst").alias("worst"))
        .drop("_run")
    )


def alert_episodes(responses: DataFrame) -> DataFrame:
    """When each event began and ended in an area, and how severe it became.

    An event goes on while every further response of the area with a list of alerts
    names it; responses without one say nothing.  Responses are numbered over all
    areas, and runs are found in blocks of numbers first and then joined, so that an
    area with very many responses is shared by several tasks.
    """
    listed = F.array_contains(F.json_object_keys("body"), F.lit("features"))
    places = number_rows(
        responses.where(listed).select("area_code", "fetched_at", "response_id"),
        ["area_code", "fetched_at", "response_id"], "place",
    )
    severity = F.greatest(F.array_position(F.lit(SEVERITIES), F.col("severity")), F.lit(1))
    active = alerts_flatten(responses).groupBy("response_id", "event").agg(F.max(severity).alias("worst"))
    seen = places.join(active, "response_id").select(
        "area_code", "event", F.floor(F.col("place") / _BLOCK).alias("_block"),
        F.col("place").alias("first"), F.col("place").alias("last"), "worst",
    )
    runs = _joined_runs(_joined_runs(seen, ["area_code", "event", "_block"]), ["area_code", "event"])

    begun = places.select(F.col("place").alias("first"), F.col("response_id").alias("first_response_id"),
                          F.col("fetched_at").alias("first_seen"))
    ended = places.select(F.col("place").alias("last"), F.col("fetched_at").alias("last_seen"))
    after = places.select((F.col("place") - 1).alias("last"), F.col("area_code").alias("_area"),
                          F.col("fetched_at").alias("_next"))
    return runs.join(begun, "first").join(ended, "last").join(after, "last", "left").select(
        "area_code", "event", "first_response_id", "first_seen", "last_seen",
        F.when(F.col("_area").eqNullSafe(F.col("area_code")), F.col("_next")).alias("ended_at"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("responses"),
        F.element_at(F.lit(SEVERITIES), F.col("worst").cast("int")).alias("worst_severity"),
    )


def alert_digest_text(body: Column) -> Column:
    """Digest of one alert response body."""
    features = F.from_json(body, schemas.ALERTS_BODY).getField("features")
    has_key = F.array_contains(F.json_object_keys(body), F.lit("features"))

    def block(e: Column) -> Column:
        f = _alert_fields(e)
        return F.concat(
            F.lit("\nEvent: "), f["event"], F.lit("\nArea: "), f["areaDesc"],
            F.lit("\nSeverity: "), f["severity"], F.lit("\nDescription: "), f["description"],
            F.lit("\nInstructions: "), f["instruction"], F.lit("\n"),
        )

    return (
        F.when(body.isNull() | F.coalesce(~has_key, F.lit(True)), F.lit(ALERTS_UNAVAILABLE))
        .when(F.coalesce(F.size(features), F.lit(-1)) <= 0, F.lit(NO_ACTIVE_ALERTS))
        .otherwise(F.array_join(F.transform(features, block), SEPARATOR))
    )


def alerts_digest(responses: DataFrame) -> DataFrame:
    """Readable alert digest for every stored alert response."""
    return responses.select(
        "response_id", "area_code", "fetched_at", alert_digest_text(F.col("body")).alias("digest")
    )


def alert_event_counts(alerts: DataFrame) -> DataFrame:
    """Alert volume by area, event and severity; defaults count as values."""
    return alerts.groupBy("area_code", "event", "severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("response_id").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def latest_by(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key, the columns of the row with the largest (fetched_at, response_id)."""
    order = F.struct("fetched_at", "response_id")
    return df.groupBy(*keys).agg(
        *[F.max_by(c, order).alias(c) for c in columns]
    )


def forecast_resolve(points: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each stored point resolved to its forecast address and latest forecast response."""
    latest_points = latest_by(points, ["latitude", "longitude"], ["body"])
    resolved = latest_points.select(
        "latitude", "longitude",
        F.from_json("body", schemas.POINTS_BODY).getField("properties").getField("forecast")
        .alias("forecast_url"),
        F.col("body").isNull().alias("_no_body"),
    )
    latest_forecasts = latest_by(forecasts, ["url"], ["response_id", "body"]).select(
        F.col("url").alias("_url"), F.col("response_id").alias("forecast_response_id"),
        F.col("body").isNotNull().alias("_has_body"),
    )
    joined = resolved.join(latest_forecasts, F.col("forecast_url") == F.col("_url"), "left")
    failure = (
        F.when(F.col("_no_body") | F.col("forecast_url").isNull(), F.lit(POINT_FAILURE))
        .when(F.col("forecast_response_id").isNull() | ~F.col("_has_body"), F.lit(FORECAST_FAILURE))
    )
    return joined.select(
        "latitude", "longitude", "forecast_url", "forecast_response_id", failure.alias("failure")
    )


def _resolved_periods(resolved: DataFrame, forecasts: DataFrame, n: int) -> DataFrame:
    bodies = forecasts.select(F.col("response_id").alias("forecast_response_id"), "body")
    return (
        resolved.join(bodies, "forecast_response_id", "left")
        .select(
            "latitude", "longitude", "failure",
            F.slice(
                F.from_json("body", schemas.FORECAST_BODY).getField("properties")
                .getField("periods"), 1, n,
            ).alias("periods"),
        )
    )


def forecast_periods(resolved: DataFrame, forecasts: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` periods of each resolved point's forecast, one row per period."""
    rows = _resolved_periods(resolved.filter(F.col("failure").isNull()), forecasts, n)
    exploded = rows.select("latitude", "longitude", F.posexplode("periods").alias("pos", "p"))
    p = F.col("p")
    return exploded.select(
        "latitude", "longitude", (F.col("pos") + 1).cast("int").alias("position"),
        p.getField("name").alias("name"), p.getField("temperature").alias("temperature"),
        p.getField("temperatureUnit").alias("temperature_unit"),
        p.getField("windSpeed").alias("wind_speed"),
        p.getField("windDirection").alias("wind_direction"),
        p.getField("detailedForecast").alias("detailed_forecast"),
    )


def forecast_digest(resolved: DataFrame, forecasts: DataFrame, n: int = 5) -> DataFrame:
    """Readable forecast text per point, or the failure message."""
    rows = _resolved_periods(resolved, forecasts, n)

    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    def block(p: Column) -> Column:
        return F.concat(
            F.lit("\n"), text(p.getField("name")), F.lit(":\nTemperature: "),
            text(p.getField("temperature")), F.lit("°"), text(p.getField("temperatureUnit")),
            F.lit("\nWind: "), text(p.getField("windSpeed")), F.lit(" "),
            text(p.getField("windDirection")), F.lit("\nForecast: "),
            text(p.getField("detailedForecast")), F.lit("\n"),
        )

    digest = F.coalesce(
        F.col("failure"),
        F.array_join(F.transform(F.col("periods"), block), SEPARATOR),
        F.lit(""),
    )
    return rows.select("latitude", "longitude", digest.alias("forecast"))
