import datetime as dt
import json

from retailwx.operators import feeds

ALERT_DDL = "response_id bigint, area_code string, fetched_at timestamp_ntz, body string"
T0 = dt.datetime(2025, 1, 1, 6, 0)


def alert(props_list):
    return json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": p} if p is not None else {"type": "Feature"}
        for p in props_list]})


def test_alert_digest_messages_and_defaults(spark):
    # made-up alert service responses, including failed and malformed ones
    full = {"event": "Flood Watch", "areaDesc": "County 1", "severity": "Minor",
            "description": "Rising rivers", "instruction": "Avoid low roads"}
    responses = spark.createDataFrame([
        (1, "AA", T0, None),
        (2, "AA", T0, "{}"),
        (3, "AA", T0, json.dumps({"features": []})),
        (4, "BB", T0, alert([full, {"event": "Heat", "instruction": None}, None])),
        (5, "BB", T0, "not json"),
        (6, "BB", T0, json.dumps({"features": None})),
    ], ALERT_DDL)
    digests = {r["response_id"]: r["digest"] for r in feeds.alerts_digest(responses).collect()}
    assert digests[1] == digests[2] == digests[5] == feeds.ALERTS_UNAVAILABLE
    assert digests[3] == digests[6] == feeds.NO_ACTIVE_ALERTS
    blocks = digests[4].split("\n---\n")
    assert blocks[0] == ("\nEvent: Flood Watch\nArea: County 1\nSeverity: Minor\n"
                         "Description: Rising rivers\nInstructions: Avoid low roads\n")
    assert blocks[1] == ("\nEvent: Heat\nArea: Unknown\nSeverity: Unknown\n"
                         "Description: No description available\n"
                         "Instructions: No specific instructions provided\n")
    assert blocks[2].startswith("\nEvent: Unknown\n")
    flat = feeds.alerts_flatten(responses).orderBy("response_id", "position").collect()
    assert [(r["response_id"], r["position"]) for r in flat] == [(4, 1), (4, 2), (4, 3)]
    counts = {(r["event"], r["severity"]): r["alerts"]
              for r in feeds.alert_event_counts(feeds.alerts_flatten(responses)).collect()}
    assert counts[("Unknown", "Unknown")] == 1


def test_forecast_two_hops_and_periods(spark):
    # made-up point and forecast responses
    url = "https://forecast.example.test/gridpoints/A/1,1/forecast"
    missing = "https://forecast.example.test/gridpoints/B/2,2/forecast"
    points = spark.createDataFrame([
        (1, 10.0, 20.0, T0, json.dumps({"properties": {"forecast": url}})),
        (2, 10.0, 20.0, T0 - dt.timedelta(days=1), None),
        (3, 11.0, 21.0, T0, None),
        (4, 12.0, 22.0, T0, json.dumps({"properties": {"forecast": missing}})),
        (5, 13.0, 23.0, T0, json.dumps({"properties": {}})),
    ], "response_id bigint, latitude double, longitude double, fetched_at timestamp_ntz, "
       "body string")
    periods = [{"name": f"P{i}", "temperature": 60 + i, "temperatureUnit": "F",
                "windSpeed": "5 mph", "windDirection": "N", "detailedForecast": f"D{i}"}
               for i in range(1, 8)]
    del periods[1]["windDirection"]
    forecasts = spark.createDataFrame([
        (10, url, T0, json.dumps({"properties": {"periods": periods}})),
    ], "response_id bigint, url string, fetched_at timestamp_ntz, body string")
    resolved = {(r["latitude"]): r for r in feeds.forecast_resolve(points, forecasts).collect()}
    assert resolved[10.0]["failure"] is None and resolved[10.0]["forecast_response_id"] == 10
    assert resolved[11.0]["failure"] == feeds.POINT_FAILURE
    assert resolved[12.0]["failure"] == feeds.FORECAST_FAILURE
    assert resolved[13.0]["failure"] == feeds.POINT_FAILURE
    res = feeds.forecast_resolve(points, forecasts)
    rows = feeds.forecast_periods(res, forecasts).orderBy("position").collect()
    assert [r["name"] for r in rows] == ["P1", "P2", "P3", "P4", "P5"]
    assert rows[1]["wind_direction"] is None
    text = {r["latitude"]: r["forecast"] for r in feeds.forecast_digest(res, forecasts).collect()}
    blocks = text[10.0].split("\n---\n")
    assert len(blocks) == 5
    assert blocks[0] == "\nP1:\nTemperature: 61°F\nWind: 5 mph N\nForecast: D1\n"
    assert blocks[1] == "\nP2:\nTemperature: 62°F\nWind: 5 mph \nForecast: D2\n"
    assert text[11.0] == feeds.POINT_FAILURE
