import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from retailwx.operators import weather as W
from retailwx.plans.weather_table import DuplicateCityDay, WeatherTable
from tests.helpers import WEATHER_DDL, rows_of

RESP_DDL = ("response_id bigint, city string, request_date date, status int, "
            "fetched_at timestamp_ntz, body string")
LOC_DDL = "city string, latitude double, longitude double, region string, timezone string"
D1 = dt.date(2024, 1, 1)
D2 = dt.date(2024, 1, 2)
T0 = dt.datetime(2024, 1, 2, 1, 0)


def body(tmax, tmin=10.0, rain=0.0, hours=0.0):
    arr = (lambda v: [] if v == "empty" else [v])
    return json.dumps({"daily": {"time": ["x"], "temperature_2m_max": arr(tmax),
                                 "temperature_2m_min": arr(tmin), "rain_sum": arr(rain),
                                 "precipitation_hours": arr(hours)}})


def locations(spark):
    return spark.createDataFrame([("Alder Bay", 17.1207, 109.4746, "East", "Etc/GMT-7"),
                                  ("Fernfield", 15.0, 105.0, "West", "Etc/GMT-6")], LOC_DDL)


def test_collect_daily_rules(spark):
    # made-up stored responses of the daily weather service
    responses = spark.createDataFrame([
        (1, "Alder Bay", D1, 200, T0, body(20.0)),
        (2, "Alder Bay", D1, 200, T0 + dt.timedelta(hours=5), body(21.0, rain=1.5)),
        (3, "Alder Bay", D2, 500, T0, None),
        (4, "Fernfield", D1, 200, T0, body("empty", "empty", "empty", "empty")),
        (5, "Fernfield", D2, 200, T0, body(None, 3.0)),
        (6, "Old Quarry", D1, 200, T0, "not json"),
        (7, "Fernfield", D2, 429, T0 + dt.timedelta(days=3), '{"error": true}'),
    ], RESP_DDL)
    got = rows_of(W.weather_collect_daily(responses, locations(spark)))
    assert got == sorted([
        (D1, "Alder Bay", "East", 21.0, 10.0, 1.5, 0.0),
        (D1, "Fernfield", "West", None, None, None, None),
        (D2, "Fernfield", "West", None, 3.0, 0.0, 0.0),
        (D1, "Old Quarry", None, None, None, None, None),
    ], key=str)


def test_request_plan(spark):
    plan = W.weather_request_plan(locations(spark), D1, D2, "https://example.test/v1/forecast")
    rows = rows_of(plan.filter(F.col("city") == "Alder Bay"))
    assert len(rows) == 2
    assert rows[0][4] == "alder_bay"
    assert rows[0][6] == (
        "https://example.test/v1/forecast?latitude=17.1207&longitude=109.4746"
        "&daily=temperature_2m_max,temperature_2m_min,rain_sum,precipitation_hours"
        "&timezone=Etc/GMT-7&start_date=2024-01-01&end_date=2024-01-01")
    assert W.weather_request_plan(locations(spark), D2, D1).count() == 0


def records(spark, rows):
    return spark.createDataFrame(rows, WEATHER_DDL)


def test_replay_matches_closed_form_and_restarts(spark, scratch):
    days = [D1 + dt.timedelta(days=i) for i in range(5)]
    collected = records(spark, [
        (days[1], "A", "East", 20.0, 10.0, 0.0, 0.0),
        (days[1], "B", "West", 21.0, 11.0, 1.0, 1.0),
        (days[3], "A", "East", 22.0, 12.0, 0.0, 0.0),
    ])
    expected = rows_of(W.weather_replay_result(collected, days[0], days[4]))
    assert (days[0], "Unknown", "Unknown", 25.0, 15.0, 0.0, 0.0) in expected
    assert len(expected) == 4
    table = WeatherTable(spark, f"{scratch}/weather")
    table.replay(collected, days[0], days[2])
    assert table.last_completed_day() == days[2]
    table.replay(collected, days[0], days[4])          # resumes after day 3
    table.replace_day(collected, days[3])             # rerun of a day changes nothing
    assert rows_of(table.read()) == expected
    bulk = WeatherTable(spark, f"{scratch}/bulk")
    bulk.catch_up(collected, days[0], days[4])
    assert rows_of(bulk.read()) == expected


def test_replace_day_rules(spark, scratch):
    table = WeatherTable(spark, f"{scratch}/weather")
    table.replace_day(records(spark, [(D1, "A", "East", 20.0, 10.0, 0.0, 0.0)]), D1)
    table.replace_day(records(spark, [(D2, "A", "East", 20.0, 10.0, 0.0, 0.0)]), D2)
    table.replace_day(records(spark, [(D2, "A", "East", 25.0, 10.0, 0.0, 0.0)]), D2)
    table.replace_day(records(spark, []), D1)          # empty batch: no change
    got = rows_of(table.read())
    assert got == [(D1, "A", "East", 20.0, 10.0, 0.0, 0.0), (D2, "A", "East", 25.0, 10.0, 0.0, 0.0)]
    with pytest.raises(DuplicateCityDay):
        table.replace_day(records(spark, [(D1, "A", "East", 1.0, 1.0, 0.0, 0.0),
                                          (D1, "A", "East", 2.0, 1.0, 0.0, 0.0)]), D1)


def test_weather_by_store_is_exact(spark):
    from tests.helpers import shops
    from retailwx.operators import ingest
    stores = ingest.stores_load(shops(spark, [
        (1, "a", "Alder Bay", "K", 1, "1"), (2, "b", "alder bay", "K", 1, "1"),
        (3, "c", "Alder Bay ", "K", 1, "1"), (4, "d", "Alder Bay", "K", 1, "1"),
    ])).accepted
    wx = records(spark, [(D1, "Alder Bay", "East", 20.0, 10.0, None, 0.0)])
    got = rows_of(W.weather_by_store(wx, stores))
    assert [(r[1], r[-1]) for r in got] == [(1, False), (4, False)]


def test_replace_day_operator(spark):
    current = records(spark, [(D1, "A", "East", 20.0, 10.0, 0.0, 0.0),
                              (D2, "A", "East", 21.0, 10.0, 0.0, 0.0)])
    batch = records(spark, [(D2, "A", "East", 25.0, 10.0, 0.0, 0.0),
                            (D1, "B", "West", 1.0, 1.0, 0.0, 0.0)])
    got = rows_of(W.weather_replace_day(current, batch, D2))
    assert got == [(D1, "A", "East", 20.0, 10.0, 0.0, 0.0), (D2, "A", "East", 25.0, 10.0, 0.0, 0.0)]
    assert rows_of(W.weather_replace_day(current, records(spark, []), D2)) == rows_of(current)


def test_payload_decode_keeps_every_success_and_placeholder_only_when_empty(spark):
    responses = spark.createDataFrame([
        (1, "Alder Bay", D1, 200, T0, body(20.0)),
        (2, "Alder Bay", D1, 200, T0 + dt.timedelta(hours=1), body(22.0)),
        (3, "Alder Bay", D2, 503, T0, None),
    ], RESP_DDL)
    got = rows_of(W.weather_payload_decode(responses, locations(spark)).select(
        "response_id", "temperature_max", "region"))
    assert got == [(1, 20.0, "East"), (2, 22.0, "East")]
    empty = records(spark, [])
    assert rows_of(W.weather_placeholder(empty, D2)) == [
        (D2, "Unknown", "Unknown", 25.0, 15.0, 0.0, 0.0)]
    one = records(spark, [(D1, "A", "East", 20.0, 10.0, 0.0, 0.0)])
    assert rows_of(W.weather_placeholder(one, D2)) == rows_of(one)
