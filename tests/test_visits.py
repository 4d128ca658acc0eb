"""Visits, silent days and alert histories small enough to work out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from retailwx import schemas
from retailwx.operators import feeds, trends, visits, weather, weather_repair
from tests.helpers import WEATHER_DDL, till

DAYS = [dt.date(2024, 3, 1) + dt.timedelta(i) for i in range(40)]
SALES = "transaction_id string, customer_id long, store_id long, date date"
STORES = "store_id long, location string"
WEATHER = "date date, city string, rain_sum double"


@pytest.fixture(scope="module")
def shop(spark):
    """One store with rain on every other day, and one without weather."""
    stores = spark.createDataFrame([(1, "Here"), (2, "Nowhere")], STORES)
    records = spark.createDataFrame([(d, "Here", float(i % 2)) for i, d in enumerate(DAYS)], WEATHER)
    return stores, records


def test_customers_by_weather(spark, shop):
    bought = {1: DAYS[1:24:2], 2: DAYS[0:24:2], 3: DAYS[:12], 4: DAYS[1:10:2], 5: DAYS}
    rows = [(f"{c}-{d}", c, 1, d) for c, days in bought.items() for d in days]
    rows += rows[:5] + [("x", 6, 2, DAYS[0])]  # repeats, and a visit without weather
    got = {r["customer_id"]: r for r in visits.customer_weather_segments(spark.createDataFrame(rows, SALES), *shop).collect()}
    assert {c: r["segment"] for c, r in got.items()} == {
        1: "rainy days", 2: "dry days", 3: "any weather", 4: "too few visits", 5: "any weather"}
    assert (got[1]["visits"], got[1]["rainy_visits"], got[1]["expected_rainy_visits"]) == (12, 12, 6.0)
    assert got[1]["z"] == pytest.approx(6 / 3**0.5)


def test_visits_by_hour(spark, shop):
    times = [("a", "2024-03-01 09:59:59"), ("a", "2024-03-01T08:00:00"), ("b", "2024-03-01"), ("c", "2024-03-03 00:00:00"),
             ("d", "2024-03-02 25:00:00"), ("d", "2024-03-02"), ("e", "2024-03-05 08:30:00")]
    lines = till(spark, [(i, t, 1, 1, 1, 1, 1.0) for i, t in times])
    sales = spark.createDataFrame([(i, 1, 1, dt.date.fromisoformat(t[:10])) for i, t in times], SALES)
    got = {tuple(r)[:5] for r in visits.store_hourly_visits_by_rain(lines.union(lines), sales, *shop).collect()}
    assert got == {(1, False, 8, 2, 3), (1, False, None, 1, 3), (1, False, 0, 1, 3), (1, True, None, 1, 1)}


def test_unusual_days(spark):
    amounts = {d: Decimal(100 + i % 3) for i, d in enumerate(DAYS)}
    amounts[DAYS[20]], amounts[DAYS[25]] = Decimal(500), Decimal("1.5")
    del amounts[DAYS[30]]
    daily = spark.createDataFrame([(1, d, a) for d, a in amounts.items()], "store_id long, date date, daily_sales decimal(18,2)")
    around = [DAYS[0] - dt.timedelta(1), *DAYS, DAYS[-1] + dt.timedelta(1)]
    records = spark.createDataFrame([(1, d, False) for d in around], "store_id long, date date, is_rainy boolean")
    got = sorted(tuple(r) for r in visits.unusual_store_days(daily, records).collect())
    assert [(r[1], r[3], r[4], r[7]) for r in got] == [
        (DAYS[20], Decimal(500), 20, "high"), (DAYS[25], Decimal("1.5"), 25, "low"), (DAYS[30], Decimal(0), 30, "no sales")]
    assert (got[0][5], got[0][6]) == (101.0, 1.0)
    assert visits.unusual_store_days(daily.limit(0), records).count() == 0


def test_episodes_join_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(feeds, "_BLOCK", 3)
    start = dt.datetime(2024, 3, 1)

    def body(*events):
        return json.dumps({"features": [{"properties": {"event": e, "severity": s}} for e, s in events]})

    # made-up responses: one of area B, one that lists nothing, one that failed
    heat = [body(("Heat", "Minor"))] * 7 + ["failed", body(("Heat", "Severe"), ("Heat", "odd")), body(), body(("Heat", "odd"))]
    rows = [(i, "A", start + dt.timedelta(hours=i), b) for i, b in enumerate(heat)] + [(99, "B", start, heat[0])]
    responses = spark.createDataFrame(rows, "response_id long, area_code string, fetched_at timestamp, body string")
    hour = {i: start + dt.timedelta(hours=i) for i in range(12)}
    assert sorted(tuple(r) for r in feeds.alert_episodes(responses).collect()) == [
        ("A", "Heat", 0, hour[0], hour[8], hour[9], 8, "Severe"), ("A", "Heat", 10, hour[10], hour[10], None, 1, "Unknown"),
        ("B", "Heat", 99, hour[0], hour[0], None, 1, "Minor")]


def test_backfill_asks_once_for_each_gap(spark):
    gaps = [("A", DAYS[i]) for i in (0, 1, 2, 5, 7, 8)] + [("B", DAYS[3])]
    places = spark.createDataFrame([("A", 1.5, 2.5, "UTC"), ("B", 3.5, 4.5, "UTC"), ("C", 0.0, 0.0, "UTC")],
                                   "city string, latitude double, longitude double, timezone string")
    got = sorted(tuple(r) for r in weather.weather_backfill_plan(
        spark.createDataFrame(gaps, "city string, date date"), places, "https://weather.example/v1").collect())
    assert [r[:4] for r in got] == [("A", DAYS[0], DAYS[2], 3), ("A", DAYS[5], DAYS[5], 1),
                                    ("A", DAYS[7], DAYS[8], 2), ("B", DAYS[3], DAYS[3], 1)]
    assert got[0][-1].endswith("&start_date=2024-03-01&end_date=2024-03-03")


def test_weather_comes_from_the_store_city_or_the_nearest(spark):
    places = spark.createDataFrame([("Oak", 0.0, 0.0), ("Elm", 0.0, 1.0), ("Fir", 0.0, 3.0)],
                                   "city string, latitude double, longitude double")
    records = spark.createDataFrame([
        (DAYS[0], "Oak", None, 10.0, 1.0, 2.0, 1.0), (DAYS[1], "Oak", None, None, 1.0, 0.0, 1.0),
        (DAYS[1], "Elm", None, 11.0, None, 0.0, None), (DAYS[1], "Fir", None, 12.0, 1.0, 3.0, 1.0),
        (DAYS[2], "Elsewhere", None, 13.0, 1.0, 3.0, 1.0)], WEATHER_DDL)
    needed = [(d, c) for c in ("Oak", " oak", "Unheard", "Elsewhere") for d in DAYS[:3]] + [(DAYS[0], None)]
    blank = dict.fromkeys(schemas.FACT_COLUMNS)
    kinds = {"date": "date", "is_rainy": "boolean"} | dict.fromkeys(weather.METRICS, "double")
    ddl = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in schemas.FACT_COLUMNS)
    fact = spark.createDataFrame([tuple((blank | {"date": d, "location": c}).values()) for d, c in needed], ddl)
    rows = weather_repair.repaired_weather_fact(fact, records, places).collect()
    assert len(rows) == len(needed)
    found = {(r["location"], r["date"]): (r["temperature_max"], r["is_rainy"], r["weather_source"], r["distance_km"])
             for r in rows if r["weather_source"]}
    degree = pytest.approx(111.195, abs=0.001)
    assert found == {
        ("Oak", DAYS[0]): (10.0, True, "own", 0), (" oak", DAYS[0]): (10.0, True, "respelt", 0),
        ("Oak", DAYS[1]): (11.0, False, "nearest", degree), (" oak", DAYS[1]): (11.0, False, "nearest", degree),
        ("Elsewhere", DAYS[2]): (13.0, True, "own", 0)}


def test_threshold_lies_where_sales_jump(spark):
    days = spark.createDataFrame([(1, d, float(i)) for i, d in enumerate(DAYS)] + [(1, dt.date(2025, 1, 1), None)],
                                 "store_id long, date date, temperature_max double")
    # ice sells from 25 degrees on, soup is bought back more than sold
    sold = [("ice", 1, d, float(i), Decimal(8)) for i, d in enumerate(DAYS) if i >= 25] + [("soup", 1, DAYS[0], 0.0, Decimal(-1))]
    fact = spark.createDataFrame(sold, "category string, store_id long, date date, temperature_max double, total_sales decimal(18,2)")
    got = trends.category_temperature_threshold(fact, days).collect()
    assert [tuple(r) for r in got] == [("ice", 40, 25.0, 0.0, pytest.approx(40 / 15))]
    assert trends.category_temperature_threshold(fact, days, least_percent=40).first()["threshold"] == 24.0
