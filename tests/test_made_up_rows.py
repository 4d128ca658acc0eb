"""Reports, audits and the fact on made-up rows, with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from retailwx.functions.expressions import COOL, HOT, MODERATE, UNKNOWN
from retailwx.operators import fact as fact_ops
from retailwx.operators import ingest, products, quality, regions, reports, stores
from tests.helpers import ARRIVED, WEATHER_DDL, catalog, rows_of, shops, till
from tests.test_findings import D1, D2, fact

SALE = "2024-05-01 10:00:00"


def money(x):
    return Decimal(x).quantize(Decimal("0.01"))


@pytest.fixture(scope="module")
def sales(spark):
    """Two stores of one size over two days; the last row met no weather."""
    return fact(spark, [
        dict(store_id=1, date=D1, quantity=2, total_sales=money(10), temperature_max=25.0, is_rainy=False),
        dict(store_id=1, date=D2, quantity=1, total_sales=money(30), temperature_max=30.0, is_rainy=True),
        dict(store_id=2, date=D1, quantity=4, total_sales=money(20), temperature_max=31.0, is_rainy=True),
        dict(store_id=2, date=D2, quantity=1, total_sales=money(5), temperature_max=None, is_rainy=None),
    ])


@pytest.fixture(scope="module")
def dims(spark):
    loaded_stores = ingest.stores_load(shops(spark, [(1, "S", "A", "North", 7, "00000")])).accepted
    loaded_products = ingest.products_load(catalog(spark, [(1, "P", "C", 1.0, "High", "low")])).accepted
    return loaded_stores, loaded_products


def test_report_bands_hold_both_borders_and_hot_takes_unknown(sales):
    assert rows_of(reports.product_sales_by_temperature(sales)) == sorted([
        ("C", "P", MODERATE, money(40), 3), ("C", "P", HOT, money(25), 5)], key=str)


def test_product_days_split_by_weather(sales, dims):
    daily = products.product_daily_sales(sales, dims[1], True)
    assert rows_of(daily.select("date", "is_rainy", "temperature_max", "total_quantity", "total_sales")) == sorted([
        (D1, False, 25.0, 2, money(10)), (D1, True, 31.0, 4, money(20)),
        (D2, True, 30.0, 1, money(30)), (D2, None, None, 1, money(5))], key=str)
    assert rows_of(products.product_temperature_summary(daily)) == sorted([
        ("P", "C", "High", COOL, 2.0, 2, 10.0, money(10)), ("P", "C", "High", MODERATE, 1.0, 1, 30.0, money(30)),
        ("P", "C", "High", HOT, 4.0, 4, 20.0, money(20)), ("P", "C", "High", UNKNOWN, 1.0, 1, 5.0, money(5))], key=str)
    assert rows_of(products.product_rain_summary(daily)) == [
        ("P", "C", "low", False, 2.0, 2, 10.0, money(10)), ("P", "C", "low", True, 2.5, 5, 25.0, money(50))]


def test_top_product_band_sales_keeps_top_products_only(spark):
    means = spark.createDataFrame([("P", COOL, 1.0), ("P", HOT, 2.0), ("Q", COOL, 3.0)],
                                  "product_name string, temperature_range string, avg_sales double")
    top = spark.createDataFrame([(1, "P", 1.0)], "position int, product_name string, max_diff double")
    assert rows_of(products.top_product_band_sales(means, top)) == [("P", COOL, 1.0), ("P", HOT, 2.0)]


def test_store_days_by_band_and_rain(sales):
    daily = stores.store_daily_sales(sales)
    assert rows_of(stores.size_band_means(daily)) == sorted(
        [("7", COOL, 10.0), ("7", MODERATE, 30.0), ("7", HOT, 20.0)], key=str)
    assert rows_of(stores.store_rain_impact(daily)) == [
        (1, "A", "7", 1, 1, 10.0, 30.0, 200.0), (2, "A", "7", 0, 1, None, 20.0, None)]


def test_a_day_is_rainy_for_a_region_when_any_store_had_rain(sales):
    assert rows_of(regions.rain_impact_by_country_category(sales)) == [("North", "C", 0, 2, None, 32.5, None)]


def test_weather_profile_interpolates_quantiles(sales):
    got = reports.weather_coverage_profile(sales).first()
    assert tuple(got)[:4] == (4, 1, 2, 1)
    assert tuple(got)[4:] == pytest.approx((86 / 3, (31 / 3) ** 0.5, 25.0, 27.5, 30.0, 30.5, 31.0))


def test_fact_and_reconciliation_from_till_lines(spark, dims):
    lines = till(spark, [("I1", SALE, 1, 1, 1, 1, 2.0), ("I1", SALE, 1, 1, 1, 2, 3.0),
                         ("I2", SALE, None, 1, 1, 5, 1.0), ("I3", SALE, 9, 1, 1, 1, 4.0)])
    weather = spark.createDataFrame([(D1, "A", "x", 20.0, 10.0, 0.5, 1.0), (D1, "a", "x", 9.0, 9.0, 0.0, 0.0)],
                                    WEATHER_DDL)
    ranked = ingest.ranked_merge(lines, *dims, True)
    accepted = ingest.split_ranked(ranked).accepted
    assert rows_of(fact_ops.daily_store_product_sales(accepted)) == [(D1, 1, 1, 3, money(5))]
    rows = fact_ops.sales_weather_fact(accepted, *dims, weather, True)
    assert rows_of(rows) == [
        (D1, 1, "A", "North", "7", 1, "P", "C", 3, money(5), 20.0, 10.0, 0.5, 1.0, True)]
    got = {r[0]: tuple(r)[1:] for r in quality.load_reconciliation(lines, ranked, rows).collect()}
    nothing = (0, 0, money(0))
    assert got == {
        "raw": (4, 9, money(10)), "null key": (1, 5, money(1)), "merged": (2, 4, money(9)),
        "bad date": nothing, "unknown store": (1, 1, money(4)), "unknown product": nothing,
        "duplicate": nothing, "accepted": (1, 3, money(5)), "fact": (1, 3, money(5))}


def test_sales_without_weather_get_their_reason(spark):
    places = {1: None, 2: "a ", 3: "X", 4: "A"}
    unmatched = fact(spark, [dict(store_id=s, location=c, total_sales=money(s), is_rainy=None)
                             for s, c in places.items()] + [dict(store_id=5)])
    weather = spark.createDataFrame([("A",)], "city string")
    got = {r["store_id"]: r["reason"] for r in quality.unmatched_sales_diagnosis(unmatched, weather, True).collect()}
    assert got == {1: "no city", 2: "near match", 3: "unknown city", 4: "missing days"}
    known = spark.createDataFrame(list(places.items()), "store_id long, location string")
    assert rows_of(quality.store_city_match_audit(known, weather, True)) == [
        (1, None, None, "no city"), (2, "a ", "A", "case or spaces"), (3, "X", None, "unknown city")]


def test_weather_gaps_and_fetches(spark):
    days = [dt.date(2024, 5, d) for d in range(1, 5)]
    responses = spark.createDataFrame(
        [("A", days[0], 500), ("A", days[0], 200), ("A", days[1], 500), ("A", days[2], 200),
         ("A", days[2], 200), ("B", days[0], 404)], "city string, request_date date, status int")
    cities = spark.createDataFrame([("A",)], "city string")
    collected = spark.createDataFrame([(days[0], "A", "x", 20.0, None, None, None),
                                       (days[2], "A", "x", None, None, None, None)], WEATHER_DDL)
    assert rows_of(quality.weather_coverage_gaps(responses, cities, collected, days[0], days[3])) == [
        ("A", days[1], "failed"), ("A", days[2], "empty"), ("A", days[3], "not fetched")]
    assert rows_of(quality.weather_fetch_quality(responses, cities, True)) == [
        ("A", 5, 3, 2, 3, 2, 1, True), ("B", 1, 0, 1, 1, 0, 0, False)]


def test_label_and_name_audits(spark):
    labels = spark.createDataFrame(
        [(1, "N", "x", "High", "high "), (2, "N", "y", None, "odd"), (3, "M", "x", "low", "medium"),
         (4, None, "x", "low", "low"), (5, None, "x", "low", "low")],
        "product_id long, product_name string, category string, temperature_sensitivity string, "
        "rainfall_sensitivity string")
    assert rows_of(quality.sensitivity_label_audit(labels)) == sorted([
        (1, "rainfall_sensitivity", "high ", True), (2, "temperature_sensitivity", None, False),
        (2, "rainfall_sensitivity", "odd", False)], key=str)
    assert rows_of(quality.product_name_collisions(labels)) == [("N", 2, 2)]


def test_lines_are_late_from_the_third_midnight_on(spark):
    lines = till(spark, [("I1", "2024-03-05 10:00:00", 1, 1, 1, 1, 1.0), ("I2", "2024-03-04", 1, 1, 1, 1, 1.0),
                         ("I3", "no time", 1, 1, 1, 1, 1.0)])
    assert rows_of(quality.ingestion_lag_profile(lines)) == [
        (dt.date(2024, 3, 4), 1, 1, 3, ARRIVED, ARRIVED), (dt.date(2024, 3, 5), 1, 0, 2, ARRIVED, ARRIVED)]
