"""Groups of sales are dealt out to as many tasks as asked for, with the same results."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from retailwx.operators import ingest, reports, trends, visits
from retailwx.operators.fact import daily_store_product_sales, sales_weather_fact
from retailwx.sources.batches import BatchTable
from tests.helpers import WEATHER_DDL, catalog, rows_of, shops, till

DAY = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def sales(spark):
    """Made-up invoices of two products each, at two stores over six days."""
    rows = [(f"I{i}", i % 7, 1 + i % 2, DAY + dt.timedelta(i % 6), p, 1) for i in range(60) for p in (i % 5, 5)]
    return spark.createDataFrame(
        rows, "transaction_id string, customer_id long, store_id long, date date, product_id long, quantity long"
    ).selectExpr("*", "cast(quantity * 2 as decimal(18,2)) AS total_amount")


@pytest.fixture(scope="module")
def shop(spark):
    """Two stores in a town with rain on every other day."""
    return (spark.createDataFrame([(1, "Here"), (2, "Here")], "store_id long, location string"),
            spark.createDataFrame([(DAY + dt.timedelta(i), "Here", float(i % 2)) for i in range(6)],
                                  "date date, city string, rain_sum double"))


def test_daily_sums_use_the_tasks(sales):
    dealt = daily_store_product_sales(sales, [23])
    assert dealt.rdd.getNumPartitions() == 23
    assert rows_of(dealt) == rows_of(daily_store_product_sales(sales))


@pytest.mark.parametrize("small", [True, False])
def test_weather_profile_uses_the_tasks(spark, sales, monkeypatch, small):
    """From till lines to the profile, whether or not stores and products are small enough to broadcast."""
    lines = till(spark, [(r.transaction_id, f"{r.date} 10:00:00", r.store_id, r.product_id, 1, 1, 2.0)
                         for r in sales.collect()])
    stores = ingest.stores_load(shops(spark, [(i, "S", "Here", "North", 7, "1") for i in (1, 2)])).accepted
    products = ingest.products_load(catalog(spark, [(i, "P", "C", 1.0, "High", "High") for i in range(6)])).accepted
    weather = spark.createDataFrame(
        [(DAY + dt.timedelta(i), "Here", "x", 20.0 + i, 10.0, float(i % 2), 1.0) for i in range(5)], WEATHER_DDL)

    def profile(tasks):
        monkeypatch.setattr(ingest, "tasks_for", lambda df: tasks)
        ranked = ingest.ranked_merge(lines, stores, products, small)
        fact = sales_weather_fact(ingest.split_ranked(ranked).accepted, stores, products, weather, True, tasks)
        parts = [df.rdd.getNumPartitions() for df in (ranked, fact)]
        return parts, tuple(reports.weather_coverage_profile(fact).first())

    parts, dealt = profile([23])
    assert parts == [23, 23]
    assert dealt[:4] == (36, 1, 2, 6)
    assert dealt == pytest.approx(profile([])[1])


def test_customers_use_the_tasks(sales, shop):
    dealt = visits.customer_weather_segments(sales, *shop, tasks=[23])
    assert dealt.rdd.getNumPartitions() == 23
    assert rows_of(dealt) == rows_of(visits.customer_weather_segments(sales, *shop))


def test_hours_are_the_same_for_any_number_of_tasks(spark, sales, shop):
    lines = till(spark, [(r.transaction_id, f"{r.date} {r.customer_id:02d}:00:00", r.store_id, r.product_id, 1, 1, 2.0)
                         for r in sales.collect()])
    few, many = (rows_of(visits.store_hourly_visits_by_rain(lines, sales, *shop, tasks=t)) for t in ([], [23]))
    assert few == many and len(few) > 6


def test_pairs_are_the_same_for_any_number_of_tasks(sales, shop, monkeypatch):
    few = rows_of(trends.rain_basket_pairs(sales, *shop))
    monkeypatch.setattr(trends, "tasks_for", lambda df, rows: [rows])
    dealt = trends.rain_basket_pairs(sales, *shop, tasks=[23])
    assert dealt.rdd.getNumPartitions() == 60  # one for each pair found in a basket
    assert rows_of(dealt) == few


def test_newest_rows_of_dates_are_found_without_a_shuffle_of_all_rows(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", T.StructType.fromDDL("date date, v long"))
    for batch, days in enumerate([(0, 1), (1, 2)]):
        table.write(spark.createDataFrame([(DAY + dt.timedelta(d), batch) for d in days], "date date, v long"), batch)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a large table
    try:
        newest = table.newest_by_date()
        assert "SortMergeJoin" not in newest._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.v for r in newest.collect()) == [0, 1, 1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
