import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retailwx import jobs
from retailwx.operators import ingest
from retailwx.plans import runs
from retailwx.plans.chain import SalesWeatherChain
from retailwx.plans.incremental import FactStore
from retailwx.session import fresh_dir
from tests.helpers import WEATHER_DDL, catalog, rows_of, shops, till


def test_fact_upsert_equals_full_build_for_any_cutoff(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    full = rows_of(jobs.sales_weather_fact(spark, root))
    for cutoff in (dt.datetime(2024, 6, 1), dt.datetime(2025, 5, 1)):
        assert rows_of(jobs.sales_weather_fact_upsert(spark, root, cutoff)) == full


def test_upsert_rerun_changes_nothing(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    c = SalesWeatherChain(spark, root)
    store = FactStore(spark, fresh_dir(spark, "test-upsert"), c.stores, c.products, c.small_dims)
    cutoff = dt.datetime(2025, 1, 1)
    lines = c.x.till_lines
    store.build(lines.filter(F.col("ingested_at") < cutoff), c.weather)
    late = lines.filter(F.col("ingested_at") >= cutoff)
    store.merge_lines(late, 1)
    once = rows_of(store.fact)
    store.merge_lines(late, 1)                    # the same batch again: no change
    assert rows_of(store.fact) == once
    store.refresh_weather(c.x.weather_responses, c.x.city_locations, 2)
    assert rows_of(store.fact) == once
    assert once == rows_of(jobs.sales_weather_fact(spark, root))


def test_small_batch_rewrites_its_own_parts_and_survives_a_stop(spark, monkeypatch):
    """Made-up lines: one late line for one of twenty stored invoices."""
    loaded_stores = ingest.stores_load(shops(spark, [(1, "S", "A", "North", 7, "00000")])).accepted
    loaded_products = ingest.products_load(catalog(spark, [(1, "P", "C", 1.0, "High", "low")])).accepted
    store = FactStore(spark, fresh_dir(spark, "test-small-batch"), loaded_stores, loaded_products, True)
    days = ["2024-05-01 10:00:00", "2024-05-02 10:00:00"]
    weather = spark.createDataFrame([(dt.date(2024, 5, 1), "A", "x", 20.0, 10.0, 0.5, 1.0)], WEATHER_DDL)
    store.build(till(spark, [(f"I{i}", days[i % 2], 1, 1, 1, 2, 3.0) for i in range(20)]), weather)

    def totals():
        return {str(r.date): (r.quantity, float(r.total_sales), r.is_rainy) for r in store.fact.collect()}

    built = totals()
    assert built == {"2024-05-01": (20, 30.0, True), "2024-05-02": (20, 30.0, None)}
    late = till(spark, [("I0", days[0], 1, 1, 1, 1, 4.0)])

    class Stop(Exception):
        pass

    def stop(*_):
        raise Stop

    with monkeypatch.context() as m:  # everything is written except the fact
        m.setattr(store, "_write_fact", stop)
        with pytest.raises(Stop):
            store.merge_lines(late, 1)
    assert totals() == built
    store.merge_lines(late, 1)
    assert totals() == built | {"2024-05-01": (21, 34.0, True)}
    for table, part in ((store._merged, "bucket"), (store._fact, "date")):  # one bucket of lines, one date
        assert table.read().where("batch = 1").select(part).distinct().count() == 1
    store.merge_lines(till(spark, [("I0", days[0], 1, 1, 1, 1, 4.0)]), 1)
    assert totals() == built | {"2024-05-01": (21, 34.0, True)}
    # An earlier sale time wins the invoice's product and takes it to another day.
    store.merge_lines(till(spark, [(f"I{i}", "2024-04-30", 1, 1, 1, 1, 1.0) for i in range(0, 20, 2)]), 2)
    assert totals() == {"2024-04-30": (10, 10.0, None), "2024-05-02": (20, 30.0, None)}


def test_weather_refresh_equals_full_build(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    full = rows_of(jobs.sales_weather_fact(spark, root))
    assert rows_of(jobs.fact_weather_late_refresh(spark, root, dt.datetime(2024, 9, 1))) == full


def test_daily_run_is_repeatable_and_matches_digest(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    warehouse = fresh_dir(spark, "test-daily")
    day = dt.date(2025, 6, 30)
    first = rows_of(runs.daily_sales_weather_run(spark, root, day, warehouse))
    again = rows_of(runs.daily_sales_weather_run(spark, root, day, warehouse))
    assert first == again
    expected = rows_of(SalesWeatherChain(spark, root).digest(day))
    assert first == expected
    text = spark.read.text(f"{warehouse}/insights/final/report_text").count()
    assert text == len(first) + 3
    reports = spark.read.option("header", True).csv(f"{warehouse}/reports/sales_by_region_weather")
    assert reports.count() > 0


def test_insights_run_outputs_equal_queries(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = rows_of(jobs.sales_weather_insights_run(spark, root).drop("date_generated"))
    assert got == rows_of(jobs.findings_digest(spark, root).drop("date_generated"))
