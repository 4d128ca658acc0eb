"""Tables of batches, numbering of many rows, exact text in CSV and extracts in other forms."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailwx import jobs, schemas
from retailwx.functions.ordering import number_rows
from retailwx.operators import modeling
from retailwx.plans.chain import SalesWeatherChain
from retailwx.session import fresh_dir
from retailwx.sources import sinks
from retailwx.sources.batches import BatchTable
from retailwx.sources.extracts import conform
from retailwx.streaming import streams
from tests.helpers import rows_of


def test_many_names_are_numbered_without_gaps(spark):
    n = 400_000
    names = spark.range(n, numPartitions=16).select(
        F.lpad(F.pmod(F.col("id") * 7919, F.lit(n)).cast("string"), 8, "0").alias("name"), F.rand(1).alias("other"))
    got = number_rows(names, [F.col("name")])
    assert got.where(F.col("name").cast("int") + 1 != F.col("position")).count() == 0
    assert got.count() == n


def test_newest_batch_counts(spark, scratch):
    table = BatchTable(spark, f"{scratch}/t", T.StructType.fromDDL("date date, k int, v string"), ["date"])
    assert table.read().count() == table.newest_by_key(["k"]).count() == table.next_batch() == 0
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

    def write(rows, batch):
        table.write(spark.createDataFrame(rows, table.schema), batch)

    write([(first, 1, "a"), (first, None, "b"), (second, 2, "c")], 0)
    for value in ("x", "d"):  # the second attempt replaces the first
        write([(first, 1, value)], 1)
    write([], 2)
    assert {(r.k, r.v) for r in table.newest_by_key(["k"]).collect()} == {(1, "d"), (None, "b"), (2, "c")}
    assert {(r.k, r.v) for r in table.newest_by_date().collect()} == {(1, "d"), (2, "c")}
    assert {r.v for r in table.newest_by_key(["k"], before=1).collect()} == {"a", "b", "c"}
    assert table.next_batch() == 2


@pytest.mark.parametrize("newest_first", [False, True])
def test_daily_sales_stream_counts_every_line_in_any_order(spark, scratch, newest_first):
    """Made-up lines: on time, too late, repeated across files, and far older than the newest."""
    def line(invoice, sold, arrived, amount=1.0):
        return (invoice, 1, f"{sold} 10:00:00", 1, 1, None, 2, 1.0, amount, "EUR", dt.datetime.fromisoformat(arrived))

    files = [
        [line("a", "2024-01-01", "2024-01-02"), line("b", "2024-01-01", "2024-03-01")],
        [line("a", "2024-01-01", "2024-01-02"), line("c", "2024-01-01", "2024-01-05", 2.5)],
        [line("d", "2024-06-01", "2024-06-02")],
    ]
    schema = T.StructType([T.StructField(n, t) for n, t in schemas.TILL_LINES.items()])
    job = streams.DailySalesStream(spark, f"{scratch}/out")
    for i, rows in enumerate(reversed(files) if newest_first else files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        job.run(f"{scratch}/in", f"{scratch}/checkpoint")  # a restart for each file
    got = {(str(r.date), r.quantity, float(r.total_sales), r.line_count) for r in job.sales().collect()}
    assert got == {("2024-01-01", 4, 3.5, 2), ("2024-06-01", 2, 1.0, 1)}
    assert [r.invoice_id for r in job.too_late().collect()] == ["b"]


def test_csv_keeps_padded_text(spark, scratch):
    rows = spark.createDataFrame([(" Padded ", 1), ('a "quoted", one', 2)], "name string, n int")
    sinks.report_csv_sink(rows, f"{scratch}/r")
    back = spark.read.options(**sinks.CSV_OPTIONS).schema("name string, n int").csv(f"{scratch}/r")
    assert rows_of(back) == rows_of(rows)


def test_flagship_from_csv_extracts(spark, data_dir):
    """The same rows from CSV files, and from a catalogue without sensitivity labels."""
    root, out = os.path.join(data_dir, "sf0.001"), fresh_dir(spark, "csv-extracts")
    names = ["shop_sites", "product_catalog", "till_lines"]
    for name in schemas.EXTRACTS:
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if name in names:
            table.write.options(**sinks.CSV_OPTIONS).csv(f"{out}/{name}.csv")
        else:
            table.write.parquet(f"{out}/{name}.parquet")
    chain = SalesWeatherChain(spark, out, formats=dict.fromkeys(names, "csv"))
    assert rows_of(chain.region_impact) == rows_of(jobs.region_rain_impact(spark, root))
    bare = spark.read.parquet(f"{root}/product_catalog.parquet").drop("temperature_sensitivity")
    labels = conform(bare, schemas.PRODUCT_CATALOG).select("temperature_sensitivity").distinct().collect()
    assert [r[0] for r in labels] == ["medium"]


def test_store_without_city_gets_a_forecast(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(14)]
    daily = spark.createDataFrame(
        [(1, None, d, 10.0 * (1 + d.weekday()), None) for d in days],
        "store_id long, location string, date date, daily_sales double, temperature_max double")
    weather = spark.createDataFrame([], sinks.WEATHER_DDL)
    got = {r.date.weekday(): r.forecast_sales for r in modeling.store_sales_forecast(daily, weather).collect()}
    assert got == pytest.approx({d: 10.0 * (1 + d) for d in range(7)})


def test_fact_upsert_with_cutoffs_outside_the_data(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    full = rows_of(jobs.sales_weather_fact(spark, root))
    for cutoff in (dt.datetime(2020, 1, 1), dt.datetime(2030, 1, 1)):
        assert rows_of(jobs.sales_weather_fact_upsert(spark, root, cutoff)) == full
