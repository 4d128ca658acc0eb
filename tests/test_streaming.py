"""Streaming jobs end with the batch result, whatever the arrival order, across restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from retailwx import jobs
from retailwx.operators.fact import daily_sales_within_lateness
from retailwx.plans.chain import SalesWeatherChain
from retailwx.sources.extracts import Extracts
from retailwx.streaming import streams
from tests.helpers import rows_of


def write_in_arrival_order(df, column, folder, pieces, reverse=False):
    """Write ``df`` as ``pieces`` files by ``column`` order (or newest first)."""
    order = F.desc(column) if reverse else F.asc(column)
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order)))
    paths = []
    for i in range(1, pieces + 1):
        path = f"{folder}/{i:03d}"
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_transactions_stream_with_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    chain = SalesWeatherChain(spark, root)
    source = f"{scratch}/source"
    write_in_arrival_order(chain.x.till_lines, "ingested_at", f"{scratch}/all", 4)
    job = streams.TransactionsStream(spark, f"{scratch}/out", chain.stores, chain.products,
                                     buckets=4)
    lines = spark.read.parquet(f"{scratch}/all/001", f"{scratch}/all/002")
    lines.coalesce(1).write.parquet(f"{source}/a")
    job.run(source, f"{scratch}/checkpoint")
    rest = spark.read.parquet(f"{scratch}/all/003", f"{scratch}/all/004")
    rest.coalesce(1).write.parquet(f"{source}/b")
    job.run(source, f"{scratch}/checkpoint")           # restart: only the new file is read
    job.run(source, f"{scratch}/checkpoint")           # nothing new: no change
    assert rows_of(job.transactions()) == rows_of(jobs.transactions_load(spark, root))
    aside = chain.transactions_parts.set_aside.drop("line_count")
    assert rows_of(job.quarantine()) == rows_of(aside.select(*job.quarantine().columns))


def test_weather_and_alert_streams_ignore_older_late_arrivals(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    x = Extracts(spark, root)
    write_in_arrival_order(x.weather_responses, "fetched_at", f"{scratch}/wx", 3, reverse=True)
    wx = streams.WeatherStream(spark, f"{scratch}/out", x.city_locations)
    wx.run(f"{scratch}/wx", f"{scratch}/cp-wx")
    assert rows_of(wx.records()) == rows_of(jobs.weather_collect_daily(spark, root))
    write_in_arrival_order(x.alert_responses, "fetched_at", f"{scratch}/al", 3, reverse=True)
    al = streams.AlertsLatestStream(spark, f"{scratch}/out")
    al.run(f"{scratch}/al", f"{scratch}/cp-al")
    digests = jobs.alerts_digest(spark, root)
    latest = digests.groupBy("area_code").agg(
        F.max_by(F.struct("response_id", "fetched_at", "digest"),
                 F.struct("fetched_at", "response_id")).alias("r")
    ).select("area_code", "r.response_id", "r.fetched_at", "r.digest")
    assert rows_of(al.digests()) == rows_of(latest)


def test_daily_sales_stream_matches_batch_and_sets_aside_late_lines(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    lines = Extracts(spark, root).till_lines
    write_in_arrival_order(lines, "ingested_at", f"{scratch}/src", 3)
    job = streams.DailySalesStream(spark, f"{scratch}/out", lateness_days=7)
    job.run(f"{scratch}/src", f"{scratch}/cp")
    assert rows_of(job.sales()) == rows_of(daily_sales_within_lateness(lines, 7))
    assert job.too_late().count() > 0
