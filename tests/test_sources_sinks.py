import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailwx.sources import sinks
from retailwx.sources.extracts import csv_scan, has_broken_lines
from tests.helpers import WEATHER_DDL, rows_of

COLUMNS = {
    "Store ID": ("store_id", T.LongType()),
    "Store Name": ("store_name", T.StringType()),
    "Number of Employees": ("num_employees", T.IntegerType()),
}


def test_csv_scan_picks_columns_by_header(spark, scratch):
    # made-up store extracts: one in header order, one reordered with an extra column
    a = f"{scratch}/a"
    b = f"{scratch}/b"
    os.makedirs(a)
    os.makedirs(b)
    with open(f"{a}/stores.csv", "w") as f:
        f.write('Store ID,Store Name,Number of Employees\n1,"The ""Big"" Shop",10.0\n2,Corner,x\n')
    with open(f"{b}/stores.csv", "w") as f:
        f.write('Extra,Number of Employees,Store Name,Store ID\nq,10,"The ""Big"" Shop",1\n'
                'r,x,Corner,2\n')
    first = rows_of(csv_scan(spark, a, COLUMNS))
    assert first == [(1, 'The "Big" Shop', 10), (2, "Corner", None)]
    assert rows_of(csv_scan(spark, b, COLUMNS)) == first


@pytest.mark.parametrize("name, broken", [
    ('"The ""Big"" Shop, Ltd"', False), ('""', False), ("Plain", False), ('"Two\nlines"', True),
    ('"Two ""\n"" lines"', True), ('5" pipes', True),
])
def test_only_rows_over_several_lines_keep_a_file_whole(spark, scratch, name, broken):
    # made-up store names; each file is larger than one split
    with open(f"{scratch}/stores.csv", "w") as f:
        f.write("Store ID,Store Name,Number of Employees\n")
        f.writelines(f"{i},Corner,{i}\n" for i in range(1, 3000))
        f.write(f"3000,{name},7\n")
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        assert has_broken_lines(spark, scratch) == broken
        rows = csv_scan(spark, scratch, COLUMNS, multiline=True).withColumn("task", F.spark_partition_id())
        assert (rows.select("task").distinct().count() == 1) == broken
        whole = spark.read.csv(scratch, header=True, escape='"', multiLine=True)
        assert rows_of(rows.drop("task"), ["store_id", "store_name"]) == rows_of(
            whole.select(F.col("Store ID").cast("long").alias("store_id"), F.col("Store Name").alias("store_name")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_report_csv_keeps_header_when_empty_and_sorts(spark, scratch):
    df = spark.createDataFrame([("b", True), ("a", None), ("a", False)], "k string, f boolean")
    sinks.report_csv_sink(df, f"{scratch}/r", [F.asc_nulls_last("k"), F.asc_nulls_last("f")])
    back = spark.read.option("header", True).schema("k string, f boolean").csv(f"{scratch}/r")
    assert [tuple(r) for r in back.collect()] == [("a", False), ("a", None), ("b", True)]
    sinks.report_csv_sink(df.limit(0), f"{scratch}/empty")
    text = "".join(open(os.path.join(f"{scratch}/empty", p)).read()
                   for p in sorted(os.listdir(f"{scratch}/empty")) if p.endswith(".csv"))
    assert text.strip() == "k,f"


def test_findings_json_omits_nulls_and_reads_back(spark, scratch):
    df = spark.createDataFrame([("North", None, 1.5)], "region string, note string, pct double")
    sinks.findings_json_sink(df, f"{scratch}/j")
    lines = [line for p in os.listdir(f"{scratch}/j") if p.endswith(".json")
             for line in open(f"{scratch}/j/{p}")]
    assert [json.loads(x) for x in lines] == [{"region": "North", "pct": 1.5}]
    back = sinks.findings_json_scan(spark, f"{scratch}/j", "region string, note string, pct double")
    assert rows_of(back) == [("North", None, 1.5)]


def test_weather_json_per_city_day_and_rerun_replaces_only_that_day(spark, scratch):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    root = f"{scratch}/raw"
    first = spark.createDataFrame([(d1, "Alder Bay", "East", 20.0, 10.0, 0.0, 0.0),
                                   (d2, "Alder Bay", "East", 21.0, 11.0, 0.0, 0.0)], WEATHER_DDL)
    sinks.weather_json_sink(first, root)
    assert [r["city_slug"] for r in spark.read.json(f"{root}/date=2024-01-01").collect()] == ["alder_bay"]
    sinks.weather_json_sink(spark.createDataFrame(
        [(d1, "Alder Bay", "East", 30.0, 10.0, 0.0, 0.0)], WEATHER_DDL), root)
    assert rows_of(sinks.weather_json_scan(spark, root, d1))[0][3] == 30.0
    assert rows_of(sinks.weather_json_scan(spark, root, d2))[0][3] == 21.0
    assert sinks.weather_json_scan(spark, root, dt.date(2024, 1, 5)).count() == 0
    assert sinks.weather_daily_compact(spark, root, f"{scratch}/daily", d1)
    assert not sinks.weather_daily_compact(spark, root, f"{scratch}/daily", dt.date(2024, 1, 5))
    assert rows_of(sinks.weather_daily_csv_scan(spark, f"{scratch}/daily", d1)) == \
        rows_of(sinks.weather_json_scan(spark, root, d1))


def test_a_rerun_writes_only_the_days_that_changed(spark, scratch):
    d1, d2, d3 = (dt.date(2024, 1, d) for d in (1, 2, 3))
    raw, daily = f"{scratch}/raw", f"{scratch}/daily"
    rows = [(d1, "Alder Bay", "East", 20.5, None, 0.0, 0.0), (d1, "Birch", None, None, 1.1, 0.1, 3.0),
            (d2, "Alder Bay", "East", 21.0, 11.0, 0.0, 0.0), (d2, "Birch", None, 1.0, None, None, None)]

    def write(rows):
        return rows_of(sinks.weather_days_sink(spark.createDataFrame(rows, WEATHER_DDL), raw, daily))

    assert write(rows) == sorted(rows, key=str)
    assert write(rows[::-1]) == []
    moved = [*rows[:3], (d2, "Birch", None, None, 1.0, None, None), (d3, "Birch", None, 1.0, 1.0, 1.0, 1.0)]
    assert write(moved) == sorted(moved[2:], key=str)
    assert write(moved[:2]) == []  # days that are not given stay
    for day in (d1, d2, d3):
        expected = sorted((r for r in moved if r[0] == day), key=str)
        assert rows_of(sinks.weather_json_scan(spark, raw, day)) == expected
        assert rows_of(sinks.weather_daily_csv_scan(spark, daily, day)) == expected
    assert write([]) == []
