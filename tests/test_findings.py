import datetime as dt
from decimal import Decimal

import pytest
from retailwx.functions.expressions import COOL, HOT, MODERATE, UNKNOWN
from retailwx.operators import digest, products, regions, reports, stores
from tests.helpers import rows_of

FACT_DDL = (
    "date date, store_id bigint, location string, region string, store_size string, "
    "product_id bigint, product_name string, category string, quantity bigint, "
    "total_sales decimal(18,2), temperature_max double, temperature_min double, "
    "rain_sum double, precipitation_hours double, is_rainy boolean"
)
D1 = dt.date(2024, 5, 1)
D2 = dt.date(2024, 5, 2)


def fact(spark, rows):
    full = []
    for r in rows:
        d = dict(date=D1, store_id=1, location="A", region="North", store_size="7", product_id=1,
                 product_name="P", category="C", quantity=1, total_sales=Decimal("0"),
                 temperature_max=20.0, temperature_min=10.0, rain_sum=0.0,
                 precipitation_hours=0.0, is_rainy=False)
        d.update(r)
        full.append(tuple(d[k] for k in [c.split()[0] for c in FACT_DDL.split(", ")]))
    return spark.createDataFrame(full, FACT_DDL)


def test_unmatched_sales_keep_day_wet_or_dry_and_report_null_group(spark):
    f = fact(spark, [
        dict(store_id=1, total_sales=Decimal("10")),
        dict(store_id=2, total_sales=Decimal("5"), temperature_max=None, temperature_min=None,
             rain_sum=None, precipitation_hours=None, is_rainy=None),
    ])
    daily = rows_of(regions.region_daily_sales(f))
    assert daily == [("North", D1, Decimal("15.00"), 20.0, 10.0, 0.0, False)]
    rep = rows_of(reports.sales_by_region_weather(f))
    assert rep == sorted([("North", False, Decimal("10.00"), 10.0),
                          ("North", None, Decimal("5.00"), 5.0)], key=str)


def test_daily_denominators(spark):
    f = fact(spark, [dict(store_id=1, total_sales=Decimal("10")),
                     dict(store_id=2, total_sales=Decimal("30"))])
    by_size = rows_of(reports.store_sales_by_size_weather(f))
    assert by_size == [("7", False, Decimal("40.00"), 1, 40.0)]
    summary = rows_of(stores.size_rain_summary(stores.store_daily_sales(f)))
    assert summary == [("7", False, 20.0, Decimal("40.00"), 2, 1.0, 2)]


def impact_rows(spark, pairs):
    summary = spark.createDataFrame(
        [(k, flag, v, Decimal("0"), 1) for k, flag, v in pairs],
        "region string, had_rain boolean, average_daily_sales double, "
        "total_sales decimal(18,2), number_of_days bigint")
    return {r["region"]: r for r in regions.region_rain_impact(summary).collect()}


def test_rain_impact_messages(spark):
    got = impact_rows(spark, [("a", False, 100.0), ("a", True, 100.0), ("b", False, 100.0),
                              ("c", False, 0.0), ("c", True, 5.0), ("d", False, 80.0),
                              ("d", True, 100.2)])
    assert got["a"]["impact"] == "Sales decrease by 0.00% on rainy days"
    assert got["a"]["sales_change_pct"] == 0.0 and got["a"]["note"] is None
    for k in "bc":
        assert got[k]["impact"] == "Insufficient data to determine rain impact"
        assert got[k]["note"] == "Missing data for either rainy or non-rainy conditions"
        assert got[k]["average_sales_no_rain"] is None and got[k]["sales_change_pct"] is None
    assert got["d"]["impact"] == "Sales increase by 25.25% on rainy days"


def band_means(spark, rows):
    return spark.createDataFrame(rows, "product_name string, temperature_range string, "
                                       "avg_sales double")


def test_temperature_findings_rank_by_spread_and_report_percent(spark):
    means = band_means(spark, [("X", COOL, 1000.0), ("X", HOT, 1100.0),
                               ("Y", COOL, 1.0), ("Y", HOT, 3.0)])
    top = products.top_temperature_products(products.product_temperature_spread(means))
    got = rows_of(products.product_temperature_findings(means, top))
    assert got == [(1, "X", HOT, COOL, pytest.approx(10.0), "10.00%"),
                   (2, "Y", HOT, COOL, pytest.approx(200.0), "200.00%")]


def test_zero_worst_is_dropped_after_top_five(spark):
    rows = [("Z", COOL, 0.0), ("Z", HOT, 1000.0)]
    for i in range(1, 6):
        rows += [(f"P{i}", COOL, 10.0), (f"P{i}", HOT, 10.0 + i)]
    means = band_means(spark, rows)
    top = products.top_temperature_products(products.product_temperature_spread(means))
    assert [r["product_name"] for r in top.orderBy("position").collect()] == [
        "Z", "P5", "P4", "P3", "P2"]
    got = products.product_temperature_findings(means, top).orderBy("position").collect()
    assert [(r["position"], r["product"]) for r in got] == [(1, "P5"), (2, "P4"), (3, "P3"),
                                                           (4, "P2")]


def test_ties_product_text_order_store_bin_order(spark):
    means = band_means(spark, [("X", MODERATE, 5.0), ("X", HOT, 5.0), ("X", COOL, 1.0)])
    top = products.top_temperature_products(products.product_temperature_spread(means))
    assert products.product_temperature_findings(means, top).first()["best_temperature"] == HOT
    sizes = spark.createDataFrame([("7", MODERATE, 5.0), ("7", HOT, 5.0), ("9", COOL, 2.0)],
                                  "store_size string, temperature_range string, avg_sales double")
    ext = {r["store_size"]: r for r in stores.size_temperature_extremes(sizes).collect()}
    assert ext["7"]["best_temperature_range"] == MODERATE
    assert ext["9"]["best_temperature_range"] == ext["9"]["worst_temperature_range"] == COOL


def test_single_band_overall_gives_no_spread(spark):
    means = band_means(spark, [("X", UNKNOWN, 5.0), ("Y", UNKNOWN, 7.0)])
    assert products.product_temperature_spread(means).count() == 0


def test_rain_findings_threshold_is_strict(spark):
    means = spark.createDataFrame(
        [("A", False, 100.0), ("A", True, 110.0), ("B", False, 100.0), ("B", True, 111.0),
         ("C", False, 100.0), ("C", True, 80.0), ("D", True, 50.0)],
        "product_name string, is_rainy boolean, avg_sales double")
    got = rows_of(products.product_rain_findings(means))
    assert got == [(1, "B", "rainy days", pytest.approx(11.0), "11.00%"),
                   (2, "C", "non-rainy days", pytest.approx(20.0), "20.00%")]


def test_conclusions_skip_missing_parts(spark):
    impact = spark.createDataFrame(
        [("North", None), ("South", -8.876), ("Central", 11.3249)],
        "region string, sales_change_pct double")
    empty_t = spark.createDataFrame([], "position int, product string, best_temperature string, "
                                        "worst_temperature string, sales_difference_percentage string")
    rain = spark.createDataFrame([(1, "Umbrella", "rainy days", "12.50%")],
                                 "position int, product string, performs_better_on string, "
                                 "sales_difference_percentage string")
    sizes = spark.createDataFrame([("7", 2.0, "Sales increase by 2.00% on rainy days", COOL)],
                                  "store_size string, sales_change_pct double, "
                                  "rainy_days_impact string, best_temperature_range string")
    got = {r["title"]: r["content"] for r in digest.findings_conclusions(
        impact, empty_t, rain, sizes, small="7", large="11").collect()}
    assert got[digest.REGION_TITLE] == (
        "Regional analysis: South: -8.88% on rainy days. Central: +11.32% on rainy days. ")
    assert got[digest.PRODUCT_TITLE] == (
        "Weather-sensitive products: Umbrella performs better on rainy days with a difference "
        "of 12.50%.")
    assert got[digest.SIZE_TITLE] == "Store performance by size: "


def test_no_weather_match_golden_case(spark):
    f = fact(spark, [dict(store_id=1, total_sales=Decimal("10"), temperature_max=None,
                          temperature_min=None, rain_sum=None, precipitation_hours=None,
                          is_rainy=None)])
    prods = spark.createDataFrame([(1, "P", "C", 1.0, "High", "High")],
                                  "product_id bigint, product_name string, category string, "
                                  "price double, temperature_sensitivity string, "
                                  "rainfall_sensitivity string")
    region_summary = regions.region_rain_summary(regions.region_daily_sales(f))
    assert region_summary.count() == 0
    pdaily = products.product_daily_sales(f, prods)
    assert products.product_rain_summary(pdaily).count() == 0
    assert [r["temperature_range"] for r in
            products.product_temperature_summary(pdaily).collect()] == [UNKNOWN]
    assert [r["temperature_range"] for r in
            reports.product_sales_by_temperature(f).collect()] == [HOT]
    sd = stores.store_daily_sales(f)
    findings = stores.store_size_findings(stores.size_rain_impact(stores.size_rain_summary(sd)),
                                          stores.size_temperature_extremes(
                                              stores.size_band_means(sd)))
    impact = regions.region_rain_impact(region_summary)
    means = products.product_band_means(pdaily)
    top = products.top_temperature_products(products.product_temperature_spread(means))
    t = products.product_temperature_findings(means, top)
    r = products.product_rain_findings(products.product_rain_means(pdaily))
    assert digest.findings_digest(impact, t, r, findings, "2025-04-23").count() == 0
    got = [row["content"] for row in digest.findings_conclusions(impact, t, r, findings)
           .collect()]
    assert got == ["Regional analysis: ", "Weather-sensitive products: ",
                   "Store performance by size: "]
