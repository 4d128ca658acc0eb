import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from retailwx.operators import modeling, stats


def test_regression_matches_numpy(spark):
    rng = random.Random(3)
    rows = []
    for region, n in (("A", 40), ("B", 2)):
        for i in range(n):
            rain, temp = rng.uniform(0, 20), rng.uniform(5, 35)
            rows.append((region, dt.date(2024, 1, 1) + dt.timedelta(days=i),
                         Decimal(f"{100 + 3 * rain - 2 * temp + rng.gauss(0, 5):.2f}"),
                         temp, 0.0, rain, True))
    rows.append(("C", dt.date(2024, 1, 1), Decimal("1.00"), 20.0, 0.0, 1.0, True))
    df = spark.createDataFrame(rows, "region string, date date, daily_sales decimal(18,2), "
                                     "avg_max_temp double, avg_min_temp double, avg_rain double, "
                                     "had_rain boolean")
    got = {r["region"]: r for r in stats.sales_weather_regression(df).collect()}
    a = [r for r in rows if r[0] == "A"]
    x = np.array([[1.0, r[5], r[3]] for r in a])
    y = np.array([float(r[2]) for r in a])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert got["A"]["days"] == 40
    assert [got["A"]["intercept"], got["A"]["rain_coef"], got["A"]["temp_coef"]] == pytest.approx(
        list(coef), rel=1e-9)
    assert got["A"]["r2"] == pytest.approx(r2, rel=1e-9)
    assert got["B"]["intercept"] is None and got["B"]["r2"] is None
    assert got["C"]["days"] == 1 and got["C"]["rain_coef"] is None


def test_approximate_aggregates_within_tolerance(spark):
    rng = random.Random(5)
    sales = [round(rng.lognormvariate(4, 1), 2) for _ in range(5000)]
    df = spark.createDataFrame(
        [("7", True, Decimal(f"{s:.2f}")) for s in sales],
        "store_size string, is_rainy boolean, daily_sales decimal(18,2)")
    row = stats.approx_store_day_sales_quantiles(df).first()
    ordered = sorted(sales)
    for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
        rank = ordered.index(row[name]) + 1
        hi = len(ordered) - ordered[::-1].index(row[name])
        target = math.ceil(q * len(ordered))
        assert min(abs(rank - target), abs(hi - target)) <= max(1, 0.01 * len(ordered)) or (
            rank <= target <= hi)
    customers = spark.createDataFrame(
        [(i, dt.date(2024, 1, 1), 1, 1, 1, Decimal("1.00"), i % 3000) for i in range(20000)],
        "transaction_id long, date date, store_id long, product_id long, quantity long, "
        "total_amount decimal(18,2), customer_id long")
    stores = spark.createDataFrame([(1, "North", "A")], "store_id long, region string, "
                                                        "location string")
    weather = spark.createDataFrame([], "date date, city string, rain_sum double")
    got = stats.approx_distinct_customers_region_rain(customers, stores, weather).first()
    assert got["transactions"] == 20000
    assert abs(got["distinct_customers"] - 3000) <= 150


def test_classifier_held_out_accuracy(spark):
    # made-up products whose labels follow their sales response to temperature
    rng = random.Random(11)
    daily, labels = [], []
    for pid in range(1, 91):
        label = ["High", "medium", "low"][pid % 3]
        slope = {"High": 4.0, "medium": 1.0, "low": -2.0}[label]
        for day in range(30):
            t = 5 + day
            daily.append((pid, dt.date(2024, 1, 1) + dt.timedelta(days=day), day % 2 == 0,
                          float(t), Decimal(f"{100 + slope * t + rng.gauss(0, 2):.2f}")))
        held_out = pid % 5 == 0
        labels.append((pid, None if held_out else label, label, label))
    pd_df = spark.createDataFrame(daily, "product_id long, date date, is_rainy boolean, "
                                         "temperature_max double, total_sales decimal(18,2)")
    products = spark.createDataFrame([(p, a, b) for p, a, b, _ in labels],
                                     "product_id long, temperature_sensitivity string, "
                                     "rainfall_sensitivity string")
    truth = {p: t for p, _, _, t in labels}
    out = modeling.product_sensitivity_classifier(pd_df, products)
    held = [r for r in out.filter("label = 'temperature_sensitivity' AND source = 'predicted'")
            .collect()]
    assert len(held) == 18
    accuracy = sum(r["predicted"] == truth[r["product_id"]] for r in held) / len(held)
    assert accuracy >= 0.8
    given = out.filter("source = 'given'").collect()
    assert all(r["filled"] == r["given"] for r in given)


@pytest.mark.parametrize("label", [None, "High"])
def test_catalogue_with_too_few_labels(spark, label):
    """Without any readable label nothing is predicted; a single one is all that can be."""
    daily = spark.createDataFrame(
        [(p, dt.date(2024, 1, d + 1), d % 2 == 0, 15.0 + d, Decimal(10 * p + d), 1) for p in (1, 2, 3) for d in range(6)],
        "product_id long, date date, is_rainy boolean, temperature_max double, total_sales decimal(18,2), quantity long")
    products = spark.createDataFrame(
        [(1, label, "?", "Toys"), (2, None, None, "Toys"), (3, None, None, "Toys")],
        "product_id long, temperature_sensitivity string, rainfall_sensitivity string, category string")
    found = modeling.product_sensitivity_classifier(daily, products)
    report = {r.label: tuple(r)[2:] for r in modeling.sensitivity_label_fill_report(found, products).collect()}
    assert report == {
        "temperature_sensitivity": (3, 1, 2, 0) if label else (3, 0, 0, 3),
        "rainfall_sensitivity": (3, 1, 0, 2),
    }


def test_clusters_separate_response_groups(spark):
    rows = []
    for sid in range(1, 13):
        rain_lift = 0.5 if sid <= 6 else -0.3
        for day in range(40):
            rainy = day % 2 == 0
            base = 100 * (1 + rain_lift) if rainy else 100
            rows.append((sid, f"C{sid}", "7", dt.date(2024, 1, 1) + dt.timedelta(days=day), rainy,
                         20.0 + day % 5, Decimal(f"{base + day % 3:.2f}"), 1))
    sd = spark.createDataFrame(rows, "store_id long, location string, store_size string, "
                                     "date date, is_rainy boolean, temperature_max double, "
                                     "daily_sales decimal(18,2), daily_units long")
    got = {r["store_id"]: r["cluster"] for r in modeling.store_weather_clusters(sd, k=2).collect()}
    assert len({got[s] for s in range(1, 7)}) == 1
    assert len({got[s] for s in range(7, 13)}) == 1
    assert got[1] != got[7]
    wx = spark.createDataFrame([], "date date, city string, region string, temperature_max double,"
                                   " temperature_min double, rain_sum double, "
                                   "precipitation_hours double")
    forecast = modeling.store_sales_forecast(sd, wx, horizon_days=3)
    assert forecast.count() == 36
    assert forecast.filter("forecast_sales < 0").count() == 0


def test_approximate_jobs_against_exact_counts_and_ranks(spark, data_dir):
    import os

    from pyspark.sql import functions as F

    from retailwx import jobs

    root = os.path.join(data_dir, "odd")
    approx = {(r["region"], r["is_rainy"]): r for r in
              jobs.approx_distinct_customers_region_rain(spark, root).collect()}
    chain_fact = jobs.sales_weather_fact(spark, root)
    rain = chain_fact.select("date", "store_id", "is_rainy").distinct()
    exact = (jobs.transactions_load(spark, root)
             .join(jobs.stores_load(spark, root).select("store_id", "region"), "store_id", "left")
             .join(rain, ["date", "store_id"], "left")
             .groupBy("region", "is_rainy")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d")))
    for row in exact.collect():
        got = approx[(row["region"], row["is_rainy"])]
        assert got["transactions"] == row["n"]
        assert abs(got["distinct_customers"] - row["d"]) <= 0.05 * row["d"]
    assert len(approx) == exact.count()
    temps = jobs.sales_weather_fact(spark, root).filter(
        F.col("region").isNotNull() & F.col("temperature_max").isNotNull())
    by_region = {}
    for r in temps.select("region", "temperature_max").collect():
        by_region.setdefault(r[0], []).append(r[1])
    for row in jobs.approx_temperature_quantiles_by_region(spark, root).collect():
        values = sorted(by_region[row["region"]])
        assert row["rows"] == len(values)
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(values))


def test_store_forecast_matches_least_squares_and_weekday_index(spark):
    rng = random.Random(21)
    start = dt.date(2024, 3, 1)
    hist, wx = [], []
    for day in range(60):
        d = start + dt.timedelta(days=day)
        t, r = 15 + rng.uniform(0, 15), rng.choice([0.0, 0.0, 2.0, 6.0])
        sales = 200 + 3 * t - 4 * r + rng.gauss(0, 3)
        hist.append((1, "Alder Bay", "7", d, r > 0, t, Decimal(f"{sales:.2f}"), 1))
        wx.append((d, "Alder Bay", "East", t, t - 8, r, r / 2))
    ahead = [(start + dt.timedelta(days=60 + i), "Alder Bay", "East", 20.0 + i, 12.0, 1.0 * i, 0.0)
             for i in range(3)]
    sd = spark.createDataFrame(hist, "store_id long, location string, store_size string, "
                                     "date date, is_rainy boolean, temperature_max double, "
                                     "daily_sales decimal(18,2), daily_units long")
    weather = spark.createDataFrame(wx, WEATHER)
    coming = spark.createDataFrame(ahead, WEATHER)
    got = {r["date"]: r for r in modeling.store_sales_forecast(
        sd, weather, horizon_days=3, forecast_weather=coming).collect()}
    x = np.array([[1.0, w[5], w[3]] for w in wx])
    y = np.array([float(h[6]) for h in hist])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    mean = y.mean()
    by_dow = {}
    for h in hist:
        by_dow.setdefault(h[3].isoweekday() % 7, []).append(float(h[6]))
    for d, _, _, t, _, r, _ in ahead:
        expected = (coef[0] + coef[1] * r + coef[2] * t) * (np.mean(by_dow[d.isoweekday() % 7])
                                                            / mean)
        assert got[d]["weather_source"] == "recorded"
        assert got[d]["forecast_sales"] == pytest.approx(expected, rel=1e-9)


WEATHER = ("date date, city string, region string, temperature_max double, "
           "temperature_min double, rain_sum double, precipitation_hours double")
