"""Small made-up sales whose results can be worked out by hand."""

import datetime as dt
import math
from decimal import Decimal
from itertools import combinations

import pytest

from retailwx.operators import modeling, trends

DAY = dt.date(2024, 3, 1)
STORE_DAYS = ("store_id long, location string, region string, date date, is_rainy boolean, "
              "temperature_max double, daily_sales decimal(18,2)")
WEATHER = "date date, city string, temperature_max double, rain_sum double"


def _store_days(spark, rows):
    return spark.createDataFrame([(*r[:6], Decimal(r[6])) for r in rows], STORE_DAYS)


def test_rain_significance_follows_the_step_up_rule(spark):
    rows = []
    for product, lift in enumerate([0, 0.2, 1, 2, 3, 8, 12, 0, -9], 1):
        for i in range(80):
            rainy = i % 2 == 0
            rows.append((product, f"P{product}", rainy, Decimal(100 + (i * 7 + product) % 11) + Decimal(str(lift if rainy else 0))))
    rows += [(20, "Constant", i % 2 == 0, Decimal(5)) for i in range(80)]
    rows += [(21, "Rare", i % 2 == 0, Decimal(i)) for i in range(20)] + [(1, "P1", None, Decimal(10_000))]
    df = spark.createDataFrame(rows, "product_id long, product_name string, is_rainy boolean, total_sales decimal(18,2)")
    got = {r["product_id"]: r for r in trends.product_rain_significance(df).collect()}
    assert sorted(got) == list(range(1, 10))
    p = {}
    for product, row in got.items():
        wet, dry = ([float(r[3]) for r in rows if r[0] == product and r[2] is flag] for flag in (True, False))
        means = [sum(x) / len(x) for x in (wet, dry)]
        errors = [sum((v - m) ** 2 for v in x) / (len(x) - 1) / len(x) for x, m in zip((wet, dry), means)]
        assert row["z"] == pytest.approx((means[0] - means[1]) / math.sqrt(sum(errors)), rel=1e-9)
        p[product] = math.erfc(abs(row["z"]) / math.sqrt(2))
    order = sorted(p, key=p.get)
    last = max((k for k, x in enumerate(order, 1) if p[x] <= 0.05 * k / len(order)), default=0)
    assert 0 < last < len(order)
    assert {x for x, r in got.items() if r["significant"]} == set(order[:last])
    assert trends.product_rain_significance(df.limit(0)).count() == 0


def test_basket_pairs_against_all_combinations(spark):
    baskets = [("a", 1, DAY, [1, 2, 3]), ("b", 1, DAY, [1, 2]), ("c", 2, DAY, [1, 2]), ("d", 2, DAY, [3]),
               ("e", 3, DAY, [1, 3]), ("f", 1, DAY, [4])]  # store 3 has no weather
    sales = spark.createDataFrame([(t, s, d, p) for t, s, d, ps in baskets for p in ps],
                                  "transaction_id string, store_id long, date date, product_id long")
    stores = spark.createDataFrame([(1, "Wet"), (2, "Dry"), (3, None)], "store_id long, location string")
    weather = spark.createDataFrame([(DAY, "Wet", 20.0, 3.0), (DAY, "Dry", 20.0, None)], WEATHER)
    got = {(r["product_a"], r["product_b"]): tuple(r)[2:] for r in trends.rain_basket_pairs(sales, stores, weather).collect()}
    expected = {}
    for pair in combinations(range(1, 5), 2):
        values, found = [], []
        for store in (1, 2):
            own = [set(ps) for _, s, _, ps in baskets if s == store]
            both = sum(set(pair) <= b for b in own)
            alone = [sum(x in b for b in own) for x in pair]
            found.append(both)
            values.append(both * len(own) / (alone[0] * alone[1]) if all(alone) else None)
        if any(found):
            expected[pair] = (*found, *values)
    assert got == expected


def test_restatement_reports_only_changed_region_days(spark):
    ddl = "region string, date date, daily_sales decimal(18,2), had_rain boolean"
    next_day = DAY + dt.timedelta(days=1)
    before = spark.createDataFrame([("N", DAY, Decimal(5), None), (None, DAY, Decimal(7), True), ("S", DAY, Decimal(1), True)], ddl)
    after = spark.createDataFrame([("N", DAY, Decimal(5), False), (None, DAY, Decimal(4), True), ("S", DAY, Decimal(1), True),
                                   ("W", DAY, Decimal(2), None), ("N", next_day, Decimal(9), None)], ddl)
    got = {r["region"]: tuple(r)[2:] for r in trends.reported_sales_restatement(before, after, next_day).collect()}
    assert got == {"N": (5, 5, 0, None, False), None: (7, 4, -3, True, True), "W": (0, 2, 2, None, None)}
    assert trends.reported_sales_restatement(before, before, next_day).count() == 0


def test_spells_end_with_a_change_and_with_a_missing_day(spark):
    rain = {0: 1.0, 1: 2.0, 2: 0.0, 3: None, 5: 0.0, 6: 4.0, 7: 0.0}
    weather = spark.createDataFrame([(DAY + dt.timedelta(days=d), "X", 20.0, r) for d, r in rain.items()], WEATHER)
    got = {(r["date"] - DAY).days: r["spell_day"] for r in trends.weather_spells(weather).collect()}
    assert got == {0: 1, 1: 2, 2: 1, 3: 2, 5: 1, 6: 1, 7: 1}


def test_yearly_change_is_split_into_rain_and_the_rest(spark):
    rows = [(1, "X", "N", dt.date(2024, 5, d), d == 1, 20.0, "40" if d == 1 else "100") for d in range(1, 5)]
    rows += [(1, "X", "N", dt.date(2025, 5, d), d <= 2, 20.0, "60") for d in range(1, 5)]
    row = trends.yearly_sales_change_rain_share(_store_days(spark, rows)).collect()
    assert len(row) == 1 and row[0]["month"] == dt.date(2025, 5, 1)
    assert row[0]["rain_effect"] == pytest.approx(4 * 0.25 * -60)
    assert row[0]["other_effect"] == pytest.approx(240 - 340 + 60)


def test_forecast_accuracy_learns_nothing_from_the_test_days(spark):
    def rows(last_sales):
        out = [(1, None, "N", DAY + dt.timedelta(days=d), None, None, "50") for d in range(14)]
        out += [(1, None, "N", DAY + dt.timedelta(days=14 + d), None, None, last_sales) for d in range(2)]
        return out + [(2, "X", "N", DAY + dt.timedelta(days=15), True, 20.0, "10")]  # sells on a test day only

    weather = spark.createDataFrame([(DAY + dt.timedelta(days=15), "X", 20.0, 1.0)], WEATHER)
    for sales, error in (("100", 50.0), ("25", 100.0), ("0", None)):
        got = {r["store_id"]: r for r in modeling.store_sales_forecast_accuracy(
            _store_days(spark, rows(sales)), weather, test_days=2).collect()}
        assert got[1]["test_days"] == 2 and got[1]["forecast_sales"] == pytest.approx(100.0)
        assert got[1]["mape"] == got[1]["baseline_mape"] == (None if error is None else pytest.approx(error))
        assert (got[2]["forecast_sales"], got[2]["mape"], got[2]["baseline_mape"]) == (None, None, None)


def test_label_report_counts_every_product_once(spark):
    labels = ["High", None, "odd spelling", None]
    classified = spark.createDataFrame(
        [(i, "temperature_sensitivity", v, None if i == 3 else "High") for i, v in enumerate(labels)],
        "product_id long, label string, given string, filled string")
    products = spark.createDataFrame([(i, None if i == 0 else "Toys") for i in range(4)], "product_id long, category string")
    got = {r["category"]: tuple(r)[2:] for r in modeling.sensitivity_label_fill_report(classified, products).collect()}
    assert got == {None: (1, 1, 0, 0), "Toys": (3, 1, 1, 1)}
