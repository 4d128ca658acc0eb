import datetime as dt
from decimal import Decimal

from retailwx.operators import ingest
from retailwx.session import tasks_for
from tests.helpers import catalog, rows_of, shops, till


def stores_and_products(spark):
    stores = ingest.stores_load(shops(spark, [
        (1, "Flagship", "Alder Bay", "Kalmora", 120, "12345"),
        (2, "Corner", "Fernfield", "Dunmere", 7, "22222"),
    ])).accepted
    products = ingest.products_load(catalog(spark, [
        (10, "Umbrella", "Rain", 3.0, "High", "High"),
        (11, "Ice cream", "Frozen", 1.0, "High", "low"),
    ])).accepted
    return stores, products


def test_merge_then_first_wins(spark):
    lines = till(spark, [
        ("INV-1", "2024-03-05 09:00:00", 1, 10, 7, 1, 10.0),
        ("INV-1", "2024-03-05 09:00:00", 1, 10, 7, 2, 20.0),
        ("INV-1", "2024-03-05 10:00:00", 1, 10, 7, 5, 99.0),
        ("INV-1", "2024-03-05 09:00:00", 1, 11, None, 1, 5.0),
    ])
    stores, products = stores_and_products(spark)
    got = rows_of(ingest.transactions_load(lines, stores, products))
    assert got == [("INV-1", dt.date(2024, 3, 5), 1, 10, 3,
                    Decimal("30.00"), 7)]


def test_exact_repeats_are_summed_and_nulls_skipped(spark):
    lines = till(spark, [
        ("INV-2", "2024-03-05", 1, 10, 7, 1, 1.1),
        ("INV-2", "2024-03-05", 1, 10, 7, 1, 1.1),
        ("INV-2", "2024-03-05", 1, 10, 7, None, None),
    ])
    merged = rows_of(ingest.invoice_line_merge(lines))
    assert merged == [("INV-2", "2024-03-05", 1, 10, 7, 2, Decimal("2.20"), 3)]
    only_nulls = till(spark, [("INV-3", "2024-03-05", 1, 10, 7, None, None)])
    assert rows_of(ingest.invoice_line_merge(only_nulls))[0][5:7] == (0, Decimal("0.00"))


def test_orphans_are_set_aside_and_cannot_displace_valid_rows(spark):
    stores, products = stores_and_products(spark)
    lines = till(spark, [
        ("INV-4", "2024-03-05 08:00:00", 99, 10, 7, 1, 1.0),   # unknown store, earlier time
        ("INV-4", "2024-03-05 09:00:00", 1, 10, 7, 2, 2.0),
        ("INV-5", "2024-03-05 09:00:00", 1, 77, 7, 1, 1.0),    # unknown product
        ("INV-6", "not a date", 1, 10, 7, 1, 1.0),
    ])
    parts = ingest.transactions_load_parts(lines, stores, products)
    assert [r[0] for r in rows_of(parts.accepted)] == ["INV-4"]
    assert rows_of(parts.accepted)[0][2] == 1
    reasons = sorted(r["reason"] for r in parts.set_aside.collect())
    assert reasons == ["bad date", "unknown product", "unknown store"]
    orphans = rows_of(ingest.orphan_transactions(lines, stores, products))
    assert [(o[0], o[-1]) for o in orphans] == [("INV-4", "unknown store"),
                                                ("INV-5", "unknown product")]


def test_dimension_rules(spark):
    raw = shops(spark, [
        (1, "A", "Alder Bay", "Kalmora", 5, "1"),
        (1, "A", "Alder Bay", "Kalmora", 5, "1"),           # exact repeat counts once
        (2, "B", "Fernfield", "Dunmere", 7, "2"),
        (2, "B (relocated)", "Fernfield", "Dunmere", 9, "2"),  # same key, different row
        (3, "x" * 101, "Elm Bay", "Dunmere", 4, "3"),
        (4, "D", None, None, None, None),
    ])
    load = ingest.stores_load(raw)
    assert sorted(r["store_id"] for r in load.accepted.collect()) == [1, 4]
    assert rows_of(load.accepted.filter("store_id = 4")) == [(4, "D", None, None, None, None)]
    aside = sorted((r["store_id"], r["reason"]) for r in load.set_aside.collect())
    assert aside == [(2, "duplicate key"), (2, "duplicate key"), (3, "too long")]
    products = catalog(spark, [(5, "P", "C" * 51, 1.0, "High", None)])
    violations = rows_of(ingest.dimension_violations(raw, products))
    assert ("products", 5, "too long", "category", "P") in violations
    assert ("stores", 3, "too long", "store_name", "x" * 101) in violations
    assert sum(1 for v in violations if v[2] == "duplicate key") == 2


def test_size_is_text_and_labels_untouched(spark):
    load = ingest.products_load(catalog(spark, [(1, " Padded ", None, None, "HIGH ", None)]))
    assert rows_of(load.accepted) == [(1, " Padded ", None, None, "HIGH ", None)]
    stores = ingest.stores_load(shops(spark, [(1, "A", "x", "y", 12, "00042")])).accepted
    assert stores.first()["size"] == "12" and stores.first()["opening_date"] == "00042"


def test_shuffle_path_gives_the_same_load_and_fact(spark, data_dir):
    import os

    from retailwx.operators.fact import sales_weather_fact
    from retailwx.plans.chain import SalesWeatherChain

    chain = SalesWeatherChain(spark, os.path.join(data_dir, "odd"))
    lines, stores, products = chain.x.till_lines, chain.stores, chain.products
    broadcast = ingest.transactions_load(lines, stores, products, True)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = ingest.transactions_load(lines, stores, products, False)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert rows_of(shuffled) == rows_of(broadcast)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    mixed = {"stores": True, "products": False, "weather": False}
    assert rows_of(sales_weather_fact(broadcast, stores, products, chain.weather, mixed)) == \
        rows_of(sales_weather_fact(broadcast, stores, products, chain.weather, True))


def test_conform_filters_and_generic_null_keys(spark):
    from retailwx.operators import products as product_ops
    from retailwx.operators import reports

    lines = till(spark, [("INV-9", "2024-03-05T10:00:00", 1, 10, None, 2, 3.5),
                         ("INV-9", "bad", 1, 10, 7, 1, 1.0)])
    conformed = rows_of(ingest.transactions_conform(lines))
    assert conformed == sorted([
        ("INV-9", "2024-03-05T10:00:00", dt.date(2024, 3, 5), 1, 10, 2, Decimal("3.50"), None),
        ("INV-9", "bad", None, 1, 10, 1, Decimal("1.00"), 7)], key=str)
    assert ingest.drop_null_keys(ingest.transactions_conform(lines), ["customer_id"]).count() == 1
    labels = spark.createDataFrame([("High",), ("high",), ("HIGH ",), (None,)], "t string")
    assert product_ops.high_sensitivity_filter(labels, "t").count() == 1
    flags = spark.createDataFrame([("a", True), ("a", None), ("a", False), (None, True)],
                                  "k string, f boolean")
    assert [tuple(r) for r in reports.report_sort(flags, ["k", "f"]).collect()] == [
        ("a", False), ("a", True), ("a", None), (None, True)]


def test_tasks_grow_with_the_lines(spark):
    cores = spark.sparkContext.defaultParallelism
    assert tasks_for(spark.range(10 * cores), rows_per_task=10 * cores) == []
    assert tasks_for(spark.range(100 * cores), rows_per_task=10) == [10 * cores + 1]
