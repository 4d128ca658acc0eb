"""What the jobs write beside their results, read back."""

import json
from decimal import Decimal

import pytest

from retailwx.operators import ingest
from retailwx.plans import runs
from retailwx.plans.chain import SalesWeatherChain
from retailwx.sources import sinks
from tests.helpers import catalog, rows_of, shops


@pytest.fixture(scope="module")
def chain(spark, data_dir):
    return SalesWeatherChain(spark, f"{data_dir}/odd")


def _csv(spark, path):
    return spark.read.options(header=True, escape='"', multiLine=True).csv(path)


def test_loads_write_their_tables_and_set_aside_rows(spark, chain, scratch):
    transactions = runs.build_tables(chain, scratch)
    for name, load in (("stores", chain.stores_parts), ("products", chain.products_parts),
                       ("transactions", chain.transactions_parts)):
        assert rows_of(sinks.table_scan(spark, f"{scratch}/{name}")) == rows_of(load.accepted)
        assert rows_of(sinks.table_scan(spark, f"{scratch}/{name}_set_aside")) == rows_of(load.set_aside)
    assert rows_of(transactions) == rows_of(chain.transactions)


def test_rows_without_a_key_are_set_aside(spark):
    stores = ingest.stores_load(shops(spark, [(None, "A", "X", "N", 1, "1"), (None, "B", "X", "N", 1, "1"), (3, "C", "X", "N", 1, "1")]))
    assert [r["store_id"] for r in stores.accepted.collect()] == [3]
    assert [r["reason"] for r in stores.set_aside.collect()] == ["null key"] * 2
    products = ingest.products_load(catalog(spark, [(None, "A", "X", 1.0, "low", "low")]))
    assert products.accepted.count() == 0 and products.set_aside.first()["reason"] == "null key"


def test_findings_write_summaries_and_one_document(spark, chain, scratch):
    fact = runs.stored(chain.fact, "fact")
    regions = runs.write_region_findings(fact, scratch)
    assert rows_of(regions) == rows_of(chain.region_impact)
    assert _csv(spark, f"{scratch}/weather_impact_by_region").count() == chain.region_summary.count()
    insights = runs.write_product_findings(fact, chain.products, scratch)
    lines = [r["value"] for r in spark.read.text(f"{scratch}/product_sensitivity_insights").collect()]
    parts = sorted(spark.read.text(f"{scratch}/product_sensitivity_insights").inputFiles())
    document = json.loads("\n".join(open(p.removeprefix("file://")).read() for p in parts))
    assert len(lines) == insights.count() + 4
    for name in ("temperature", "rainfall"):
        expected = insights.where(f"list = '{name}'").orderBy("position").collect()
        assert [x["product"] for x in document[name]] == [r["product"] for r in expected]
    assert rows_of(runs.write_size_findings(fact, scratch)) == rows_of(chain.size_findings)
    assert _csv(spark, f"{scratch}/store_size_weather_performance").count() == chain.size_summary.count()


def test_reports_keep_order_and_padded_text(spark, scratch):
    rows = [(None, True, Decimal("1.00")), (" Padded ", False, Decimal("2.00")), ("A", None, Decimal("3.00"))]
    df = spark.createDataFrame(rows, "region string, is_rainy boolean, sales decimal(18,2)")
    assert rows_of(runs.write_report(df, f"{scratch}/r", ["region", "is_rainy"])) == rows_of(df)
    assert [r["region"] for r in _csv(spark, f"{scratch}/r").collect()] == [" Padded ", "A", None]


def test_shop_csv_extracts_are_read_by_header(spark, data_dir, scratch):
    import os

    os.makedirs(f"{scratch}/csv")
    for name, text in {
        "shop_sites": 'City,Store ID,Store Name,Country,Number of Employees,ZIP Code,Extra\n" Alder, ""Bay""\nEast ",1.0,S,N,12.0,00123,x\n,,No id,N,3,1,x\n',
        "product_catalog": "Product ID,Description EN,Category,Production Cost\n7,Kite,Toys,1.5\n",
        "till_lines": "Invoice ID,Date,Store ID,Product ID,Quantity,Line Total,Customer ID\nI1,2024-03-01,1,7,2,9.5,4\n",
    }.items():
        with open(f"{scratch}/csv/{name}.csv", "w") as f:
            f.write(text)
    row = runs.csv_fact_build(spark, f"{data_dir}/odd", f"{scratch}/csv", f"{scratch}/warehouse").collect()
    assert len(row) == 1 and row[0]["location"] == ' Alder, "Bay"\nEast ' and row[0]["store_size"] == "12"
    assert (row[0]["temperature_sensitivity"], row[0]["total_sales"]) == ("medium", Decimal("9.50"))
    assert sinks.table_scan(spark, f"{scratch}/warehouse/stores_set_aside").first()["reason"] == "null key"
