"""The daily run and the insights run, with every table, report and finding they write.

Both runs write each output as a full overwrite of its own path and read the
stored tables back before the next stage, so every stage starts from stored
data (no long lineage) and a rerun of the same date rewrites the same files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailwx import schemas
from retailwx.operators import digest as digest_ops
from retailwx.operators import products as product_ops
from retailwx.operators import regions as region_ops
from retailwx.operators import reports as report_ops
from retailwx.operators import stores as store_ops
from retailwx.operators import weather as weather_ops
from retailwx.operators.ingest import Load, TransactionsLoad, ranked_merge, split_ranked
from retailwx.plans.chain import SalesWeatherChain
from retailwx.plans.weather_table import WeatherTable
from retailwx.session import stored, tasks_for
from retailwx.sources import sinks

REGION_IMPACT_DDL = (
    "region string, impact string, average_sales_no_rain double, "
    "average_sales_with_rain double, sales_change_pct double, note string"
)
DIGEST_DDL = (
    "section string, position int, subject string, impact string, best_temperature string, "
    "worst_temperature string, sales_difference_percentage string, "
    "average_sales_no_rain double, average_sales_with_rain double, note string, "
    "date_generated string"
)

SIZE_FINDINGS_DDL = (
    "store_size string, rainy_days_impact string, average_sales_no_rain double, "
    "average_sales_with_rain double, sales_change_pct double, note string, "
    "best_temperature_range string, worst_temperature_range string"
)
REPORT_ORDER = {
    "sales_by_region_weather": ["region", "is_rainy"],
    "product_sales_by_temperature": ["category", "product_name", "temperature_range"],
    "store_sales_by_size_weather": ["store_size", "is_rainy"],
}


def _digest_lines(digest: DataFrame, conclusions: DataFrame) -> DataFrame:
    """The final report as text lines: conclusions first, then one line per finding."""
    order = F.array_position(F.array(*[F.lit(s) for s in [
        "regional_findings", "temperature_sensitive_products", "rainfall_sensitive_products",
        "store_size_findings",
    ]]), F.col("section"))
    finding = digest.select(
        (order * 1_000_000 + F.col("position") + 10).cast("long").alias("position"),
        F.concat_ws(" | ", F.col("section"), F.col("position").cast("string"), "subject",
                    "impact", "best_temperature", "worst_temperature",
                    "sales_difference_percentage", "note").alias("line"),
    )
    titles = F.array_position(F.array(*[F.lit(t) for t in [
        digest_ops.REGION_TITLE, digest_ops.PRODUCT_TITLE, digest_ops.SIZE_TITLE,
    ]]), F.col("title"))
    heading = conclusions.select(
        titles.cast("long").alias("position"),
        F.concat(F.col("title"), F.lit(": "), F.col("content")).alias("line"),
    )
    return heading.unionByName(finding)


def write_report(report: DataFrame, path: str, order: list[str] | None = None) -> DataFrame:
    """Compute a report once, write it as CSV (sorted by ``order``, nulls last) and return its stored rows."""
    kept = stored(report, "report")
    sinks.report_csv_sink(report_ops.report_sort(kept, order) if order else kept, path)
    return kept


def write_region_findings(fact: DataFrame, out: str) -> DataFrame:
    """Region summary as CSV and region findings as JSON; returns the findings as read back."""
    summary = write_report(region_ops.region_rain_summary(region_ops.region_daily_sales(fact)),
                           f"{out}/weather_impact_by_region", ["region", "had_rain"])
    path = f"{out}/weather_impact_by_region_insights"
    sinks.findings_json_sink(region_ops.region_rain_impact(summary), path)
    return sinks.findings_json_scan(fact.sparkSession, path, REGION_IMPACT_DDL)


def write_product_findings(
    fact: DataFrame, products: DataFrame, out: str, small_products: bool | None = None
) -> DataFrame:
    """Both product summaries and the chart data as CSV, both findings lists as one JSON document.

    Returns the findings as stored.
    """
    daily = stored(product_ops.product_daily_sales(fact, products, small_products), "product-days")
    sinks.report_csv_sink(product_ops.product_temperature_summary(daily), f"{out}/product_sensitivity_temperature")
    sinks.report_csv_sink(product_ops.product_rain_summary(daily), f"{out}/product_sensitivity_rainfall")
    band_means = stored(product_ops.product_band_means(daily), "band-means")
    top = product_ops.top_temperature_products(product_ops.product_temperature_spread(band_means))
    sinks.report_csv_sink(product_ops.top_product_band_sales(band_means, top), f"{out}/charts/top_product_band_sales")
    insights = stored(
        product_ops.product_sensitivity_insights(
            product_ops.product_temperature_findings(band_means, top),
            product_ops.product_rain_findings(product_ops.product_rain_means(daily)),
        ),
        "product-findings",
    )
    sinks.json_document_sink(insights, f"{out}/product_sensitivity_insights", ["temperature", "rainfall"])
    return insights


def write_size_findings(fact: DataFrame, out: str) -> DataFrame:
    """Store-size summary and chart data as CSV, findings as JSON; returns the findings as read back."""
    daily = stored(store_ops.store_daily_sales(fact), "store-days")
    summary = write_report(store_ops.size_rain_summary(daily), f"{out}/store_size_weather_performance",
                           ["store_size", "is_rainy"])
    bands = write_report(store_ops.size_band_means(daily), f"{out}/charts/size_band_means")
    path = f"{out}/store_size_performance_insights"
    sinks.findings_json_sink(
        store_ops.store_size_findings(store_ops.size_rain_impact(summary), store_ops.size_temperature_extremes(bands)),
        path,
    )
    return sinks.findings_json_scan(fact.sparkSession, path, SIZE_FINDINGS_DDL)


def write_insights(spark: SparkSession, fact: DataFrame, products: DataFrame, out: str,
                   date_generated: dt.date | str | None = None) -> DataFrame:
    """The three analyses of a stored fact and the final report, all written under ``out``.

    Returns the digest as read back from the written final report.
    """
    regions = write_region_findings(fact, out)
    insights = write_product_findings(fact, products, out)
    temperature = insights.filter(F.col("list") == "temperature")
    rain = insights.filter(F.col("list") == "rainfall")
    sizes = write_size_findings(fact, out)
    digest = digest_ops.findings_digest(regions, temperature, rain, sizes, date_generated)
    conclusions = digest_ops.findings_conclusions(regions, temperature, rain, sizes)
    sinks.findings_json_sink(digest, f"{out}/final/digest")
    sinks.findings_json_sink(conclusions, f"{out}/final/conclusions")
    written = sinks.findings_json_scan(spark, f"{out}/final/digest", DIGEST_DDL)
    conclusions = sinks.findings_json_scan(spark, f"{out}/final/conclusions",
                                           "title string, content string")
    sinks.text_sink(_digest_lines(written, conclusions), f"{out}/final/report_text")
    return written


def sales_weather_insights_run(
    spark: SparkSession, fact_path: str, products_path: str, out: str,
    date_generated: dt.date | str | None = None,
) -> DataFrame:
    """Insights of the stored fact: region, product and store-size analyses, then the report."""
    fact = sinks.table_scan(spark, fact_path)
    products = sinks.table_scan(spark, products_path)
    return write_insights(spark, fact, products, out, date_generated)


def write_load(load: Load | TransactionsLoad, warehouse: str, name: str) -> DataFrame:
    """Full refresh of one loaded table and of its set-aside rows; returns the stored table."""
    sinks.table_overwrite(load.accepted, f"{warehouse}/{name}")
    sinks.table_overwrite(load.set_aside, f"{warehouse}/{name}_set_aside")
    return sinks.table_scan(load.accepted.sparkSession, f"{warehouse}/{name}", load.accepted.schema)


def build_tables(chain: SalesWeatherChain, warehouse: str) -> DataFrame:
    """Full refresh of stores, products and transactions (with set-aside rows); returns the transactions.

    The merged and ranked sales are computed once and then divided.
    """
    stores = write_load(chain.stores_parts, warehouse, "stores")
    products = write_load(chain.products_parts, warehouse, "products")
    ranked = stored(ranked_merge(chain.x.till_lines, stores, products, chain.small_dims), "ranked-sales")
    return write_load(split_ranked(ranked), warehouse, "transactions")


def build_fact(spark: SparkSession, warehouse: str, weather: DataFrame,
               small_dims: bool | Mapping[str, bool] | None) -> DataFrame:
    """Fact from the stored loads and ``weather``, written as a full refresh and read back."""
    from retailwx.operators.fact import sales_weather_fact

    stores = sinks.table_scan(spark, f"{warehouse}/stores")
    products = sinks.table_scan(spark, f"{warehouse}/products")
    transactions = sinks.table_scan(spark, f"{warehouse}/transactions")
    fact = sales_weather_fact(transactions, stores, products, weather, small_dims, tasks_for(transactions))
    sinks.table_overwrite(fact.select(*schemas.FACT_COLUMNS), f"{warehouse}/sales_weather_fact")
    return sinks.table_scan(spark, f"{warehouse}/sales_weather_fact").select(
        *schemas.FACT_COLUMNS
    )


def csv_fact_build(spark: SparkSession, root: str, csv_root: str, warehouse: str) -> DataFrame:
    """The fact from the shop system's CSV extracts under ``csv_root`` and the weather under ``root``.

    Writes the loaded tables, their set-aside rows and the fact.  Returns the fact with
    the sensitivity labels of each product.
    """
    names = list(schemas.SHOP_HEADERS)
    chain = SalesWeatherChain(spark, root, formats=dict.fromkeys(names, "shop csv"),
                              folders=dict.fromkeys(names, csv_root))
    build_tables(chain, warehouse)
    fact = build_fact(spark, warehouse, chain.weather, chain.small_dims)
    labels = sinks.table_scan(spark, f"{warehouse}/products").select(
        "product_id", "temperature_sensitivity", "rainfall_sensitivity")
    return fact.join(labels, "product_id").select(
        *schemas.FACT_COLUMNS, "temperature_sensitivity", "rainfall_sensitivity")


def write_reports(fact: DataFrame, out: str) -> None:
    """The three sales reports as sorted CSV files."""
    for name, order in REPORT_ORDER.items():
        write_report(getattr(report_ops, name)(fact), f"{out}/{name}", order)


def daily_sales_weather_run(
    spark: SparkSession, root: str, run_date: dt.date, warehouse: str
) -> DataFrame:
    """The daily run for ``run_date`` over the extracts under ``root``.

    1. Collect day R's weather responses into one JSON record per city, compact
       the day into a CSV dataset.
    2. Bring the stored weather table to the state of a day-by-day replay
       through the day before R, then replace day R from the compacted file.
    3. Reload stores, products and transactions in full.
    4. Rebuild the fact with the weather table up to R and write the reports.
    5. Write the region, product and store-size findings and the final report.

    Every step overwrites its own outputs, so running R again (after a failure
    at any step, or after success) leaves the same tables and returns the same
    digest, dated R.
    """
    chain = SalesWeatherChain(spark, root)
    span_start = weather_ops.DEFAULT_START
    collected = chain.weather
    day_records = collected.filter(F.col("date") == F.lit(run_date))
    sinks.weather_json_sink(day_records, f"{warehouse}/raw_weather")
    has_day = sinks.weather_daily_compact(spark, f"{warehouse}/raw_weather",
                                          f"{warehouse}/daily_weather", run_date)
    table = WeatherTable(spark, f"{warehouse}/weather")
    if run_date > span_start:
        table.catch_up(collected, span_start, run_date - dt.timedelta(days=1))
    batch = (sinks.weather_daily_csv_scan(spark, f"{warehouse}/daily_weather", run_date)
             if has_day else day_records.limit(0))
    table.replace_day(batch, run_date)

    build_tables(chain, warehouse)
    weather = table.read().filter(F.col("date") <= F.lit(run_date))
    fact = build_fact(spark, warehouse, weather, chain.small_dims)
    write_reports(fact, f"{warehouse}/reports")
    products = sinks.table_scan(spark, f"{warehouse}/products")
    return write_insights(spark, fact, products, f"{warehouse}/insights", run_date)
