"""Every job as a function of ``(spark, root)``.

``root`` is a folder holding the raw extracts as ``{name}.parquet``.  Each
function returns its result as a DataFrame.  Loads, reports and findings are also
written, each run to a new folder under the session's work folder; the result is
then read from what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailwx.operators import (
    feeds,
    ingest,
    modeling,
    products,
    quality,
    reports,
    stats,
    stores,
    trends,
    visits,
    weather,
    weather_repair,
)
from retailwx.operators import fact as fact_ops
from retailwx.operators import regions as regions_ops
from retailwx.operators import stores as store_ops
from retailwx.plans import runs
from retailwx.plans.chain import SalesWeatherChain
from retailwx.plans.incremental import FactStore
from retailwx.plans.weather_table import WeatherTable
from retailwx.session import fresh_dir, stored
from retailwx.sources import sinks
from retailwx.sources.extracts import Extracts


def _chain(spark: SparkSession, root: str, reuse_fact: bool = False) -> SalesWeatherChain:
    return SalesWeatherChain(spark, root, reuse_fact=reuse_fact)


def _report(spark: SparkSession, name: str, report: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The stored rows of a report that is also written as CSV to a folder of its own."""
    return runs.write_report(report, fresh_dir(spark, name), order)


# loads
def stores_load(spark: SparkSession, root: str) -> DataFrame:
    """Stores table conformed from the store extract."""
    return runs.write_load(_chain(spark, root).stores_parts, fresh_dir(spark, "stores-load"), "stores")


def products_load(spark: SparkSession, root: str) -> DataFrame:
    """Products table conformed from the product extract."""
    return runs.write_load(_chain(spark, root).products_parts, fresh_dir(spark, "products-load"), "products")


def dimension_violations(spark: SparkSession, root: str) -> DataFrame:
    """Store and product extract rows that break key or length rules."""
    x = Extracts(spark, root)
    return ingest.dimension_violations(x.shop_sites, x.product_catalog)


def invoice_line_merge(spark: SparkSession, root: str) -> DataFrame:
    """Till lines merged per invoice, time text, store, product and customer."""
    return ingest.invoice_line_merge(Extracts(spark, root).till_lines)


def transactions_load(spark: SparkSession, root: str) -> DataFrame:
    """Transactions table keyed by invoice and product."""
    return runs.build_tables(_chain(spark, root), fresh_dir(spark, "transactions-load"))


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Merged sales rows whose store or product was not loaded."""
    c = _chain(spark, root)
    return ingest.orphan_transactions(c.x.till_lines, c.stores, c.products, c.small_dims)


# weather
def weather_request_plan(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather requests for every location over the default span."""
    return weather.weather_request_plan(Extracts(spark, root).city_locations)


def weather_collect_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One weather record per city and day from the stored responses.

    ``out`` is the folder of the daily files, a new one by default.  A later run with
    the same folder writes only the days whose records changed.
    """
    out = out or fresh_dir(spark, "weather-days")
    records = stored(_chain(spark, root).weather, "weather")
    sinks.weather_days_sink(records, f"{out}/raw", f"{out}/daily")
    return records


def weather_daily_replay(spark: SparkSession, root: str) -> DataFrame:
    """Weather table after replacing each day of the default span in order."""
    table = WeatherTable(spark, fresh_dir(spark, "weather-replay"))
    table.catch_up(_chain(spark, root).weather, weather.DEFAULT_START, weather.DEFAULT_END)
    return table.read()


def weather_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Each day's city weather attached to every store in that city."""
    c = _chain(spark, root)
    return weather.weather_by_store(c.weather, c.stores, c.small_dims["stores"])


# fact and reports
def daily_store_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily quantity and sales per store and product."""
    from retailwx.operators.fact import daily_store_product_sales as daily

    c = _chain(spark, root)
    return daily(c.transactions, c.tasks)


def sales_weather_fact(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales fact with the store city's weather."""
    c, warehouse = _chain(spark, root), fresh_dir(spark, "fact-build")
    runs.build_tables(c, warehouse)
    fact = runs.build_fact(spark, warehouse, c.weather, c.small_dims)
    runs.write_reports(fact, f"{warehouse}/reports")
    return fact


def repaired_weather_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact with weather also for misspelt cities and missing days, and its reports."""
    c, warehouse = _chain(spark, root), fresh_dir(spark, "repaired-fact")
    repaired = weather_repair.repaired_weather_fact(
        stored(c.fact, "fact"), stored(c.weather, "weather"), c.x.city_locations, c.small_locations)
    sinks.table_overwrite(repaired, f"{warehouse}/sales_weather_fact")
    fact = sinks.table_scan(spark, f"{warehouse}/sales_weather_fact", repaired.schema)
    runs.write_reports(fact, f"{warehouse}/reports")
    return fact


def sales_by_region_weather(spark: SparkSession, root: str) -> DataFrame:
    """Report 1: sales by region and rain flag."""
    return _report(spark, "sales_by_region_weather", reports.sales_by_region_weather(_chain(spark, root).fact), runs.REPORT_ORDER["sales_by_region_weather"])


def product_sales_by_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Report 2: sales by category, product name and temperature range."""
    return _report(spark, "product_sales_by_temperature", reports.product_sales_by_temperature(_chain(spark, root).fact), runs.REPORT_ORDER["product_sales_by_temperature"])


def store_sales_by_size_weather(spark: SparkSession, root: str) -> DataFrame:
    """Report 3: sales and sale days by store size and rain flag."""
    return _report(spark, "store_sales_by_size_weather", reports.store_sales_by_size_weather(_chain(spark, root).fact), runs.REPORT_ORDER["store_sales_by_size_weather"])


def weather_coverage_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the fact's weather columns."""
    return reports.weather_coverage_profile(_chain(spark, root).fact)


# regions
def region_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and mean weather per region and day."""
    return _chain(spark, root).region_daily


def region_rain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Region-day sales by region and rain."""
    return _report(spark, "region_rain_summary", _chain(spark, root).region_summary, ["region", "had_rain"])


def region_rain_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per region, the rainy-against-dry change of average daily sales."""
    return runs.write_region_findings(_chain(spark, root).fact, fresh_dir(spark, "region-findings"))


def rain_impact_by_country_category(spark: SparkSession, root: str) -> DataFrame:
    """Rain impact per store region and product category."""
    return regions_ops.rain_impact_by_country_category(_chain(spark, root).fact)


# products
def product_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and sales per product, day and weather."""
    return _chain(spark, root).product_daily


def product_temperature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product name and temperature range: average and total daily sales."""
    summary = products.product_temperature_summary(_chain(spark, root).product_daily)
    return _report(spark, "product_temperature_summary", summary)


def product_rain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product name and rain flag: average and total daily sales."""
    return _report(spark, "product_rain_summary", products.product_rain_summary(_chain(spark, root).product_daily))


def product_band_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily sales of temperature-sensitive products per band."""
    return _chain(spark, root).band_means


def product_rain_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily sales of rain-sensitive products per rain flag."""
    return _chain(spark, root).rain_means


def product_temperature_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per product name, the gap between best and worst band means."""
    return products.product_temperature_spread(_chain(spark, root).band_means)


def top_temperature_products(spark: SparkSession, root: str) -> DataFrame:
    """The five product names whose sales vary most across bands."""
    return _chain(spark, root).top_products


def top_product_band_sales(spark: SparkSession, root: str) -> DataFrame:
    """Band means of the top temperature-sensitive products."""
    c = _chain(spark, root)
    return products.top_product_band_sales(c.band_means, c.top_products)


def product_temperature_findings(spark: SparkSession, root: str) -> DataFrame:
    """Best and worst band of the top temperature-sensitive products."""
    return _chain(spark, root).temperature_findings


def product_rain_findings(spark: SparkSession, root: str) -> DataFrame:
    """Rain-sensitive products whose sales differ by more than 10% with rain."""
    return _chain(spark, root).rain_findings()


def product_sensitivity_insights(spark: SparkSession, root: str) -> DataFrame:
    """Both product findings lists in one table."""
    c = _chain(spark, root)
    return runs.write_product_findings(
        c.fact, c.products, fresh_dir(spark, "product-findings"), c.small_dims["products"])


# stores
def store_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and units per store and day."""
    return _chain(spark, root).store_daily


def size_rain_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store-day sales by store size and rain flag."""
    return _report(spark, "size_rain_summary", _chain(spark, root).size_summary, ["store_size", "is_rainy"])


def size_band_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean store-day sales by store size and band."""
    return _chain(spark, root).size_bands


def size_rain_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per store size, the rainy-against-dry change of store-day sales."""
    return stores.size_rain_impact(_chain(spark, root).size_summary)


def size_temperature_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per store size, the best and worst band."""
    return stores.size_temperature_extremes(_chain(spark, root).size_bands)


def store_size_findings(spark: SparkSession, root: str) -> DataFrame:
    """Rain impact per store size with its best and worst band."""
    return runs.write_size_findings(_chain(spark, root).fact, fresh_dir(spark, "size-findings"))


def store_rain_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per store, mean daily sales on rainy and dry days."""
    return stores.store_rain_impact(_chain(spark, root).store_daily)


# final report
def findings_digest(spark: SparkSession, root: str) -> DataFrame:
    """All findings as one table, dated today."""
    c = _chain(spark, root)
    return runs.write_insights(spark, stored(c.fact, "fact"), c.products, fresh_dir(spark, "findings"))


def findings_conclusions(spark: SparkSession, root: str) -> DataFrame:
    """Three written conclusions."""
    return _chain(spark, root, reuse_fact=True).conclusions()


# feeds
def alerts_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One row per alert of every stored alert response."""
    return feeds.alerts_flatten(Extracts(spark, root).alert_responses)


def alerts_digest(spark: SparkSession, root: str) -> DataFrame:
    """Readable digest of every stored alert response."""
    return feeds.alerts_digest(Extracts(spark, root).alert_responses)


def alert_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alert volume by area, event and severity."""
    return feeds.alert_event_counts(feeds.alerts_flatten(Extracts(spark, root).alert_responses))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When each alert event began and ended in its area."""
    return feeds.alert_episodes(Extracts(spark, root).alert_responses)


def forecast_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Each stored point resolved to its forecast."""
    return _chain(spark, root).resolved_points


def forecast_periods(spark: SparkSession, root: str) -> DataFrame:
    """The first five forecast periods of each resolved point."""
    c = _chain(spark, root)
    return feeds.forecast_periods(c.resolved_points, c.x.forecast_responses)


def forecast_digest(spark: SparkSession, root: str) -> DataFrame:
    """Readable forecast text per point."""
    c = _chain(spark, root)
    return feeds.forecast_digest(c.resolved_points, c.x.forecast_responses)


# data quality
def unmatched_sales_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    """Per store, fact sales that found no weather, and why."""
    c = _chain(spark, root)
    return quality.unmatched_sales_diagnosis(c.fact, c.weather, c.small_dims["weather"])


def store_city_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose city matches no weather location exactly."""
    c = _chain(spark, root)
    return quality.store_city_match_audit(c.stores, c.x.city_locations, c.small_locations)


def weather_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """City-days of the default span without usable weather."""
    c = _chain(spark, root)
    return quality.weather_coverage_gaps(c.x.weather_responses, c.x.city_locations, c.weather)


def weather_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """Requests that fetch the missing weather days again, one per city and gap."""
    return weather.weather_backfill_plan(weather_coverage_gaps(spark, root), Extracts(spark, root).city_locations)


def weather_fetch_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per city, how the stored weather calls fared."""
    c = _chain(spark, root)
    return quality.weather_fetch_quality(c.x.weather_responses, c.x.city_locations,
                                         c.small_locations)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows, quantity and sales at each stage from till lines to the fact."""
    c = _chain(spark, root)
    ranked = ingest.ranked_merge(c.x.till_lines, c.stores, c.products, c.small_dims)
    fact_rows = fact_ops.sales_weather_fact(
        ingest.split_ranked(ranked).accepted, c.stores, c.products, c.weather, c.small_dims, c.tasks
    )
    return quality.load_reconciliation(c.x.till_lines, ranked, fact_rows)


def sensitivity_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Products whose sensitivity labels miss the exact spelling."""
    return quality.sensitivity_label_audit(_chain(spark, root).products)


def product_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Product names shared by several products."""
    return quality.product_name_collisions(_chain(spark, root).products)


def ingestion_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per sale date, how many till lines arrived late and how late."""
    return quality.ingestion_lag_profile(Extracts(spark, root).till_lines)


# statistics
def approx_distinct_customers_region_rain(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers by store region and rain flag."""
    c = _chain(spark, root)
    return stats.approx_distinct_customers_region_rain(c.transactions, c.stores, c.weather,
                                                       c.small_dims)


def approx_store_day_sales_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of store-day sales by store size and rain flag."""
    return stats.approx_store_day_sales_quantiles(_chain(spark, root).store_daily)


def approx_temperature_quantiles_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of sale-day maximum temperature per region."""
    return stats.approx_temperature_quantiles_by_region(_chain(spark, root).fact)


def sales_weather_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per region, least squares of daily sales on rain and temperature."""
    return stats.sales_weather_regression(_chain(spark, root).region_daily)


# sales and weather over time
def product_rain_significance(spark: SparkSession, root: str) -> DataFrame:
    """Products whose sales respond to rain by more than chance."""
    return trends.product_rain_significance(_chain(spark, root).product_daily)


def rain_basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together on rainy and on dry days."""
    c = _chain(spark, root)
    return trends.rain_basket_pairs(c.transactions, c.stores, c.weather, c.small_dims, c.tasks)


def customer_weather_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers who prefer rainy or dry days."""
    c = _chain(spark, root)
    return visits.customer_weather_segments(c.transactions, c.stores, c.weather, c.small_dims, tasks=c.tasks)


def store_hourly_visits_by_rain(spark: SparkSession, root: str) -> DataFrame:
    """Visits per hour of each store's average rainy and dry day."""
    c = _chain(spark, root)
    return visits.store_hourly_visits_by_rain(
        c.x.till_lines, c.transactions, c.stores, c.weather, c.small_dims, c.tasks)


def unusual_store_days(spark: SparkSession, root: str) -> DataFrame:
    """Store-days whose sales are far from the store's usual ones in such weather."""
    c = _chain(spark, root)
    return visits.unusual_store_days(
        stored(c.store_daily, "store-days"), weather.weather_by_store(c.weather, c.stores, c.small_dims["stores"]))


def reported_sales_restatement(
    spark: SparkSession, root: str, first_load: dt.datetime = dt.datetime(2025, 4, 1),
    second_load: dt.datetime = dt.datetime(2025, 7, 1),
) -> DataFrame:
    """Region-day figures that changed between two loads because data arrived late."""
    c = _chain(spark, root)

    def region_daily(load: dt.datetime) -> DataFrame:
        lines = c.x.till_lines.where(F.col("ingested_at") < F.lit(load))
        responses = c.x.weather_responses.where(F.col("fetched_at") < F.lit(load))
        fact = fact_ops.sales_weather_fact(
            ingest.transactions_load(lines, c.stores, c.products, c.small_dims), c.stores, c.products,
            weather.weather_collect_daily(responses, c.x.city_locations, c.small_locations), c.small_dims,
            c.tasks,
        )
        return regions_ops.region_daily_sales(fact)

    return trends.reported_sales_restatement(
        region_daily(first_load), region_daily(second_load), first_load.date())


def category_temperature_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The temperature at which each category's sales shift most."""
    fact = stored(_chain(spark, root).fact, "fact")
    return trends.category_temperature_threshold(fact, store_ops.store_daily_sales(fact))


def weather_spell_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store sales by day of a rainy or dry spell."""
    c = _chain(spark, root)
    return trends.weather_spell_sales(c.store_daily, c.weather)


def yearly_sales_change_rain_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales change against the year before, and how much of it rain explains."""
    return trends.yearly_sales_change_rain_share(_chain(spark, root).store_daily)


def store_demand_plan(spark: SparkSession, root: str, day: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """Expected units per store and product for one day, from past days with like weather."""
    c = _chain(spark, root)
    return trends.store_demand_plan(c.fact, c.weather, day, c.small_dims["weather"])


# runs and incremental updates
DEFAULT_RUN_DATE = dt.date(2025, 6, 30)
DEFAULT_CUTOFF = dt.datetime(2025, 1, 1)


def daily_sales_weather_run(spark: SparkSession, root: str,
                            run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The daily run for one date in a fresh warehouse; returns its digest, dated that day."""
    return runs.daily_sales_weather_run(spark, root, run_date, fresh_dir(spark, "daily-run"))


def sales_weather_insights_run(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the fact, then run the insights job over the stored fact."""
    c = _chain(spark, root)
    warehouse = fresh_dir(spark, "insights-run")
    runs.build_tables(c, warehouse)
    runs.build_fact(spark, warehouse, c.weather, c.small_dims)
    return runs.sales_weather_insights_run(
        spark, f"{warehouse}/sales_weather_fact", f"{warehouse}/products", f"{warehouse}/insights"
    )


def sales_weather_fact_upsert(spark: SparkSession, root: str,
                              cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Fact built from lines ingested before ``cutoff``, then merged with the later lines."""
    c = _chain(spark, root)
    store = FactStore(spark, fresh_dir(spark, "fact-upsert"), c.stores, c.products, c.small_dims)
    lines = c.x.till_lines
    store.build(lines.filter(F.col("ingested_at") < F.lit(cutoff)), c.weather)
    store.merge_lines(lines.filter(F.col("ingested_at") >= F.lit(cutoff)), 1)
    return store.fact


def fact_weather_late_refresh(spark: SparkSession, root: str,
                              cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Fact built with weather fetched before ``cutoff``, then refreshed with later responses."""
    c = _chain(spark, root)
    store = FactStore(spark, fresh_dir(spark, "weather-refresh"), c.stores, c.products,
                      c.small_dims)
    responses = c.x.weather_responses
    early = weather.weather_collect_daily(
        responses.filter(F.col("fetched_at") < F.lit(cutoff)), c.x.city_locations,
        c.small_locations,
    )
    store.build(c.x.till_lines, early)
    store.refresh_weather(responses, c.x.city_locations, 1, c.small_locations, cutoff)
    return store.fact


# models
def product_sensitivity_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Sensitivity labels learnt from sales response to weather, filling the missing ones."""
    c = _chain(spark, root)
    return modeling.product_sensitivity_classifier(c.product_daily, c.products)


def store_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day daily sales forecast per store from its history and the weather."""
    c = _chain(spark, root)
    return modeling.store_sales_forecast(c.store_daily, c.weather)


def store_sales_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Error of the store sales forecast on the last four weeks, beside that of a plain mean."""
    c = _chain(spark, root)
    return modeling.store_sales_forecast_accuracy(c.store_daily, c.weather)


def sensitivity_label_fill_report(spark: SparkSession, root: str) -> DataFrame:
    """Per category, how many sensitivity labels come from the extract and how many are learnt."""
    c = _chain(spark, root)
    classified = modeling.product_sensitivity_classifier(c.product_daily, c.products)
    return modeling.sensitivity_label_fill_report(classified, c.products)


def store_weather_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Stores grouped by how their sales respond to rain and temperature."""
    return modeling.store_weather_clusters(_chain(spark, root).store_daily)
