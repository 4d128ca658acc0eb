"""The batch chain from raw extracts to the fact and every analysis, built lazily.

``SalesWeatherChain`` wires the operators together once per folder of extracts.
Each property is a lazy DataFrame; nothing runs until an action or a write.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from retailwx.operators import (
    digest,
    fact,
    feeds,
    ingest,
    products,
    regions,
    reports,
    stores,
    weather,
)
from retailwx.session import ensure_checkpoint_dir, fits_all, tasks_for
from retailwx.sources.extracts import Extracts


# Broadcast decisions per (Spark application, folder of extracts).  They only
# choose between a broadcast and a shuffled join, so one check per folder and
# application is enough; a new application (a new run) checks again.
_SIZE_DECISIONS: dict[tuple, list[bool]] = {}


class SalesWeatherChain:
    """Loads, weather, fact and analyses over the extracts under ``root``.

    ``weather_table`` replaces the collected weather when the fact must be
    built from a stored weather table (for example one replayed up to a day).
    ``formats`` and ``folders`` name extracts that are CSV files or lie elsewhere (see
    ``Extracts``).
    """

    def __init__(self, spark: SparkSession, root: str, weather_table: DataFrame | None = None,
                 reuse_fact: bool = False, formats: dict[str, str] | None = None,
                 folders: dict[str, str] | None = None):
        self.spark = spark
        ensure_checkpoint_dir(spark)
        self.x = Extracts(spark, root, formats, folders)
        self._weather_table = weather_table
        self.reuse_fact = reuse_fact

    # size checks
    @cached_property
    def _sizes(self) -> list[bool]:
        key = (self.spark.sparkContext.applicationId, self.x.root, *sorted(self.x.folders.items()))
        if key not in _SIZE_DECISIONS:
            _SIZE_DECISIONS[key] = fits_all([
                self.x.shop_sites, self.x.product_catalog, self.x.weather_responses,
                self.x.city_locations,
            ])
        return _SIZE_DECISIONS[key]

    @property
    def small_dims(self) -> dict[str, bool]:
        """Whether stores, products and weather may each be broadcast.

        Each loaded dimension has at most as many rows as its raw extract, so
        bounded counts of the extracts (one job for all of them) bound them.
        """
        return dict(zip(["stores", "products", "weather"], self._sizes[:3]))

    @property
    def small_locations(self) -> bool:
        return self._sizes[3]

    @cached_property
    def tasks(self) -> list[int]:
        """Number of tasks for groups of transactions, of which there are at most as many as till lines."""
        return tasks_for(self.x.till_lines)

    # loads
    @cached_property
    def stores_parts(self) -> ingest.Load:
        return ingest.stores_load(self.x.shop_sites)

    @cached_property
    def products_parts(self) -> ingest.Load:
        return ingest.products_load(self.x.product_catalog)

    @property
    def stores(self) -> DataFrame:
        return self.stores_parts.accepted

    @property
    def products(self) -> DataFrame:
        return self.products_parts.accepted

    @cached_property
    def transactions_parts(self) -> ingest.TransactionsLoad:
        return ingest.transactions_load_parts(
            self.x.till_lines, self.stores, self.products, self.small_dims
        )

    @property
    def transactions(self) -> DataFrame:
        return self.transactions_parts.accepted

    # weather
    @cached_property
    def weather(self) -> DataFrame:
        if self._weather_table is not None:
            return self._weather_table
        return weather.weather_collect_daily(
            self.x.weather_responses, self.x.city_locations, self.small_locations
        )

    # fact
    @cached_property
    def fact(self) -> DataFrame:
        """The fact plan; with ``reuse_fact`` it is computed once and checkpointed.

        Jobs that read the fact in several branches (the final report, the
        product lists) set ``reuse_fact`` so the branches read the checkpoint
        instead of each recomputing the sales load.
        """
        plan = fact.sales_weather_fact(
            self.transactions, self.stores, self.products, self.weather, self.small_dims, self.tasks
        )
        return plan.checkpoint() if self.reuse_fact else plan

    # regions
    @cached_property
    def region_daily(self) -> DataFrame:
        return regions.region_daily_sales(self.fact)

    @cached_property
    def region_summary(self) -> DataFrame:
        return regions.region_rain_summary(self.region_daily)

    @cached_property
    def region_impact(self) -> DataFrame:
        return regions.region_rain_impact(self.region_summary)

    # products
    @cached_property
    def product_daily(self) -> DataFrame:
        return products.product_daily_sales(self.fact, self.products,
                                             self.small_dims["products"])

    @cached_property
    def band_means(self) -> DataFrame:
        return products.product_band_means(self.product_daily)

    @cached_property
    def rain_means(self) -> DataFrame:
        return products.product_rain_means(self.product_daily)

    @cached_property
    def top_products(self) -> DataFrame:
        return products.top_temperature_products(
            products.product_temperature_spread(self.band_means)
        )

    @cached_property
    def temperature_findings(self) -> DataFrame:
        return products.product_temperature_findings(self.band_means, self.top_products)

    def rain_findings(self, threshold: float = 10.0) -> DataFrame:
        return products.product_rain_findings(self.rain_means, threshold)

    # stores
    @cached_property
    def store_daily(self) -> DataFrame:
        return stores.store_daily_sales(self.fact)

    @cached_property
    def size_summary(self) -> DataFrame:
        return stores.size_rain_summary(self.store_daily)

    @cached_property
    def size_bands(self) -> DataFrame:
        return stores.size_band_means(self.store_daily)

    @cached_property
    def size_findings(self) -> DataFrame:
        return stores.store_size_findings(
            stores.size_rain_impact(self.size_summary),
            stores.size_temperature_extremes(self.size_bands),
        )

    # final report
    def digest(self, date_generated: dt.date | str | None = None) -> DataFrame:
        return digest.findings_digest(
            self.region_impact, self.temperature_findings, self.rain_findings(),
            self.size_findings, date_generated,
        )

    def conclusions(self, **names: str) -> DataFrame:
        return digest.findings_conclusions(
            self.region_impact, self.temperature_findings, self.rain_findings(),
            self.size_findings, **names,
        )

    # reports
    def reports(self) -> dict[str, DataFrame]:
        return {
            "sales_by_region_weather": reports.sales_by_region_weather(self.fact),
            "product_sales_by_temperature": reports.product_sales_by_temperature(self.fact),
            "store_sales_by_size_weather": reports.store_sales_by_size_weather(self.fact),
        }

    # feeds
    @cached_property
    def resolved_points(self) -> DataFrame:
        return feeds.forecast_resolve(self.x.point_responses, self.x.forecast_responses)
