"""Incremental maintenance of the stored fact.

Two jobs update an existing fact instead of rebuilding it:

* ``FactStore.merge_lines`` merges till lines that arrived after the fact was
  built.  Only invoice-product keys that the new lines touch are re-decided,
  and only fact rows whose daily sums change are rewritten.
* ``FactStore.refresh_weather`` applies weather responses fetched after the
  fact was built, rewriting only fact rows of city-days whose record changed.

Each update is a numbered batch: sums of its lines, changes of daily sales, changed weather
records, and last the fact rows of the dates it touches.  Readers take the newest rows of each
date (see ``BatchTable``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailwx import schemas
from retailwx.operators import weather as weather_ops
from retailwx.operators.fact import sales_weather_fact
from retailwx.plans.invoices import InvoiceSums, winners
from retailwx.session import ensure_checkpoint_dir, size_flag, tasks_for
from retailwx.sources.batches import BatchTable, values_of
from retailwx.sources.sinks import WEATHER_DDL

FACT_KEY = ["date", "store_id", "product_id"]
DAILY_DDL = (
    "date date, store_id long, product_id long, quantity long, total_sales decimal(18,2), "
    "transactions long"
)
FACT_DDL = (
    "date date, store_id long, location string, region string, store_size string, product_id long, "
    "product_name string, category string, quantity long, total_sales decimal(18,2), "
    "temperature_max double, temperature_min double, rain_sum double, precipitation_hours double, "
    "is_rainy boolean"
)


def _sales_change(now: DataFrame, before: DataFrame) -> DataFrame:
    """What daily sales gain from transactions ``now`` in place of those ``before``, by date."""
    signed = now.withColumn("n", F.lit(1)).unionByName(before.withColumns({
        "quantity": -F.col("quantity"), "total_amount": (-F.col("total_amount")).cast("decimal(18,2)"), "n": F.lit(-1),
    }))
    dealt = signed.select(*FACT_KEY, "quantity", "total_amount", "n").repartitionByRange(*tasks_for(signed), *FACT_KEY)
    return dealt.groupBy(*FACT_KEY).agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_sales"),
        F.sum("n").cast("long").alias("transactions"),
    ).where("quantity != 0 OR total_sales != 0 OR transactions != 0")


class FactStore:
    """The fact and the state that keeps it current, stored under ``warehouse``.

    State: ``merged`` (sums of till lines per invoice, time text, store, product and
    customer, in ``buckets`` by invoice), ``daily`` (changes of quantity, sales and number
    of transactions per date, store and product) and ``weather``.

    Updates are numbered upwards from 1; the build is number 0.  An update reads the state
    of lower numbers only and writes the fact last, so one that stops part-way leaves the
    fact as it was and is run again under its number, and running it twice changes nothing.
    """

    def __init__(self, spark: SparkSession, warehouse: str, stores: DataFrame,
                 products: DataFrame, small_dims: bool | Mapping[str, bool] | None = None,
                 buckets: int = 64):
        self.spark = spark
        ensure_checkpoint_dir(spark)
        self.warehouse = warehouse.rstrip("/")
        self.stores = stores
        self.products = products
        self.small_dims = small_dims
        self._invoices = InvoiceSums(spark, f"{self.warehouse}/merged", stores, products, small_dims, buckets)
        self._merged = self._invoices.table
        self._daily = self._table("daily", DAILY_DDL, ["date"])
        self._weather = self._table("weather", WEATHER_DDL)
        self._fact = self._table("sales_weather_fact", FACT_DDL, ["date"])

    def _table(self, name: str, ddl: str, parts: list[str] | None = None) -> BatchTable:
        return BatchTable(self.spark, f"{self.warehouse}/{name}", T.StructType.fromDDL(ddl), parts)

    @property
    def fact(self) -> DataFrame:
        return self._fact.newest_by_date().where(F.col("store_id").isNotNull())

    def _write_fact(self, batch: int, dates: list | None = None) -> None:
        """Make the fact of ``dates`` (of all dates by default) anew from the state.

        A row without a store stands for each of ``dates``, since all of its sales may be gone.
        """
        changes = self._daily.read(before=batch + 1)
        if dates is not None:
            changes = changes.where(F.col("date").isin(dates))
        # Dealt out by date once, for the sums and for the files.
        transactions = changes.repartitionByRange(*tasks_for(changes), *FACT_KEY).groupBy(*FACT_KEY).agg(
            F.sum("quantity").cast("long").alias("quantity"),
            F.sum("total_sales").cast("decimal(18,2)").alias("total_amount"),
            F.sum("transactions").alias("n"),
        ).where("n > 0").select("*", F.lit("").alias("transaction_id"), F.lit(0).cast("long").alias("customer_id")).drop("n")
        weather = self._weather.newest_by_key(["date", "city"], before=batch + 1)
        rows = sales_weather_fact(transactions, self.stores, self.products, weather, self.small_dims)
        if dates is not None:
            seen = self.spark.createDataFrame([(d,) for d in dates], "date date")
            rows = rows.unionByName(seen, allowMissingColumns=True)
        arranged = all(size_flag(self.small_dims, n) for n in ("stores", "products", "weather"))
        self._fact.write(rows, batch, arranged)

    def _add_lines(self, lines: DataFrame, batch: int) -> None:
        self._invoices.add(lines, batch)
        now, before = self._invoices.decided(batch)
        self._daily.write(_sales_change(winners(now), winners(before)), batch, arranged=True)

    def build(self, lines: DataFrame, weather: DataFrame) -> None:
        """Full build of the state and the fact from ``lines`` and ``weather``."""
        self._add_lines(lines, 0)
        self._weather.write(weather, 0)
        self._write_fact(0)

    def merge_lines(self, new_lines: DataFrame, batch: int) -> None:
        """Merge a batch of till lines that arrived after the build into the state and fact."""
        self._add_lines(new_lines, batch)
        dates = values_of(self._daily.read().where(F.col("batch") == batch), "date")
        if dates:
            self._write_fact(batch, dates)

    def refresh_weather(self, responses: DataFrame, locations: DataFrame, batch: int,
                        small_locations: bool | None = None, since: dt.datetime | None = None) -> None:
        """Apply weather responses fetched after the build to the fact rows they change.

        ``responses`` holds every stored response.  With ``since`` only the city-days
        with a response fetched from then on are decoded, otherwise all of them; those
        whose record differs from the stored one are applied.
        """
        if since is not None:
            newer = responses.filter(F.col("fetched_at") >= F.lit(since)).select("city", "request_date")
            responses = responses.join(newer.distinct(), ["city", "request_date"], "left_semi")
        stored = self._weather.newest_by_key(["date", "city"], before=batch)
        records = weather_ops.weather_collect_daily(responses, locations, small_locations)
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in schemas.WEATHER_COLUMNS]
        self._weather.write(records.alias("n").join(stored.alias("o"), reduce(and_, same), "left_anti"), batch)
        dates = values_of(self._weather.read().where(F.col("batch") == batch), "date")
        if dates:
            self._write_fact(batch, dates)
