"""Structured Streaming jobs over raw rows arriving as files.

Each job reads a folder of Parquet files as a stream (one file per micro-batch
by default, so files are taken in arrival order) and writes through ``foreachBatch``
into tables that grow by the number of the micro-batch (see ``BatchTable``).  A job runs until the available input is consumed
(``availableNow``); rerunning it with the same checkpoint resumes after the
last committed micro-batch without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailwx import schemas
from retailwx.functions.expressions import exact_sum, sale_date
from retailwx.operators import feeds
from retailwx.operators import weather as weather_ops
from retailwx.plans.invoices import MERGED_KEY, InvoiceSums, winners
from retailwx.session import dealt, ensure_checkpoint_dir, tasks_for
from retailwx.sources.batches import BatchTable, values_of

INVOICE_KEY = ["transaction_id", "product_id"]

MERGED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("sale_time", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total_amount", T.DecimalType(18, 2)),
])
TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("customer_id", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType(MERGED_SCHEMA.fields + [T.StructField("reason", T.StringType())])
DAILY_SALES_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("total_sales", T.DecimalType(18, 2)),
    T.StructField("line_count", T.LongType()),
])
WEATHER_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("temperature_max", T.DoubleType()),
    T.StructField("temperature_min", T.DoubleType()),
    T.StructField("rain_sum", T.DoubleType()),
    T.StructField("precipitation_hours", T.DoubleType()),
])
ALERTS_LATEST_SCHEMA = T.StructType([
    T.StructField("area_code", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("digest", T.StringType()),
])


def _schema_of(columns: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns.items()])


def file_stream(spark: SparkSession, source: str, columns: dict[str, T.DataType],
                files_per_batch: int = 1) -> DataFrame:
    """Parquet files under ``source`` as a stream, taken in arrival order."""
    return (
        spark.readStream.schema(_schema_of(columns))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(source)
    )


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class TransactionsStream:
    """Keeps the transactions table and its quarantine current as till lines arrive.

    Each micro-batch stores the sums of its lines per invoice, time text, store, product
    and customer.  Invoice-products that earlier batches have too are decided anew from all
    sums stored for them, so late lines both add to sums and can replace an earlier winner.
    The result equals the batch load for any arrival order, and Spark keeps no state
    between batches.
    """

    def __init__(self, spark: SparkSession, out: str, stores: DataFrame, products: DataFrame,
                 small_dims: bool | Mapping[str, bool] | None = None, buckets: int = 64):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self._sums = InvoiceSums(spark, f"{out}/merged", stores, products, small_dims, buckets)
        self._transactions = BatchTable(spark, f"{out}/transactions", TRANSACTIONS_SCHEMA)
        self._quarantine = BatchTable(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)

    def transactions(self) -> DataFrame:
        return self._transactions.newest_by_key(INVOICE_KEY)

    def quarantine(self) -> DataFrame:
        return self._quarantine.newest_by_key(MERGED_KEY)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        self._sums.add(batch, batch_id)
        rows, _ = self._sums.decided(batch_id)
        self._transactions.write(winners(rows), batch_id)
        self._quarantine.write(rows.filter(F.col("reason").isNotNull()), batch_id)

    def run(self, source: str, checkpoint: str, files_per_batch: int = 1) -> None:
        lines = file_stream(self.spark, source, schemas.TILL_LINES, files_per_batch)
        _run(lines.writeStream.outputMode("append").foreachBatch(self._apply), checkpoint)


class DailySalesStream:
    """Daily store-product sales from till lines, with a lateness limit.

    A line counts when its sale time is valid, store and product are present
    and it was ingested before midnight at the start of sale date + 1 + L days.
    Exact repeats count once.  Too-late lines go to a side output.

    Every micro-batch stores its different lines by sale date and then makes the
    sales and the too-late lines of the dates it touched anew from all lines stored
    for them.  Lines are compared again only on dates that other batches have too.
    Files may therefore arrive in any order, a replayed batch changes nothing, and
    Spark keeps no state between batches.
    """

    def __init__(self, spark: SparkSession, out: str, lateness_days: int = 7):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        out = out.rstrip("/")
        self.lateness_days = lateness_days
        dated = T.StructType(_schema_of(schemas.TILL_LINES).fields + [T.StructField("date", T.DateType())])
        self._lines = BatchTable(spark, f"{out}/lines", dated, ["date"])
        self._sales = BatchTable(spark, f"{out}/daily_sales", DAILY_SALES_SCHEMA)
        self._late = BatchTable(spark, f"{out}/too_late", dated)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("date", sale_date(F.col("sale_time"))).filter(
            F.col("date").isNotNull() & F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
        )
        # Equal lines share date and invoice, so dealing them out once serves the comparison and the files.
        in_order = dated.repartitionByRange(*tasks_for(batch), "date", "invoice_id")
        self._lines.write(in_order.distinct(), batch_id, arranged=True)
        stored = self._lines.read()
        own = F.col("batch") == batch_id
        dates = values_of(stored.where(own), "date")
        if not dates:
            return
        stored = stored.where(F.col("date").isin(dates))
        tasks = tasks_for(stored)
        lines = stored.where(own).drop("batch")
        shared = values_of(stored.where(~own), "date")
        if shared:
            again = stored.where(F.col("date").isin(shared)).drop("batch")
            lines = lines.where(~F.col("date").isin(shared)).unionByName(
                again.repartition(*tasks, "date", "invoice_id").distinct())
        deadline = F.date_add(F.col("date"), 1 + self.lateness_days).cast("timestamp_ntz")
        # a line without an arrival time cannot be shown to be on time
        on_time = F.coalesce(F.col("ingested_at") < deadline, F.lit(False))
        key = ["date", "store_id", "product_id"]
        sums = dealt(lines.filter(on_time), tasks, *key).groupBy(*key).agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
            F.coalesce(exact_sum(F.col("line_total")), F.lit(0).cast("decimal(18,2)"))
            .alias("total_sales"),
            F.count(F.lit(1)).alias("line_count"),
        )
        self._late.write(lines.filter(~on_time), batch_id)
        self._sales.write(sums, batch_id)

    def run(self, source: str, checkpoint: str, files_per_batch: int = 1) -> None:
        lines = file_stream(self.spark, source, schemas.TILL_LINES, files_per_batch)
        _run(lines.writeStream.outputMode("append").foreachBatch(self._apply), checkpoint)

    def sales(self) -> DataFrame:
        return self._sales.newest_by_date()

    def too_late(self) -> DataFrame:
        return self._late.newest_by_date().drop("date")


class WeatherStream:
    """Keeps daily weather records current as weather responses arrive.

    Spark's streaming aggregation keeps, per city and day, the body of the
    latest successful response; each micro-batch decodes the changed bodies and
    stores their records.  An older response arriving late never replaces a
    newer one, because the aggregate compares (fetched_at, response_id).
    """

    def __init__(self, spark: SparkSession, out: str, locations: DataFrame,
                 small_locations: bool | None = None):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.locations = locations
        self.small_locations = small_locations
        self._table = BatchTable(spark, f"{out}/weather", WEATHER_SCHEMA)

    def records(self) -> DataFrame:
        return self._table.newest_by_key(["date", "city"])

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        responses = batch.select(
            "city", "request_date", F.lit(200).alias("status"), "fetched_at", "response_id", "body"
        )
        records = weather_ops.weather_collect_daily(responses, self.locations,
                                                    self.small_locations)
        self._table.write(records, batch_id)

    def run(self, source: str, checkpoint: str, files_per_batch: int = 1) -> None:
        responses = file_stream(self.spark, source, schemas.WEATHER_RESPONSES, files_per_batch)
        latest = responses.filter(F.col("status") == 200).groupBy("city", "request_date").agg(
            F.max_by(F.struct("fetched_at", "response_id", "body"),
                     F.struct("fetched_at", "response_id")).alias("r")
        ).select("city", "request_date", "r.fetched_at", "r.response_id", "r.body")
        _run(latest.writeStream.outputMode("update").foreachBatch(self._apply), checkpoint)


class AlertsLatestStream:
    """Keeps each area's current alert digest as alert responses arrive."""

    def __init__(self, spark: SparkSession, out: str):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self._table = BatchTable(spark, f"{out}/alerts_latest", ALERTS_LATEST_SCHEMA)

    def digests(self) -> DataFrame:
        return self._table.newest_by_key(["area_code"])

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        digest = feeds.alert_digest_text(F.col("body")).alias("digest")
        self._table.write(batch.select("area_code", "response_id", "fetched_at", digest), batch_id)

    def run(self, source: str, checkpoint: str, files_per_batch: int = 1) -> None:
        responses = file_stream(self.spark, source, schemas.ALERT_RESPONSES, files_per_batch)
        latest = responses.groupBy("area_code").agg(
            F.max_by(F.struct("fetched_at", "response_id", "body"),
                     F.struct("fetched_at", "response_id")).alias("r")
        ).select("area_code", "r.fetched_at", "r.response_id", "r.body")
        _run(latest.writeStream.outputMode("update").foreachBatch(self._apply), checkpoint)
