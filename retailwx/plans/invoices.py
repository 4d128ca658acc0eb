"""Till lines summed per invoice and stored batch by batch, with the row that wins each product.

Most invoices arrive within one batch.  Their rows are decided while the batch is stored;
only invoice-products that an earlier batch has too are summed and decided again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailwx.functions.expressions import sale_timestamp
from retailwx.operators import ingest
from retailwx.session import broadcast_if_small, is_small, size_flag, stored, tasks_for
from retailwx.sources.batches import BatchTable, bucket_of, values_of

MERGED_KEY = ["transaction_id", "sale_time", "store_id", "product_id", "customer_id"]
MERGED_DDL = (
    "transaction_id string, sale_time string, store_id long, product_id long, customer_id long, "
    "quantity long, total_amount decimal(18,2), reason string, wins boolean, bucket int"
)


def winners(rows: DataFrame) -> DataFrame:
    """Transactions of the rows that win their invoice and product."""
    return ingest.as_transactions(rows.where("wins").withColumn("sale_ts", sale_timestamp(F.col("sale_time"))))


class InvoiceSums:
    """Sums of till lines per invoice, time text, store, product and customer, in buckets by invoice.

    ``reason`` and ``wins`` hold what the lines of the row's own batch decide: why it is
    set aside, and whether it is the first of its invoice and product.
    """

    def __init__(self, spark: SparkSession, path: str, stores: DataFrame, products: DataFrame,
                 small_dims: bool | Mapping[str, bool] | None = None, buckets: int = 64):
        self.table = BatchTable(spark, path, T.StructType.fromDDL(MERGED_DDL), ["bucket"])
        self.stores = stores
        self.products = products
        self.small = {
            "stores": is_small(stores, size_flag(small_dims, "stores")),
            "products": is_small(products, size_flag(small_dims, "products")),
        }
        self.buckets = buckets

    def _decide(self, merged: DataFrame, tasks: Sequence[int] = ()) -> DataFrame:
        labelled = ingest.label_merged(merged, self.stores, self.products, self.small, tasks)
        ok = F.col("reason").isNull()
        order = Window.partitionBy("bucket", "transaction_id", "product_id", ok).orderBy("sale_time", "store_id", "customer_id")
        return labelled.withColumn("wins", ok & (F.row_number().over(order) == 1))

    def add(self, lines: DataFrame, batch: int) -> None:
        """Store the sums of a batch.  Its lines are dealt out once, in the order of the buckets."""
        tasks = tasks_for(lines)
        in_buckets = lines.withColumn("bucket", bucket_of("invoice_id", self.buckets)).repartitionByRange(
            *tasks, "bucket", "invoice_id", "product_id")
        merged = ingest.invoice_line_merge(in_buckets, also_by=["bucket"])
        self.table.write(self._decide(merged, tasks), batch, arranged=all(self.small.values()))

    def decided(self, batch: int) -> tuple[DataFrame, DataFrame]:
        """Rows of the invoice-products that a batch touched: with the batch, and as they were before it.

        Those before it leave out invoice-products that were not there yet.
        """
        rows = self.table.read(before=batch + 1).withColumn("_key", F.xxhash64("transaction_id", "product_id"))
        new = rows.where(F.col("batch") == batch)
        if batch == 0:
            return new, new.limit(0)
        old = rows.where((F.col("batch") < batch) & F.col("bucket").isin(values_of(new, "bucket")))
        # Hashes that meet by chance only have more rows decided again.
        known = broadcast_if_small(stored(
            new.select("_key").distinct().join(old.select("_key").distinct(), "_key", "left_semi"), "known-invoices"))
        parts = stored(old.unionByName(new).join(known, "_key", "left_semi"), "invoices-again")

        def again(parts: DataFrame) -> DataFrame:
            return self._decide(parts.groupBy("bucket", *MERGED_KEY).agg(
                F.sum("quantity").cast("long").alias("quantity"),
                F.sum("total_amount").cast("decimal(18,2)").alias("total_amount"),
            ))

        columns = self.table.schema.fieldNames()
        fresh = new.join(known, "_key", "left_anti").select(*columns)
        return fresh.unionByName(again(parts).select(*columns)), again(parts.where(F.col("batch") < batch))
