"""Loads of the store, product and sales extracts.

Each load conforms an extract to its table, sets aside the rows that break the
table's key or length rules, and keeps the rest.  The sales load merges till
lines into invoice rows, rejects rows with a bad date or an unknown store or
product, and keeps the first row per invoice and product.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailwx import schemas
from retailwx.functions.expressions import exact_sum, money, sale_date, sale_timestamp
from retailwx.session import is_small, size_flag, tasks_for

MERGE_KEYS = ["invoice_id", "sale_time", "store_id", "product_id", "customer_id"]

# Raw column behind each conformed column, used to name the offending field.
STORE_RAW_NAMES = {
    "store_name": "store_name", "location": "city", "region": "country",
    "size": "num_employees", "opening_date": "zip_code",
}
PRODUCT_RAW_NAMES = {
    "product_name": "description_en", "category": "category",
    "temperature_sensitivity": "temperature_sensitivity",
    "rainfall_sensitivity": "rainfall_sensitivity",
}


class Load(NamedTuple):
    """Accepted rows of a load and the rows set aside, each with a ``reason``."""

    accepted: DataFrame
    set_aside: DataFrame


def conform_stores(shop_sites: DataFrame) -> DataFrame:
    """Store extract as stores-table columns; text is kept exactly."""
    return shop_sites.select(
        F.col("store_id"),
        F.col("store_name"),
        F.col("city").alias("location"),
        F.col("country").alias("region"),
        F.col("num_employees").cast("string").alias("size"),
        F.col("zip_code").alias("opening_date"),
    )


def conform_products(product_catalog: DataFrame) -> DataFrame:
    """Product extract as products-table columns; labels are not normalised."""
    return product_catalog.select(
        F.col("product_id"),
        F.col("description_en").alias("product_name"),
        F.col("category"),
        F.col("production_cost").alias("price"),
        F.col("temperature_sensitivity"),
        F.col("rainfall_sensitivity"),
    )


def label_dimension(conformed: DataFrame, key: str, limits: list[tuple[str, int]]) -> DataFrame:
    """Distinct rows of a dimension with ``_versions`` and ``_too_long`` labels.

    ``_versions`` counts the different rows that share the key; ``_too_long``
    names the first column, in table order, that exceeds its length limit.
    """
    # one hash exchange by key serves both the de-duplication and the window
    rows = conformed.repartition(key).distinct()
    too_long = F.coalesce(*[F.when(F.length(c) > n, F.lit(c)) for c, n in limits])
    return rows.withColumns({
        "_versions": F.count(F.lit(1)).over(Window.partitionBy(key)),
        "_too_long": too_long,
    })


def _split(labelled: DataFrame, columns: list[str]) -> Load:
    """Accepted rows, and the others with each reason; the key is the first column."""
    no_key = F.col(columns[0]).isNull()
    accepted = labelled.filter(~no_key & (F.col("_versions") == 1) & F.col("_too_long").isNull())
    reasons = F.filter(
        F.array(
            F.when(no_key, F.lit("null key")),
            F.when(~no_key & (F.col("_versions") > 1), F.lit("duplicate key")),
            F.when(F.col("_too_long").isNotNull(), F.lit("too long")),
        ),
        lambda r: r.isNotNull(),
    )
    set_aside = labelled.select(*columns, F.explode(reasons).alias("reason"))
    return Load(accepted.select(*columns), set_aside)


def stores_load(shop_sites: DataFrame) -> Load:
    """Stores table: one row per store id whose rows agree and fit the column limits."""
    conformed = conform_stores(shop_sites)
    labelled = label_dimension(conformed, "store_id", schemas.STORE_LIMITS)
    return _split(labelled, conformed.columns)


def products_load(product_catalog: DataFrame) -> Load:
    """Products table: one row per product id whose rows agree and fit the column limits."""
    conformed = conform_products(product_catalog)
    labelled = label_dimension(conformed, "product_id", schemas.PRODUCT_LIMITS)
    return _split(labelled, conformed.columns)


def dimension_violations(shop_sites: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Store and product rows that break the key or length rules, one row per reason."""

    def violations(conformed, key, limits, raw_names, name_col, source):
        labelled = label_dimension(conformed, key, limits)
        field = F.col("_too_long")
        for conformed_name, raw_name in raw_names.items():
            field = F.when(field == conformed_name, F.lit(raw_name)).otherwise(field)
        dup = labelled.filter(F.col("_versions") > 1).select(
            F.lit(source).alias("source"), F.col(key).alias("id"),
            F.lit("duplicate key").alias("reason"), F.lit(None).cast("string").alias("field"),
            F.col(name_col).alias("name"),
        )
        long_ = labelled.filter(F.col("_too_long").isNotNull()).select(
            F.lit(source).alias("source"), F.col(key).alias("id"),
            F.lit("too long").alias("reason"), field.alias("field"), F.col(name_col).alias("name"),
        )
        return dup.unionByName(long_)

    stores = violations(conform_stores(shop_sites), "store_id", schemas.STORE_LIMITS,
                        STORE_RAW_NAMES, "store_name", "stores")
    products = violations(conform_products(product_catalog), "product_id", schemas.PRODUCT_LIMITS,
                          PRODUCT_RAW_NAMES, "product_name", "products")
    return stores.unionByName(products)


def merge_keys_present(columns: list[str] | None = None) -> F.Column:
    """True when every column in ``columns`` (the five merge keys by default) is present."""
    cond = F.lit(True)
    for k in columns or MERGE_KEYS:
        cond = cond & F.col(k).isNotNull()
    return cond


def drop_null_keys(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with every column in ``columns`` present (the five merge keys by default)."""
    return df.filter(merge_keys_present(columns))


def transactions_conform(lines: DataFrame) -> DataFrame:
    """Till lines as transactions-table columns, one row per line.

    The raw sale time text is kept (merging compares it exactly) beside the
    parsed calendar ``date``, which is null for text that is not a valid
    ``yyyy-MM-dd`` date with an optional time.
    """
    return lines.select(
        F.col("invoice_id").alias("transaction_id"), "sale_time",
        sale_date(F.col("sale_time")).alias("date"), "store_id", "product_id",
        F.col("quantity").cast("long").alias("quantity"),
        money(F.col("line_total")).alias("total_amount"), "customer_id",
    )


def invoice_line_merge(
    lines: DataFrame, cluster_by_invoice_product: bool = False, also_by: Sequence[str] = (),
    tasks: Sequence[int] = (),
) -> DataFrame:
    """One row per invoice, raw sale time text, store, product and customer.

    Quantities and line totals are summed over every merged line (exact repeats
    included); nulls are skipped and an all-null sum is 0.  With
    ``cluster_by_invoice_product`` the lines are first hash-partitioned by
    invoice and product into ``tasks`` (see ``tasks_for``), so that the merge and a
    later first-wins choice per invoice and product share one shuffle.  Columns
    ``also_by`` that follow from the invoice are kept.
    """
    kept = drop_null_keys(lines)
    if cluster_by_invoice_product:
        kept = kept.repartition(*tasks, "invoice_id", "product_id")
    return kept.groupBy(*also_by, *MERGE_KEYS).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(exact_sum(F.col("line_total")), F.lit(0).cast("decimal(18,2)")).alias("total_amount"),
        F.count(F.lit(1)).alias("line_count"),
    ).select(
        F.col("invoice_id").alias("transaction_id"), "sale_time", "store_id", "product_id",
        "customer_id", "quantity", "total_amount", "line_count", *also_by,
    )


def label_merged(
    merged: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    small_dims: bool | Mapping[str, bool] | None = None,
    tasks: Sequence[int] = (),
) -> DataFrame:
    """Merged rows with a set-aside ``reason`` (null for acceptable rows) and ``sale_ts``.

    Reasons, first match wins: ``bad date``, ``unknown store``, ``unknown product``.
    The store and product id lists are broadcast when their size allows, which
    keeps the merged rows in their invoice-and-product partitioning.
    ``small_dims`` is the caller's size decision, one for both lists or one per
    dimension (``stores``, ``products``).  When a list is too large to
    broadcast, its join shuffles by that id, and the result is hash-partitioned
    again by invoice and product into ``tasks`` (see ``tasks_for``): ranking must
    never run in partitions keyed by product alone, where a popular product would
    gather a large share of rows.
    """
    store_ids = stores.select("store_id").withColumn("_store_ok", F.lit(True))
    product_ids = products.select("product_id").withColumn("_product_ok", F.lit(True))
    small_stores = is_small(store_ids, size_flag(small_dims, "stores"))
    small_products = is_small(product_ids, size_flag(small_dims, "products"))
    if small_stores:
        store_ids = F.broadcast(store_ids)
    if small_products:
        product_ids = F.broadcast(product_ids)
    ts = sale_timestamp(F.col("sale_time"))
    reason = (
        F.when(F.col("sale_ts").isNull(), F.lit("bad date"))
        .when(F.col("_store_ok").isNull(), F.lit("unknown store"))
        .when(F.col("_product_ok").isNull(), F.lit("unknown product"))
    )
    labelled = (
        merged.withColumn("sale_ts", ts)
        .join(store_ids, "store_id", "left")
        .join(product_ids, "product_id", "left")
        .withColumn("reason", reason)
        .drop("_store_ok", "_product_ok")
    )
    if not (small_stores and small_products):
        labelled = labelled.repartition(*tasks, "transaction_id", "product_id")
    return labelled


def rank_within_invoice_product(rows: DataFrame) -> DataFrame:
    """Adds ``_rank``: 1 for the row with the smallest (sale time text, store, customer)."""
    w = Window.partitionBy("transaction_id", "product_id").orderBy(
        "sale_time", "store_id", "customer_id"
    )
    return rows.withColumn("_rank", F.row_number().over(w))


def as_transactions(rows: DataFrame) -> DataFrame:
    """Transactions-table columns of merged rows."""
    return rows.select(
        "transaction_id", F.to_date("sale_ts").alias("date"), "store_id", "product_id",
        "quantity", "total_amount", "customer_id",
    )


class TransactionsLoad(NamedTuple):
    """The transactions table, its set-aside rows and the rows the first-wins rule removed."""

    accepted: DataFrame
    set_aside: DataFrame
    duplicates: DataFrame


def ranked_merge(
    lines: DataFrame, stores: DataFrame, products: DataFrame, small_dims: bool | Mapping[str, bool] | None = None
) -> DataFrame:
    """Merged rows with their set-aside ``reason`` and, for acceptable rows, ``_rank``.

    ``_rank`` is 1 for the first-wins row of each invoice and product among the
    acceptable rows and null for set-aside rows.  One hash exchange by invoice
    and product serves the merge, the labels (broadcast joins) and the ranking.
    """
    tasks = tasks_for(lines)
    merged = invoice_line_merge(lines, cluster_by_invoice_product=True, tasks=tasks)
    labelled = label_merged(merged, stores, products, small_dims, tasks)
    ok = F.col("reason").isNull()
    w = Window.partitionBy("transaction_id", "product_id", ok).orderBy(
        "sale_time", "store_id", "customer_id"
    )
    return labelled.withColumn("_rank", F.when(ok, F.row_number().over(w)))


def split_ranked(ranked: DataFrame) -> TransactionsLoad:
    """Accepted, set-aside and displaced rows of a ``ranked_merge`` frame."""
    set_aside = ranked.filter(F.col("reason").isNotNull()).drop("sale_ts", "_rank")
    accepted = as_transactions(ranked.filter(F.col("_rank") == 1))
    duplicates = ranked.filter(F.col("_rank") > 1).drop("_rank", "sale_ts", "reason")
    return TransactionsLoad(accepted, set_aside, duplicates)


def transactions_load_parts(
    lines: DataFrame, stores: DataFrame, products: DataFrame, small_dims: bool | Mapping[str, bool] | None = None
) -> TransactionsLoad:
    """Merge, validate and deduplicate till lines against loaded stores and products."""
    return split_ranked(ranked_merge(lines, stores, products, small_dims))


def transactions_load(
    lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    small_dims: bool | Mapping[str, bool] | None = None,
) -> DataFrame:
    """Transactions table keyed by invoice and product."""
    return transactions_load_parts(lines, stores, products, small_dims).accepted


def orphan_transactions(
    lines: DataFrame, stores: DataFrame, products: DataFrame, small_dims: bool | Mapping[str, bool] | None = None
) -> DataFrame:
    """Merged rows with a valid date whose store or product was not loaded, with the reason."""
    labelled = label_merged(invoice_line_merge(lines), stores, products, small_dims)
    return labelled.filter(F.col("reason").isin("unknown store", "unknown product")).select(
        "transaction_id", "sale_time", "store_id", "product_id", "customer_id", "quantity",
        "total_amount", "reason",
    )
