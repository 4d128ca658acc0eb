"""How sales move with the weather over time, across products and inside baskets."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailwx.functions.expressions import mean_of_money, rain_flag, report_band
from retailwx.functions.ordering import number_rows
from retailwx.session import broadcast_if_small, dealt, size_flag, stored, tasks_for


def two_sided_p(z: Column) -> Column:
    """Chance that a standard normal value lies at least ``|z|`` from 0."""

    @F.arrow_udf("double")
    def p(values: pa.Array) -> pa.Array:
        return pa.array([math.erfc(abs(v) / math.sqrt(2)) for v in values.to_pylist()], pa.float64())

    return p(z)


def product_rain_significance(
    product_daily: DataFrame, least_rows: int = 30, false_share: float = 0.05
) -> DataFrame:
    """Which products' sales differ between rainy and dry days by more than chance.

    Each product gets the z value of its difference of means.  The step-up rule for
    many tests then bounds the expected share of false findings among the
    significant ones by ``false_share``.  Products with fewer than ``least_rows``
    rainy or dry rows, or without any variance, are left out.
    """
    s = F.col("total_sales").cast("double")
    rainy, dry = F.when(F.col("is_rainy"), s), F.when(~F.col("is_rainy"), s)
    tested = (
        product_daily.where("is_rainy IS NOT NULL").groupBy("product_id", "product_name")
        .agg(
            F.count(rainy).alias("rainy_rows"), F.count(dry).alias("dry_rows"),
            F.avg(rainy).alias("average_sales_with_rain"), F.avg(dry).alias("average_sales_no_rain"),
            F.var_samp(rainy).alias("_var_rainy"), F.var_samp(dry).alias("_var_dry"),
        )
        .where((F.col("rainy_rows") >= least_rows) & (F.col("dry_rows") >= least_rows))
        .withColumn("_error", F.sqrt(F.col("_var_rainy") / F.col("rainy_rows") + F.col("_var_dry") / F.col("dry_rows")))
        .where("_error > 0")
        .withColumn("z", (F.col("average_sales_with_rain") - F.col("average_sales_no_rain")) / F.col("_error"))
    )
    ranked = stored(number_rows(tested.withColumn("_p", two_sided_p(F.col("z"))), ["_p", "product_id"], "_rank"),
                    "rain-significance")
    tests = max(1, ranked.count())
    passing = F.col("_p") <= F.lit(false_share) * F.col("_rank") / F.lit(tests)
    last = ranked.where(passing).agg(F.max("_rank").alias("k")).first()["k"] or 0
    return ranked.select(
        "product_id", "product_name", "rainy_rows", "dry_rows", "average_sales_with_rain",
        "average_sales_no_rain", "z", (F.col("_rank") <= last).alias("significant"),
    )


def rain_basket_pairs(
    transactions: DataFrame, stores: DataFrame, weather: DataFrame,
    small: bool | Mapping[str, bool] | None = None, tasks: Sequence[int] = (),
) -> DataFrame:
    """Products bought together on rainy and on dry days, with the lift of each pair.

    A basket is one invoice of a store and day, which holds few products, so its
    pairs are listed inside the row.  Baskets are gathered and stored once.  ``tasks``
    (see ``tasks_for``) is the number of tasks for groups of transactions.
    """
    places = broadcast_if_small(stores.select("store_id", "location"), size_flag(small, "stores"))
    flags = broadcast_if_small(
        weather.select("date", F.col("city").alias("location"), rain_flag(F.col("rain_sum")).alias("is_rainy")),
        size_flag(small, "weather"),
    )
    baskets = stored(
        dealt(transactions, tasks, "transaction_id", "store_id", "date").groupBy("transaction_id", "store_id", "date")
        .agg(F.array_sort(F.collect_set("product_id")).alias("products"))
        .join(places, "store_id").join(flags, ["date", "location"]).select("is_rainy", "products"),
        "baskets",
    )

    def counts(rainy: str, dry: str) -> list[Column]:
        return [F.count_if("is_rainy").alias(rainy), F.count_if(~F.col("is_rainy")).alias(dry)]

    products = F.col("products")
    size = F.size(products).cast("long")
    everything = baskets.agg(*counts("rainy", "dry"), F.sum(size * (size - 1) / 2).cast("long").alias("pairs")).first()
    single = baskets.select("is_rainy", F.explode("products").alias("product")).groupBy("product").agg(
        *counts("rainy", "dry"))
    single = broadcast_if_small(stored(single, "basket-products"))
    pairs = F.flatten(F.transform(products, lambda a, i: F.transform(
        F.slice(products, i + 2, F.size(products)), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    listed = baskets.where(F.size("products") > 1).select("is_rainy", F.explode(pairs).alias("pair")).select(
        "is_rainy", F.col("pair.a").alias("product_a"), F.col("pair.b").alias("product_b"))
    together = dealt(
        listed, tasks_for(listed, rows=everything["pairs"] or 0), "product_a", "product_b"
    ).groupBy("product_a", "product_b").agg(*counts("rainy_baskets", "dry_baskets"))

    def side(name: str) -> DataFrame:
        return single.select(F.col("product").alias(f"product_{name}"), F.col("rainy").alias(f"_rainy_{name}"),
                             F.col("dry").alias(f"_dry_{name}"))

    def lift(kind: str) -> Column:
        alone = F.col(f"_{kind}_a").cast("double") * F.col(f"_{kind}_b")
        return F.when(alone > 0, F.col(f"{kind}_baskets").cast("double") * everything[kind] / alone)

    return together.join(side("a"), "product_a").join(side("b"), "product_b").select(
        "product_a", "product_b", "rainy_baskets", "dry_baskets",
        lift("rainy").alias("rainy_lift"), lift("dry").alias("dry_lift"),
    )


def reported_sales_restatement(before: DataFrame, after: DataFrame, until: dt.date) -> DataFrame:
    """Region-days before ``until`` whose sales or rain flag differ between two loads.

    ``before`` and ``after`` are the region-day sales of the two loads.  A region-day
    that one of them lacks has sales 0 and no rain flag there.
    """

    def figures(daily: DataFrame, own: str, other: str) -> DataFrame:
        return daily.where(F.col("date") < F.lit(until)).select(
            "region", "date", F.col("daily_sales").alias(f"sales_{own}"),
            F.lit(0).cast("decimal(18,2)").alias(f"sales_{other}"), F.col("had_rain").alias(f"had_rain_{own}"),
            F.lit(None).cast("boolean").alias(f"had_rain_{other}"),
        )

    both = figures(before, "before", "after").unionByName(figures(after, "after", "before"))
    sales = [F.sum(f"sales_{x}").cast("decimal(18,2)").alias(f"sales_{x}") for x in ("before", "after")]
    rain = [F.bool_or(f"had_rain_{x}").alias(f"had_rain_{x}") for x in ("before", "after")]
    change = (F.col("sales_after") - F.col("sales_before")).cast("decimal(18,2)")
    return (
        both.groupBy("region", "date").agg(*sales, *rain)
        .where((F.col("sales_before") != F.col("sales_after"))
               | ~F.col("had_rain_before").eqNullSafe(F.col("had_rain_after")))
        .select("region", "date", "sales_before", "sales_after", change.alias("sales_change"),
                "had_rain_before", "had_rain_after")
    )


def weather_spells(weather: DataFrame) -> DataFrame:
    """``date, location, spell_day``: the place of each day in its run of rainy or dry days.

    Within one city and kind of weather, date less running number is the same for
    consecutive days and changes with every gap.
    """
    rainy = rain_flag(F.col("rain_sum"))
    days = weather.select("date", F.col("city").alias("location"), rainy.alias("_rainy"))
    number = F.row_number().over(Window.partitionBy("location", "_rainy").orderBy("date"))
    spell = Window.partitionBy("location", "_rainy", "_spell").orderBy("date")
    return days.withColumn("_spell", F.date_sub("date", number)).select(
        "date", "location", F.row_number().over(spell).cast("long").alias("spell_day")
    )


def weather_spell_sales(store_daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean store-day sales by region and day of a rainy or dry spell."""
    return (
        store_daily.where("region IS NOT NULL AND is_rainy IS NOT NULL")
        .join(weather_spells(weather), ["date", "location"])
        .groupBy("region", "is_rainy", "spell_day")
        .agg(F.count("*").alias("store_days"), mean_of_money(F.col("daily_sales")).alias("average_daily_sales"))
    )


def category_temperature_threshold(fact: DataFrame, store_daily: DataFrame, least_percent: int = 10) -> DataFrame:
    """The day temperature at which each category's sales shift most.

    A store-day's index is the category's amount against the store's mean over all its
    days.  The threshold splits the days so that indexes differ least from the mean of
    their side.  Days without a sale have index 0, so a count stands for them, and
    categories are compared on one row for each temperature.
    """
    days = stored(
        store_daily.where("temperature_max IS NOT NULL").groupBy("store_id", F.col("temperature_max").alias("t"))
        .agg(F.count("*").alias("n")), "store-temperatures",
    )
    amounts = stored(
        fact.where("category IS NOT NULL AND temperature_max IS NOT NULL")
        .groupBy("category", "store_id", "date", F.col("temperature_max").alias("t"))
        .agg(F.sum("total_sales").alias("amount")), "category-days",
    )
    means = (
        amounts.groupBy("category", "store_id").agg(F.sum("amount").alias("total")).where("total > 0")
        .join(days.groupBy("store_id").agg(F.sum("n").alias("days")), "store_id")
        .select("category", "store_id", (F.col("total").cast("double") / F.col("days")).alias("mean"))
    )
    index = F.col("amount").cast("double") / F.col("mean")
    sums = amounts.join(means, ["category", "store_id"]).groupBy("category", "t").agg(
        F.sum(index).alias("x"), F.sum(index * index).alias("xx"))
    curve = means.join(days, "store_id").groupBy("category", "t").agg(F.sum("n").alias("n")).join(
        sums, ["category", "t"], "left").fillna(0.0, ["x", "xx"])

    every = Window.partitionBy("category")
    below = every.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    split = curve.select(
        "category", "t", F.sum("n").over(below).alias("n0"), F.sum("x").over(below).alias("x0"),
        *[F.sum(c).over(every).alias(f"{c}s") for c in ("n", "x", "xx")],
    ).withColumn("n1", F.col("ns") - F.col("n0")).withColumn("x1", F.col("xs") - F.col("x0"))
    least = F.least("n0", "n1") * 100 >= F.col("ns") * least_percent
    error = F.col("xxs") - F.col("x0") * F.col("x0") / F.col("n0") - F.col("x1") * F.col("x1") / F.col("n1")
    allowed = split.where((F.col("n0") > 0) & least).withColumn("error", error)
    best = allowed.withColumn("smallest", F.min("error").over(every)).where("error <= smallest + abs(smallest) * 1e-9")
    return best.groupBy("category").agg(F.min_by(F.struct(
        F.col("ns").alias("store_days"), F.col("t").alias("threshold"),
        (F.col("x0") / F.col("n0")).alias("cooler_index"), (F.col("x1") / F.col("n1")).alias("warmer_index"),
    ), "t").alias("b")).select("category", "b.*")


def yearly_sales_change_rain_share(store_daily: DataFrame) -> DataFrame:
    """Each region's monthly sales change against the year before, split by cause.

    ``rain_effect`` is what the changed share of rainy store-days would make of the
    earlier month's gap between rainy and dry days; ``other_effect`` is the rest.
    """
    s = F.col("daily_sales").cast("double")
    months = (
        store_daily.where("region IS NOT NULL AND is_rainy IS NOT NULL")
        .groupBy("region", F.trunc("date", "month").alias("month"))
        .agg(
            F.sum("daily_sales").cast("decimal(18,2)").alias("sales"), F.count("*").alias("days"),
            (F.count_if("is_rainy") / F.count("*")).alias("share"),
            (F.avg(F.when(F.col("is_rainy"), s)) - F.avg(F.when(~F.col("is_rainy"), s))).alias("gap"),
        )
    )
    earlier = months.select(
        "region", F.add_months("month", 12).alias("month"), F.col("sales").alias("sales_before"),
        F.col("share").alias("rain_share_before"), "gap",
    )
    now = months.select("region", "month", F.col("sales").alias("sales_now"), F.col("share").alias("rain_share_now"), "days")
    effect = F.col("days") * (F.col("rain_share_now") - F.col("rain_share_before")) * F.col("gap")
    change = (F.col("sales_now") - F.col("sales_before")).cast("double")
    return now.join(earlier, ["region", "month"]).select(
        "region", "month", "sales_before", "sales_now", "rain_share_before", "rain_share_now",
        effect.alias("rain_effect"), (change - effect).alias("other_effect"),
    )


def store_demand_plan(
    fact: DataFrame, weather: DataFrame, day: dt.date, small_weather: bool | None = None
) -> DataFrame:
    """Units to expect of each product in each store on ``day``.

    They are the mean units of the store's earlier days with the same rain flag and
    temperature range as the weather of ``day``, days without the product included.
    """
    coming = weather.where((F.col("date") == F.lit(day)) & F.col("temperature_max").isNotNull()).select(
        F.col("city").alias("location"), rain_flag(F.col("rain_sum")).alias("is_rainy"),
        report_band(F.col("temperature_max")).alias("temperature_range"),
    )
    like = stored(
        fact.where((F.col("date") < F.lit(day)) & F.col("temperature_max").isNotNull())
        .withColumn("temperature_range", report_band(F.col("temperature_max")))
        .join(broadcast_if_small(coming, small_weather), ["location", "is_rainy", "temperature_range"])
        .select("store_id", "date", "product_id", "product_name", "is_rainy", "temperature_range", "quantity"),
        "like-days",
    )
    days = like.select("store_id", "date").distinct().groupBy("store_id").agg(F.count("*").alias("like_days"))
    units = like.groupBy("store_id", "product_id", "product_name", "is_rainy", "temperature_range").agg(
        F.sum("quantity").alias("units"))
    return units.join(days, "store_id").select(
        "store_id", "product_id", "product_name", "is_rainy", "temperature_range", "like_days",
        (F.col("units") / F.col("like_days")).alias("expected_units"),
    )
