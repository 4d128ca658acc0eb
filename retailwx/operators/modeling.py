"""Models of how sales respond to weather: label filling, forecasts and store groups.

Features are per-product or per-store aggregates computed with grouped Spark
aggregations; models are Spark MLlib estimators trained on those small
per-entity tables, or grouped least-squares fits solved in SQL expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailwx.operators.stats import least_squares_two
from retailwx.session import ensure_checkpoint_dir, stored

LABEL_COLUMNS = ["temperature_sensitivity", "rainfall_sensitivity"]
FEATURES = ["temperature_response", "rain_response", "log_mean_sales"]


def weather_response_features(product_daily: DataFrame) -> DataFrame:
    """Per product: how its daily sales move with temperature and with rain.

    ``temperature_response`` is the least-squares slope of daily sales on the
    maximum temperature, relative to mean daily sales (per degree);
    ``rain_response`` is rainy-day mean over dry-day mean minus one;
    ``log_mean_sales`` is the log of mean daily sales.  Missing parts are 0.
    """
    s = F.col("total_sales").cast("double")
    t = F.col("temperature_max")
    rainy = F.col("is_rainy")
    agg = product_daily.groupBy("product_id").agg(
        F.avg(s).alias("_mean"),
        F.covar_samp(s, t).alias("_cov"),
        F.var_samp(t).alias("_var"),
        F.avg(F.when(rainy, s)).alias("_rainy"),
        F.avg(F.when(~rainy, s)).alias("_dry"),
    )
    slope = F.when((F.col("_var") > 0) & (F.col("_mean") > 0),
                   F.col("_cov") / F.col("_var") / F.col("_mean"))
    rain = F.when(F.col("_dry") > 0, F.col("_rainy") / F.col("_dry") - 1)
    return agg.select(
        "product_id",
        F.coalesce(slope, F.lit(0.0)).alias("temperature_response"),
        F.coalesce(rain, F.lit(0.0)).alias("rain_response"),
        F.log1p(F.greatest(F.coalesce(F.col("_mean"), F.lit(0.0)), F.lit(0.0)))
        .alias("log_mean_sales"),
    )


def canonical_label(c: F.Column) -> F.Column:
    """``High``, ``medium`` or ``low`` for a label that matches after trimming and case; else null."""
    norm = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return (
        F.when(norm == "high", F.lit("High")).when(norm == "medium", F.lit("medium"))
        .when(norm == "low", F.lit("low"))
    )


def product_sensitivity_classifier(
    product_daily: DataFrame, products: DataFrame, max_iter: int = 50
) -> DataFrame:
    """Fill missing sensitivity labels from each product's sales response to weather.

    For each label column, a multinomial logistic regression is trained on the
    products whose label is readable (``High``, ``medium`` or ``low`` after
    trimming and case) and predicts a label for every product.  Output: one
    row per product and label column with the given value, the prediction, its
    probability and ``filled`` = the readable given label, else the prediction.
    Where no product has a readable label there is no prediction.
    """
    feats = weather_response_features(product_daily)
    # the estimators pass over their input many times: materialise the small
    # per-product table once instead of recomputing it from the sales each time
    base = products.select("product_id", *LABEL_COLUMNS).join(feats, "product_id", "left").na.fill(
        0.0, FEATURES
    ).checkpoint()
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    out = None
    for column in LABEL_COLUMNS:
        rows = base.select("product_id", *FEATURES, F.col(column).alias("given"),
                           canonical_label(F.col(column)).alias("known"))
        train = rows.filter(F.col("known").isNotNull())
        if train.isEmpty():  # nothing to learn from
            scored, predicted, probability = rows, F.lit(None).cast("string"), F.lit(None).cast("double")
        else:
            indexer = StringIndexer(inputCol="known", outputCol="label", stringOrderType="alphabetAsc")
            model = Pipeline(stages=[
                indexer, assembler,
                LogisticRegression(family="multinomial", maxIter=max_iter, regParam=0.01),
            ]).fit(train)
            classes = model.stages[0].labelsArray[0]
            scored = model.transform(rows.withColumn("known", F.coalesce("known", F.lit(classes[0]))))
            probability = F.array_max(vector_to_array("probability"))
            predicted = F.element_at(F.array(*[F.lit(c) for c in classes]),
                                     (F.col("prediction") + 1).cast("int"))
        labelled = scored.select(
            "product_id", F.lit(column).alias("label"), "given",
            predicted.alias("predicted"), probability.alias("probability"),
            *FEATURES,
        ).withColumn(
            "filled", F.coalesce(canonical_label(F.col("given")), F.col("predicted"))
        ).withColumn(
            "source",
            F.when(canonical_label(F.col("given")).isNotNull(), F.lit("given"))
            .when(F.col("predicted").isNotNull(), F.lit("predicted")),
        )
        out = labelled if out is None else out.unionByName(labelled)
    return out


def _with_rain(store_daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Store-day sales with the rainfall of the store's city, stored once for the forecast's parts."""
    rain = weather.select("date", F.col("city").alias("location"), "rain_sum")
    return stored(
        store_daily.select("store_id", "location", "date", "temperature_max", "daily_sales")
        .join(rain, ["date", "location"], "left"),
        "store-days",
    )


def _forecast(history: DataFrame, days: DataFrame, recent_days: int) -> DataFrame:
    """Forecast of ``days`` (``store_id, date, _t, _r``: temperature and rain, or null) from ``history``."""
    sales = F.col("daily_sales").cast("double")
    known = history.where("temperature_max IS NOT NULL")
    fit = least_squares_two(known.na.fill(0.0, ["rain_sum"]), ["store_id"], "daily_sales",
                            "rain_sum", "temperature_max")
    overall = history.groupBy("store_id").agg(F.max("date").alias("_last"), F.avg(sales).alias("_mean"))
    weekday = history.groupBy("store_id", F.dayofweek("date").alias("_weekday")).agg(F.avg(sales).alias("_weekday_mean"))
    recent = (
        known.join(overall, "store_id").where(F.col("date") > F.date_sub("_last", recent_days))
        .groupBy("store_id").agg(F.avg("temperature_max").alias("_recent_t"), F.avg("rain_sum").alias("_recent_r"))
    )
    planned = (
        days.withColumn("_weekday", F.dayofweek("date")).join(overall, "store_id", "left")
        .join(recent, "store_id", "left").join(fit, "store_id", "left")
        .join(weekday, ["store_id", "_weekday"], "left")
    )
    t = F.coalesce("_t", "_recent_t")
    r = F.coalesce("_r", "_recent_r", F.lit(0.0))
    base = F.coalesce(F.col("intercept") + F.col("b1") * r + F.col("b2") * t, F.col("_mean"))
    index = F.coalesce(F.when(F.col("_mean") != 0, F.col("_weekday_mean") / F.col("_mean")), F.lit(1.0))
    return planned.withColumns({
        "forecast_sales": F.when(F.col("_mean").isNotNull(), F.greatest(base * index, F.lit(0.0))),
        "temperature_max": t, "rain_sum": r,
    })


def store_sales_forecast(
    store_daily: DataFrame,
    weather: DataFrame,
    horizon_days: int = 7,
    recent_days: int = 28,
    forecast_weather: DataFrame | None = None,
) -> DataFrame:
    """Daily sales forecast per store for the ``horizon_days`` after its last sale day.

    Model per store: least squares of store-day sales on rain and maximum
    temperature, times a day-of-week index (mean sales of that weekday over
    mean sales).  Weather for a forecast day comes from ``forecast_weather``
    (date, city, temperature_max, rain_sum) or the stored weather of the
    store's city when it has that day, else the city's mean over the store's
    last ``recent_days`` days.  A store whose fit is not unique, or that has no
    city, is forecast at its mean daily sales times the day-of-week index.
    """
    history = _with_rain(store_daily, weather)
    coming = (weather if forecast_weather is None else forecast_weather).select(
        "date", F.col("city").alias("location"), F.col("temperature_max").alias("_t"), F.col("rain_sum").alias("_r"))
    ahead = F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon_days))
    days = (
        history.groupBy("store_id", "location").agg(F.max("date").alias("_end"))
        .select("store_id", "location", F.explode(ahead).alias("date"))
        .join(coming, ["date", "location"], "left")
    )
    source = F.when(F.col("_t").isNotNull(), F.lit("recorded")).otherwise(F.lit("recent mean"))
    return _forecast(history, days, recent_days).select(
        "store_id", "date", "forecast_sales", "temperature_max", "rain_sum", source.alias("weather_source"),
        "intercept", F.col("b1").alias("rain_coef"), F.col("b2").alias("temp_coef"), "r2",
    )


def store_sales_forecast_accuracy(
    store_daily: DataFrame, weather: DataFrame, test_days: int = 28, recent_days: int = 28
) -> DataFrame:
    """Error of the forecast on the last ``test_days`` calendar days, learnt from the days before.

    Per store: the mean absolute percentage error over its test days with sales, and
    the same error of a forecast that is always the store's earlier mean.
    """
    rows = _with_rain(store_daily, weather)
    end = F.lit(rows.agg(F.max("date").alias("end")).first()["end"]).cast("date")
    tested = F.date_diff(end, F.col("date")) < test_days
    days = rows.where(tested).select(
        "store_id", "date", "daily_sales", F.col("temperature_max").alias("_t"), F.col("rain_sum").alias("_r"))
    actual = F.col("daily_sales").cast("double")

    def error(forecast: str) -> Column:
        return F.avg(F.when(actual != 0, F.abs(F.col(forecast) - actual) / F.abs(actual) * 100))

    return _forecast(rows.where(~tested), days, recent_days).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("test_days"), F.sum("daily_sales").cast("decimal(18,2)").alias("actual_sales"),
        F.sum("forecast_sales").alias("forecast_sales"), error("forecast_sales").alias("mape"),
        error("_mean").alias("baseline_mape"),
    )


def sensitivity_label_fill_report(classified: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and label column, how many products have their label from where.

    ``classified`` is the result of ``product_sensitivity_classifier``.
    """
    given, filled = F.col("given").isNotNull(), F.col("filled").isNotNull()
    return (
        classified.select("product_id", "label", "given", "filled")
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("category", "label").agg(
            F.count(F.lit(1)).alias("products"), F.count_if(given).alias("from_extract"),
            F.count_if(~given & filled).alias("from_classifier"), F.count_if(~given & ~filled).alias("unlabelled"),
        )
    )


def store_weather_clusters(store_daily: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Group stores by how their sales respond to rain and temperature (k-means).

    Per store: ``rain_response`` (rainy-day over dry-day mean sales, minus one)
    and ``temperature_response`` (slope of store-day sales on maximum
    temperature relative to mean sales).  Features are standardised before
    clustering.  Stores without weather-matched days are left out.
    """
    ensure_checkpoint_dir(store_daily.sparkSession)
    s = F.col("daily_sales").cast("double")
    rows = store_daily.filter(F.col("is_rainy").isNotNull())
    agg = rows.groupBy("store_id", "location", "store_size").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(s).alias("_mean"),
        F.avg(F.when(F.col("is_rainy"), s)).alias("_rainy"),
        F.avg(F.when(~F.col("is_rainy"), s)).alias("_dry"),
        F.covar_samp(s, F.col("temperature_max")).alias("_cov"),
        F.var_samp("temperature_max").alias("_var"),
    )
    feats = agg.select(
        "store_id", "location", "store_size", "days",
        F.coalesce(F.when(F.col("_dry") > 0, F.col("_rainy") / F.col("_dry") - 1), F.lit(0.0))
        .alias("rain_response"),
        F.coalesce(F.when((F.col("_var") > 0) & (F.col("_mean") > 0),
                          F.col("_cov") / F.col("_var") / F.col("_mean")), F.lit(0.0))
        .alias("temperature_response"),
    )
    assembled = VectorAssembler(
        inputCols=["rain_response", "temperature_response"], outputCol="_raw"
    ).transform(feats.checkpoint())
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "store_id", "location", "store_size", "days", "rain_response", "temperature_response",
        F.col("cluster").cast("int").alias("cluster"),
    )
