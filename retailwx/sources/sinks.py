"""Writers for tables, reports, findings and daily weather records.

Every writer is a full overwrite of its own path, so rerunning a step gives the
same files.  Weather records are written per day (and city), and a rerun of a
day replaces only that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailwx import schemas
from retailwx.functions.expressions import slug
from retailwx.session import stored

# Text is written as it is: by default the CSV writer trims it.
CSV_OPTIONS = {
    "header": True, "escape": '"',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

WEATHER_DDL = (
    "date date, city string, region string, temperature_max double, temperature_min double, "
    "rain_sum double, precipitation_hours double"
)


def _laid_out(df: DataFrame, partition_by: list[str], spread_by: list[str] | None) -> DataFrame:
    """Lay rows out so that a partitioned write makes few files.

    Without ``spread_by`` rows are hash-partitioned by the partition columns:
    one task, hence one file, per partition value, which suits tables with a
    small amount of data per value (such as a day of weather).  With
    ``spread_by`` they are range-partitioned by the partition columns and then
    ``spread_by``, so a large partition value spans several tasks while each
    task still covers a contiguous run of values.
    """
    if spread_by:
        return df.repartitionByRange(*partition_by, *spread_by)
    return df.repartition(*partition_by)


def table_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    spread_by: list[str] | None = None) -> None:
    """Full refresh of a Parquet table, optionally partitioned by columns."""
    if partition_by:
        _laid_out(df, partition_by, spread_by).write.mode("overwrite").partitionBy(
            *partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def partitions_overwrite(df: DataFrame, path: str, partition_by: list[str],
                         spread_by: list[str] | None = None) -> None:
    """Replace only the partitions that ``df`` has rows for; others are kept."""
    (
        _laid_out(df, partition_by, spread_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def table_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored Parquet table; with its schema also one that never got a row."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def report_csv_sink(df: DataFrame, path: str, order: list[Column | str] | None = None) -> None:
    """Write a report as CSV with a header; an empty report keeps its header.

    With ``order`` the rows are range-partitioned and sorted, so the part files
    read in name order give the rows in order.
    """
    out = df.orderBy(*order) if order else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def findings_json_sink(df: DataFrame, path: str) -> None:
    """Write findings as JSON lines; null fields are left out of each object."""
    df.write.mode("overwrite").option("ignoreNullFields", True).json(path)


def findings_json_scan(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read findings written by ``findings_json_sink`` with their declared schema."""
    return spark.read.schema(ddl).json(path)


def json_document_sink(rows: DataFrame, path: str, lists: list[str]) -> None:
    """Write rows with ``list`` and ``position`` as one JSON document, an object of arrays.

    Its lines are sorted over all tasks: the part files, read in name order, are the
    document.  Null fields are left out.
    """
    last = 2**31 - 1
    frame = [(i, 0, ("," if i else "{") + f'"{name}": [') for i, name in enumerate(lists)]
    frame += [(i, last, "]}" if i == len(lists) - 1 else "]") for i in range(len(lists))]
    item = F.to_json(F.struct(*[c for c in rows.columns if c != "list"]))
    place = F.array_position(F.array(*[F.lit(x) for x in lists]), F.col("list")) - 1
    items = rows.select(
        place.cast("int").alias("place"), F.col("position").cast("int").alias("position"),
        F.concat(F.when(F.col("position") > 1, ",").otherwise(""), item).alias("line"),
    )
    framed = rows.sparkSession.createDataFrame(frame, "place int, position int, line string").unionByName(items)
    framed.orderBy("place", "position").select("line").write.mode("overwrite").text(path)


def text_sink(lines: DataFrame, path: str) -> None:
    """Write one text column as lines, in ``position`` order when present."""
    out = lines.orderBy("position").select("line") if "position" in lines.columns else lines
    out.write.mode("overwrite").text(path)


def weather_json_sink(weather: DataFrame, root: str) -> None:
    """One JSON record per date and city slug, in a folder per date; a rerun replaces only its dates."""
    records = weather.withColumn("city_slug", slug(F.col("city"))).repartition("date")
    (
        records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("date").json(root)
    )


def weather_days_compact(weather: DataFrame, out: str) -> None:
    """One CSV dataset with a header for each day that has records; other days get nothing."""
    (
        weather.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS).partitionBy("date").csv(out)
    )


def _day_marks(records: DataFrame, name: str) -> DataFrame:
    """Per day a mark that depends on its records and not on their order."""
    fields = schemas.WEATHER_COLUMNS[1:]
    # Null metrics count too: a hash alone would skip them.
    row = F.xxhash64(*fields, *[F.col(c).isNull() for c in fields]).cast("decimal(38,0)")
    return records.groupBy("date").agg(F.struct(F.count("*"), F.sum(row)).alias(name))


def weather_changed_days(weather: DataFrame, root: str) -> DataFrame:
    """The records of those days that ``root`` lacks or holds with other values.

    ``root`` is a folder written by ``weather_json_sink``.  Only marks of days are
    compared, so the records meet one small row for each day.
    """
    spark = weather.sparkSession
    try:
        before = spark.read.schema(WEATHER_DDL).json(root)
    except AnalysisException:  # nothing was written yet
        return weather
    same = _day_marks(weather, "now").join(_day_marks(before, "then"), "date").where("now = then")
    return weather.join(same.select("date"), "date", "left_anti").select(*weather.columns)


def weather_days_sink(weather: DataFrame, raw: str, daily: str) -> DataFrame:
    """Write the days that changed since the last run to ``raw`` (JSON) and ``daily`` (CSV).

    The JSON records go last, as they mark a day as done: a run that stopped halfway
    is made up for by the next one.  Days without a record now keep their files.
    Returns the records written.
    """
    changed = stored(weather_changed_days(weather, raw), "changed-days")
    if not changed.isEmpty():
        weather_days_compact(changed, daily)
        weather_json_sink(changed, raw)
    return changed


def weather_json_scan(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """The JSON records of one day, or no rows when the day has none."""
    path = f"{root}/date={day.isoformat()}"
    try:
        raw = (
            spark.read.schema(
                "city string, region string, temperature_max double, temperature_min double, "
                "rain_sum double, precipitation_hours double"
            )
            .option("pathGlobFilter", "*.json")
            .option("recursiveFileLookup", True)
            .json(path)
        )
    except AnalysisException:
        return spark.createDataFrame([], WEATHER_DDL)
    return raw.select(F.lit(day).alias("date"), *schemas.WEATHER_COLUMNS[1:])


def weather_daily_compact(spark: SparkSession, json_root: str, out: str, day: dt.date) -> bool:
    """Compact one day's city records into one CSV dataset with a header.

    Writes nothing, and returns False, when the day has no records.
    """
    records = weather_json_scan(spark, json_root, day)
    if records.isEmpty():
        return False
    (
        records.drop("date").coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS)
        .csv(f"{out}/date={day.isoformat()}")
    )
    return True


def weather_daily_csv_scan(spark: SparkSession, out: str, day: dt.date) -> DataFrame:
    """The compacted CSV records of one day."""
    raw = (
        spark.read.options(**CSV_OPTIONS, multiLine=True)  # a quoted name may hold a line break
        .schema("city string, region string, temperature_max double, temperature_min double, "
                "rain_sum double, precipitation_hours double")
        .csv(f"{out}/date={day.isoformat()}")
    )
    return raw.select(F.lit(day).alias("date"), *schemas.WEATHER_COLUMNS[1:])
