"""The stored weather table, replaced one day at a time.

Each write is a batch with the full rows of its days, and the newest batch of a day counts.
A rerun of a day is therefore idempotent and other days are not touched.  Progress records
name the completed days, so a replay that stops can resume after the last one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailwx import schemas
from retailwx.operators import weather as weather_ops
from retailwx.sources.batches import BatchTable
from retailwx.sources.sinks import WEATHER_DDL


class DuplicateCityDay(ValueError):
    """A weather batch holds two rows for one date and city."""


class WeatherTable:
    """Weather records stored under ``path``, with progress under ``path + '_progress'``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.progress_path = self.path + "_progress"
        self._table = BatchTable(spark, path, T.StructType.fromDDL(WEATHER_DDL))

    def read(self) -> DataFrame:
        """The table, or an empty frame before the first write."""
        return self._table.newest_by_date()

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def last_completed_day(self) -> dt.date | None:
        try:
            row = self.spark.read.schema("day date").json(self.progress_path).agg(
                F.max("day").alias("day")).first()
        except AnalysisException:
            return None
        return row["day"] if row else None

    def _mark(self, day: dt.date) -> None:
        self.spark.createDataFrame([(day,)], "day date").coalesce(1).write.mode("append").json(
            self.progress_path
        )

    def _write_days(self, rows: DataFrame) -> None:
        """Store ``rows`` in place of every stored row of the days they cover."""
        self._table.write(rows, self._table.next_batch())

    def replace_day(self, batch: DataFrame, day: dt.date) -> None:
        """Replace ``day`` with the batch's rows of that day.

        A batch with two rows for one date and city is refused.  An empty batch
        changes nothing, except that the placeholder record is stored while the
        table is still empty.  The progress record then names ``day``.
        """
        rows = batch.filter(F.col("date") == F.lit(day)).select(*schemas.WEATHER_COLUMNS)
        if not weather_ops.duplicate_city_days(rows).isEmpty():
            raise DuplicateCityDay(f"weather batch for {day} repeats a city")
        if not rows.isEmpty():
            self._write_days(rows)
        elif self.is_empty():
            self._write_days(weather_ops.placeholder_row(self.spark, day))
        self._mark(day)

    def replay(self, collected: DataFrame, start: dt.date, end: dt.date) -> None:
        """Replace every day from the day after the last completed one through ``end``.

        Days run in order, one write per day, and each completed day is recorded,
        so a replay that stops resumes where it left off.
        """
        last = self.last_completed_day()
        day = start if last is None or last < start else last + dt.timedelta(days=1)
        while day <= end:
            self.replace_day(collected.filter(F.col("date") == F.lit(day)), day)
            day += dt.timedelta(days=1)

    def catch_up(self, collected: DataFrame, start: dt.date, end: dt.date) -> None:
        """Bring the table to the state of a day-by-day replay through ``end`` in one write.

        Equivalent to ``replay`` (see ``weather_replay_result``) but with a single
        write of all pending days.  Duplicate city-days are refused as in a replay.
        """
        last = self.last_completed_day()
        first = start if last is None or last < start else last + dt.timedelta(days=1)
        if first > end:
            return
        span = collected.filter(F.col("date").between(F.lit(first), F.lit(end)))
        if not weather_ops.duplicate_city_days(span).isEmpty():
            raise DuplicateCityDay(f"weather records between {first} and {end} repeat a city")
        if self.is_empty():
            rows = weather_ops.weather_replay_result(span, first, end)
        else:
            rows = span.select(*schemas.WEATHER_COLUMNS)
        if not rows.isEmpty():
            self._write_days(rows)
        self._mark(end)
