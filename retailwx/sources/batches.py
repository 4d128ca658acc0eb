"""Plain Parquet tables that grow by numbered batches.

A batch is a folder of its own (``batch=7``) with full current values, so writing it again
after a failure puts the same rows in the same place.  Nothing else is recorded: readers
take the newest row of each key, or the newest rows of each date.  Old batches can be merged
or removed by whoever keeps the storage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


class BatchTable:
    """Rows of ``schema`` under ``path``, partitioned by the columns ``parts`` within a batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, parts: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.parts = parts or []

    def write(self, rows: DataFrame, batch: int, arranged: bool = False) -> None:
        """Store ``rows`` as the batch of this number, in place of an earlier attempt at it.

        Rows that are ``arranged`` lie together by ``parts`` already and are written as they come.
        """
        rows = rows.select(*self.schema.fieldNames())
        if self.parts and not arranged:
            # About one file for each part, several for a large one.
            rows = rows.repartitionByRange(*self.parts, *[c for c in rows.columns if c not in self.parts][:2])
        rows.write.mode("overwrite").partitionBy(*self.parts).parquet(f"{self.path}/{BATCH}={batch}")

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of all batches, or of those numbered below ``before``, with their ``batch``."""
        schema = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        try:
            rows = self.spark.read.schema(schema).parquet(self.path).select(*schema.fieldNames())
        except AnalysisException:  # nothing has been written yet
            rows = self.spark.createDataFrame([], schema)
        return rows if before is None else rows.where(F.col(BATCH) < before)

    def newest_by_key(self, keys: list[str], before: int | None = None) -> DataFrame:
        """The newest row of each key."""
        row = F.struct(*self.schema.fieldNames())
        return self.read(before).groupBy(*keys).agg(F.max_by(row, BATCH).alias("_row")).select("_row.*")

    def newest_by_date(self, before: int | None = None) -> DataFrame:
        """For each ``date`` the rows of the newest batch that has any."""
        rows = self.read(before)
        newest = rows.groupBy("date").agg(F.max(BATCH).alias(BATCH))
        # One row for each date, so the rows need not be shuffled to meet it.
        return rows.join(F.broadcast(newest), ["date", BATCH]).select(*self.schema.fieldNames())

    def next_batch(self) -> int:
        last = self.read().agg(F.max(BATCH)).first()[0]
        return 0 if last is None else last + 1


def bucket_of(key: str, buckets: int) -> Column:
    """Number of the bucket that a key's rows are stored in."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def values_of(df: DataFrame, column: str) -> list:
    """The different values of a column that is known to have few."""
    return [r[0] for r in df.select(column).distinct().collect()]
