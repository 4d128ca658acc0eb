"""Reading inputs and storing intermediate tables in the session's shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailwx.session import fresh_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
_BATCH_BYTES = 8 << 20
_ROW_GROUP_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def small_buffers(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python workers a few megabytes at once, so that tasks hold little beside their work."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    This cuts the lineage: later steps read the files, so a lost executor costs
    its running tasks only, and rows computed once keep their values.  Writers hold a
    row group in memory, which is therefore kept small.
    """
    path = fresh_dir(df.sparkSession, name)
    with small_buffers(df.sparkSession):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also when ``use`` reads it in a lambda."""
    return F.transform(F.array(value), use)[0]


def unit_hash(*columns: Column, seed: int) -> Column:
    """A number from 0 up to 1 that depends on the columns and the seed alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return bits.cast("double") * F.lit(2.0**-53)
