"""Distributed numbering of rows in a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailwx.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, without a single-partition window.

    The rows are range-partitioned, sorted and stored once as a checkpoint; each
    row's id encodes its partition and its place inside it.  A per-partition count
    (one row per partition) gives each partition its offset, which is broadcast
    back.  Counts and rows come from the same stored partitions, so the numbers
    have no gaps or repeats.  No partition ever holds more than its share.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    counts = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        ordered.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
        .drop("_pid", "_mid", "_offset")
    )
