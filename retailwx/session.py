"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bounds under which a dimension side is broadcast to every executor.
# Larger sides are left to the planner, which shuffles both sides by key.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20
# Till lines that one task merges, ranks and sums in a few hundred megabytes.
ROWS_PER_TASK = 500_000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed.

    ``DataFrame.checkpoint`` and the streaming jobs need a folder that every
    executor can reach.  It is taken from the SparkContext, else from the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session (a single
    machine, as in tests) without either gets a fresh folder of its own; on a
    cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="retailwx-checkpoints-"))
    else:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir to a location all executors can reach"
        )
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder that jobs write intermediate tables and checkpoints to.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or the
    folder set with ``SparkContext.setCheckpointDir``), which on a cluster names
    storage that every executor can reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or ensure_checkpoint_dir(spark)
    ensure_checkpoint_dir(spark)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work root for one run of a job."""
    return f"{work_root(spark)}/retailwx/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a folder of its own under the work root, and read back.

    Jobs that use a result several times read the files instead of computing it
    again, each use only the columns it needs.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK, rows: int | None = None) -> list[int]:
    """Number of tasks to deal ``df`` out to, as a list to put before the keys of a repartition.

    The number grows with the rows, so that the memory of a task does not.  The list is
    empty where one task for each core holds few enough rows; Spark then adapts the number.
    ``rows`` is their number where the caller knows it; otherwise they are counted.
    """
    tasks = (df.count() if rows is None else rows) // rows_per_task + 1
    return [tasks] if tasks > df.sparkSession.sparkContext.defaultParallelism else []


def dealt(df: DataFrame, tasks: Sequence[int], *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as ``tasks`` (see ``tasks_for``) says.

    A later grouping by these keys keeps to them.  Where ``tasks`` is empty ``df`` stays as it is.
    """
    return df.repartition(*tasks, *keys) if tasks else df


def _row_bytes(df: DataFrame) -> Column:
    """Rough size of a row: eight bytes for each column, and its texts and nested values."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = F.to_json(F.struct(value))
        elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
            continue
        size = size + F.coalesce(F.octet_length(value), F.lit(0))
    return size


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """``fits_all`` for one frame."""
    return fits_all([df], max_rows)[0]


def fits_all(dfs: list[DataFrame], max_rows: int = BROADCAST_MAX_ROWS) -> list[bool]:
    """Whether each frame has at most ``max_rows`` rows and ``BROADCAST_MAX_BYTES`` bytes.

    One job answers for all of them; tasks send two numbers each.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("bytes"))
        .select(F.lit(i).alias("i"), "n", "bytes")
        for i, df in enumerate(dfs)
    ]
    sizes = {r["i"]: r for r in reduce(DataFrame.unionByName, parts).collect()} if parts else {}
    return [
        sizes[i]["n"] <= max_rows and (sizes[i]["bytes"] or 0) <= BROADCAST_MAX_BYTES
        for i in range(len(dfs))
    ]


def size_flag(small: bool | Mapping[str, bool] | None, name: str) -> bool | None:
    """The size decision for dimension ``name`` from one decision or a per-dimension mapping."""
    if isinstance(small, Mapping):
        return small.get(name)
    return small


def is_small(df: DataFrame, small: bool | None, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """``small`` when the caller knows it, else whether a count of ``df`` says so."""
    return fits(df, max_rows) if small is None else small


def broadcast_if_small(
    df: DataFrame, small: bool | None = None, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is known to be bounded.

    ``small`` is the caller's decision, typically from the row count of the raw
    extract the frame derives from (an upper bound that costs a metadata read).
    When it is None the frame itself is counted.
    Otherwise-sized frames are returned unchanged and the join shuffles by key.
    """
    return F.broadcast(df) if is_small(df, small, max_rows) else df
