"""Readers of the raw extracts.

Extracts are read by column name and cast to declared types, so a file with
extra columns or another column order gives the same rows.  Only the declared
columns are selected, which lets Parquet prune the rest at the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailwx import schemas


def conform(df: DataFrame, columns: Mapping[str, T.DataType]) -> DataFrame:
    """Select ``columns`` by name with their declared types.

    Integral targets are cast through ``decimal(38, 6)`` so that text such as
    ``10.0`` becomes 10 instead of null; a value that is not a number becomes null.
    A column that the extract lacks takes its value from ``schemas.DEFAULTS``.
    """
    schema = df.schema
    out = []
    for name, dtype in columns.items():
        if name in schemas.DEFAULTS and name not in schema.names:
            out.append(F.lit(schemas.DEFAULTS[name]).cast(dtype).alias(name))
            continue
        c = F.col(name)
        source = schema[name].dataType
        if isinstance(dtype, (T.IntegerType, T.LongType)) and not isinstance(
            source, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
        ):
            c = c.try_cast("decimal(38,6)").try_cast(dtype)
        elif source != dtype:
            c = c.try_cast(dtype)
        out.append(c.alias(name))
    return df.select(*out)


def read_extract(spark: SparkSession, root: str, name: str, file_format: str = "parquet") -> DataFrame:
    """Read the extract ``name`` stored as ``{root}/{name}.parquet`` or ``{root}/{name}.csv``.

    ``file_format`` is ``parquet``, ``csv`` (headers are the column names) or
    ``shop csv`` (the shop system's headers; quoted fields may hold line breaks).
    """
    if file_format == "shop csv":
        types = schemas.EXTRACTS[name]
        headers = {h: (n, types[n]) for h, n in schemas.SHOP_HEADERS[name].items()}
        return csv_scan(spark, f"{root}/{name}.csv", headers, multiline=True)
    if file_format == "csv":
        return csv_scan(spark, f"{root}/{name}.csv", {n: (n, t) for n, t in schemas.EXTRACTS[name].items()})
    df = spark.read.parquet(f"{root}/{name}.parquet")
    return conform(df, schemas.EXTRACTS[name])


def has_broken_lines(spark: SparkSession, path: str) -> bool:
    """Whether a line of the CSV may be part of a longer row.

    A line stands for itself when its quotes close and enclose whole fields.  Lines
    are read by many tasks, and the search ends soon after the first hit.
    """
    fields = F.regexp_replace("value", '"[^"]*"', "\u0001")
    open_quote = fields.contains('"')
    stray_quote = fields.rlike("[^,\u0001]\u0001|\u0001[^,\u0001]")
    blank = (F.col("value") != "") & (F.trim("value") == "")
    return not spark.read.text(path).where(open_quote | stray_quote | blank).isEmpty()


def csv_scan(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, tuple[str, T.DataType]],
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV with a header and pick columns by header name.

    ``columns`` maps each header to ``(column name, type)``.  Fields are read as
    text, so a reordered header or extra columns do not shift values; doubled
    quotes inside quoted fields are unescaped.  ``multiline`` allows line breaks
    inside quoted fields.  Only where there are any is each file read by one task;
    otherwise large files are split among tasks.
    """
    multiline = multiline and has_broken_lines(spark, path)
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .csv(path)
    )
    renamed = raw.select(*[
        F.col(f"`{h}`").alias(n) for h, (n, _) in columns.items()
        if h in raw.columns or n not in schemas.DEFAULTS
    ])
    return conform(renamed, {n: t for n, t in columns.values()})


class Extracts:
    """The raw extracts of one folder, read lazily by name, each read set up once.

    ``formats`` names the file format of extracts that are not Parquet, for example
    ``{"shop_sites": "csv"}`` (see ``read_extract``), and ``folders`` the folder of
    extracts that lie elsewhere.
    """

    def __init__(self, spark: SparkSession, root: str, formats: Mapping[str, str] | None = None,
                 folders: Mapping[str, str] | None = None):
        self.spark = spark
        self.formats = dict(formats or {})
        self.folders = dict(folders or {})
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.EXTRACTS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_extract(
                self.spark, self.folders.get(name, self.root), name, self.formats.get(name, "parquet"))
        return self._frames[name]
