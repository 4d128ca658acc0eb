"""retailwx: Spark jobs that measure how rain and temperature move retail sales.

The package is a set of DataFrame operators (``retailwx.operators``), raw-extract
readers and table sinks (``retailwx.sources``), shared column expressions
(``retailwx.functions``), end-to-end batch flows (``retailwx.plans``) and
Structured Streaming jobs (``retailwx.streaming``).  ``retailwx.jobs`` exposes
every job as a function of ``(spark, root)`` where ``root`` is a folder of raw
extracts stored as Parquet.
"""

__version__ = "0.1.0"
