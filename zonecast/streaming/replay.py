"""Replaying a stored log as a file stream, and running a query to the end.

``replay_in_order`` appends a table to a folder range by range of an ordering
column.  The tasks that read the table write the files of a range, and each
range is written after the previous one, so a file stream source reads the
ranges in order (it orders files by modification time).  It is how a
historical log is fed to a streaming job for a backfill, or split in two to
check that a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def order_boundaries(df: DataFrame, order_col: str, parts: int) -> list[int]:
    """Approximate quantiles of the ordering column (as epoch microseconds)."""
    micros = df.select(F.unix_micros(F.col(order_col)).cast("double").alias("_o"))
    qs = [i / parts for i in range(1, parts)]
    return [int(v) for v in micros.stat.approxQuantile("_o", qs, 0.001)]


def replay_in_order(
    df: DataFrame, order_col: str, folder: str, bounds: list[int], first: int = 0, last: int | None = None
) -> None:
    """Append ordered ranges ``first``..``last`` (exclusive) to ``folder``.

    ``bounds`` are the inner range edges from ``order_boundaries``.
    """
    edges = [None, *bounds, None]
    last = len(edges) - 1 if last is None else last
    o = F.unix_micros(F.col(order_col))
    for i in range(first, last):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (o > lo)
        if hi is not None:
            cond = cond & (o <= hi)
        if i == 0:
            cond = cond | F.col(order_col).isNull()
        df.where(cond).write.mode("append").parquet(folder)


def read_file_stream(spark: SparkSession, folder: str, schema, files: int = 1) -> DataFrame:
    """A stream over the files of ``folder``, so many per micro-batch, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
