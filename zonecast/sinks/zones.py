"""Publishing zone tables as partitioned Parquet or JSON folders.

* ``write_snapshot``: the whole table is replaced, including dates that the
  new batch lacks (static partition overwrite).
* ``write_partitions``: only the partitions present in the batch are
  replaced; other partitions stay as they are (dynamic overwrite).

Rows are spread over tasks with a rebalance hint on the partition columns:
AQE splits a large date into several tasks instead of sending every row of
one date to one task, and coalesces small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.session import work_dir


def _balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Replace the whole table at ``path``."""
    partition_by = partition_by or []
    writer = _balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", **options: str) -> None:
    """Replace only the partitions present in ``df``."""
    writer = _balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.partitionBy(*partition_by).format(fmt).save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("append").format(fmt).save(path)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once into a new folder below the shared checkpoint folder, and read from there."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
