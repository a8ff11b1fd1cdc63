"""Idempotent micro-batch sinks for ``foreachBatch``.

A micro-batch may be executed again after a failure.  Each batch therefore
writes to its own folder ``batch_id=<n>`` with overwrite, so a re-executed
batch replaces its own output and nothing is published twice.  Readers
resolve the folders: ``latest_per_key`` keeps, per key, the row of the
greatest batch (for update-mode aggregates, whose rows are current values),
``read_batches`` reads all batches (for appended rows).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch_id bigint")
    return reader.parquet(path)


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    rows = read_batches(spark, path, schema)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
