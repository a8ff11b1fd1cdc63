"""Landing responses continuously while the HTTP exchange log is read as a stream.

Each micro-batch turns its successful attempts into landings (one per run
and city, ``zonecast.operators.ingest``), compares them with what earlier
batches already landed at the same keys, and writes only the landings that
win (later run, then later line in list order) as object files.  The
manifest of landed objects is written per batch (``batch_id=<n>``), so a
re-executed batch rewrites its own part; the final state is the winner per
key over the manifest, identical to catching up on the whole log at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonecast.operators import ingest as I
from zonecast.sinks.objects import write_objects
from zonecast.sources.objects import path_exists


def manifest_path(root: str) -> str:
    return f"{root}/_manifest"


def _existing_manifest(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, manifest_path(root)):
        return None
    return spark.read.parquet(manifest_path(root)).where(F.col("batch_id") < batch_id)


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, locations: DataFrame, runs: DataFrame, root: str) -> None:
    """Land the winning objects of one micro-batch of the exchange log."""
    # One winner per key, so that two runs of a slot never write the same file in one batch.
    candidates = I.latest_landing(I.landings(batch, locations, runs))
    order = F.struct(*I.LANDING_ORDER)
    previous = _existing_manifest(spark, root, batch_id)
    if previous is not None:
        best = previous.groupBy("object_key").agg(F.max(F.struct(*I.LANDING_ORDER)).alias("_best"))
        candidates = candidates.join(best, "object_key", "left").where(F.col("_best").isNull() | (order > F.col("_best")))
        candidates = candidates.drop("_best")
    fixed = candidates.checkpoint()
    write_objects(fixed, root).count()
    fixed.drop("body").write.mode("overwrite").parquet(f"{manifest_path(root)}/batch_id={batch_id}")


def stream_landings(
    spark: SparkSession, stream: DataFrame, locations: DataFrame, runs: DataFrame, root: str, checkpoint: str
) -> StreamingQuery:
    """Start the landing stream over a stream of exchange-log rows."""

    def each(batch: DataFrame, batch_id: int) -> None:
        land_batch(spark, batch, batch_id, locations, runs, root)

    return (
        stream.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def landed_objects(spark: SparkSession, root: str) -> DataFrame:
    """The surviving landing of every key written so far."""
    return I.latest_landing(spark.read.parquet(manifest_path(root)).drop("batch_id"))
