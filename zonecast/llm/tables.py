"""Work tables in the cluster's shared folder.

A table that several later steps read is written once as Parquet and read
back.  That cuts the lineage, keeps only the columns a reader asks for in
memory and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.session import work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder below ``spark.checkpoint.dir`` and read back."""
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
