"""Every combination of two tables, spread over many tasks.

Some results are by definition the product of two tables (each location
line for each pending run).  Instead of a nested-loop join with one side
broadcast to every task, the larger side is hashed into ``parts`` buckets and
the smaller side is copied once per bucket; an equi-join on the bucket then
pairs each row of one side with each row of the other exactly once.  Work
and output are spread over ``parts`` tasks and neither side has to fit in
one executor's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_pair_bucket"


def every_pair(left: DataFrame, right: DataFrame, parts: int | None = None) -> DataFrame:
    """All (left row, right row) combinations; column names must not overlap."""
    spark = left.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    left_rows, right_rows = left.count(), right.count()
    if left_rows == 0 or right_rows == 0:
        fields = left.schema.fields + right.schema.fields
        return spark.createDataFrame([], T.StructType(fields))
    big, small = (left, right) if left_rows >= right_rows else (right, left)
    buckets = max(1, min(parts, max(left_rows, right_rows)))
    hashed = big.withColumn(BUCKET, F.pmod(F.xxhash64(*big.columns), F.lit(buckets)))
    copied = small.withColumn(BUCKET, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<bigint>")))
    joined = hashed.join(copied, BUCKET).drop(BUCKET)
    return joined.select(*left.columns, *right.columns)
