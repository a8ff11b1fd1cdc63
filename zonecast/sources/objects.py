"""Paths in the file system that Spark uses: their full names, whether they exist, and what a pattern matches."""

from __future__ import annotations

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; storage errors are raised."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def list_folder(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """(path, size) of every file or folder that matches a pattern."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(pattern)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target)
    return [(status.getPath().toString(), status.getLen()) for status in found or []]
