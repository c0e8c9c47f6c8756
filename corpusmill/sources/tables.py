"""Reading the input tables of a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    """Upstream question-and-answer posts, one row per delivered record (``seq`` is the arrival order)."""
    return read_table(spark, root, "posts")
