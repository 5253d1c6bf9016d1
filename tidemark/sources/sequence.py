"""Integer ranges as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sequence_scan(spark: SparkSession, first: int, last: int, partitions: int) -> DataFrame:
    """``id`` from ``first`` to ``last``, both included, generated in parallel
    over ``partitions`` partitions (no data is read or shipped)."""
    return spark.range(first, last + 1, 1, partitions)
