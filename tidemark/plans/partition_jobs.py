"""How rows are spread over partitions: a profile of the input layout and of
round-robin redistribution, used to spot and repair skew before keyed work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import routing
from tidemark.tables import read_table


def rebalance_profile(spark: SparkSession, data_dir: str,
                      partitions: int | None = None) -> DataFrame:
    """Rows per partition of the timed orders as read and after round-robin
    redistribution into ``partitions`` partitions, by default as many as tasks can run at once."""
    partitions = partitions or spark.sparkContext.defaultParallelism
    orders = read_table(spark, data_dir, "timed_orders").select("seq")
    return routing.partition_profile(orders, partitions)
