"""Database tables over JDBC: periodic snapshots and appends.

A snapshot read is split into ``num_partitions`` range queries on a numeric
column so a large table is read in parallel.  Appends go through Spark's JDBC
writer, one connection per partition, leaving generated columns (such as an
auto-increment id) to the database.  Appends are at-least-once: a retried
task may insert its rows again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_snapshot(spark: SparkSession, url: str, table: str, properties: dict,
                  columns: list[str], partition_column: str | None = None,
                  lower: int | None = None, upper: int | None = None,
                  num_partitions: int = 1) -> DataFrame:
    """The table's current rows, selected columns only."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column and num_partitions > 1:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    return reader.load().select(*columns)


def poll_snapshots(spark: SparkSession, url: str, table: str, properties: dict,
                   columns: list[str], out_path: str, polls: int, period_s: float,
                   **partitioning) -> None:
    """Read the whole table every ``period_s`` seconds, ``polls`` times, and
    append each snapshot to ``out_path`` tagged with ``snapshot_id`` (1..k).

    Each snapshot is written once, to a new folder under
    ``snapshot_id=<n>``; nothing already there is replaced.
    """
    for n in range(1, polls + 1):
        started = time.monotonic()
        snap = read_snapshot(spark, url, table, properties, columns, **partitioning)
        snap.write.mode("errorifexists").parquet(
            f"{out_path}/snapshot_id={n}/attempt=a{time.time_ns():020d}")
        if n < polls:
            time.sleep(max(0.0, period_s - (time.monotonic() - started)))


def append_rows(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Insert the rows into an existing table; columns missing from ``df``
    (such as a generated id) take the database's defaults."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.mode("append").save()
