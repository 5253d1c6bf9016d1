"""Routing rows to named outputs and merging streams.

A router adds a ``route`` column; writing with ``partitionBy("route")`` then
sends every route to its own folder in one pass over the input (a streaming
query would otherwise re-read its source once per output).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, condition: Column, when_true: str, otherwise: str) -> DataFrame:
    """Add ``route``: ``when_true`` where the condition holds, else ``otherwise``
    (a null condition takes the default route)."""
    return df.withColumn("route", F.when(condition, F.lit(when_true)).otherwise(F.lit(otherwise)))


def route_by_parity(df: DataFrame, value: str) -> DataFrame:
    """``even`` when the value is even, else ``odd`` (null goes to ``odd``)."""
    return route(df, F.col(value) % 2 == 0, "even", "odd")


def route_by_threshold(df: DataFrame, value: str, threshold: float) -> DataFrame:
    """``high`` when the value is above the threshold, else ``low``; null and
    NaN are ``low`` (Spark orders NaN above every number)."""
    v = F.col(value)
    return route(df, (v > F.lit(threshold)) & ~F.isnan(v), "high", "low")


def write_routes(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each route to its own folder, ``path/route=<name>``, as Parquet
    in one pass over the input."""
    df.write.mode(mode).partitionBy("route").parquet(path)


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """Both inputs' rows, duplicates kept; both batch or both streaming."""
    if first.isStreaming != second.isStreaming:
        raise ValueError("cannot merge a streaming and a batch input")
    return first.unionByName(second)


def connect_map(first: DataFrame, first_map: Column, second: DataFrame,
                second_map: Column, name: str = "value") -> DataFrame:
    """Merge two differently typed inputs into one column, with one mapping
    per side."""
    return first.select(first_map.alias(name)).unionByName(second.select(second_map.alias(name)))


def partition_profile(df: DataFrame, partitions: int) -> DataFrame:
    """Rows per partition as the input is laid out (``stage = 'before'``) and
    after round-robin redistribution into ``partitions`` partitions
    (``'after'``), to show skew and its repair: ``stage, partition, rows``.

    Both counts are partial aggregates per partition; only one row per
    partition is shuffled.
    """
    def profile(frame: DataFrame, stage: str) -> DataFrame:
        return (frame.select(F.spark_partition_id().alias("partition"))
                .groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(stage).alias("stage"), "partition", "rows"))

    return profile(df, "before").unionByName(profile(df.repartition(partitions), "after"))
