"""Sensors that fall silent on a stream, and when they come back.

The clock is the latest arrival of any sensor.  Each micro-batch alerts for the sensors whose
last arrival now lies ``silence`` or more behind it, and completes the alerts of those that came back.
Two arrivals in one span of that length cannot have a silence between them, so a batch is first
reduced to the first and last arrival of each sensor and span; a busy sensor costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.batch_output import read_batches, write_batch
from tidemark.streaming.event_time import finish

#: Every so many batches the last arrivals of all sensors are written, otherwise those that changed.
FULL_EVERY = 16


def _last_arrivals(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Each sensor's last arrival before batch ``batch_id``."""
    if batch_id == 0:
        return spark.createDataFrame([], "sensor_id string, last timestamp")
    full = (batch_id - 1) // FULL_EVERY * FULL_EVERY
    return (read_batches(spark, path).filter(F.col("batch").between(full, batch_id - 1))
            .groupBy("sensor_id").agg(F.max("last").alias("last")))


def alert_silent_sensors(readings: DataFrame, out_dir: str, checkpoint: str, silence_s: int = 10,
                         timeout_s: float | None = None) -> StreamingQuery:
    """Write a row when a sensor has sent nothing for ``silence_s`` seconds, and another when it
    comes back; :func:`read_silences` brings them together.

    ``readings`` has ``sensor_id`` and ``arrived_at`` and comes in order of arrival, in batches of any
    size; repeated rows change nothing.  ``silence_s`` must stay the same between runs.
    """
    silence_us = silence_s * 1_000_000
    seen = f"{out_dir}.arrivals"

    def silent(since: str, until: Column) -> Column:
        return F.unix_micros(until) - F.unix_micros(since) >= silence_us

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _last_arrivals(spark, seen, batch_id)
        span = F.expr(f"unix_micros(arrived_at) div {silence_us}")
        spans = batch.groupBy("sensor_id", span.alias("span")).agg(
            F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")).drop("span").persist()
        try:
            arrivals = spans.withColumn("is_new", F.lit(True)).unionByName(
                before.select("sensor_id", F.col("last").alias("first"), "last", F.lit(False).alias("is_new")))
            old_clock = before.agg(F.max("last")).first()[0]
            clock = arrivals.agg(F.max("last")).first()[0]

            in_order = Window.partitionBy("sensor_id").orderBy("first", "last")
            gaps = arrivals.select("sensor_id", F.lag("last").over(in_order).alias("silent_since"),
                                   F.col("first").alias("back_at"))
            latest = arrivals.groupBy("sensor_id").agg(F.max("last").alias("silent_since"),
                                                       F.bool_or("is_new").alias("is_new"))
            known = ~F.col("is_new") & silent("silent_since", F.lit(old_clock))
            still = latest.filter(silent("silent_since", F.lit(clock)) & ~F.coalesce(known, F.lit(False)))
            write_batch(gaps.filter(silent("silent_since", F.col("back_at"))).unionByName(
                still.select("sensor_id", "silent_since", F.lit(None).cast("timestamp").alias("back_at"))),
                out_dir, batch_id)
            changed = latest if batch_id % FULL_EVERY == 0 else latest.filter("is_new")
            write_batch(changed.select("sensor_id", F.col("silent_since").alias("last")), seen, batch_id)
        finally:
            spans.unpersist()

    return finish(readings.select("sensor_id", "arrived_at").writeStream.foreachBatch(watch)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(), timeout_s)


def read_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each silence: ``sensor_id, silent_since, back_at``, which is null while it lasts."""
    return read_batches(spark, out_dir).groupBy("sensor_id", "silent_since").agg(
        F.max("back_at").alias("back_at"))
