"""Readings of a stream matched with a stored table of limits that may change meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.batch_output import read_batches, write_batch
from tidemark.streaming.event_time import finish


def store_limits(limits: DataFrame, path: str, version: int) -> None:
    """Store ``sensor_id, low, high`` as a new version, which replaces lower ones for readers."""
    write_batch(limits.select("sensor_id", "low", "high"), path, version)


def read_limits(spark: SparkSession, path: str) -> DataFrame:
    """The limits of the newest version."""
    newest = spark.read.parquet(f"{path}.committed").agg(F.max("batch")).first()[0]
    return read_batches(spark, path).filter(F.col("batch") == newest).drop("batch")


def alert_outside_limits(readings: DataFrame, limits: str, out_dir: str, checkpoint: str,
                         timeout_s: float | None = None) -> StreamingQuery:
    """Write an alert for each reading below ``low`` or above ``high`` of its sensor:
    ``seq, sensor_id, temperature, low, high``.

    Every micro-batch reads the limits anew, so a new version counts from the next batch on.
    Readings without temperature and sensors without limits never alert.  Read the
    alerts with :func:`tidemark.streaming.batch_output.read_batches`.
    """

    def match(batch: DataFrame, batch_id: int) -> None:
        t = F.col("temperature")
        alerts = (batch.filter(t.isNotNull() & ~F.isnan(t))
                  .join(read_limits(batch.sparkSession, limits), "sensor_id")
                  .filter((t < F.col("low")) | (t > F.col("high"))))
        write_batch(alerts.select("seq", "sensor_id", "temperature", "low", "high"), out_dir, batch_id)

    return finish(readings.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start(), timeout_s)
