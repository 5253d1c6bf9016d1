"""Streaming event-time window jobs.

Two forms:

* :func:`late_window_job` gives the exact lateness rules of
  :mod:`tidemark.operators.lateness` on a stream.  Each micro-batch is
  classified with the batch operators, carrying the largest event time of
  earlier batches forward (so the watermark a row meets does not depend on
  how the stream is cut, as long as ``seq`` rises from batch to batch).
  Window results are upserted into a results table keyed by user and window,
  and too-late orders go unchanged to a side output.
* :func:`stream_window_sums` uses Spark's own watermark, which moves only
  between micro-batches.  It drops no row that the exact rules keep, so each
  result lies between the window's on-time sum and the sum of all its rows.

Both write every output once per batch attempt
(:mod:`tidemark.streaming.batch_output`); readers keep one committed attempt per
batch, so a batch replayed after a failure is not counted twice.
"""

from __future__ import annotations

import math
import time
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import lateness
from tidemark.operators.windows import epoch_ms_window
from tidemark.session import materialize
from tidemark.streaming import live_alerts
from tidemark.streaming.batch_output import read_batches, write_batch


def finish(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Wait until the stream has ended, and raise its error if it failed."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def _prior_max(spark: SparkSession, path: str, batch_id: int) -> int | None:
    """Largest event time of all batches before ``batch_id``: the cumulative
    mark the previous batch wrote (one row)."""
    if batch_id == 0:
        return None
    marks, latest = (read_batches(spark, path).filter(F.col("batch") == batch_id - 1)
                     .agg(F.count(F.lit(1)), F.max("max_event_time")).first())
    if not marks:
        raise RuntimeError(f"the watermark of batch {batch_id - 1} is missing under {path}")
    return latest


def late_window_job(spark: SparkSession, orders: DataFrame, out_dir: str, checkpoint: str,
                    key: str = "user_id", seq: str = "seq", event_time: str = "event_time",
                    value: str = "money", window_ms: int = 5_000, delay_ms: int = 3_000,
                    lateness_ms: int = 3_000, span: int = lateness.ARRIVAL_SPAN,
                    audit_columns: list[str] | None = None,
                    timeout_s: float | None = None) -> StreamingQuery:
    """Windowed sums with disorder and allowed lateness over a stream.

    Outputs under ``out_dir``: ``results`` (per batch, the change of each
    touched window: money, non-null count and firings), ``late`` (too-late
    rows, unchanged) and ``marks`` (the largest event time up to each batch).
    With ``audit_columns``, ``audit`` holds each row's ``audit_columns`` with
    the watermark it met, ``max_before`` and ``behind_ms`` (read with
    :func:`read_audit`).  Read the results table with
    :func:`read_window_results`.
    """
    columns = orders.columns

    def process(batch: DataFrame, batch_id: int) -> None:
        prior = _prior_max(spark, f"{out_dir}/marks", batch_id)
        c = lateness.classify(batch, seq, event_time, window_ms, delay_ms, lateness_ms,
                              span, prior)
        # Written once to the shared folder: the classification feeds several
        # outputs, which then read it as pruned, columnar Parquet.
        c = materialize(c, "late_window_batch")
        write_batch(c.filter(F.col("lateness") == lateness.TOO_LATE).select(*columns),
                    f"{out_dir}/late", batch_id)
        v = F.col(value).cast("long")
        accepted = c.filter(F.col("lateness") != lateness.TOO_LATE)
        write_batch(accepted.groupBy(key, "window_start_ms", "window_end_ms")
                    .agg(F.sum(v).alias("money"), F.count(v).alias("valued"),
                         F.max(F.when(F.col("lateness") == lateness.ON_TIME, 1).otherwise(0))
                         .alias("fired"),
                         F.count(F.when(F.col("lateness") == lateness.LATE, 1))
                         .alias("late_firings")),
                    f"{out_dir}/results", batch_id)
        if audit_columns:
            max_before = F.col("watermark") + F.lit(delay_ms)
            write_batch(c.select(*audit_columns, max_before.alias("max_before"), "watermark",
                                 (max_before - F.col(event_time)).alias("behind_ms")),
                        f"{out_dir}/audit", batch_id)
        mark = F.max(event_time) if prior is None else F.greatest(F.max(event_time), F.lit(prior))
        write_batch(batch.agg(mark.cast("long").alias("max_event_time")),
                    f"{out_dir}/marks", batch_id)

    query = (orders.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return finish(query, timeout_s)


_WINDOW_KEYS = ["window_start_ms", "window_end_ms"]


def _folded_results(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """Per key and window, the summed deltas: the latest compacted snapshot
    plus the batches written after it."""
    log = read_batches(spark, f"{out_dir}/results")
    upto = -1
    try:
        snapshots = read_batches(spark, f"{out_dir}/snapshots")
        upto = snapshots.agg(F.max("batch")).first()[0]
        parts = snapshots.filter(F.col("batch") == upto).drop("batch") \
            .unionByName(log.filter(F.col("batch") > upto).drop("batch"))
    except AnalysisException:  # nothing compacted yet
        parts = log.drop("batch")
    return (parts.groupBy(key, *_WINDOW_KEYS)
            .agg(F.sum("money").alias("money"), F.sum("valued").alias("valued"),
                 F.max("fired").alias("fired"), F.sum("late_firings").alias("late_firings")))


def compact_window_results(spark: SparkSession, out_dir: str, key: str = "user_id") -> int:
    """Fold every batch written so far into one snapshot, written once as a
    new version (nothing is replaced), so readers sum a bounded number of
    rows per window.  Returns the last batch the snapshot covers."""
    last = read_batches(spark, f"{out_dir}/results").agg(F.max("batch")).first()[0]
    folded = _folded_results(spark, out_dir, key)
    write_batch(folded, f"{out_dir}/snapshots", last)
    return last


def read_window_results(spark: SparkSession, out_dir: str, key: str = "user_id") -> DataFrame:
    """The results table: one row per key and window with on-time or late
    rows, as updated by every firing so far: ``money`` and ``firings``."""
    folded = _folded_results(spark, out_dir, key)
    return folded.select(key, F.timestamp_millis("window_start_ms").alias("window_start"),
                         F.timestamp_millis("window_end_ms").alias("window_end"),
                         F.when(F.col("valued") > 0, F.col("money")).alias("money"),
                         (F.col("fired") + F.col("late_firings")).cast("long").alias("firings"))


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each row with the watermark it met on arrival (see ``audit_columns``)."""
    return read_batches(spark, f"{out_dir}/audit").drop("batch")


def read_late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The too-late rows of every batch, unchanged."""
    return read_batches(spark, f"{out_dir}/late").drop("batch")


def reconcile_late_rows(spark: SparkSession, out_dir: str, totals: str, key: str = "user_id",
                        event_time: str = "event_time", value: str = "money",
                        window_ms: int = 5_000) -> DataFrame:
    """Merge the too-late rows of a :func:`late_window_job` back into its sums.

    The complete sums are written to the new folder ``totals`` and returned: for each key and
    window ``live_money`` (what the job counted), ``late_orders`` (rows it set aside) and ``money``
    (both together), which no longer depends on the order of arrival.
    """
    live = _folded_results(spark, out_dir, key).select(
        key, "window_start_ms", F.when(F.col("valued") > 0, F.col("money")).alias("live"),
        F.lit(None).cast("long").alias("late"), F.lit(0).alias("is_late"))
    start = epoch_ms_window(F.col(event_time), window_ms)
    late = read_late_rows(spark, out_dir).select(
        key, start.alias("window_start_ms"), F.lit(None).cast("long").alias("live"),
        F.col(value).cast("long").alias("late"), F.lit(1).alias("is_late"))
    live_sum, late_sum = F.sum("live"), F.sum("late")
    money = F.when(live_sum.isNotNull() | late_sum.isNotNull(),
                   F.coalesce(live_sum, F.lit(0)) + F.coalesce(late_sum, F.lit(0)))
    (live.unionByName(late).groupBy(key, "window_start_ms")
     .agg(live_sum.alias("live_money"), F.sum("is_late").alias("late_orders"), money.alias("money"))
     .select(key, F.timestamp_millis("window_start_ms").alias("window_start"),
             F.timestamp_millis(F.col("window_start_ms") + window_ms).alias("window_end"),
             "live_money", "late_orders", "money")
     .write.mode("errorifexists").parquet(totals))
    return spark.read.parquet(totals)


def stream_window_sums(spark: SparkSession, orders: DataFrame, out_dir: str, checkpoint: str,
                       key: str = "user_id", event_time: str = "event_time",
                       value: str = "money", window: str = "5 seconds",
                       delay: str = "3 seconds", timeout_s: float | None = None) -> StreamingQuery:
    """Window sums per key with Spark's watermark, in update mode: every
    micro-batch writes the new value of each window it changed."""
    sums = (orders.withColumn("_event_ts", F.timestamp_millis(F.col(event_time)))
            .withWatermark("_event_ts", delay)
            .groupBy(key, F.window("_event_ts", window).alias("w"))
            .agg(F.sum(F.col(value).cast("long")).alias(value))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), value))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)

    query = (sums.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return finish(query, timeout_s)


def read_latest_updates(spark: SparkSession, out_dir: str, keys: list[str],
                        values: list[str]) -> DataFrame:
    """Latest written value per key from an update log: the newest compacted
    snapshot (see :func:`compact_updates`) plus the updates written after it."""
    log = read_batches(spark, f"{out_dir}/updates")
    try:
        snapshots = read_batches(spark, f"{out_dir}/latest")
        upto = snapshots.agg(F.max("batch")).first()[0]
        log = snapshots.filter(F.col("batch") == upto) \
            .unionByName(log.filter(F.col("batch") > upto))
    except AnalysisException:  # nothing compacted yet
        pass
    latest = F.max_by(F.struct(*values), F.col("batch"))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*")


def compact_updates(spark: SparkSession, out_dir: str, keys: list[str],
                    values: list[str]) -> int:
    """Write the latest value of every key so far once, as a new snapshot
    (nothing is replaced), so readers need not scan the whole update log.
    Returns the last batch the snapshot covers."""
    last = read_batches(spark, f"{out_dir}/updates").agg(F.max("batch")).first()[0]
    write_batch(read_latest_updates(spark, out_dir, keys, values), f"{out_dir}/latest", last)
    return last


def wall_clock_window_counts(spark: SparkSession, readings: DataFrame, out_dir: str,
                             checkpoint: str, key: str = "sensor_id",
                             window: str = "15 seconds", timeout_s: float | None = None) -> StreamingQuery:
    """Readings per key in windows of the processing clock at the moment each
    micro-batch handles them (every row of a batch shares one time)."""
    # Every row of a batch shares one processing time, so no row is ever
    # behind the watermark; it only lets finished windows leave the state.
    counts = (readings.withColumn("_pt", F.current_timestamp())
              .withWatermark("_pt", window)
              .groupBy(key, F.window("_pt", window).alias("w"))
              .agg(F.count(F.lit(1)).alias("readings"))
              .select(key, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "readings"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)

    query = (counts.writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return finish(query, timeout_s)


def live_rising_alerts(spark: SparkSession, readings: DataFrame, out_dir: str, checkpoint: str,
                       expected_batches: int, key: str = "sensor_id", seq: str = "seq",
                       value: str = "temperature", interval_ms: int = 10_000,
                       trigger: str = "2 seconds", timeout_s: float | None = None) -> StreamingQuery:
    """Run the processing-clock rising alert over a stream until
    ``expected_batches`` batches with data have been processed and a later one has begun after
    every timer they armed was due, then stop.  Alerts are appended to
    ``out_dir`` (Parquet)."""
    alerts = live_alerts.wall_clock_rising_alerts(readings, key, seq, value, interval_ms)
    query = (alerts.writeStream.format("parquet").outputMode("append")
             .option("path", out_dir).option("checkpointLocation", checkpoint)
             .trigger(processingTime=trigger).start())
    deadline = math.inf if timeout_s is None else time.monotonic() + timeout_s
    with_data: set[int] = set()
    last_timer = None
    while query.isActive:
        if time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"{len(with_data)} of {expected_batches} batches were "
                               f"processed in {timeout_s}s")
        progress = query.lastProgress
        for p in query.recentProgress:
            if p.numInputRows > 0:
                with_data.add(p.batchId)
        if len(with_data) >= expected_batches:
            # Timers count from the time of their batch, which is over by now.
            last_timer = last_timer or time.time() + interval_ms / 1000
            begun = datetime.fromisoformat(progress.timestamp).timestamp()
            if begun > last_timer and progress.batchId > max(with_data):
                break
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
