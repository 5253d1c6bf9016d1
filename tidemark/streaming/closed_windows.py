"""Windows of a stream whose results are written once, when no more rows can change them.

A window closes when the watermark passes its end.  At the end of the input the watermark
still stands behind the last rows, so their windows would stay open.  Jobs here therefore read
a second, usually empty stream beside their input: :func:`end_input` puts a row with a time far ahead
into it, and the next run closes everything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.streaming.batch_output import write_batch
from tidemark.streaming.event_time import finish

FAR_AHEAD = "timestamp '9999-01-01 00:00:00'"


def start_input(spark: SparkSession, ending: str) -> None:
    """Make the folder ``ending``, which later tells the job that its input has ended."""
    spark.range(0).select(F.lit(None).cast("timestamp").alias("ended")).write.parquet(ending)


def end_input(spark: SparkSession, ending: str) -> None:
    """Tell the job that no more rows will come; its next run closes all windows."""
    spark.range(1).select(F.expr(FAR_AHEAD).alias("ended")).write.mode("append").parquet(ending)


def closable(rows: DataFrame, time: str, ending: str, delay: str) -> DataFrame:
    """``rows`` with a watermark ``delay`` behind the latest ``time``, which also passes
    all windows after :func:`end_input`."""
    end = rows.sparkSession.readStream.schema("ended timestamp").parquet(ending)
    return rows.unionByName(end.select(F.col("ended").alias(time)), allowMissingColumns=True) \
        .withWatermark(time, delay)


def order_stats(orders: DataFrame, ending: str, window: str = "5 seconds", delay: str = "2 seconds") -> DataFrame:
    """Number of orders, largest and smallest money of each user and closed event-time window."""
    timed = orders.select("user_id", "money", F.timestamp_millis("event_time").alias("time"))
    return (closable(timed, "time", ending, delay).groupBy("user_id", F.window("time", window).alias("w"))
            .agg(F.count("*").alias("order_count"), F.max("money").alias("max_money"),
                 F.min("money").alias("min_money"))
            .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "order_count", "max_money", "min_money"))


def busiest_signals(lines: DataFrame, ending: str, out_dir: str, checkpoint: str, places: int = 3,
                    window: str = "5 minutes", delay: str = "0 seconds") -> StreamingQuery:
    """Write the signals with most vehicles of each closed window; ``lines`` has ``signal_id``,
    ``vehicles`` and ``arrived_at``.  Equal signals share a place."""
    sums = (closable(lines, "arrived_at", ending, delay)
            .groupBy(F.window("arrived_at", window).alias("w"), "signal_id")
            .agg(F.sum(F.col("vehicles").cast("long")).alias("vehicles")))

    def rank(closed: DataFrame, batch_id: int) -> None:
        # All signals of a window close in the same batch.
        place = F.rank().over(Window.partitionBy("w").orderBy(F.desc("vehicles")))
        write_batch(closed.withColumn("place", place).filter(F.col("place") <= places).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "place",
            "signal_id", "vehicles"), out_dir, batch_id)

    return finish(sums.writeStream.outputMode("append").foreachBatch(rank)
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def window_apply(rows: DataFrame, key: str, time: str, window: str, function: Callable[[list[Row]], tuple],
                 result: str, ending: str, delay: str = "1 second") -> DataFrame:
    """``function`` over all rows of each key's window, once it has closed.

    The function gets the rows' other columns in any order and returns one value for each
    column of the schema ``result``.  Output: ``key``, ``window_end`` and these.  The rows of one
    key and window are held in memory when it closes.  Rows must have a ``time``, and those of
    windows that closed in earlier batches are dropped.

    Spark gathers the rows in its own state, so that Python runs once for each closed window
    and not for each key and batch.
    """
    others = F.struct(*[c for c in rows.columns if c not in (key, time)])
    closed = (closable(rows, time, ending, delay)
              .filter(F.col(time) < F.expr(FAR_AHEAD))  # the row that ends the input belongs to no key
              .groupBy(key, F.window(time, window).alias("w")).agg(F.collect_list(others).alias("rows")))
    apply = F.udf(function, StructType.fromDDL(result), useArrow=True)
    return closed.select(key, F.col("w.end").alias("window_end"), apply("rows").alias("found")) \
        .select(key, "window_end", "found.*")
