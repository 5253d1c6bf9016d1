"""Landing-folder ingest that survives stops and restarts.

Spark's file source records which files each micro-batch took in the query's
checkpoint, and the file sink commits each batch's files in its own
``_spark_metadata`` log.  Restarting with the same checkpoint therefore picks
up exactly the files not yet committed: nothing is lost and nothing is
written twice, however often the job is stopped.  ``availableNow`` runs take
everything present in bounded batches and then stop, which suits jobs started
on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.sources.text import read_line_stream
from tidemark.streaming.batch_output import read_batches, write_batch


def landing_stream(spark: SparkSession, landing: str, schema: StructType | str,
                   max_files_per_trigger: int, fmt: str = "parquet") -> DataFrame:
    """New files of a landing folder as an unbounded stream with a fixed schema."""
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .load(landing))


def run_to_table(stream: DataFrame, table_path: str, checkpoint: str,
                 timeout_s: float | None = None) -> StreamingQuery:
    """Append the stream to a Parquet table until the input present now is
    consumed (``availableNow``), however long that takes, then stop.  If
    ``timeout_s`` is given and passes first, the stream is stopped with an error.  Rerunning with the same
    checkpoint continues where the last run stopped."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", table_path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"ingest into {table_path} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_files(spark: SparkSession, landing: str, schema: StructType | str, table_path: str,
                 checkpoint: str, max_files_per_trigger: int = 8) -> StreamingQuery:
    """Ingest the landing folder's new files into a Parquet table, resuming
    from the checkpoint."""
    stream = landing_stream(spark, landing, schema, max_files_per_trigger)
    return run_to_table(stream, table_path, checkpoint)


def ingest_lines(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                 max_files_per_trigger: int = 2) -> StreamingQuery:
    """Ingest the lines of new text files (plain or gzip) into a Parquet table
    of ``file_name, line``, each file exactly once across restarts."""
    return run_to_table(read_line_stream(spark, landing, max_files_per_trigger),
                        table_path, checkpoint)


def read_table_back(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of a table written by the file sink."""
    return spark.read.parquet(table_path)


def count_records(spark: SparkSession, stream: DataFrame, out_path: str, checkpoint: str,
                  timeout_s: float | None = None) -> StreamingQuery:
    """Keep an unkeyed count of the records seen on a stream.

    The running total lives in the streaming aggregation's state, saved in
    the checkpoint with each batch, so a restart resumes it without loss or
    double counting.  Each batch's total is written once per attempt under
    ``batch=<id>``; :func:`latest_count` reads the newest batch.
    """
    totals = stream.groupBy().agg(F.count(F.lit(1)).alias("records"))

    def write_total(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    query = (totals.writeStream.outputMode("complete").foreachBatch(write_total)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"count did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return query


def latest_count(spark: SparkSession, out_path: str) -> DataFrame:
    """The total written by the newest batch."""
    totals = read_batches(spark, out_path)
    return totals.orderBy(F.col("batch").desc()).limit(1).select("records")
