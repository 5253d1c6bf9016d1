"""Topic streams in which each record takes effect once.

Brokers deliver a record again after a lost acknowledgement or a restart, with the same
topic, partition and offset.  Every micro-batch is therefore compared with what earlier
batches took from the same range of offsets, whether in this run or one before; usually
that is only the end of the table.  Whatever a batch writes is committed by its
number (:mod:`tidemark.streaming.batch_output`), so a batch that is repeated after a
failure replaces nothing and counts once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.session import materialize
from tidemark.sources.topics import RECORD_KEY, page_event
from tidemark.streaming.batch_output import read_batches, write_batch
from tidemark.streaming.event_time import finish

SUCCESS = "success"


def _new_records(batch: DataFrame, taken: str, batch_id: int) -> DataFrame:
    """Each record of ``batch`` once, without those that earlier batches have written to ``taken``."""
    records = batch.dropDuplicates(RECORD_KEY)
    ranges = batch.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset")).collect()
    try:
        earlier = read_batches(batch.sparkSession, taken).filter(F.col("batch") < batch_id)
    except AnalysisException:  # nothing was written yet
        return records
    # One condition for each partition of the topics; they reach the file scan.
    in_range = reduce(lambda a, b: a | b, [
        (F.col("topic") == t) & (F.col("partition") == p) & F.col("offset").between(low, high)
        for t, p, low, high in ranges], F.lit(False))
    return records.join(earlier.filter(in_range).select(*RECORD_KEY), RECORD_KEY, "left_anti")


def _take(records: DataFrame, out_dir: str, checkpoint: str, columns: list[str],
          use: Callable[[DataFrame, int], None] | None, timeout_s: float | None) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch, "topic-batch")
        new = _new_records(batch, f"{out_dir}/records", batch_id)
        if use is not None:
            new = materialize(new, "new-records")
            use(new, batch_id)
        write_batch(batch.groupBy("topic", "partition").agg(
            F.count("*").alias("deliveries"), F.max("offset").alias("last_offset")),
            f"{out_dir}/positions", batch_id)
        write_batch(new.select(*columns), f"{out_dir}/records", batch_id)

    return finish(records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start(), timeout_s)


def land_records(records: DataFrame, out_dir: str, checkpoint: str,
                 timeout_s: float | None = None) -> StreamingQuery:
    """Write each record of a topic stream once to a table under ``out_dir``, all columns
    unchanged, until the input present now is used up.  A run with the same folders goes on
    where the last one stopped.  Read the table with :func:`read_landed`."""
    return _take(records, out_dir, checkpoint, records.columns, None, timeout_s)


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed records."""
    return read_batches(spark, f"{out_dir}/records").drop("batch")


def read_positions(spark: SparkSession, out_dir: str) -> DataFrame:
    """For each ``topic`` and ``partition``: ``records`` landed, ``redelivered`` (deliveries beyond
    each record's first) and ``last_offset``."""
    records = read_landed(spark, out_dir).groupBy("topic", "partition").agg(F.count("*").alias("records"))
    return (read_batches(spark, f"{out_dir}/positions").groupBy("topic", "partition")
            .agg(F.sum("deliveries").alias("deliveries"), F.max("last_offset").alias("last_offset"))
            .join(records, ["topic", "partition"])
            .select("topic", "partition", "records", (F.col("deliveries") - F.col("records")).alias("redelivered"),
                    "last_offset"))


def report_pages(records: DataFrame, out_dir: str, checkpoint: str,
                 timeout_s: float | None = None) -> StreamingQuery:
    """Keep a report of page events under ``out_dir`` while they arrive.

    Every batch adds to the counts of its pages (:func:`read_page_report`).  Records whose value
    is not one JSON object go unchanged to :func:`read_undecodable`.
    """

    def use(new: DataFrame, batch_id: int) -> None:
        events = new.withColumn("event", page_event(F.col("value")))
        write_batch(events.filter("event is null").select(*records.columns), f"{out_dir}/undecodable", batch_id)
        write_batch(events.filter("event is not null").groupBy(F.col("event.page_id").alias("page_id")).agg(
            F.count("*").alias("events"),
            F.count_if(F.col("event.status").eqNullSafe(SUCCESS)).alias("successes")),
            f"{out_dir}/pages", batch_id)

    return _take(records, out_dir, checkpoint, RECORD_KEY, use, timeout_s)


def read_page_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """``page_id``, ``events`` and ``successes`` up to the last finished batch."""
    return read_batches(spark, f"{out_dir}/pages").groupBy("page_id").agg(
        F.sum("events").alias("events"), F.sum("successes").alias("successes"))


def read_undecodable(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records that were set aside, unchanged."""
    return read_batches(spark, f"{out_dir}/undecodable").drop("batch")
