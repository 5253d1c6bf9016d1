"""Write-once outputs for ``foreachBatch`` jobs.

A micro-batch may run more than once (a restart replays the last batch that
was not marked done).  Each run of a batch writes a new folder,
``<path>/batch=<id>/attempt=<unique>``, and never replaces or deletes
anything.  Once an attempt is complete, a row in ``<path>.committed`` says so;
readers keep the first committed attempt of each batch and see nothing of one
that a crash cut short.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def attempt_path(path: str, batch_id: int) -> str:
    """A new folder for one run of batch ``batch_id`` under ``path``."""
    # A letter first keeps the partition value a string.
    return f"{path}/batch={batch_id}/attempt=a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output as Parquet to a new attempt folder, then
    commit it."""
    target = attempt_path(path, batch_id)
    df.write.mode("errorifexists").parquet(target)
    (df.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch"),
                                     F.lit(target.rpartition("=")[2]).alias("attempt"))
     .write.mode("append").parquet(f"{path}.committed"))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches' rows, one committed attempt per batch, with ``batch``."""
    rows = spark.read.parquet(path)
    chosen = (spark.read.parquet(f"{path}.committed")
              .groupBy("batch").agg(F.min("attempt").alias("attempt")))
    return rows.join(chosen, ["batch", "attempt"], "left_semi").drop("attempt").select(
        *[c for c in rows.columns if c not in ("batch", "attempt")], "batch")
