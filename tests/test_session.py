"""Shared folders and write-once batch outputs."""

import os

from pyspark.sql import functions as F

from tidemark.session import materialize, run_dir, shared_dir
from tidemark.streaming.batch_output import read_batches, write_batch


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


def test_materialize_reads_back_the_same_rows(spark):
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    back = materialize(df, "square")
    assert sorted(map(tuple, back.collect())) == [(i, i * i) for i in range(10)]


def test_replayed_batches_count_once(spark, tmp_path):
    out = str(tmp_path / "log")
    first = spark.createDataFrame([(1,), (2,)], "v int")
    write_batch(first, out, 0)
    write_batch(first, out, 0)          # the same batch run again
    write_batch(spark.createDataFrame([(3,)], "v int"), out, 1)
    rows = sorted((r.batch, r.v) for r in read_batches(spark, out).collect())
    assert rows == [(0, 1), (0, 2), (1, 3)]
    assert len(os.listdir(os.path.join(out, "batch=0"))) == 2   # nothing replaced
