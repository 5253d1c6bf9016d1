"""Skewed input: one key holds a third of the rows and many keys hold a few.
The bucketed scans must give exactly what a single ordered window per key
gives, while the hot key is actually cut into many buckets."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import lateness, scan, windows


def _skewed(spark, rows=6000):
    ids = spark.range(1, rows + 1)
    key = F.when(F.col("id") % 3 == 0, F.lit("hot")) \
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
    return ids.select(F.col("id").alias("seq"), key.alias("k"),
                      F.when(F.col("id") % 11 == 0, F.lit(None))
                      .otherwise((F.col("id") * 7919) % 101 - 50).alias("v"),
                      ((F.col("id") * 37) % 5000 + F.col("id") * 1000).alias("t"))


def test_scan_matches_plain_windows_under_skew(spark):
    df = _skewed(spark)
    got = scan.running(df, ["k"], ["seq"], {
        "s": scan.Running("sum", "v"), "n": scan.Running("count"),
        "p": scan.Running("last", "v", "before")}, hot_rows=64)
    w = Window.partitionBy("k").orderBy("seq")
    want = df.select("seq", "k", "v",
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n"),
                     F.last("v", ignorenulls=True)
                     .over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("p"))
    cols = ["seq", "k", "v", "s", "n", "p"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_only_the_hot_key_is_bucketed(spark):
    df = _skewed(spark)
    hot = scan._hot_keys(df, ["k"], "seq", 64).collect()
    assert [(r._scan_hot_0, r._scan_rows) for r in hot] == [("hot", 2000)]
    assert scan._hot_keys(df, ["k"], "seq", 5000) is None


def test_stray_order_values_leave_buckets_even(spark):
    stray = spark.createDataFrame([(10**15, "hot", 1, 0), (-10**15, "hot", 1, 0)], "seq long, k string, v long, t long")
    df = _skewed(spark).unionByName(stray)
    found = scan.assign_buckets(df, ["k"], "seq", 20).filter("k = 'hot'")
    buckets = found.groupBy("_scan_bucket").agg(F.count("*").alias("n"), F.min("seq").alias("low"),
                                                F.max("seq").alias("high")).orderBy("_scan_bucket").collect()
    assert len(buckets) >= 2002 / 64 and max(b.n for b in buckets) <= 2002 / 16
    assert all(a.high < b.low for a, b in zip(buckets, buckets[1:]))


def test_rows_are_never_shuffled_by_their_key_alone(spark):
    plan = scan.running(_skewed(spark), ["k"], ["seq"], {"n": scan.Running("count")}, hot_rows=64) \
        ._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    by_key = [line for line in shuffles if "_scan_bucket" not in line]
    assert len(shuffles) == 4 and len(by_key) == 1  # that of the summaries


def test_sessions_match_plain_windows_under_skew(spark):
    df = _skewed(spark)
    got = windows.sessions(df, ["k"], F.col("t"), 2_000, {"n": F.count(F.lit(1))}, hot_rows=64)
    w = Window.partitionBy("k").orderBy("t")
    prev = df.withColumn("_p", F.lag("t").over(w))
    starts = prev.withColumn("_s", F.when(F.col("_p").isNull() | (F.col("t") - F.col("_p") > 2_000),
                                          F.col("t")))
    sid = starts.withColumn("_sid", F.max("_s").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = sid.groupBy("k", "_sid").agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("_last")) \
        .select("k", F.timestamp_millis("_sid").alias("session_start"),
                F.timestamp_millis(F.col("_last") + 2_000).alias("session_end"), "n")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watermarks_of_many_rows_are_taken_in_many_tasks(spark):
    rows = spark.range(600_000).select(F.col("id").alias("seq"), (F.col("id") * 10).alias("t"))
    marked = lateness.arrival_watermark(rows, "seq", "t", 3_000)
    in_task = marked.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"))
    assert in_task.agg(F.max("n")).first()[0] <= 300_000
    assert marked.filter("max_before is distinct from if(seq = 0, null, t - 10)").isEmpty()
