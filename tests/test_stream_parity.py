"""Streaming forms of the keyed running operators give the batch result when
the input arrives in several micro-batches (seq rising between batches)."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tidemark.operators import aggregates, alerts, windows
from tidemark.streaming import ingest


def _data_dir(data_root):
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root), "odd")


def _landing(spark, tmp_path, data_dir, table, cols, chunks=4):
    stage, land = str(tmp_path / f"stage_{table}"), str(tmp_path / f"land_{table}")
    (spark.read.parquet(f"{data_dir}/{table}.parquet").select(*cols)
     .repartitionByRange(chunks, "seq").sortWithinPartitions("seq").write.parquet(stage))
    os.makedirs(land)
    now = time.time() - 1000
    for i, f in enumerate(sorted(f for f in os.listdir(stage) if f.endswith(".parquet"))):
        dst = os.path.join(land, f"{i:04d}.parquet")
        os.rename(os.path.join(stage, f), dst)
        os.utime(dst, (now + i, now + i))
    return land


def _same(spark, tmp_path, name, stream, batch):
    table = str(tmp_path / f"out_{name}")
    ingest.run_to_table(stream, table, str(tmp_path / f"ck_{name}"))
    got = sorted(map(tuple, spark.read.parquet(table).collect()), key=repr)
    want = sorted(map(tuple, batch.collect()), key=repr)
    assert got == want


@pytest.fixture
def weights(spark, tmp_path, data_root):
    d = _data_dir(data_root)
    land = _landing(spark, tmp_path, d, "word_weights", ["seq", "word", "frequency"])
    stream = spark.readStream.schema("seq long, word string, frequency long") \
        .option("maxFilesPerTrigger", 1).parquet(land)
    return stream, spark.read.parquet(f"{d}/word_weights.parquet").select("seq", "word", "frequency")


@pytest.fixture
def readings(spark, tmp_path, data_root):
    d = _data_dir(data_root)
    land = _landing(spark, tmp_path, d, "sensor_readings", ["seq", "sensor_id", "temperature"])
    stream = spark.readStream.schema("seq long, sensor_id string, temperature double") \
        .option("maxFilesPerTrigger", 1).parquet(land)
    return stream, spark.read.parquet(f"{d}/sensor_readings.parquet") \
        .select("seq", "sensor_id", "temperature")


def test_running_sum_and_changelog(spark, tmp_path, weights):
    stream, batch = weights
    _same(spark, tmp_path, "sum",
          aggregates.running_total(stream, "word", "seq", "frequency", "total"),
          aggregates.running_total(batch, "word", "seq", "frequency", "total")
          .select("seq", "word", "total"))
    _same(spark, tmp_path, "log", aggregates.sum_changelog(stream, "word", "seq", "frequency"),
          aggregates.sum_changelog(batch, "word", "seq", "frequency"))


def test_running_count_max_and_jumps(spark, tmp_path, readings):
    stream, batch = readings
    _same(spark, tmp_path, "count", aggregates.running_count(stream, "sensor_id", "seq", "n"),
          aggregates.running_count(batch, "sensor_id", "seq", "n").select("seq", "sensor_id", "n"))
    _same(spark, tmp_path, "max",
          aggregates.running_max(stream, "sensor_id", "seq", "temperature", "mx"),
          aggregates.running_max(batch, "sensor_id", "seq", "temperature", "mx")
          .select("seq", "sensor_id", "mx"))
    _same(spark, tmp_path, "jump", alerts.jump_alerts(stream, "sensor_id", "seq", "temperature", 10.0),
          alerts.jump_alerts(batch, "sensor_id", "seq", "temperature", 10.0))


def test_built_in_windows_and_groups_on_streams(spark, tmp_path, data_root):
    d = _data_dir(data_root)
    land = _landing(spark, tmp_path, d, "sensor_readings",
                    ["seq", "sensor_id", "temperature", "arrived_at"])
    stream = spark.readStream.schema(
        "seq long, sensor_id string, temperature double, arrived_at timestamp") \
        .option("maxFilesPerTrigger", 1).parquet(land)
    batch = spark.read.parquet(f"{d}/sensor_readings.parquet")
    counts = {"readings": F.count(F.lit(1))}
    cases = {
        "windows": (windows.time_window(stream, ["sensor_id"], "arrived_at", "15 seconds", counts),
                    windows.time_window(batch, ["sensor_id"], "arrived_at", "15 seconds", counts)),
        "groups": (aggregates.group_count_avg(stream, "sensor_id", "temperature"),
                   aggregates.group_count_avg(batch, "sensor_id", "temperature")),
    }
    for name, (streamed, expected) in cases.items():
        query = (streamed.writeStream.outputMode("complete").format("memory")
                 .queryName(f"parity_{name}")
                 .option("checkpointLocation", str(tmp_path / f"ck_{name}"))
                 .trigger(availableNow=True).start())
        query.awaitTermination(300)
        got = sorted(map(tuple, spark.table(f"parity_{name}").collect()), key=repr)
        want = sorted(map(tuple, expected.collect()), key=repr)
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g[:-1] == w[:-1]
            assert g[-1] == w[-1] or (g[-1] != g[-1] and w[-1] != w[-1]) or \
                abs(g[-1] - w[-1]) < 1e-9


def test_running_max_by_on_streams(spark, tmp_path, data_root):
    d = _data_dir(data_root)
    cols = ["seq", "sensor_id", "reading_time", "temperature"]
    land = _landing(spark, tmp_path, d, "sensor_readings", cols)
    stream = spark.readStream.schema(
        "seq long, sensor_id string, reading_time long, temperature double") \
        .option("maxFilesPerTrigger", 1).parquet(land)
    batch = spark.read.parquet(f"{d}/sensor_readings.parquet").select(*cols)
    expected = aggregates.running_max_by(batch, "sensor_id", "seq", "temperature",
                                         ["reading_time"], span=8)
    _same(spark, tmp_path, "max_by",
          aggregates.running_max_by(stream, "sensor_id", "seq", "temperature", ["reading_time"]),
          expected.select("seq", "sensor_id", "max_seq", "max_reading_time", "max_temperature"))


def test_delayed_notices_on_streams(spark, tmp_path, data_root):
    d = _data_dir(data_root)
    cols = ["seq", "sensor_id", "reading_time"]
    land = _landing(spark, tmp_path, d, "sensor_readings", cols)
    stream = spark.readStream.schema("seq long, sensor_id string, reading_time long") \
        .option("maxFilesPerTrigger", 1).parquet(land)
    batch = spark.read.parquet(f"{d}/sensor_readings.parquet").select(*cols)
    _same(spark, tmp_path, "notices",
          alerts.delayed_notices(stream, "sensor_id", "seq", "reading_time", 5, "1000 days"),
          alerts.delayed_notices(batch, "sensor_id", "seq", "reading_time", 5))


def test_rising_alerts_on_streams(spark, tmp_path, data_root):
    d = _data_dir(data_root)
    cols = ["seq", "sensor_id", "temperature", "arrived_at"]
    land = _landing(spark, tmp_path, d, "sensor_readings", cols)
    stream = spark.readStream.schema(
        "seq long, sensor_id string, temperature double, arrived_at timestamp") \
        .option("maxFilesPerTrigger", 1).parquet(land)
    batch = spark.read.parquet(f"{d}/sensor_readings.parquet").select(*cols)
    table = str(tmp_path / "out_rise")
    ingest.run_to_table(alerts.rising_alerts(stream, "sensor_id", "seq", "temperature",
                                             "arrived_at", 10, disorder="0 seconds"),
                        table, str(tmp_path / "ck_rise"))
    got = sorted(map(tuple, spark.read.parquet(table).collect()), key=repr)
    # Timers due after the last arrival fire only at the end of a bounded
    # input, which a stream never reaches.
    last = batch.agg(F.max("arrived_at")).first()[0]
    want = sorted((tuple(r) for r in alerts.rising_alerts(batch, "sensor_id", "seq", "temperature",
                                                          "arrived_at", 10).collect()
                   if r.alert_time <= last), key=repr)
    assert got == want and len(want) > 0


ORDERS = "user_id long, money int, event_time long"


def _order_stream(spark, tmp_path, rounds):
    """A stream of orders that gets one list of ``rounds`` in each micro-batch."""
    land = str(tmp_path / "land")
    now = time.time() - 1000
    for i, rows in enumerate(rounds):
        stage = str(tmp_path / f"s{i}")
        spark.createDataFrame(rows, ORDERS).coalesce(1).write.parquet(stage)
        f = [x for x in os.listdir(stage) if x.endswith(".parquet")][0]
        os.makedirs(land, exist_ok=True)
        os.rename(os.path.join(stage, f), os.path.join(land, f"{i}.parquet"))
        os.utime(os.path.join(land, f"{i}.parquet"), (now + i, now + i))
    return spark.readStream.schema(ORDERS).option("maxFilesPerTrigger", 1).parquet(land)


def test_time_windows_finish_on_streams(spark, tmp_path):
    # The order at 1 s comes after one at 11 s, within the stated disorder.
    rounds = [[(1, 1, 0), (1, 2, 4_000)], [(1, 3, 11_000), (2, 4, 1_000)], [(1, 5, 60_000)]]

    def sums(orders):
        timed = orders.withColumn("at", F.timestamp_millis("event_time"))
        return windows.time_window(timed, ["user_id"], "at", "10 seconds",
                                   {"money": F.sum("money")}, disorder="15 seconds")

    batch = sums(spark.createDataFrame(sum(rounds, []), ORDERS))
    # The last watermark is 45 s; the window of the order at 60 s is still open.
    _same(spark, tmp_path, "sums", sums(_order_stream(spark, tmp_path, rounds)),
          batch.filter(F.unix_seconds("window_end") <= 45))


def test_sessions_on_streams(spark, tmp_path):
    stream = _order_stream(spark, tmp_path, [
        [(1, 1, 0), (1, 2, 5_000), (2, 3, 1_000)], [(1, 4, 30_000), (2, 5, 12_000), (1, 6, 40_000)],
        [(1, 7, 100_000), (2, 8, 100_000)]])
    aggs = {"orders": F.count(F.lit(1)), "money": F.sum(F.col("money").cast("long"))}
    with pytest.raises(ValueError, match="disorder"):
        windows.sessions(stream, ["user_id"], F.col("event_time"), 10_000, aggs)
    streamed = windows.sessions(stream, ["user_id"], F.col("event_time"), 10_000, aggs,
                                disorder="0 seconds")
    table = str(tmp_path / "out")
    ingest.run_to_table(streamed, table, str(tmp_path / "ck"))
    got = sorted((r.user_id, int(r.session_start.timestamp()), int(r.session_end.timestamp()),
                  r.orders, r.money) for r in spark.read.parquet(table).collect())
    # Sessions ending before the final watermark (100 s) are closed and emitted.
    assert got == [(1, 0, 15, 2, 3), (1, 30, 50, 2, 10), (2, 1, 11, 1, 3), (2, 12, 22, 1, 5)]
