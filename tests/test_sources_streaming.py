"""Sources, sinks and streaming jobs on small inputs written by the tests:
round trips, restarts from checkpoints, and refusal of updating results."""

import gzip
import os
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidemark.plans import csv_jobs
from tidemark.sources import csv_table, topics
from tidemark.streaming import event_time, ingest, word_count


def _land(path, name, lines, mtime, compress=False):
    os.makedirs(os.path.dirname(os.path.join(path, name)), exist_ok=True)
    data = "".join(line + "\n" for line in lines).encode("utf-8")
    full = os.path.join(path, name)
    with (gzip.open(full, "wb") if compress else open(full, "wb")) as f:
        f.write(data)
    os.utime(full, (mtime, mtime))


def test_line_stream_resumes_without_repeats(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    _land(landing, "f1.txt", ["a", "b"], 1)
    ingest.ingest_lines(spark, landing, table, ckpt, max_files_per_trigger=1)
    _land(landing, "f2.txt", ["c"], 2)
    _land(landing, "f3.txt.gz", ["d", ""], 3, compress=True)
    ingest.ingest_lines(spark, landing, table, ckpt, max_files_per_trigger=1)
    ingest.ingest_lines(spark, landing, table, ckpt, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in ingest.read_table_back(spark, table).collect())
    assert got == [("f1.txt", "a"), ("f1.txt", "b"), ("f2.txt", "c"),
                   ("f3.txt.gz", ""), ("f3.txt.gz", "d")]


def test_record_count_survives_restarts(spark, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "o"), str(tmp_path / "c")
    schema = "id long"
    for round_, n in enumerate([3, 4, 5]):
        path = os.path.join(landing, f"part{round_}")
        spark.range(n).coalesce(1).write.parquet(path)
        ingest.count_records(spark, ingest.landing_stream(spark, landing + "/*", schema, 1),
                             out, ckpt)
    assert ingest.latest_count(spark, out).first().records == 12


def test_stream_word_count_matches_batch_and_restarts(spark, tmp_path):
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "t"), str(tmp_path / "c")
    batches = [[(1, "a b a"), (2, "")], [(3, "b  a "), (4, "  ")], [(5, "a")]]
    now = time.time() - 100
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, "line_id long, line string").coalesce(1)
        df.write.parquet(os.path.join(str(tmp_path), f"stage{i}"))
        src = [f for f in os.listdir(os.path.join(str(tmp_path), f"stage{i}"))
               if f.endswith(".parquet")][0]
        os.makedirs(landing, exist_ok=True)
        dst = os.path.join(landing, f"{i}.parquet")
        os.rename(os.path.join(str(tmp_path), f"stage{i}", src), dst)
        os.utime(dst, (now + i, now + i))
        lines = ingest.landing_stream(spark, landing, "line_id long, line string", 1)
        ingest.run_to_table(word_count.running_word_counts(lines), table, ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    assert got == [(1, 1, "a", 1), (1, 2, "b", 1), (1, 3, "a", 2), (2, 1, "", 1),
                   (3, 1, "b", 2), (3, 2, "", 2), (3, 3, "a", 3), (5, 1, "a", 4)]


def test_csv_sink_maps_by_position_and_refuses_updates(spark, tmp_path):
    src = str(tmp_path / "csv")
    os.makedirs(src)
    open(os.path.join(src, "r.csv"), "w").write(
        "sensor_6,1,23.5\nsensor_6 ,2,1\nsensor_6,3,2.35e+01,x\nbad line\nsensor_6,4,NaN\n")
    back = csv_jobs.sensor_csv_filter_sink(spark, src, str(tmp_path / "sink"))
    assert back.columns == ["id", "temperature"]
    temps = sorted(str(r.temperature) for r in back.collect())
    assert temps == ["23.5", "23.5", "nan"]
    stream = spark.readStream.format("rate").load() \
        .groupBy((F.col("value") % 2).alias("id")).count()
    with pytest.raises(AnalysisException):
        csv_table.append_csv(stream, str(tmp_path / "s2"), csv_table.SENSOR_SINK_SCHEMA,
                             checkpoint=str(tmp_path / "ck"))


def test_sensor_csv_table_declared_schema_and_quarantine(spark, tmp_path):
    src = str(tmp_path / "csv")
    os.makedirs(src)
    open(os.path.join(src, "r.csv"), "w").write("id,timestamp,temperature\nsensor_1,5,7.5\n\n")
    table = csv_jobs.sensor_csv_table(spark, src, "sensor_view", str(tmp_path / "q"))
    assert table.schema.simpleString() == "struct<id:string,timestamp:bigint,temp:double>"
    assert [tuple(r) for r in spark.sql("SELECT * FROM sensor_view").collect()] == \
        [("sensor_1", 5, 7.5)]
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "q")).collect()) == \
        ["", "id,timestamp,temperature"]


def test_topic_decoding(spark, tmp_path):
    # Made-up topic records for the test.
    rows = [("page_events", 0, 0, '{"user_id": 1, "page_id": "7", "status": "success"}'),
            ("page_events", 0, 0, '{"user_id": 1, "page_id": "7", "status": "success"}'),
            ("page_events", 0, 1, '{"user_id": "x", "page_id": 2.5, "status": "success"}'),
            ("page_events", 1, 0, '{"user_id": 3'),
            ("page_events", 1, 1, ""),
            ("page_events", 1, 2, None),
            ("page_events", 1, 3, '{"user_id": 4, "status": "SUCCESS"}'),
            ("sensor_csv", 0, 0, "sensor_6,1,2.35e+01"),
            ("sensor_csv", 0, 1, "sensor_6,2,1e16"),
            ("sensor_csv", 0, 2, "sensor_6,x,1")]
    df = spark.createDataFrame(rows, "topic string, part_no int, msg_offset long, msg_value string")
    recs = topics.from_table(df.withColumn("msg_time", F.current_timestamp())
                             .withColumn("msg_key", F.lit(None).cast("string")))
    pages = topics.decode_page_events(topics.distinct_records(recs, ["page_events"]))
    kept = sorted((tuple(r) for r in pages.filter(F.col("status") == "success").collect()),
                  key=repr)
    assert kept == [(1, 7, "success"), (None, None, "success")]
    as_json = sorted(r.value for r in topics.encode_json(pages.filter("user_id is null")).collect())
    assert as_json == ['{"user_id":null,"page_id":null,"status":"success"}']
    sensors = topics.decode_sensor_csv(topics.distinct_records(recs, ["sensor_csv"]))
    values = sorted(r.value for r in topics.encode_sensor_csv(sensors).collect())
    assert values == ["sensor_6,10000000000000000.0", "sensor_6,23.5"]


def test_late_window_stream_matches_batch(spark, tmp_path):
    from tidemark.operators import lateness
    rows = [(s, "u", t * 1000, m) for s, t, m in
            [(1, 1, 10), (2, 8, 20), (3, 2, 30), (4, 11, 40), (5, 3, 50), (6, 6, 60),
             (7, 30, 5), (8, 12, None), (9, 26, 1)]]
    schema = "seq long, user string, event_time long, money int"
    landing = str(tmp_path / "in")
    now = time.time() - 100
    for i, chunk in enumerate([rows[:3], rows[3:6], rows[6:]]):
        stage = str(tmp_path / f"s{i}")
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(stage)
        f = [x for x in os.listdir(stage) if x.endswith(".parquet")][0]
        os.makedirs(landing, exist_ok=True)
        os.rename(os.path.join(stage, f), os.path.join(landing, f"{i}.parquet"))
        os.utime(os.path.join(landing, f"{i}.parquet"), (now + i, now + i))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ck")
    stream = ingest.landing_stream(spark, landing, schema, 1)
    event_time.late_window_job(spark, stream, out, ckpt, key="user", span=2,
                               audit_columns=["seq", "event_time"])
    before = sorted(tuple(r) for r in event_time.read_window_results(spark, out, "user").collect())
    event_time.compact_window_results(spark, out, "user")
    got = sorted(tuple(r) for r in event_time.read_window_results(spark, out, "user").collect())
    assert got == before
    batch = lateness.classify(spark.createDataFrame(rows, schema), "seq", "event_time",
                              5_000, 3_000, 3_000, span=2)
    want = sorted(tuple(r) for r in lateness.window_results(batch, "user", "money", "money")
                  .collect())
    assert got == want
    late = sorted(r.seq for r in event_time.read_late_rows(spark, out).collect())
    assert late == sorted(r.seq for r in batch.filter("lateness = 'too_late'").collect())
    audit = sorted(tuple(r) for r in event_time.read_audit(spark, out).collect())
    marked = lateness.arrival_watermark(spark.createDataFrame(rows, schema), "seq", "event_time",
                                        3_000, span=2)
    want_audit = sorted((r.seq, r.event_time, r.max_before, r.watermark,
                         None if r.max_before is None else r.max_before - r.event_time)
                        for r in marked.collect())
    assert audit == want_audit


def test_sensor_csv_stream_routes_valid_and_quarantined(spark, tmp_path):
    src = str(tmp_path / "csv")
    os.makedirs(src)
    open(os.path.join(src, "1.csv"), "w").write("sensor_1,5,7.5\nbad\n")
    open(os.path.join(src, "2.csv"), "w").write("sensor_2,6,-1e1,extra\n")
    stream = csv_table.stream_sensor_csv(spark, src, 1)
    query = (stream.writeStream.format("parquet").partitionBy("route")
             .option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "ck"))
             .trigger(availableNow=True).start())
    query.awaitTermination(120)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted((r.id, r.timestamp, r.temp) for r in back.filter("route = 'valid'").collect()) == \
        [("sensor_1", 5, 7.5), ("sensor_2", 6, -10.0)]
    assert [r.line for r in back.filter("route = 'quarantine'").collect()] == ["bad"]


def test_update_log_compaction(spark, tmp_path):
    from tidemark.streaming.batch_output import write_batch
    out = str(tmp_path / "sums")
    schema = "k string, v long"
    write_batch(spark.createDataFrame([("a", 1), ("b", 2)], schema), f"{out}/updates", 0)
    write_batch(spark.createDataFrame([("a", 5)], schema), f"{out}/updates", 1)
    before = sorted(map(tuple, event_time.read_latest_updates(spark, out, ["k"], ["v"]).collect()))
    assert before == [("a", 5), ("b", 2)]
    assert event_time.compact_updates(spark, out, ["k"], ["v"]) == 1
    write_batch(spark.createDataFrame([("b", 7), ("c", 1)], schema), f"{out}/updates", 2)
    after = sorted(map(tuple, event_time.read_latest_updates(spark, out, ["k"], ["v"]).collect()))
    assert after == [("a", 5), ("b", 7), ("c", 1)]
