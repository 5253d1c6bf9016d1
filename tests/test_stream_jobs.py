"""Streaming jobs on small rows made up here, in batches and with restarts."""

import datetime as dt
import statistics
import uuid

import pytest
from pyspark.sql import functions as F
from tidemark.operators.fold import running_fold
from tidemark.plans.sensor_jobs import smoothed
from tidemark.sources.topics import page_event
from tidemark.streaming import (closed_windows, count_windows, ingest, limit_alerts, outages,
                                topic_records)
from tidemark.streaming.batch_output import read_batches

RECORD = "topic string, partition int, offset long, value string"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def _land(spark, folder, rows, schema, per_batch=1):
    """Each list of ``rows`` is one file and so one batch."""
    for part in rows:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    return ingest.landing_stream(spark, f"{folder}/in", schema, per_batch)


def test_records_land_once_over_several_runs(spark, folder):
    def land(*batches):
        topic_records.land_records(_land(spark, folder, batches, RECORD), f"{folder}/out", f"{folder}/check")

    land([("a", 0, 5, "x"), ("a", 0, 5, "x"), ("a", 1, 5, None)], [("a", 0, 3, "y"), ("a", 0, 5, "x")])
    land([("a", 0, 3, "y"), ("b", 0, 3, "z"), ("a", 0, 9, "w")])
    landed = topic_records.read_landed(spark, f"{folder}/out").collect()
    assert sorted(map(tuple, landed)) == [("a", 0, 3, "y"), ("a", 0, 5, "x"), ("a", 0, 9, "w"),
                                          ("a", 1, 5, None), ("b", 0, 3, "z")]
    positions = topic_records.read_positions(spark, f"{folder}/out").collect()
    assert sorted(map(tuple, positions)) == [("a", 0, 3, 3, 9), ("a", 1, 1, 0, 5), ("b", 0, 1, 0, 3)]


EVENTS = {
    '{"page_id": 7, "status": "success"}': (7, "success"), ' {"page_id": "8", "x": [1]} ': (8, None),
    '{"status": " success", "page_id": 1.5}': (None, " success"), '{}': (None, None),
    '{"page_id": 7}] junk': None, '{"page_id": 7}],[1': None, '{"page_id": 7},{"page_id": 8}': None,
    '{"page_id": 7} x': None, '{"page_id": 7': None, '[{"page_id": 7}]': None, "7": None, "": None, None: None}


def test_only_single_objects_are_page_events(spark):
    df = spark.createDataFrame([(v,) for v in EVENTS], "value string").withColumn("e", page_event(F.col("value")))
    assert {r.value: r.e and (r.e.page_id, r.e.status) for r in df.collect()} == EVENTS


def test_page_report_grows_and_keeps_bad_records(spark, folder):
    values = [[("p", 0, i, v)] for i, v in enumerate(EVENTS)]
    for part in (values[:5], values[3:] + values[:1]):
        topic_records.report_pages(_land(spark, folder, part, RECORD, 3), f"{folder}/out", f"{folder}/check")
    report = {r.page_id: (r.events, r.successes) for r in topic_records.read_page_report(spark, f"{folder}/out").collect()}
    assert report == {7: (1, 1), 8: (1, 0), None: (2, 0)}
    aside = topic_records.read_undecodable(spark, f"{folder}/out").collect()
    assert sorted(r.offset for r in aside) == list(range(4, len(EVENTS)))


def test_changed_limits_count_from_the_next_batch(spark, folder):
    reading, limit = "seq long, sensor_id string, temperature double", "sensor_id string, low double, high double"
    for version, high in enumerate([30.0, 20.0]):
        limit_alerts.store_limits(spark.createDataFrame([("s", 10.0, high)], limit), f"{folder}/limits", version)
        rows = [(i, s, t) for i, (s, t) in enumerate([("s", 25.0), ("s", 9.0), ("s", None), ("s", float("nan")), ("x", 99.0)])]
        limit_alerts.alert_outside_limits(_land(spark, folder, [rows], reading), f"{folder}/limits",
                                          f"{folder}/out", f"{folder}/check")
    alerts = read_batches(spark, f"{folder}/out").select("batch", "seq", "high").collect()
    assert sorted(map(tuple, alerts)) == [(0, 1, 30.0), (1, 0, 20.0), (1, 1, 20.0)]


@pytest.mark.parametrize("cuts", [[12], [1, 2, 9], [3, 3, 3, 3]])
def test_count_windows_do_not_depend_on_batches(spark, folder, cuts):
    big, rows, at = 2**53 + 1, [], 0
    for n in cuts:
        rows.append([(i, "a", big + i) for i in range(at, at + n)] + [(i, None, None) for i in range(at, at + n, 2)])
        at += n
    for part in rows:
        stream = _land(spark, folder, [part], "seq long, k string, v long")
        found = count_windows.last_values(stream, "k", "seq", "v", 5, [5, 3])
        ingest.run_to_table(found, f"{folder}/out", f"{folder}/check")
    total = F.aggregate("members", F.lit(0).cast("long"), lambda a, v: a + v)
    got = spark.read.parquet(f"{folder}/out").filter("k = 'a'").select("slide", "last_n", total).collect()
    assert sorted(map(tuple, got)) == sorted(
        (s, n, sum(big + i for i in range(max(0, n - 5), n))) for s in (5, 3) for n in range(s, 13, s))


def test_window_rows_are_written_once_and_unchanged(spark, folder):
    schema = "k string, at timestamp, v double"
    closed_windows.start_input(spark, f"{folder}/ending")

    def run(rows):
        df = spark.createDataFrame(rows, "k string, s double, v double").select(
            "k", F.timestamp_millis((F.col("s") * 1000).cast("long")).alias("at"), "v")
        if rows:
            df.coalesce(1).write.mode("append").parquet(f"{folder}/in")
        found = closed_windows.window_apply(
            ingest.landing_stream(spark, f"{folder}/in", schema, 1), "k", "at", "10 seconds",
            lambda w: (len(w), statistics.median(r.v for r in w)), "n int, middle double", f"{folder}/ending")
        ingest.run_to_table(found, f"{folder}/out", f"{folder}/check")
        return {(r.k, r.window_end.timestamp()): (r.n, r.middle) for r in spark.read.parquet(f"{folder}/out").collect()}

    assert run([("a", 1.0, 5.0), ("a", 9.0, 1.0), ("b", 2.0, 3.0)]) == {}
    early = run([("a", 9.5, 2.0), ("a", 31.0, 7.0)])
    assert early == {("a", 10): (3, 2.0), ("b", 10): (1, 3.0)}
    closed_windows.end_input(spark, f"{folder}/ending")
    assert run([]) == early | {("a", 40): (1, 7.0)}


def test_late_rows_count_until_their_window_closes(spark, folder):
    schema = "k string, at timestamp, v double"
    closed_windows.start_input(spark, f"{folder}/ending")
    for part in ([(None, 1, 5.0), ("a", 8, 1.0)], [(None, 2, 3.0), ("a", 12, None)], [("a", 3, 9.0)], []):
        rows = [(k, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=at), v) for k, at, v in part]
        if not rows:
            closed_windows.end_input(spark, f"{folder}/ending")
        found = closed_windows.window_apply(
            _land(spark, folder, [rows] if rows else [], schema), "k", "at", "10 seconds",
            lambda w: (len(w), sum(r.v is not None for r in w)), "n long, known double", f"{folder}/ending")
        ingest.run_to_table(found, f"{folder}/out", f"{folder}/check")
    got = {(r.k, r.window_end.second): (r.n, r.known) for r in spark.read.parquet(f"{folder}/out").collect()}
    assert got == {(None, 10): (2, 2.0), ("a", 10): (1, 1.0), ("a", 20): (1, 0.0)}


def test_folds_take_functions_that_are_not_associative(spark):
    rows = [(i, k, None if i % 7 == 0 else float((i * 37) % 50)) for i in range(400) for k in ("a", None, "b")[:1 + i % 3]]
    df = spark.createDataFrame(rows, "seq long, k string, v double").repartition(5)
    want, last = {}, {}
    for seq, k, v in rows:
        want[seq, k] = last[k] = smoothed(last.get(k), v)
    assert {(r.seq, r.k): r.s for r in running_fold(df, "k", "seq", "v", smoothed, "s", "double").collect()} == want
    assert [smoothed(None, 20.0), smoothed(20.0, 30.0), smoothed(22.0, None)] == [20.0, 22.0, 22.0]


ARRIVALS = [("a", 0), ("b", 3), ("a", 4), ("a", 4), ("a", 14), ("c", 19), ("a", 20), (None, 21), ("b", 22), ("a", 29),
            ("d", 40)]
SILENCES = {("a", 4, 14), ("a", 29, None), ("b", 3, 22), ("b", 22, None), ("c", 19, None), (None, 21, None)}


@pytest.mark.parametrize("cuts", [(), (5,), (3, 6, 8), tuple(range(1, len(ARRIVALS)))])
def test_silent_sensors_alert_and_come_back(spark, folder, monkeypatch, cuts):
    monkeypatch.setattr(outages, "FULL_EVERY", 3)
    rows = [(sensor, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=at)) for sensor, at in ARRIVALS]
    borders = [0, *cuts, len(rows)]
    for low, high in zip(borders, borders[1:]):
        stream = _land(spark, folder, [rows[low:high]], "sensor_id string, arrived_at timestamp")
        outages.alert_silent_sensors(stream, f"{folder}/out", f"{folder}/check")
        if high == 8 and 8 in cuts:  # b has been silent since 3 and has not come back yet
            assert ("b", 3, None) in _seconds(outages.read_silences(spark, f"{folder}/out"))
    found = outages.read_silences(spark, f"{folder}/out")
    assert found.count() == len(SILENCES) and _seconds(found) == SILENCES


def _seconds(silences):
    start = dt.datetime(2024, 1, 1)
    return {(r.sensor_id, *(t and int((t - start).total_seconds()) for t in (r.silent_since, r.back_at)))
            for r in silences.collect()}
