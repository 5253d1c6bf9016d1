"""Golden cases: small inputs built here, with outputs worked out by hand from
the semantics each operator documents, plus boundary cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.records import sensor_record, traffic_record
from tidemark.functions.tokens import line_tokens
from tidemark.operators import aggregates, alerts, lateness, routing, windows
from tidemark.plans.text_jobs import tokens, word_count

UTC = dt.timezone.utc


def ts(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


def test_word_count_of_three_lines(spark):
    lines = spark.createDataFrame([(1, "hello world"), (2, "hello spark"), (3, "nihao zhongguo")],
                                  "line_id long, line string")
    got = {r.word: r["count"] for r in word_count(tokens(lines)).collect()}
    assert got == {"hello": 2, "world": 1, "spark": 1, "nihao": 1, "zhongguo": 1}


@pytest.mark.parametrize("line,expected", [
    ("a  b  ", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("", [""]),
    ("  ", []),
    ("x\ty\r", ["x\ty\r"]),
    ("Kor kor", ["Kor", "kor"]),
])
def test_tokenising_rule(spark, line, expected):
    row = spark.createDataFrame([(line,)], "line string").select(line_tokens(F.col("line"))).first()
    assert row[0] == expected


@pytest.mark.parametrize("line,expected", [
    ("sensor_1,1,2.5,extra", ("sensor_1", 1, 2.5)),
    ("sensor_1,1,2.5,", ("sensor_1", 1, 2.5)),
    ("sensor_1,1, 2.5\r", ("sensor_1", 1, 2.5)),
    ("sensor_1,+7,-1e2", ("sensor_1", 7, -100.0)),
    ("sensor_1,1,NaN", ("sensor_1", 1, float("nan"))),
    ("sensor_1 ,1,.5", ("sensor_1 ", 1, 0.5)),
    ("sensor_1,x,2.5", None),
    ("sensor_1,1", None),
    ("sensor_1, 1,2.5", None),
    ("sensor_1,1.7e9,2.5", None),
    ("sensor_1,1,21.4.1", None),
    ("sensor_1,1,n/a", None),
    ("sensor_1,1,", None),
    ("sensor_1,99999999999999999999,1", None),
    ("id,timestamp,temperature", None),
    ("", None),
])
def test_sensor_record_rule(spark, line, expected):
    row = spark.createDataFrame([(line,)], "line string").select(sensor_record(F.col("line"))).first()[0]
    if expected is None:
        assert row is None
    else:
        assert row.id == expected[0] and row.timestamp == expected[1]
        if expected[2] != expected[2]:
            assert row.temperature != row.temperature
        else:
            assert row.temperature == expected[2]


@pytest.mark.parametrize("line,expected", [
    ("signal_1,5", ("signal_1", 5)), ("signal_1,-3,x", ("signal_1", -3)),
    ("signal_1,3.0", None), ("signal_1, 4", None), ("signal_1,x", None), (",", None),
    ("signal_1", None), ("signal_1,2147483648", None), ("signal_1,", None), ("", None),
])
def test_traffic_record_rule(spark, line, expected):
    row = spark.createDataFrame([(line,)], "line string").select(traffic_record(F.col("line"))).first()[0]
    assert (row is None and expected is None) or (row.signal_id, row.vehicles) == expected


def test_filtered_union_and_connect(spark):
    a = spark.createDataFrame([(1, "beer", 3), (1, "diaper", 4), (3, "rubber", 2)],
                              "user long, product string, amount int")
    b = spark.createDataFrame([(2, "pen", 3), (2, "rubber", 3), (4, "beer", 1)],
                              "user long, product string, amount int")
    a.createOrReplaceTempView("feed_a")
    b.createOrReplaceTempView("feed_b")
    got = spark.sql("SELECT * FROM feed_a WHERE amount > 2 UNION ALL "
                    "SELECT * FROM feed_b WHERE amount < 2").collect()
    assert sorted(map(tuple, got)) == [(1, "beer", 3), (1, "diaper", 4), (4, "beer", 1)]
    words = spark.createDataFrame([("alpha",), ("beta",), ("gamma",)], "w string")
    nums = spark.range(1, 4)
    merged = routing.connect_map(words, F.concat(F.lit("String->String:"), "w"),
                                 nums, F.concat(F.lit("Long->String:"), F.col("id").cast("string")))
    values = sorted(r.value for r in merged.collect())
    assert "String->String:alpha" in values and "Long->String:1" in values and len(values) == 6
    with pytest.raises(ValueError):
        routing.union_all(words, spark.readStream.format("rate").load())


def test_changelog_of_word_sums(spark):
    df = spark.createDataFrame([(1, "hello", 1), (2, "world", 1), (3, "hello", 1), (4, "hello", 1)],
                               "seq long, word string, frequency long")
    log = [tuple(r) for r in aggregates.sum_changelog(df, "word", "seq", "frequency", span=2)
           .orderBy("seq", "is_add").collect()]
    assert log == [(1, "hello", True, 1), (2, "world", True, 1),
                   (3, "hello", False, 1), (3, "hello", True, 2),
                   (4, "hello", False, 2), (4, "hello", True, 3)]
    at_two = [r for r in log if r[3] == 2]
    assert at_two == [(3, "hello", True, 2), (4, "hello", False, 2)]


def test_changelog_nulls_compare_equal(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, None), (3, None, 4), (4, None, 0)],
                               "seq long, word string, frequency long")
    log = [tuple(r) for r in aggregates.sum_changelog(df, "word", "seq", "frequency", span=1)
           .orderBy("seq", "is_add").collect()]
    assert log == [(1, None, True, None), (3, None, False, None), (3, None, True, 4)]


def test_running_max_and_max_by(spark):
    rows = [(1, "beijing", 1.0, 10), (2, "shanghai", 2.0, 20), (3, "beijing", 6.0, 30),
            (4, "shanghai", 8.0, 40), (5, "beijing", 3.0, 50), (6, "shanghai", 4.0, 60),
            (7, "beijing", float("nan"), 70), (8, "beijing", 6.0, 80), (9, "beijing", None, 90)]
    df = spark.createDataFrame(rows, "seq long, city string, v double, t long")
    got = aggregates.running_max(df, "city", "seq", "v", "mx", span=2).orderBy("seq").collect()
    assert [r.mx for r in got] == [1, 2, 6, 8, 6, 8, 6, 6, 6]
    best = aggregates.running_max_by(df, "city", "seq", "v", ["t"], span=2).orderBy("seq").collect()
    assert [(r.max_seq, r.max_t) for r in best][-3:] == [(3, 30), (3, 30), (3, 30)]


@pytest.mark.parametrize("size,slide,agg,expected", [
    (5, 5, "sum", [15, 40]),
    (5, 3, "sum", [6, 20, 35, 50]),
    (10, 2, "avg", [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]),
])
def test_count_windows(spark, size, slide, agg, expected):
    df = spark.createDataFrame([(i, "k", float(i)) for i in range(1, 13)],
                               "seq long, key string, v double")
    col = F.sum("v") if agg == "sum" else F.avg("v")
    got = windows.count_windows(df, "key", "seq", size, slide, {"out": col}, span=4) \
        .orderBy("last_n").collect()
    assert [r.out for r in got] == expected


def test_sliding_and_session_windows(spark):
    df = spark.createDataFrame([(ts(t), 1) for t in (0, 4, 5, 12)], "t timestamp, v int")
    got = windows.time_window(df, [], "t", "10 seconds", {"n": F.count(F.lit(1))},
                              slide="5 seconds").collect()
    counts = {int(r.window_start.timestamp()): r.n for r in got}
    assert counts == {-5: 2, 0: 3, 5: 2, 10: 1}
    s = spark.createDataFrame([("k", t * 1000) for t in (0, 10, 21)], "k string, t long")
    sess = windows.sessions(s, ["k"], F.col("t"), 10_000, {"n": F.count(F.lit(1))},
                            hot_rows=1).orderBy("session_start").collect()
    assert [(int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.n)
            for r in sess] == [(0, 20, 2), (21, 31, 1)]


LATENESS_ROWS = [(1, 1, 10), (2, 8, 20), (3, 2, 30), (4, 11, 40), (5, 3, 50), (6, 6, 60)]


def test_lateness_classes_and_corrections(spark):
    df = spark.createDataFrame([(s, "u", t * 1000, m) for s, t, m in LATENESS_ROWS],
                               "seq long, user string, event_time long, money int")
    c = lateness.classify(df, "seq", "event_time", 5_000, 3_000, 3_000, span=2)
    classes = [r.lateness for r in c.orderBy("seq").collect()]
    assert classes == ["on_time", "on_time", "late", "on_time", "too_late", "on_time"]
    firings = lateness.corrected_firings(c, "user", "seq", "money", "money").collect()
    got = sorted((int(r.window_start.timestamp()), r.firing, r.money) for r in firings)
    assert got == [(0, 0, 10), (0, 1, 40), (5, 0, 80), (10, 0, 40)]
    final = lateness.window_results(c, "user", "money", "money").collect()
    assert sorted((int(r.window_start.timestamp()), r.money, r.firings) for r in final) == \
        [(0, 40, 2), (5, 80, 1), (10, 40, 1)]


READINGS = [(0, 20.0), (2, 21.0), (6, 22.0), (13, 23.0), (15, 23.0), (16, 33.0), (30, 22.0)]


def test_jump_and_rising_alerts(spark):
    df = spark.createDataFrame([(i + 1, "s", float(v), ts(t)) for i, (t, v) in enumerate(READINGS)],
                               "seq long, id string, v double, at timestamp")
    jumps = [(r.previous, r.current) for r in
             alerts.jump_alerts(df, "id", "seq", "v", 10.0, span=2).orderBy("seq").collect()]
    assert jumps == [(23.0, 33.0), (33.0, 22.0)]
    rises = alerts.rising_alerts(df, "id", "seq", "v", "at", 10, span=2).collect()
    assert sorted(int(r.alert_time.timestamp()) for r in rises) == [12, 26]


def test_rise_then_silence_alerts_at_end(spark):
    df = spark.createDataFrame([(1, "s", 1.0, ts(0)), (2, "s", 2.0, ts(1))],
                               "seq long, id string, v double, at timestamp")
    rises = alerts.rising_alerts(df, "id", "seq", "v", "at", 10).collect()
    assert [int(r.alert_time.timestamp()) for r in rises] == [11]


def test_delayed_notices_merge(spark):
    df = spark.createDataFrame([(1, "sensor_1", 100), (2, "sensor_1", 100), (3, "é", 101)],
                               "seq long, id string, t long")
    out = alerts.delayed_notices(df, "id", "seq", "t", 5).collect()
    notices = sorted((r.id, int(r.at.timestamp())) for r in out if r.kind == "notice")
    assert notices == [("sensor_1", 105), ("é", 106)]
    assert sorted(r.id_length for r in out if r.kind == "length") == [1, 8, 8]


def test_routing_threshold_edges(spark):
    df = spark.createDataFrame([(29.9,), (30.0,), (30.1,), (None,), (float("nan"),)], "v double")
    got = [r.route for r in routing.route_by_threshold(df, "v", 30.0).collect()]
    assert got == ["low", "low", "high", "low", "low"]
    par = spark.createDataFrame([(i,) for i in range(1, 11)] + [(None,)], "v int")
    routes = [r.route for r in routing.route_by_parity(par, "v").collect()]
    assert routes.count("even") == 5 and routes.count("odd") == 6


def test_sql_and_dataframe_forms_agree(spark, data_root):
    import os

    from tidemark.plans import order_jobs, sensor_jobs
    data_dir = os.path.join(data_root, "sf0.01")
    a = order_jobs.order_window_stats(spark, data_dir, use_sql=True)
    b = order_jobs.order_window_stats(spark, data_dir, use_sql=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = sensor_jobs.filter_project(spark, data_dir, use_sql=True)
    d = sensor_jobs.filter_project(spark, data_dir, use_sql=False)
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0 and c.count() > 0


def test_sequence_and_partition_profile(spark):
    from tidemark.sources.sequence import sequence_scan
    seq = sequence_scan(spark, 0, 100, 4)
    assert seq.count() == 101 and seq.rdd.getNumPartitions() == 4
    kept = seq.filter("id > 10")
    prof = routing.partition_profile(kept, 4).collect()
    before = [r.rows for r in prof if r.stage == "before"]
    after = [r.rows for r in prof if r.stage == "after"]
    assert sum(before) == sum(after) == 90
    assert len(after) == 4 and max(after) - min(after) <= 4


def test_window_apply_sees_whole_window(spark):
    df = spark.createDataFrame([("s", ts(t), float(t)) for t in (1, 3, 14, 16, 29)],
                               "id string, at timestamp, v double")
    out = windows.window_apply(
        df, ["id"], "at", "15 seconds", ["at", "v"],
        lambda rows, start, end: F.struct(end.alias("end"), F.size(rows).alias("n"),
                                          F.aggregate(rows, F.lit(0.0),
                                                      lambda a, r: a + r["v"]).alias("total")),
        "summary").orderBy("window_start").collect()
    assert [(r.summary.n, r.summary.total) for r in out] == [(3, 18.0), (2, 45.0)]


def test_sizing_conf():
    from tidemark.session import sizing_conf
    conf = sizing_conf(100 * 1024 ** 4, 8000)
    assert conf["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
    assert sizing_conf(10, 8)["spark.sql.shuffle.partitions"] == "16"
