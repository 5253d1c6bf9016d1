import pytest
from pyspark.sql import Observation

from tidemark.sources.csv_table import read_sensor_csv
from tidemark.sources.topics import decode_page_events
from tidemark.streaming.batch_output import attempt_path, read_batches, write_batch
from tidemark.streaming.event_time import _prior_max


def test_an_attempt_cut_short_is_not_read(spark, tmp_path):
    path = f"{tmp_path}/log"
    spark.range(1).write.parquet(attempt_path(path, 0))  # a crash: no commit follows
    write_batch(spark.range(3), path, 0)
    write_batch(spark.range(5), path, 1)
    assert {r.batch: r["count"] for r in read_batches(spark, path).groupBy("batch").count().collect()} \
        == {0: 3, 1: 5}


def test_a_missing_watermark_is_an_error(spark, tmp_path):
    path = f"{tmp_path}/marks"
    write_batch(spark.sql("select 7L as max_event_time"), path, 0)
    assert _prior_max(spark, path, 0) is None
    assert _prior_max(spark, path, 1) == 7
    with pytest.raises(RuntimeError):
        _prior_max(spark, path, 2)


def test_only_single_json_objects_decode(spark):
    # Made-up messages, most of them deliberately malformed.
    good = '{"user_id": "5", "page_id": 6, "status": null}'
    bad = [good + " x", good + good, "{'user_id': 5}", "", "null", "3", None, good[:-4], "[]"]
    records = spark.createDataFrame([(v,) for v in [good, *bad]], "value string")
    assert [tuple(r) for r in decode_page_events(records).collect()] == [(5, 6, None)]


def test_invalid_csv_lines_are_counted(spark, tmp_path):
    (tmp_path / "a.csv").write_text("sensor_1,1709510400,20.5\nnonsense\nsensor_2,1709510401,21.0\n")
    counts = Observation()
    assert read_sensor_csv(spark, str(tmp_path), counts=counts).count() == 2
    assert counts.get == {"valid_lines": 2, "invalid_lines": 1}
