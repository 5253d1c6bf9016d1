"""Side outputs go where the caller says, and no row is lost between them."""

import os

import pytest

from tidemark.plans import line_jobs, order_jobs, sensor_jobs, topic_jobs
from tidemark.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, table, rows_in", [
    (line_jobs.parse_records, "sensor_lines", ""), (line_jobs.traffic_parse, "traffic_lines", ""),
    (line_jobs.sensor_alert_job, "sensor_lines", "/readings")])
def test_quarantined_and_other_lines_are_all(spark, data_root, tmp_path, job, table, rows_in, tables):
    data_dir = os.path.join(data_root, tables)
    job(spark, data_dir, out=f"{tmp_path}/out")
    found = spark.read.parquet(f"{tmp_path}/out{rows_in}")
    lines = read_table(spark, data_dir, table)
    assert found.select("seq", "line").exceptAll(lines.select("seq", "line")).isEmpty()
    assert found.count() == lines.count() > found.filter("route = 'quarantine'").count() > 0
    assert found.filter("(route = 'quarantine') != (rec is null)").isEmpty()


@pytest.mark.parametrize("job", [
    order_jobs.route_by_parity, order_jobs.late_events, sensor_jobs.route_by_threshold])
def test_returned_rows_stand_in_the_named_folder(spark, data_root, tmp_path, job):
    returned = job(spark, os.path.join(data_root, "sf0.001"), out=f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == returned.count() > 0


@pytest.mark.parametrize("job", [topic_jobs.page_event_topic_filter, topic_jobs.sensor_topic_filter])
def test_topic_values_stand_in_the_named_folder(spark, data_root, tmp_path, job):
    returned = job(spark, os.path.join(data_root, "sf0.01"), out=f"{tmp_path}/out")
    assert spark.read.text(f"{tmp_path}/out").count() == returned.count() > 0
