"""Plan checks: the built-in batch forms stay in the JVM, never order the
whole input in one task, and push filters and projections into the scan."""

import os

import pytest

from tidemark.plans import (basket_jobs, line_jobs, order_jobs, sensor_jobs, text_jobs,
                            topic_jobs, word_jobs)

MODULES = [word_jobs, sensor_jobs, order_jobs, line_jobs, basket_jobs, topic_jobs, text_jobs]
# Jobs that write their outputs (or an intermediate) before returning a read-back.
WRITES_FIRST = {"parse_records", "traffic_parse", "sensor_alert_job", "route_by_parity",
                "route_by_threshold", "late_events", "page_event_topic_filter",
                "sensor_topic_filter", "rising_alert", "order_session_sum",
                "traffic_session_sum"}
JOBS = sorted((m.__name__.rsplit(".", 1)[-1], n[:-4].lower()) for m in MODULES for n in dir(m)
              if n.endswith("_SQL") and not n.startswith("_"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module_name,job", JOBS)
def test_no_python_and_no_single_task_window(spark, data_root, module_name, job):
    module = next(m for m in MODULES if m.__name__.endswith(module_name))
    plan = _plan(getattr(module, job)(spark, os.path.join(data_root, "sf0.01")))
    assert "BatchEvalPython" not in plan
    if job != "sensor_topic_filter":
        assert "ArrowEvalPython" not in plan
    # A window without partition keys may only run over bucket summaries
    # (the global watermark), never over input rows.
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition(" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            if spec.startswith("_scan_bucket") and "_bk_" in line:
                continue
            assert not spec.split(",")[0].strip().endswith("ASC NULLS FIRST") or \
                "_scan_bucket" in spec.split(",")[0], line


def test_filter_and_projection_reach_the_scan(spark, data_root):
    df = sensor_jobs.filter_project(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(sensor_id), EqualTo(sensor_id,sensor_1)]" in plan
    assert "ReadSchema: struct<sensor_id:string,temperature:double>" in plan


def test_grouped_sums_combine_map_side(spark, data_root):
    plan = _plan(word_jobs.group_sum(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_sum" in plan
    plan = _plan(text_jobs.batch_word_count(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_count" in plan
