"""Jobs without reference SQL, checked against brute-force row-by-row
versions computed in plain Python over the same tables."""

import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tidemark.plans import sensor_jobs


def _data_dir(data_root, tables):
    path = os.path.join(data_root, tables)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root), tables)


def _rising_model(rows, interval_us):
    by_key = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["seq"]):
        t = r["temperature"]
        if t is None or math.isnan(t):
            continue
        by_key[r["sensor_id"]].append(r)
    alerts = []
    for key, readings in by_key.items():
        prev, due = None, None
        for r in readings:
            at = r["arrived_at"]
            micros = int(at.timestamp()) * 1_000_000 + at.microsecond
            if due is not None and due <= micros:
                alerts.append((key, due))
                due = None
            v = r["temperature"]
            if prev is not None:
                if v > prev:
                    if due is None:
                        due = micros + interval_us
                else:
                    due = None
            prev = v
        if due is not None:
            alerts.append((key, due))
    return sorted(alerts)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rising_alert_matches_row_by_row_model(spark, data_root, tables):
    data_dir = _data_dir(data_root, tables)
    rows = pq.read_table(os.path.join(data_dir, "sensor_readings.parquet")).to_pylist()
    want = _rising_model(rows, 10_000_000)
    got = sorted((r.sensor_id, int(r.alert_time.replace(tzinfo=dt.timezone.utc).timestamp())
                  * 1_000_000 + r.alert_time.microsecond)
                 for r in sensor_jobs.rising_alert(spark, data_dir, span=64).collect())
    assert got == want and len(got) > 0
