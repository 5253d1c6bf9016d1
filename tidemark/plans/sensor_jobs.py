"""Jobs over typed sensor readings
(``seq, sensor_id, reading_time, temperature, arrived_at``).

Sensor ids compare as exact text, so ``SENSOR_3`` and ``sensor_3 `` are keys
of their own.  Arrival order is ``seq``; rows sharing a seq are redelivered
copies and count as separate readings.  ``arrived_at`` is the processing time
stamped on arrival, and processing-time windows use it so that reruns repeat.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates, alerts, routing, windows
from tidemark.operators.fold import running_fold
from tidemark.operators.scan import DEFAULT_SPAN
from tidemark.session import run_dir
from tidemark.tables import read_table

#: Default parameters of the jobs.
SELECTED_SENSOR = "sensor_1"
HIGH_TEMPERATURE = 30.0
JUMP_DEGREES = 10.0
RISE_INTERVAL_S = 10
NOTICE_DELAY_S = 5
COUNT_WINDOW = "15 seconds"
AVG_WINDOW_SIZE, AVG_WINDOW_SLIDE = 10, 2


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def group_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the number of readings and their mean temperature."""
    return aggregates.group_count_avg(_readings(spark, data_dir), "sensor_id", "temperature")


GROUP_COUNT_AVG_SQL = """
SELECT sensor_id AS id, count(*) AS cnt,
       CASE WHEN bool_or(isnan(temperature)) THEN 'NaN'::DOUBLE ELSE avg(temperature) END AS avg_temp
FROM sensor_readings GROUP BY sensor_id
"""


def running_max(spark: SparkSession, data_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Each reading with the highest temperature so far for its sensor."""
    df = _readings(spark, data_dir).select("seq", "sensor_id", "temperature")
    return aggregates.running_max(df, "sensor_id", "seq", "temperature", "max_temperature", span)


RUNNING_MAX_SQL = """
SELECT seq, sensor_id, temperature,
       max(CASE WHEN NOT isnan(temperature) THEN temperature END) OVER (
         PARTITION BY sensor_id ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM sensor_readings
"""


def running_max_by(spark: SparkSession, data_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Each reading with the whole reading of highest temperature so far for
    its sensor; the earlier wins a tie."""
    df = _readings(spark, data_dir).select("seq", "sensor_id", "reading_time", "temperature")
    out = aggregates.running_max_by(df, "sensor_id", "seq", "temperature", ["reading_time"],
                                    span=span)
    return out.select("seq", "sensor_id", "max_seq", "max_reading_time",
                      F.col("max_temperature"))


RUNNING_MAX_BY_SQL = """
WITH v AS (
  SELECT seq, sensor_id, reading_time, temperature,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS t
  FROM sensor_readings
), r AS (
  SELECT seq, sensor_id,
         max(CASE WHEN t IS NOT NULL THEN struct_pack(t := t, neg := -seq, rt := reading_time) END)
           OVER (PARTITION BY sensor_id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM v
)
SELECT seq, sensor_id, -best.neg AS max_seq, best.rt AS max_reading_time, best.t AS max_temperature
FROM r
"""


def running_count(spark: SparkSession, data_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Each reading numbered 1, 2, ... within its sensor."""
    df = _readings(spark, data_dir).select("seq", "sensor_id")
    return aggregates.running_count(df, "sensor_id", "seq", "n", span)


RUNNING_COUNT_SQL = """
SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n
FROM sensor_readings
"""


def jump_alert(spark: SparkSession, data_dir: str, threshold: float = JUMP_DEGREES,
               span: int = DEFAULT_SPAN) -> DataFrame:
    """Readings that differ from the sensor's previous one by ``threshold`` or more."""
    df = _readings(spark, data_dir).select("seq", "sensor_id", "temperature")
    return alerts.jump_alerts(df, "sensor_id", "seq", "temperature", threshold, span)


JUMP_ALERT_SQL = """
WITH v AS (
  SELECT seq, sensor_id, temperature,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous
  FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT seq, sensor_id, previous, temperature AS current FROM v
WHERE abs(temperature - previous) >= 10 - 1e-9
"""


def rising_alert(spark: SparkSession, data_dir: str, interval_s: float = RISE_INTERVAL_S,
                 span: int = DEFAULT_SPAN) -> DataFrame:
    """Alerts when a sensor rose and ``interval_s`` passed (on ``arrived_at``)
    with no flat or falling reading."""
    df = _readings(spark, data_dir).select("seq", "sensor_id", "temperature", "arrived_at")
    return alerts.rising_alerts(df, "sensor_id", "seq", "temperature", "arrived_at",
                                interval_s, span)


def delayed_trigger(spark: SparkSession, data_dir: str, delay_s: int = NOTICE_DELAY_S) -> DataFrame:
    """Each reading's id length at once, plus one notice per sensor and due
    time ``delay_s`` after the reading time."""
    df = _readings(spark, data_dir).select("seq", "sensor_id", "reading_time")
    return alerts.delayed_notices(df, "sensor_id", "seq", "reading_time", delay_s)


DELAYED_TRIGGER_SQL = """
SELECT 'length' AS kind, seq, sensor_id, to_timestamp(reading_time) AS at,
       CAST(length(sensor_id) AS INTEGER) AS id_length
FROM sensor_readings
UNION ALL
SELECT DISTINCT 'notice' AS kind, CAST(NULL AS BIGINT) AS seq, sensor_id,
       to_timestamp(reading_time + 5) AS at, CAST(NULL AS INTEGER) AS id_length
FROM sensor_readings
"""


def filter_project(spark: SparkSession, data_dir: str, sensor: str = SELECTED_SENSOR,
                   use_sql: bool = True) -> DataFrame:
    """Id and temperature of one sensor's readings, through SQL on the view
    ``sensor`` or through the DataFrame interface (same result)."""
    readings = _readings(spark, data_dir)
    readings.createOrReplaceTempView("sensor")
    if use_sql:
        return spark.sql("SELECT sensor_id AS id, temperature FROM sensor WHERE sensor_id = :sensor",
                         args={"sensor": sensor})
    return readings.filter(F.col("sensor_id") == sensor) \
        .select(F.col("sensor_id").alias("id"), "temperature")


FILTER_PROJECT_SQL = """
SELECT sensor_id AS id, temperature FROM sensor_readings WHERE sensor_id = 'sensor_1'
"""


def route_by_threshold(spark: SparkSession, data_dir: str,
                       threshold: float = HIGH_TEMPERATURE, out: str | None = None) -> DataFrame:
    """Readings above ``threshold`` to the main output (``high``), all others
    to a side output (``low``).  Both outputs are written in one pass to the
    new folder ``out``; the result is read back from them."""
    df = _readings(spark, data_dir).select("seq", "sensor_id", "temperature")
    out = out or run_dir(spark, "route_by_threshold")
    routing.write_routes(routing.route_by_threshold(df, "temperature", threshold), out)
    return spark.read.parquet(out).select("seq", "sensor_id", "temperature", "route")


ROUTE_BY_THRESHOLD_SQL = """
SELECT seq, sensor_id, temperature,
       CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS route
FROM sensor_readings
"""


def stamp_ingest_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings renamed to ``id, ts, temperature`` plus ``pt``, the time the
    row was taken in (one value per batch)."""
    return _readings(spark, data_dir).select(
        F.col("sensor_id").alias("id"), F.col("reading_time").alias("ts"), "temperature",
        F.current_timestamp().alias("pt"))


def sensor_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 15-second tumbling windows of arrival time."""
    df = _readings(spark, data_dir).select("sensor_id", "arrived_at")
    return windows.time_window(df, ["sensor_id"], "arrived_at", COUNT_WINDOW,
                               {"readings": F.count(F.lit(1))})


SENSOR_TUMBLING_COUNT_SQL = """
SELECT sensor_id,
       (make_timestamp(epoch_us(arrived_at) - (epoch_us(arrived_at) % 15000000)) AT TIME ZONE 'UTC') AS window_start,
       (make_timestamp(epoch_us(arrived_at) - (epoch_us(arrived_at) % 15000000) + 15000000) AT TIME ZONE 'UTC') AS window_end,
       count(*) AS readings
FROM sensor_readings GROUP BY ALL
"""


def sensor_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """A window function over each 15-second window of a sensor's readings,
    emitting the sensor, the window end and the reading count."""
    df = _readings(spark, data_dir).select("sensor_id", "arrived_at")
    return windows.time_window(df, ["sensor_id"], "arrived_at", COUNT_WINDOW,
                               {"readings": F.count(F.lit(1)).cast("int")}) \
        .select("sensor_id", "window_end", "readings")


SENSOR_WINDOW_APPLY_SQL = """
SELECT sensor_id,
       (make_timestamp(epoch_us(arrived_at) - (epoch_us(arrived_at) % 15000000) + 15000000) AT TIME ZONE 'UTC') AS window_end,
       CAST(count(*) AS INTEGER) AS readings
FROM sensor_readings GROUP BY ALL
"""


def count_sliding_avg(spark: SparkSession, data_dir: str, size: int = AVG_WINDOW_SIZE,
                      slide: int = AVG_WINDOW_SLIDE, span: int = DEFAULT_SPAN) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the mean of its last ``size``
    readings or fewer (null and NaN readings are not readings)."""
    df = (_readings(spark, data_dir).select("seq", "sensor_id", "temperature")
          .filter(aggregates.valid_number(F.col("temperature")).isNotNull()))
    return windows.count_windows(df, "sensor_id", "seq", size, slide,
                                 {"avg_temp": F.avg("temperature")}, span)


COUNT_SLIDING_AVG_SQL = """
WITH v AS (
  SELECT sensor_id, temperature,
         row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n
  FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT f.sensor_id, f.n AS last_n, avg(c.temperature) AS avg_temp
FROM v f JOIN v c ON c.sensor_id = f.sensor_id AND c.n BETWEEN f.n - 9 AND f.n
WHERE f.n % 2 = 0
GROUP BY f.sensor_id, f.n
"""


def running_min_by(spark: SparkSession, data_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Each reading with the whole reading of lowest temperature so far for
    its sensor; the earlier wins a tie."""
    df = _readings(spark, data_dir).select("seq", "sensor_id", "reading_time", "temperature",
                                           (-F.col("temperature")).alias("cold"))
    return aggregates.running_max_by(df, "sensor_id", "seq", "cold", ["reading_time", "temperature"],
                                     "min_", span).select(
        "seq", "sensor_id", "min_seq", "min_reading_time", "min_temperature")


RUNNING_MIN_BY_SQL = """
WITH r AS (
  SELECT seq, sensor_id,
         min(CASE WHEN NOT isnan(temperature)
             THEN struct_pack(t := temperature, s := seq, rt := reading_time) END)
           OVER (PARTITION BY sensor_id ORDER BY seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM sensor_readings
)
SELECT seq, sensor_id, best.s AS min_seq, best.rt AS min_reading_time, best.t AS min_temperature
FROM r
"""

#: Part of a new reading in the smoothed temperature.
SMOOTHING = 0.2


def smoothed(so_far: float | None, reading: float | None) -> float | None:
    """The smoothed temperature after one more reading; one without a finite value changes nothing."""
    if reading is None or not math.isfinite(reading):
        return so_far
    return reading if so_far is None else (1 - SMOOTHING) * so_far + SMOOTHING * reading


def sensor_smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its sensor's exponentially smoothed temperature, in which single
    spikes do not hide the trend."""
    return running_fold(_readings(spark, data_dir), "sensor_id", "seq", "temperature", smoothed,
                        "smoothed_temp", "double")
