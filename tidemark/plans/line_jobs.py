"""Jobs over raw comma-separated feed lines: sensor lines
(``id,timestamp,temperature``) and traffic lines (``signalId,count``).

Each job parses the lines once; lines that fail the record rule (see
:mod:`tidemark.functions.records`) are set aside in a quarantine output with
their seq rather than failing the job.  Traffic windows run on ``arrived_at``,
the processing time stamped on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.records import sensor_record, traffic_record
from tidemark.operators import alerts, routing, windows
from tidemark.operators.scan import DEFAULT_SPAN
from tidemark.session import run_dir
from tidemark.tables import read_table

#: Default parameters of the jobs.
HIGH_TEMPERATURE = 30.0
JUMP_DEGREES = 10.0
TUMBLING_WINDOW = "5 minutes"
SLIDING_WINDOW, SLIDING_STEP = "10 seconds", "5 seconds"
SESSION_GAP_MS = 10_000
BLOCK_SIZE = 5
SLIDING_BLOCK_SIZE, SLIDING_BLOCK_STEP = 5, 3

VALID, QUARANTINE = "valid", "quarantine"


def _routed_parse(lines: DataFrame, record) -> DataFrame:
    rec = record(F.col("line"))
    return lines.select("seq", "arrived_at", "line", rec.alias("rec")).withColumn(
        "route", F.when(F.col("rec").isNotNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE)))


def _parse_and_quarantine(spark: SparkSession, lines: DataFrame, record, job: str,
                          out: str | None) -> str:
    """Parse once and write valid and quarantined rows to their own folders;
    returns the output folder (``route=valid`` and ``route=quarantine``)."""
    out = out or run_dir(spark, job)
    routing.write_routes(_routed_parse(lines, record), out)
    return out


def _sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines").select("seq", "arrived_at", "line")


def _traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_lines").select("seq", "arrived_at", "line")


def parse_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed readings (``seq, sensor_id, reading_time, temperature``) from raw
    sensor lines; unparsable lines go to the quarantine output, ``route=quarantine`` in the new
    folder ``out``."""
    out = _parse_and_quarantine(spark, _sensor_lines(spark, data_dir), sensor_record,
                                "parse_records", out)
    return spark.read.parquet(f"{out}/route={VALID}").select(
        "seq", F.col("rec.id").alias("sensor_id"), F.col("rec.timestamp").alias("reading_time"),
        F.col("rec.temperature").alias("temperature"))


_SENSOR_PARSE_SQL = """
WITH f AS (
  SELECT seq, arrived_at, line,
         string_split(regexp_replace(line, ',+$', ''), ',') AS fields
  FROM {table}
), p AS (
  SELECT *, len(fields) AS nf,
         CASE WHEN len(fields) >= 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
              THEN TRY_CAST(fields[2] AS BIGINT) END AS ts,
         regexp_replace(fields[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t3
  FROM f
), v AS (
  SELECT *, CASE WHEN nf >= 3 AND regexp_full_match(t3,
               '[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)')
            THEN TRY_CAST(t3 AS DOUBLE) END AS temp
  FROM p
)
"""

PARSE_RECORDS_SQL = _SENSOR_PARSE_SQL.format(table="sensor_lines") + """
SELECT seq, fields[1] AS sensor_id, ts AS reading_time, temp AS temperature
FROM v WHERE nf >= 3 AND ts IS NOT NULL AND temp IS NOT NULL
"""


def sensor_alert_job(spark: SparkSession, data_dir: str, threshold: float = HIGH_TEMPERATURE,
                     jump: float = JUMP_DEGREES, span: int = DEFAULT_SPAN,
                     out: str | None = None) -> DataFrame:
    """Whole job: parse raw sensor lines, quarantine bad ones, write readings
    above ``threshold`` to the main output and the rest to a side output, and
    write jump alerts of ``jump`` degrees or more to an alert output.  Returns
    the alerts as written.  The new folder ``out`` then holds ``alerts`` and ``readings``, which has
    the routes ``high``, ``low`` and ``quarantine``."""
    lines = _sensor_lines(spark, data_dir)
    parsed = _routed_parse(lines, sensor_record)
    t = F.col("rec.temperature")
    routed = parsed.withColumn(
        "route", F.when(F.col("rec").isNull(), F.lit(QUARANTINE))
        .when((t > F.lit(threshold)) & ~F.isnan(t), F.lit("high")).otherwise(F.lit("low")))
    base = out or run_dir(spark, "sensor_alert_job")
    routing.write_routes(routed, f"{base}/readings")
    readings = (spark.read.parquet(f"{base}/readings")
                .filter(F.col("route").isin("high", "low"))
                .select("seq", F.col("rec.id").alias("sensor_id"),
                        F.col("rec.temperature").alias("temperature")))
    found = alerts.jump_alerts(readings, "sensor_id", "seq", "temperature", jump, span)
    found.write.mode("errorifexists").parquet(f"{base}/alerts")
    return spark.read.parquet(f"{base}/alerts")


SENSOR_ALERT_JOB_SQL = _SENSOR_PARSE_SQL.format(table="sensor_lines") + """
, r AS (
  SELECT seq, fields[1] AS sensor_id, temp FROM v
  WHERE nf >= 3 AND ts IS NOT NULL AND temp IS NOT NULL AND NOT isnan(temp)
), l AS (
  SELECT seq, sensor_id, temp, lag(temp) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous
  FROM r
)
SELECT seq, sensor_id, previous, temp AS current FROM l WHERE abs(temp - previous) >= 10 - 1e-9
"""


def traffic_parse(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed vehicle counts (``seq, arrived_at, signal_id, vehicles``) from raw
    traffic lines; unparsable lines go to the quarantine output, as in :func:`parse_records`."""
    out = _parse_and_quarantine(spark, _traffic_lines(spark, data_dir), traffic_record,
                                "traffic_parse", out)
    return spark.read.parquet(f"{out}/route={VALID}").select(
        "seq", "arrived_at", F.col("rec.signal_id").alias("signal_id"),
        F.col("rec.vehicles").alias("vehicles"))


_TRAFFIC_PARSE_SQL = """
WITH f AS (
  SELECT seq, arrived_at, line, string_split(regexp_replace(line, ',+$', ''), ',') AS fields
  FROM traffic_lines
), v AS (
  SELECT seq, arrived_at, fields[1] AS signal_id,
         CASE WHEN len(fields) >= 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
              THEN TRY_CAST(fields[2] AS INTEGER) END AS vehicles
  FROM f
), t AS (SELECT * FROM v WHERE vehicles IS NOT NULL)
"""

TRAFFIC_PARSE_SQL = _TRAFFIC_PARSE_SQL + "SELECT seq, arrived_at, signal_id, vehicles FROM t"


def _valid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    rec = traffic_record(F.col("line"))
    return (_traffic_lines(spark, data_dir).select("seq", "arrived_at", rec.alias("rec"))
            .filter(F.col("rec").isNotNull())
            .select("seq", "arrived_at", "rec.signal_id", "rec.vehicles"))


def traffic_tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: parse traffic lines (skipping bad ones) and sum vehicles per
    signal in 5-minute tumbling windows of arrival time."""
    return windows.time_window(_valid_traffic(spark, data_dir), ["signal_id"], "arrived_at",
                               TUMBLING_WINDOW,
                               {"vehicles": F.sum(F.col("vehicles").cast("long"))})


def _window_sql(size_us: int) -> str:
    return (f"(make_timestamp(epoch_us(arrived_at) - (epoch_us(arrived_at) % {size_us})) AT TIME ZONE 'UTC')")


TRAFFIC_TUMBLING_SUM_SQL = _TRAFFIC_PARSE_SQL + f"""
SELECT signal_id, {_window_sql(300_000_000)} AS window_start,
       {_window_sql(300_000_000)} + INTERVAL 5 MINUTE AS window_end,
       CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM t GROUP BY ALL
"""


def traffic_sliding_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per signal over 10 s windows starting every 5 s."""
    return windows.time_window(_valid_traffic(spark, data_dir), ["signal_id"], "arrived_at",
                               SLIDING_WINDOW,
                               {"vehicles": F.sum(F.col("vehicles").cast("long"))},
                               slide=SLIDING_STEP)


TRAFFIC_SLIDING_SUM_SQL = _TRAFFIC_PARSE_SQL + """
, s AS (
  SELECT signal_id, vehicles,
         epoch_us(arrived_at) - (epoch_us(arrived_at) % 5000000) - o AS ws
  FROM t, (VALUES (0), (5000000)) AS k(o)
)
SELECT signal_id, (make_timestamp(ws) AT TIME ZONE 'UTC') AS window_start, (make_timestamp(ws + 10000000) AT TIME ZONE 'UTC') AS window_end,
       CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM s GROUP BY signal_id, ws
"""


def traffic_session_sum(spark: SparkSession, data_dir: str,
                        hot_rows: int = DEFAULT_SPAN) -> DataFrame:
    """Vehicles per signal over bursts of arrivals separated by more than 10 s."""
    # Arrival times carry microseconds, so sessions are cut in microseconds.
    return windows.sessions(_valid_traffic(spark, data_dir), ["signal_id"],
                            F.unix_micros("arrived_at"), SESSION_GAP_MS * 1000,
                            {"lines": F.count(F.lit(1)),
                             "vehicles": F.sum(F.col("vehicles").cast("long"))},
                            unit="us", hot_rows=hot_rows)


TRAFFIC_SESSION_SUM_SQL = _TRAFFIC_PARSE_SQL + """
, u AS (SELECT signal_id, vehicles, epoch_us(arrived_at) AS t FROM t)
, p AS (
  SELECT *, max(t) OVER (PARTITION BY signal_id ORDER BY t
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM u
), s AS (
  SELECT *, max(CASE WHEN prev IS NULL OR t - prev > 10000000 THEN t END)
              OVER (PARTITION BY signal_id ORDER BY t
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM p
)
SELECT signal_id, (make_timestamp(sid) AT TIME ZONE 'UTC') AS session_start, (make_timestamp(max(t) + 10000000) AT TIME ZONE 'UTC') AS session_end,
       count(*) AS lines, CAST(sum(vehicles) AS BIGINT) AS vehicles
FROM s GROUP BY signal_id, sid
"""


def count_tumbling_sum(spark: SparkSession, data_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Vehicles per signal over each full block of 5 consecutive valid lines."""
    return windows.count_windows(_valid_traffic(spark, data_dir), "signal_id", "seq",
                                 BLOCK_SIZE, BLOCK_SIZE,
                                 {"vehicles": F.sum(F.col("vehicles").cast("long"))}, span)


def _count_window_sql(size: int, slide: int) -> str:
    return _TRAFFIC_PARSE_SQL + f"""
, n AS (SELECT signal_id, vehicles, row_number() OVER (PARTITION BY signal_id ORDER BY seq) AS n
        FROM t)
SELECT f.signal_id, f.n AS last_n, CAST(sum(c.vehicles) AS BIGINT) AS vehicles
FROM n f JOIN n c ON c.signal_id = f.signal_id AND c.n BETWEEN f.n - {size - 1} AND f.n
WHERE f.n % {slide} = 0
GROUP BY f.signal_id, f.n
"""


COUNT_TUMBLING_SUM_SQL = _count_window_sql(BLOCK_SIZE, BLOCK_SIZE)


def count_sliding_sum(spark: SparkSession, data_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """On every 3rd valid line of a signal, vehicles over its last 5 lines or fewer."""
    return windows.count_windows(_valid_traffic(spark, data_dir), "signal_id", "seq",
                                 SLIDING_BLOCK_SIZE, SLIDING_BLOCK_STEP,
                                 {"vehicles": F.sum(F.col("vehicles").cast("long"))}, span)


COUNT_SLIDING_SUM_SQL = _count_window_sql(SLIDING_BLOCK_SIZE, SLIDING_BLOCK_STEP)
