"""Jobs over timed orders (``seq, order_id, user_id, money, event_time,
arrived_at``): keyed folds, routing, event-time windows with watermarks and
late data, and sessions.

``event_time`` is epoch milliseconds and runs behind arrival, out of order.
Arrival order is ``seq``; rows sharing a seq are redelivered copies and each
counts.  The watermark a row meets is the largest event time among rows with
a smaller seq (all users) minus the allowed disorder; see
:mod:`tidemark.operators.lateness` for the lateness rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.formatting import clock_time
from tidemark.operators import aggregates, lateness, routing, windows
from tidemark.operators.scan import DEFAULT_SPAN
from tidemark.session import run_dir
from tidemark.tables import read_table

#: Default parameters: 5 s windows, 3 s disorder, 3 s lateness
#: (2 s disorder for the window statistics), 10 s session gap.
WINDOW_MS = 5_000
DISORDER_MS = 3_000
STATS_DISORDER_MS = 2_000
LATENESS_MS = 3_000
SESSION_GAP_MS = 10_000

ORDER_COLUMNS = ["seq", "order_id", "user_id", "money", "event_time", "arrived_at"]


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_orders")


def keyed_reduce(spark: SparkSession, data_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Each order with its user's money folded by addition so far."""
    df = _orders(spark, data_dir).select("seq", "user_id", "money")
    return aggregates.running_total(df, "user_id", "seq", "money", "money_total", span) \
        .select("seq", "user_id", "money_total")


KEYED_REDUCE_SQL = """
SELECT seq, user_id,
       CAST(sum(money) OVER (PARTITION BY user_id ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS money_total
FROM timed_orders
"""


def route_by_parity(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each order to the ``even`` or ``odd`` side output by the parity of its
    money (null goes to ``odd``); the main output stays empty.  The routes are
    written to their own folders in the new folder ``out``, in one pass, and read back."""
    df = _orders(spark, data_dir).select("seq", "order_id", "money")
    out = out or run_dir(spark, "route_by_parity")
    routing.write_routes(routing.route_by_parity(df, "money"), out)
    return spark.read.parquet(out).select("seq", "order_id", "money", "route")


ROUTE_BY_PARITY_SQL = """
SELECT seq, order_id, money, CASE WHEN money % 2 = 0 THEN 'even' ELSE 'odd' END AS route
FROM timed_orders
"""

# Shared SQL: each order with its window and the watermark it met.
_CLASSIFIED_SQL = """
WITH m AS (
  SELECT *, max(event_time) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                                  AND 1 PRECEDING) - {delay} AS wm,
         event_time - (((event_time % 5000) + 5000) % 5000) AS ws
  FROM timed_orders
), c AS (
  SELECT *, ws + 5000 AS we,
         CASE WHEN wm IS NULL OR wm < ws + 5000 THEN 'on_time'
              WHEN wm < ws + 5000 + 3000 THEN 'late' ELSE 'too_late' END AS class
  FROM m
)
"""


def _classified(spark: SparkSession, data_dir: str, delay_ms: int, lateness_ms: int,
                span: int) -> DataFrame:
    return lateness.classify(_orders(spark, data_dir), "seq", "event_time", WINDOW_MS,
                             delay_ms, lateness_ms, span)


def order_disorder_audit(spark: SparkSession, data_dir: str, delay_ms: int = DISORDER_MS,
                         span: int = lateness.ARRIVAL_SPAN) -> DataFrame:
    """Each order with the watermark it met on arrival and how far its event
    time lay behind the largest event time seen before it."""
    df = _orders(spark, data_dir).select("seq", "order_id", "event_time")
    marked = lateness.arrival_watermark(df, "seq", "event_time", delay_ms, span)
    return marked.select("seq", "order_id", "event_time", "max_before", "watermark",
                         (F.col("max_before") - F.col("event_time")).alias("behind_ms"))


ORDER_DISORDER_AUDIT_SQL = """
WITH m AS (
  SELECT seq, order_id, event_time,
         max(event_time) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING
                               AND 1 PRECEDING) AS max_before
  FROM timed_orders
)
SELECT seq, order_id, event_time, max_before, max_before - 3000 AS watermark,
       max_before - event_time AS behind_ms
FROM m
"""


def order_event_time_sum(spark: SparkSession, data_dir: str, span: int = lateness.ARRIVAL_SPAN) -> DataFrame:
    """Money per user in 5 s event-time windows, watermark 3 s behind, no
    allowed lateness (late rows are dropped)."""
    c = _classified(spark, data_dir, DISORDER_MS, 0, span)
    return lateness.on_time_windows(c, "user_id", {"money": F.sum(F.col("money").cast("long"))})


ORDER_EVENT_TIME_SUM_SQL = _CLASSIFIED_SQL.format(delay=3000) + """
SELECT user_id, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(we) AT TIME ZONE 'UTC') AS window_end,
       CAST(sum(money) AS BIGINT) AS money
FROM c WHERE wm IS NULL OR wm < we
GROUP BY user_id, ws, we
"""


def order_window_stats(spark: SparkSession, data_dir: str, use_sql: bool = False,
                       span: int = lateness.ARRIVAL_SPAN) -> DataFrame:
    """Order count, largest and smallest money per user and 5 s window, with a
    2 s watermark.  With ``use_sql`` the grouping runs as Spark SQL over the
    view ``orders_with_time``; both forms give the same rows."""
    c = _classified(spark, data_dir, STATS_DISORDER_MS, 0, span)
    aggs = {"order_count": F.count(F.lit(1)), "max_money": F.max("money"),
            "min_money": F.min("money")}
    if not use_sql:
        return lateness.on_time_windows(c, "user_id", aggs)
    c.withColumn("event_ts", F.timestamp_millis("event_time")) \
        .createOrReplaceTempView("orders_with_time")
    return spark.sql("""
        SELECT user_id, window.start AS window_start, window.end AS window_end,
               count(*) AS order_count, max(money) AS max_money, min(money) AS min_money
        FROM orders_with_time WHERE lateness = 'on_time'
        GROUP BY user_id, window(event_ts, '5 seconds')
    """)


ORDER_WINDOW_STATS_SQL = _CLASSIFIED_SQL.format(delay=2000) + """
SELECT user_id, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(we) AT TIME ZONE 'UTC') AS window_end,
       count(*) AS order_count, max(money) AS max_money, min(money) AS min_money
FROM c WHERE wm IS NULL OR wm < we
GROUP BY user_id, ws, we
"""


def order_window_members(spark: SparkSession, data_dir: str, span: int = lateness.ARRIVAL_SPAN) -> DataFrame:
    """The on-time orders' event times (``HH:mm:ss`` UTC, in arrival order) in
    each user's 5 s window, with the window's bounds."""
    c = _classified(spark, data_dir, DISORDER_MS, 0, span)
    members = F.transform(F.array_sort(F.collect_list(F.struct("seq", "event_time"))),
                          lambda r: clock_time(r["event_time"]))
    return lateness.on_time_windows(c, "user_id", {"event_times": members})


ORDER_WINDOW_MEMBERS_SQL = _CLASSIFIED_SQL.format(delay=3000) + """
SELECT user_id, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(we) AT TIME ZONE 'UTC') AS window_end,
       list(strftime(epoch_ms(event_time), '%H:%M:%S') ORDER BY seq) AS event_times
FROM c WHERE wm IS NULL OR wm < we
GROUP BY user_id, ws, we
"""


def allowed_lateness(spark: SparkSession, data_dir: str, span: int = lateness.ARRIVAL_SPAN) -> DataFrame:
    """Window sums that stay open 3 s after firing: firing 0 is the on-time
    sum, and each late order emits a corrected sum for its window."""
    c = _classified(spark, data_dir, DISORDER_MS, LATENESS_MS, span)
    return lateness.corrected_firings(c, "user_id", "seq", "money", "money")


ALLOWED_LATENESS_SQL = _CLASSIFIED_SQL.format(delay=3000) + """
, w AS (
  SELECT *,
         sum(CASE WHEN class = 'on_time' THEN money END) OVER (PARTITION BY user_id, ws) AS on_sum,
         sum(CASE WHEN class = 'late' THEN money END) OVER (
           PARTITION BY user_id, ws, class ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS late_sum,
         row_number() OVER (PARTITION BY user_id, ws, class ORDER BY seq) AS k
  FROM c WHERE class <> 'too_late'
)
SELECT user_id, (epoch_ms(ws) AT TIME ZONE 'UTC') AS window_start, (epoch_ms(we) AT TIME ZONE 'UTC') AS window_end, 0 AS firing,
       CAST(sum(money) AS BIGINT) AS money
FROM c WHERE class = 'on_time' GROUP BY user_id, ws, we
UNION ALL
SELECT user_id, (epoch_ms(ws) AT TIME ZONE 'UTC'), (epoch_ms(we) AT TIME ZONE 'UTC'), CAST(k AS INTEGER),
       CAST(CASE WHEN on_sum IS NULL AND late_sum IS NULL THEN NULL
                 ELSE coalesce(on_sum, 0) + coalesce(late_sum, 0) END AS BIGINT)
FROM w WHERE class = 'late'
"""


def late_events(spark: SparkSession, data_dir: str, span: int = lateness.ARRIVAL_SPAN,
                out: str | None = None) -> DataFrame:
    """Orders too late even for the allowed lateness, written unchanged to a
    side output, the new folder ``out``, and read back from it."""
    c = _classified(spark, data_dir, DISORDER_MS, LATENESS_MS, span)
    out = out or run_dir(spark, "late_events")
    c.filter(F.col("lateness") == lateness.TOO_LATE).select(*ORDER_COLUMNS) \
        .write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


LATE_EVENTS_SQL = _CLASSIFIED_SQL.format(delay=3000) + """
SELECT seq, order_id, user_id, money, event_time, arrived_at FROM c WHERE class = 'too_late'
"""


def late_class_summary(spark: SparkSession, data_dir: str, span: int = lateness.ARRIVAL_SPAN) -> DataFrame:
    """Per user and UTC day of event time, the numbers of on-time, late and
    too-late orders."""
    c = _classified(spark, data_dir, DISORDER_MS, LATENESS_MS, span)
    day = F.date_from_unix_date(F.floor(F.col("event_time") / F.lit(86_400_000)).cast("int"))
    cls = F.col("lateness")
    return c.groupBy("user_id", day.alias("day")).agg(
        F.count(F.when(cls == lateness.ON_TIME, 1)).alias("on_time"),
        F.count(F.when(cls == lateness.LATE, 1)).alias("late"),
        F.count(F.when(cls == lateness.TOO_LATE, 1)).alias("too_late"))


LATE_CLASS_SUMMARY_SQL = _CLASSIFIED_SQL.format(delay=3000) + """
SELECT user_id, CAST(epoch_ms(event_time) AS DATE) AS day,
       count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'late') AS late,
       count(*) FILTER (WHERE class = 'too_late') AS too_late
FROM c GROUP BY ALL
"""


def order_session_sum(spark: SparkSession, data_dir: str, hot_rows: int = DEFAULT_SPAN) -> DataFrame:
    """Money per user over event-time sessions ended by a 10 s gap; no row is
    dropped for lateness."""
    df = _orders(spark, data_dir).select("user_id", "money", "event_time")
    return windows.sessions(df, ["user_id"], F.col("event_time"), SESSION_GAP_MS,
                            {"orders": F.count(F.lit(1)),
                             "money": F.sum(F.col("money").cast("long"))},
                            hot_rows=hot_rows)


ORDER_SESSION_SUM_SQL = """
WITH p AS (
  SELECT user_id, money, event_time,
         max(event_time) OVER (PARTITION BY user_id ORDER BY event_time
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM timed_orders
), s AS (
  SELECT *, max(CASE WHEN prev IS NULL OR event_time - prev > 10000 THEN event_time END)
              OVER (PARTITION BY user_id ORDER BY event_time
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM p
)
SELECT user_id, (epoch_ms(sid) AT TIME ZONE 'UTC') AS session_start, (epoch_ms(max(event_time) + 10000) AT TIME ZONE 'UTC') AS session_end,
       count(*) AS orders, CAST(sum(money) AS BIGINT) AS money
FROM s GROUP BY user_id, sid
"""


def watermark_delay_profile(spark: SparkSession, data_dir: str, span: int = lateness.ARRIVAL_SPAN) -> DataFrame:
    """How many orders each watermark delay would keep on time, to choose one for
    the windowed jobs."""
    return lateness.delay_profile(_orders(spark, data_dir), "seq", "event_time", WINDOW_MS, span)


WATERMARK_DELAY_PROFILE_SQL = _CLASSIFIED_SQL.format(delay=0) + """
, n AS (
  SELECT CASE WHEN wm >= we THEN (wm - we) // 1000 + 1 ELSE 0 END AS delay_seconds FROM c
)
SELECT delay_seconds, count(*) AS orders,
       CAST(sum(count(*)) OVER (ORDER BY delay_seconds) AS BIGINT) AS on_time_orders
FROM n GROUP BY delay_seconds
"""
