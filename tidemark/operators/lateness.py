"""Event time, watermarks and late data.

The watermark a row meets is the largest event time among rows that arrived
before it (smaller ``seq``, over all keys) minus the allowed disorder.  Rows
sharing a seq are redeliveries and see the same watermark.  The watermark is a
running maximum over the whole input, computed by the two-level scan of
:mod:`tidemark.operators.scan`, so no single task sees every row.

Lateness is judged by the row's **window**, not its own time.  With ``end``
the end of the row's window:

============================  ==========  =====================================
condition                     class       effect
============================  ==========  =====================================
no watermark, or wm < end     on_time     counted in the window's first firing
end <= wm < end + lateness    late        emits a corrected result
wm >= end + lateness          too_late    counted nowhere; sent to a side output
============================  ==========  =====================================

A batch input closes all windows at its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.scan import Running, bucket_by, running
from tidemark.operators.windows import epoch_ms_window

ON_TIME, LATE, TOO_LATE = "on_time", "late", "too_late"
#: Sequence numbers that one step of the watermark scan covers.  Whole rows pass through it, so
#: it holds fewer than other scans do; each step adds only one row to the summaries.
ARRIVAL_SPAN = 1 << 16


def arrival_watermark(df: DataFrame, seq: str, event_time: str, delay_ms: int,
                      span: int = ARRIVAL_SPAN, prior_max: int | None = None) -> DataFrame:
    """Add ``max_before`` (largest event time among rows with a smaller seq,
    null for the first) and ``watermark`` (``max_before - delay_ms``).

    ``prior_max`` is the largest event time of earlier input not in ``df``
    (the batches a stream has already processed)."""
    scanned = running(df, [], [seq],
                      {"max_before": Running("max", F.col(event_time), "before_value")},
                      bucket_by(seq, span))
    if prior_max is not None:
        scanned = scanned.withColumn("max_before",
                                     F.greatest(F.col("max_before"), F.lit(prior_max).cast("long")))
    return scanned.withColumn("watermark", F.col("max_before") - F.lit(delay_ms))


def classify(df: DataFrame, seq: str, event_time: str, window_ms: int,
             delay_ms: int, lateness_ms: int = 0,
             span: int = ARRIVAL_SPAN, prior_max: int | None = None) -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms``, ``watermark`` and
    ``lateness`` (``on_time``, ``late`` or ``too_late``)."""
    marked = arrival_watermark(df, seq, event_time, delay_ms, span, prior_max) \
        .drop("max_before")
    start = epoch_ms_window(F.col(event_time), window_ms)
    wm, end = F.col("watermark"), F.col("window_end_ms")
    return (marked.withColumn("window_start_ms", start)
            .withColumn("window_end_ms", start + F.lit(window_ms))
            .withColumn("lateness",
                        F.when(wm.isNull() | (wm < end), F.lit(ON_TIME))
                        .when(wm < end + F.lit(lateness_ms), F.lit(LATE))
                        .otherwise(F.lit(TOO_LATE))))


def _window_cols(key: str) -> list[Column]:
    return [F.col(key),
            F.timestamp_millis(F.col("window_start_ms")).alias("window_start"),
            F.timestamp_millis(F.col("window_end_ms")).alias("window_end")]


def on_time_windows(classified: DataFrame, key: str, aggs: dict[str, Column]) -> DataFrame:
    """One row per key and window with on-time rows: the window's single
    on-time firing, aggregated with ``aggs``."""
    return (classified.filter(F.col("lateness") == ON_TIME)
            .groupBy(key, "window_start_ms", "window_end_ms")
            .agg(*[c.alias(n) for n, c in aggs.items()])
            .select(*_window_cols(key), *aggs))


def corrected_firings(classified: DataFrame, key: str, seq: str, value: str,
                      out: str) -> DataFrame:
    """Firings of windows that stay open for late rows.

    Firing 0 is the on-time sum of a window that has on-time rows.  Each late
    row, in seq order, fires again with the sum of the window's on-time rows
    and its late rows up to and including this one (copies take consecutive
    numbers).  Sums are 64-bit over non-null values, null when all are null.

    The window over ``(key, window)`` holds one key's rows of one event-time
    window, which is bounded by the window length and the lateness.
    """
    v = F.col(value).cast("long")
    accepted = classified.filter(F.col("lateness") != TOO_LATE)
    late = F.col("lateness") == LATE
    grp = Window.partitionBy(key, "window_start_ms")
    upto = grp.orderBy(F.col(seq), late.cast("int")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_sum = F.sum(F.when(~late, v)).over(grp)
    late_sum = F.sum(F.when(late, v)).over(upto)
    late_n = F.count(F.when(late, F.lit(1))).over(upto)
    on_seen = F.count(F.when(~late, F.lit(1))).over(upto)
    corrected = F.when(on_sum.isNull() & late_sum.isNull(), F.lit(None).cast("long")) \
        .otherwise(F.coalesce(on_sum, F.lit(0)) + F.coalesce(late_sum, F.lit(0)))
    # One pass: each late row emits its correction, and the window's first
    # on-time row emits the on-time firing.
    firings = F.array(
        F.when(late, F.struct(late_n.cast("int").alias("firing"), corrected.alias(out))),
        F.when(~late & (on_seen == 1), F.struct(F.lit(0).alias("firing"), on_sum.alias(out))))
    return (accepted.select(*_window_cols(key), firings.alias("_fs"))
            .select(key, "window_start", "window_end",
                    F.explode(F.filter("_fs", lambda f: f.isNotNull())).alias("_f"))
            .select(key, "window_start", "window_end", "_f.firing", f"_f.{out}"))


def window_results(classified: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Final state of each window after all firings: its sum over on-time and
    late rows and its number of firings (1 for the on-time firing, plus one per
    late row)."""
    v = F.col(value).cast("long")
    return (classified.filter(F.col("lateness") != TOO_LATE)
            .groupBy(key, "window_start_ms", "window_end_ms")
            .agg(F.sum(v).alias(out),
                 (F.max(F.when(F.col("lateness") == ON_TIME, 1).otherwise(0))
                  + F.count(F.when(F.col("lateness") == LATE, 1))).cast("long").alias("firings"))
            .select(*_window_cols(key), out, "firings"))


def delay_profile(df: DataFrame, seq: str, event_time: str, window_ms: int,
                  span: int = ARRIVAL_SPAN) -> DataFrame:
    """How many rows each watermark delay keeps on time, in whole seconds: ``delay_seconds``,
    ``orders`` that need just this delay, and ``on_time_orders`` that are on time under it.

    The delay a row needs follows from the latest event time before it, so one pass serves all
    delays, and running totals are taken over the different delays only.
    """
    marked = arrival_watermark(df.select(seq, event_time), seq, event_time, 0, span)
    behind = F.col("max_before") - epoch_ms_window(F.col(event_time), window_ms) - F.lit(window_ms)
    need = F.when(behind >= 0, F.floor(behind / 1000) + 1).otherwise(0).cast("long")
    delays = marked.groupBy(need.alias("delay_seconds")).agg(F.count("*").alias("orders"))
    return running(delays, [], ["delay_seconds"], {"on_time_orders": Running("sum", "orders")})
