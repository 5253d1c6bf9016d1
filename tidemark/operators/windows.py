"""Time, session and count windows per key.

Time windows are ``[start, end)`` and aligned to the Unix epoch; an empty
window emits nothing.  Grouping on ``(key, window)`` lets Spark aggregate
partially map-side, and a hot key is split over its many windows.

Sessions are cut where the gap to the key's previous event exceeds ``gap``
(events exactly one gap apart share a session).  Instead of Spark's
``session_window`` (which sorts all of a key's rows in one task) the gap test
and the session start come from two-level scans bucketed by time, so a hot key
is spread over many tasks; the sessions are then an ordinary grouped
aggregate.

Count windows number a key's records ``n = 1, 2, ...`` and fire when
``n % slide == 0``, covering records ``max(1, n - size + 1) .. n``.  Each
record is sent to the (at most ``ceil(size / slide)``) firings that cover it,
and each firing is a grouped aggregate over ``(key, n)``; no key is gathered
in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_SPAN, Running, running
from tidemark.session import materialize
from tidemark.streaming import keyed_state


def time_window(df: DataFrame, keys: list[str], ts: str, size: str,
                aggs: dict[str, Column], slide: str | None = None,
                disorder: str | None = None) -> DataFrame:
    """Tumbling (or, with ``slide``, sliding) windows of a timestamp column.

    Output: ``keys, window_start, window_end`` and one column per aggregate.
    On a stream, ``disorder`` (how far behind the latest time rows may arrive) lets
    windows finish, so that they can be appended and their state dropped; without
    it every window stays open and only complete or update output is possible.
    """
    if df.isStreaming and disorder is not None:
        df = df.withWatermark(ts, disorder)
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.groupBy(*keys, w.alias("_w"))
            .agg(*[c.alias(n) for n, c in aggs.items()])
            .select(*keys, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), *aggs))


def window_apply(df: DataFrame, keys: list[str], ts: str, size: str, columns: list[str],
                 fn, name: str) -> DataFrame:
    """A function over all of a window's rows: ``fn`` receives the window's
    rows (an array of structs of ``columns``, sorted) and its ``start`` and
    ``end`` columns, and returns the column ``name``.

    The rows of one key's window are gathered in one place, so this suits
    windows whose contents are bounded; incremental aggregates should use
    :func:`time_window` instead.
    """
    w = F.window(ts, size)
    grouped = (df.groupBy(*keys, w.alias("_w"))
               .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("_rows")))
    return grouped.select(*keys, F.col("_w.start").alias("window_start"),
                          F.col("_w.end").alias("window_end"),
                          fn(F.col("_rows"), F.col("_w.start"), F.col("_w.end")).alias(name))


def epoch_ms_window(event_ms: Column, size_ms: int) -> Column:
    """Start (epoch ms) of the epoch-aligned window of ``size_ms`` holding
    ``event_ms``; correct for instants before 1970 as well."""
    return F.floor(event_ms / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def sessions(df: DataFrame, keys: list[str], time_ms: Column, gap_ms: int,
             aggs: dict[str, Column], unit: str = "ms", hot_rows: int = DEFAULT_SPAN,
             disorder: str | None = None) -> DataFrame:
    """Gap sessions per key over an integral epoch time expression.

    ``unit`` is ``ms`` or ``us`` and applies to the time and the gap.  Keys
    with more than ``hot_rows`` rows are cut into time buckets of about that
    many rows.  Returns ``keys, session_start, session_end`` (timestamps:
    first event, and last event plus the gap) and ``aggs``.

    On a stream, sessions come from Spark's ``session_window`` under a
    watermark of ``disorder``, which a stream must state, and are emitted in append
    mode once the watermark passes their end.
    """
    to_ts = {"ms": F.timestamp_millis, "us": F.timestamp_micros}[unit]
    if df.isStreaming:
        gap = f"{gap_ms} milliseconds" if unit == "ms" else f"{gap_ms} microseconds"
        timed = df.withColumn("_sess_ts", to_ts(time_ms)).withWatermark(
            "_sess_ts", keyed_state.stated_disorder(disorder))
        return (timed.groupBy(*keys, F.session_window("_sess_ts", gap).alias("_s"))
                .agg(*[c.alias(n) for n, c in aggs.items()])
                .select(*keys, F.col("_s.start").alias("session_start"),
                        F.col("_s.end").alias("session_end"), *aggs))
    t = "_sess_t"
    data = df.withColumn(t, time_ms)
    # Latest strictly earlier event time; rows sharing a time see the same
    # value, so they start (or continue) the same session whatever their order.
    prev = running(data, keys, [t], {"_prev": Running("max", F.col(t), "before_value")},
                   None, hot_rows)
    # Written once between the passes, so the second does not recompute the first.
    starts = materialize(prev.withColumn(
        "_start_t", F.when(F.col("_prev").isNull() | (F.col(t) - F.col("_prev") > gap_ms),
                           F.col(t))).drop("_prev"), "sessions")
    # Each event's session start is the latest start at or before it.
    tagged = running(starts, keys, [t],
                     {"_session": Running("max", F.col("_start_t"), "upto")}, None, hot_rows)
    return (tagged.groupBy(*keys, "_session")
            .agg(F.max(t).alias("_last"), *[c.alias(n) for n, c in aggs.items()])
            .select(*keys,
                    to_ts(F.col("_session")).alias("session_start"),
                    to_ts(F.col("_last") + gap_ms).alias("session_end"),
                    *aggs))


def count_windows(df: DataFrame, key: str, seq: str, size: int, slide: int,
                  aggs: dict[str, Column],
                  span: int = DEFAULT_SPAN) -> DataFrame:
    """Count windows of ``size`` records firing every ``slide`` records.

    ``aggs`` maps output names to aggregate columns over the covered records.
    Output: ``key, last_n`` (n at firing) and the aggregates.  Records after
    the last firing emit nothing.
    """
    numbered = running(df, [key], [seq], {"_m": Running("count")}, None,
                       hot_rows=span)
    m = F.col("_m")
    first = F.ceil(m / F.lit(slide)).cast("long") * F.lit(slide)
    last = m + F.lit(size - 1)
    targets = F.when(first <= last, F.sequence(first, last, F.lit(slide).cast("long"))) \
        .otherwise(F.array().cast("array<bigint>"))
    fired = (numbered.withColumn("last_n", F.explode(targets))
             .groupBy(key, "last_n")
             .agg(F.max(m).alias("_top"), *[c.alias(n) for n, c in aggs.items()]))
    # A firing exists only when its n-th record exists.
    return fired.filter(F.col("_top") == F.col("last_n")).drop("_top")
