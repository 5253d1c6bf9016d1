"""Stateful alerts over keyed readings: sudden jumps, sustained rises and
delayed notices.

Readings are taken per key in ``seq`` order; null and NaN readings are
skipped and rows sharing a seq (redeliveries) count as separate readings.
The previous reading and the run numbering come from the two-level scan in
:mod:`tidemark.operators.scan`, so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.aggregates import valid_number
from tidemark.operators.scan import DEFAULT_SPAN, Running, running
from tidemark.session import materialize
from tidemark.streaming import keyed_state

#: Differences this close below the threshold count as reaching it, so that
#: decimal readings such as 33.0 - 23.0 compare as intended.
JUMP_TOLERANCE = 1e-9


def previous_reading(df: DataFrame, key: str, seq: str, value: str,
                     span: int = DEFAULT_SPAN) -> DataFrame:
    """Valid readings (not null, not NaN) with ``previous``, the key's
    reading just before each one (null for the first)."""
    readings = df.filter(valid_number(F.col(value)).isNotNull())
    return running(readings, [key], [seq],
                   {"previous": Running("last", F.col(value), "before")},
                   None, hot_rows=span)


def jump_alerts(df: DataFrame, key: str, seq: str, value: str, threshold: float,
                span: int = DEFAULT_SPAN) -> DataFrame:
    """``seq, key, previous, current`` for each reading that differs from the
    key's previous reading by at least ``threshold``.  The first reading never
    alerts; every reading becomes the previous one."""
    if df.isStreaming:
        return keyed_state.jump_alerts(df, key, seq, value, threshold, JUMP_TOLERANCE)
    prev = previous_reading(df, key, seq, value, span)
    return (prev.filter(F.abs(F.col(value) - F.col("previous"))
                        >= F.lit(threshold) - F.lit(JUMP_TOLERANCE))
            .select(seq, key, "previous", F.col(value).alias("current")))


def rising_alerts(df: DataFrame, key: str, seq: str, value: str, time: str,
                  interval_s: float, span: int = DEFAULT_SPAN,
                  disorder: str | None = None) -> DataFrame:
    """Alerts when a reading rose and ``interval_s`` passed with no flat or
    falling reading.

    Per reading at time t: a pending timer due at or before t fires first
    (alert at its due time) and clears; then a strict rise arms a timer at
    ``t + interval`` unless one is pending, and a flat or lower reading cancels
    it.  Timers pending at the end of input fire.

    A flat or falling reading always leaves no timer, so each key splits into
    runs: one such reading followed by strict rises.  A run's timers depend
    only on its rises and on the time of the next run's first reading, so runs
    are folded independently (with Spark's ``aggregate``), one grouped row per
    run; a hot key is spread over its many runs.  The readings with their rise
    flags are written once to the shared folder between the two passes.
    A stream needs ``disorder``: how far behind the latest time readings may arrive.
    Output: ``key, alert_time``.
    """
    if df.isStreaming:
        return keyed_state.rising_alerts(df, key, seq, value, time, interval_s,
                                         keyed_state.stated_disorder(disorder))
    interval_us = int(round(interval_s * 1_000_000))
    prev = previous_reading(df, key, seq, value, span)
    rise = F.col("previous").isNotNull() & (F.col(value) > F.col("previous"))
    flagged = materialize(prev.select(
        key, seq, F.unix_micros(F.col(time)).alias("_t"), rise.alias("_rise"),
        F.when(rise, 0).otherwise(1).alias("_rise_last")), "rising_alerts")
    # Of two copies of a reading, the first may rise and the second is flat;
    # ordering rises first within a seq keeps that order.
    runs = running(flagged, [key], [seq, "_rise_last"],
                   {"_run": Running("count", F.when(~F.col("_rise"), F.lit(1)), "upto")},
                   None, hot_rows=span)
    # A run's first reading also breaks the run before it: send it there too.
    target = F.when(F.col("_rise"), F.array(F.col("_run"))) \
        .otherwise(F.array(F.col("_run"), F.col("_run") - 1))
    per_run = (runs.select(key, seq, "_t", "_rise", "_run", F.explode(target).alias("_of"))
               .groupBy(key, "_of").agg(
                   F.min(F.when(F.col("_run") > F.col("_of"), F.col("_t"))).alias("_breaker_t"),
                   F.array_sort(F.collect_list(F.when(F.col("_rise"), F.struct(
                       F.col(seq).alias("s"), F.col("_t").alias("t"))))).alias("_rises")))
    init = F.struct(F.lit(None).cast("long").alias("due"),
                    F.array().cast("array<bigint>").alias("alerts"))

    def step(acc, r):
        due = acc["due"]
        fires = due.isNotNull() & (r["t"] >= due)
        return F.struct(
            F.when(due.isNull() | fires, r["t"] + F.lit(interval_us)).otherwise(due).alias("due"),
            F.when(fires, F.array_append(acc["alerts"], due)).otherwise(acc["alerts"])
            .alias("alerts"))

    def finish(acc):
        due = acc["due"]
        last_fires = due.isNotNull() & (F.col("_breaker_t").isNull()
                                        | (F.col("_breaker_t") >= due))
        return F.when(last_fires, F.array_append(acc["alerts"], due)).otherwise(acc["alerts"])

    alerts = F.aggregate(F.col("_rises"), init, step, finish)
    return per_run.select(key, F.explode(alerts).alias("_due")) \
        .select(key, F.timestamp_micros(F.col("_due")).alias("alert_time"))


def delayed_notices(df: DataFrame, key: str, seq: str, time_s: str, delay_s: int,
                    disorder: str | None = None) -> DataFrame:
    """Each row emits ``length`` (its key's length in code points) at once and
    schedules a notice for its key ``delay_s`` later; notices due at the same
    time for the same key merge into one.  All notices fire by the end.

    Output: ``kind, seq, key, at, id_length``.  On a stream the merge is a
    de-duplication on ``(key, due time)`` whose state is dropped once the
    event-time watermark (``disorder`` behind the latest due time) passes it;
    a stream must state ``disorder``, and it must cover the latest a reading can
    arrive, since Spark drops rows behind the watermark.
    """
    lengths = df.select(F.lit("length").alias("kind"), F.col(seq).cast("long").alias("seq"),
                        F.col(key), F.timestamp_seconds(F.col(time_s)).alias("at"),
                        F.length(F.col(key)).cast("int").alias("id_length"))
    due = df.select(key, F.timestamp_seconds(F.col(time_s) + F.lit(delay_s)).alias("_due"))
    if df.isStreaming:
        merged = (due.withWatermark("_due", keyed_state.stated_disorder(disorder))
                  .dropDuplicates([key, "_due"]))
    else:
        merged = due.distinct()
    notices = (merged
               .select(F.lit("notice").alias("kind"), F.lit(None).cast("long").alias("seq"),
                       F.col(key), F.col("_due").alias("at"),
                       F.lit(None).cast("int").alias("id_length")))
    return lengths.unionByName(notices)
