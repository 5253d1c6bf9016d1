"""Grouped and running aggregates, and aggregate changelogs.

Grouped aggregates are plain ``groupBy().agg()``: Spark combines partial
aggregates map-side, so a hot key costs one row per partition in the shuffle.
Running aggregates ("emit the key's result after every record") use the
two-level scan in :mod:`tidemark.operators.scan`, so a hot key is spread over
many tasks.  Sums are 64-bit; nulls follow SQL rules (ignored, and the result
is null while every value seen is null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scan import DEFAULT_SPAN, Running, running
from tidemark.streaming import keyed_state


def valid_number(c: Column) -> Column:
    """The value, or null when it is null or NaN (Spark orders NaN above every
    number, so readings must drop it before a maximum or a comparison)."""
    return F.when(~F.isnan(c), c)


def group_sum(df: DataFrame, key: str, value: str, out: str | None = None) -> DataFrame:
    """64-bit sum of ``value`` per distinct ``key`` (nulls form one group)."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(out or value))


def group_having(df: DataFrame, key: str, value: str, target: int) -> DataFrame:
    """Groups whose 64-bit sum equals ``target``; a null sum never matches."""
    return group_sum(df, key, value).filter(F.col(value) == F.lit(target).cast("long"))


def group_count_avg(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows and mean of non-null values per key (NaN when any value is NaN)."""
    return df.groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("cnt"), F.avg(value).alias("avg_temp"))


def running_total(df: DataFrame, key: str, seq: str, value: str, out: str,
                  span: int = DEFAULT_SPAN) -> DataFrame:
    """After every row, the 64-bit sum of non-null ``value`` of its key so far
    (null while none), in ``seq`` order; rows sharing a seq are folded one
    after the other in either order.  Streams keep the total in keyed state."""
    if df.isStreaming:
        return keyed_state.running_fold(df, "sum", key, seq, value, out)
    return running(df, [key], [seq],
                   {out: Running("sum", F.col(value).cast("long"))},
                   None, hot_rows=span)


def running_count(df: DataFrame, key: str, seq: str, out: str = "n",
                  span: int = DEFAULT_SPAN) -> DataFrame:
    """1-based position of every row within its key in ``seq`` order."""
    if df.isStreaming:
        return keyed_state.running_fold(df, "count", key, seq, None, out)
    return running(df, [key], [seq], {out: Running("count")}, None,
                   hot_rows=span)


def running_max(df: DataFrame, key: str, seq: str, value: str, out: str,
                span: int = DEFAULT_SPAN) -> DataFrame:
    """Largest value (nulls and NaN skipped) of the key at or before each row."""
    if df.isStreaming:
        return keyed_state.running_fold(df, "max", key, seq, value, out)
    return running(df, [key], [seq],
                   {out: Running("max", valid_number(F.col(value)))},
                   None, hot_rows=span)


def running_max_by(df: DataFrame, key: str, seq: str, value: str,
                   carry: list[str], prefix: str = "max_",
                   span: int = DEFAULT_SPAN) -> DataFrame:
    """For every row, the whole earlier-or-current row of its key with the
    largest ``value`` (nulls and NaN skipped); the earliest wins a tie.

    Adds ``prefix + c`` for ``seq``, ``value`` and each ``carry`` column.
    Streams keep the winner in keyed state (one integral carry column).
    """
    if df.isStreaming:
        if len(carry) != 1:
            raise ValueError("the streaming form carries exactly one column")
        return keyed_state.running_max_by(df, key, seq, value, carry[0], prefix)
    v = valid_number(F.col(value))
    # Larger value first, then smaller seq (negated) wins a tie.
    best = F.when(v.isNotNull(), F.struct(
        v.alias("v"), (-F.col(seq)).alias("neg_seq"),
        *[F.col(c).alias(c) for c in carry]))
    scanned = running(df, [key], [seq], {"_best": Running("max", best)},
                      None, hot_rows=span)
    return scanned.select(
        *df.columns,
        (-F.col("_best.neg_seq")).alias(prefix + seq),
        *[F.col(f"_best.{c}").alias(prefix + c) for c in carry],
        F.col("_best.v").alias(prefix + value))


def sum_changelog(df: DataFrame, key: str, seq: str, value: str,
                  span: int = DEFAULT_SPAN) -> DataFrame:
    """History of a per-key running sum as withdraw/add rows.

    A key's first record adds its result.  Each later record withdraws the
    old result and adds the new one, or emits nothing when the result is
    unchanged (nulls compare equal).  Output: ``seq, key, is_add, value``,
    where ``value`` is the result carried.  Per key, adds minus withdrawals
    leave exactly the final sum.
    """
    if df.isStreaming:
        return keyed_state.sum_changelog(df, key, seq, value)
    v = F.col(value).cast("long")
    scanned = running(df, [key], [seq], {
        "_new": Running("sum", v, "upto"),
        "_old": Running("sum", v, "before"),
        "_seen": Running("count", None, "before"),
    }, None, hot_rows=span)
    change = F.struct(F.lit(True).alias("is_add"), F.col("_new").alias("v"))
    withdraw = F.struct(F.lit(False).alias("is_add"), F.col("_old").alias("v"))
    changes = (F.when(F.col("_seen") == 0, F.array(change))
               .when(F.col("_new").eqNullSafe(F.col("_old")), F.array().cast(
                   "array<struct<is_add:boolean,v:bigint>>"))
               .otherwise(F.array(withdraw, change)))
    return (scanned.select(seq, key, F.inline(changes))
            .select(seq, key, "is_add", F.col("v").alias(value)))
