"""Running (prefix) aggregates over ordered, keyed rows, computed in two levels.

A plain ``Window.partitionBy(keys).orderBy(order)`` sends every row of a key to
one task; a key holding a third of the input would then run on one core and
spill.  Here a hot key's rows are cut into buckets of the order column:

0. a partial-aggregate count finds the largest keys with more rows than a bucket
   should hold; percentiles of their order column cut each into regions of equally
   many rows, and these into spans.  This table is small and sent to all tasks, so
   the input is not shuffled for it.  Every other key keeps a single bucket;
1. inside each ``(keys, bucket)`` the running value comes from an ordinary
   window function, so a hot key is spread over many tasks;
2. each hot key's bucket is reduced to one summary row (a partial aggregate,
   combined map-side before its small shuffle);
3. a window over the summaries gives, per bucket, the aggregate of all
   earlier buckets of the key;
4. that offset is joined back on ``(keys, bucket)`` and combined with the
   in-bucket value.

The summary table has one row per bucket of a hot key, far fewer than the
input; Spark's adaptive planner broadcasts it when its measured size is under
the broadcast threshold and shuffles it otherwise.  If no key is hot, an ordinary
window is all that remains.  The big side is shuffled once, on
``(keys, bucket)``.  A scan over all rows (no keys) uses fixed spans of its
order column, which should then be dense, such as arrival sequence numbers.

Only aggregates whose partial results combine associatively are offered:
``sum``, ``count``, ``max`` and ``last`` (the latest non-null value in order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default number of order values per bucket.  With unique sequence numbers a
#: bucket then holds at most about a million rows of one key.
DEFAULT_SPAN = 1 << 20
#: At most so many keys are cut into buckets.
MOST_HOT_KEYS = 10_000
#: A hot key's rows are first cut into so many equal regions, then each region into spans.
REGIONS = 32

_KINDS = ("sum", "count", "max", "last")
_FRAMES = ("upto", "before", "before_value")


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    kind: ``sum``, ``count``, ``max`` or ``last``.
    value: column name or expression (``None`` counts rows for ``count``).
    frame: ``upto`` (rows up to and including this one), ``before`` (rows
        strictly before this one in row order) or ``before_value`` (rows whose
        single order value is strictly smaller, so rows sharing the order value
        see the same result).
    """

    kind: str
    value: str | Column | None = None
    frame: str = "upto"

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")
        if self.frame not in _FRAMES:
            raise ValueError(f"unknown frame {self.frame!r}")

    def column(self) -> Column:
        if self.value is None:
            return F.lit(1)
        return F.col(self.value) if isinstance(self.value, str) else self.value


def floor_bucket(value: Column, span: int) -> Column:
    """``floor(value / span)`` for an integral column, with ``span`` rounded up
    to a power of two so the division is an exact arithmetic shift (floor
    division for negative values too; no detour through doubles)."""
    bits = max(0, (int(span) - 1).bit_length())
    return F.shiftright(value.cast("long"), bits)


def bucket_by(order_col: str, span: int = DEFAULT_SPAN) -> Column:
    """Bucket of consecutive values of an integral order column."""
    return floor_bucket(F.col(order_col), span)


def _hot_keys(df: DataFrame, keys: list[str], order_col: str, hot_rows: int) -> DataFrame | None:
    """The largest keys with more than ``hot_rows`` rows, their row count (``_scan_rows``) and
    REGIONS + 1 values of the order column between which they have about equally many rows
    (``_scan_cuts``); None if no key is so large.

    There are at most MOST_HOT_KEYS of them, so the table is small whatever the input, and any
    other key holds less than that part of all rows."""
    rows = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_scan_rows"))
            .filter(F.col("_scan_rows") > hot_rows).orderBy(F.desc("_scan_rows")).limit(MOST_HOT_KEYS)
            .select(*[F.col(k).alias(f"_scan_hot_{i}") for i, k in enumerate(keys)], "_scan_rows"))
    found = rows.collect()
    if not found:
        return None
    hot = df.sparkSession.createDataFrame(found, rows.schema)
    shares = F.array(*(F.lit(i / REGIONS) for i in range(REGIONS + 1)))
    cuts = df.join(F.broadcast(hot), _same_key(keys)).groupBy(*hot.columns).agg(
        F.percentile_approx(order_col, shares).alias("_scan_cuts"))
    # Collected, so that all uses of the table see the same estimates.
    return df.sparkSession.createDataFrame(cuts.collect(), cuts.schema)


def _same_key(keys: list[str]) -> list[Column]:
    return [F.col(k).eqNullSafe(F.col(f"_scan_hot_{i}")) for i, k in enumerate(keys)]


def assign_buckets(df: DataFrame, keys: list[str], order_col: str, hot_rows: int,
                   bucket: Column | None = None) -> DataFrame:
    """Add ``_scan_bucket``: 0 for keys with at most ``hot_rows`` rows, and
    for hotter keys a bucket of ``order_col`` (``bucket`` if given, otherwise about
    ``hot_rows`` consecutive rows, also where their order values are unevenly spread).
    ``_scan_rows`` holds a hot key's row count and is null for other keys."""
    hot = _hot_keys(df, keys, order_col, hot_rows)
    if hot is None:
        return df.withColumn("_scan_bucket", F.lit(0).cast("long")).withColumn(
            "_scan_rows", F.lit(None).cast("long"))
    if bucket is None:
        o, cuts = F.col(order_col), F.col("_scan_cuts")
        region = F.least(F.lit(REGIONS), F.greatest(F.lit(1), F.size(F.filter(cuts, lambda c: c <= o))))
        low, high = F.element_at(cuts, region), F.element_at(cuts, region + 1)
        spans = F.ceil(F.col("_scan_rows") / (REGIONS * hot_rows))
        span = F.floor((o - low) * spans / (high - low + 1)).cast("long")
        bucket = region * spans + F.greatest(F.lit(0), F.least(span, spans - 1))
    return (df.join(F.broadcast(hot), _same_key(keys), "left")
            .withColumn("_scan_bucket", F.when(F.col("_scan_rows").isNotNull(), bucket)
                        .otherwise(F.lit(0)).cast("long"))
            .drop(*[f"_scan_hot_{i}" for i in range(len(keys))], "_scan_cuts"))


def running(df: DataFrame, keys: list[str], order: list[str],
            aggregates: dict[str, Running], bucket: Column | None = None,
            hot_rows: int | None = None) -> DataFrame:
    """Add one column per entry of ``aggregates`` holding its running value.

    ``keys`` may be empty for a running value over the whole input.  ``order``
    is the order inside a key (the first column integral); ``bucket``, if
    given, must be non-decreasing along it.  Null keys form one group.

    With ``hot_rows``, only keys holding more rows than that are cut into
    buckets; every other key keeps all its rows in one bucket, needs no
    offsets, and adds one summary row at most.  Without an explicit
    ``bucket``, a hot key is cut along the first order column into buckets of
    about ``hot_rows`` rows each, whatever the column's unit (sequence numbers or
    times) and however unevenly its values are spread.
    """
    b = "_scan_bucket"
    if keys and hot_rows is not None:
        data = assign_buckets(df, keys, order[0], hot_rows, bucket)
        summary_rows = data.filter(F.col("_scan_rows").isNotNull())  # empty if no key is hot
        data = data.drop("_scan_rows")
    else:
        data = df.withColumn(b, bucket_by(order[0]) if bucket is None else bucket)
        summary_rows = data
    order_cols = [F.col(c) for c in order]
    # As one struct, null keys are equal to each other under a plain ``==``, so the
    # join below can use the window's partitioning.
    k = "_scan_key"
    one_key = F.struct(*keys) if keys else F.lit(0)
    data, summary_rows = data.withColumn(k, one_key), summary_rows.withColumn(k, one_key)

    in_bucket = Window.partitionBy(k, b).orderBy(*order_cols)
    frames = {
        "upto": in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "before": in_bucket.rowsBetween(Window.unboundedPreceding, -1),
    }
    if any(a.frame == "before_value" for a in aggregates.values()):
        if len(order) != 1:
            raise ValueError("frame 'before_value' needs exactly one order column")
        frames["before_value"] = in_bucket.rangeBetween(Window.unboundedPreceding, -1)

    inner, summary = [], []
    for name, agg in aggregates.items():
        v = agg.column()
        w = frames[agg.frame]
        if agg.kind == "sum":
            inner.append(F.sum(v).over(w).alias(f"_in_{name}"))
            summary.append(F.sum(v).alias(f"_bk_{name}"))
        elif agg.kind == "count":
            inner.append(F.count(v).over(w).alias(f"_in_{name}"))
            summary.append(F.count(v).alias(f"_bk_{name}"))
        elif agg.kind == "max":
            inner.append(F.max(v).over(w).alias(f"_in_{name}"))
            summary.append(F.max(v).alias(f"_bk_{name}"))
        else:  # last
            inner.append(F.last(v, ignorenulls=True).over(w).alias(f"_in_{name}"))
            present = v.isNotNull()
            summary.append(F.max_by(F.when(present, v),
                                    F.when(present, F.struct(*order_cols))).alias(f"_bk_{name}"))

    with_inner = data.select("*", *inner)

    # One summary row per (key, bucket), then offsets from earlier buckets.
    earlier = Window.partitionBy(k).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = []
    for name, agg in aggregates.items():
        s = F.col(f"_bk_{name}")
        if agg.kind in ("sum", "count"):
            off = F.sum(s).over(earlier)
        elif agg.kind == "max":
            off = F.max(s).over(earlier)
        else:
            off = F.last(s, ignorenulls=True).over(earlier)
        offsets.append(off.alias(f"_off_{name}"))
    summaries = summary_rows.groupBy(k, b).agg(*summary).select(k, b, *offsets)
    joined = with_inner.join(summaries, on=[k, b], how="left")

    out = []
    for name, agg in aggregates.items():
        i, o = F.col(f"_in_{name}"), F.col(f"_off_{name}")
        if agg.kind == "sum":
            val = F.when(i.isNull() & o.isNull(), F.lit(None)).otherwise(
                F.coalesce(i, F.lit(0)) + F.coalesce(o, F.lit(0)))
        elif agg.kind == "count":
            val = i + F.coalesce(o, F.lit(0))
        elif agg.kind == "max":
            val = F.greatest(i, o)
        else:
            val = F.coalesce(i, o)
        out.append(val.alias(name))

    return joined.select(*df.columns, *out)
