"""Running fold of each key's records with a user's binary function.

The function is an associative NumPy ufunc (``np.add``, ``np.multiply``,
``np.maximum``, ``np.minimum``, ``np.bitwise_or``, ...): after every record,
its key's fold of all non-null values so far (null while none), in ``seq``
order.  Associativity lets the fold run in two levels like the other running
operators (:mod:`tidemark.operators.scan`):

1. hot keys are cut into buckets of about ``hot_rows`` rows; each bucket is
   folded with ``ufunc.accumulate`` in vectorised pandas.  Sparse keys stay
   whole and are grouped by a hash of the key, so one pandas call folds many
   of them at once;
2. each bucket's total is folded into the totals of the key's earlier
   buckets (a small table);
3. that offset is combined with the in-bucket values, again with the ufunc.

Where a Spark built-in aggregate expresses the fold (sum, count, max, min),
:func:`tidemark.operators.aggregates.running_total` and friends stay in the
JVM and are faster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from tidemark.operators.scan import DEFAULT_SPAN, assign_buckets

#: Hash groups for keys that are not cut into buckets.
DEFAULT_KEY_GROUPS = 1024


def _fold(values: np.ndarray, present: np.ndarray, ufunc: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Running fold of the present values, carried over absent ones; the
    second array says whether any value was present so far."""
    out = np.zeros(len(values), dtype=values.dtype)
    rank = np.cumsum(present) - 1  # index among present values of the latest one
    seen = rank >= 0
    if seen.any():
        out[seen] = ufunc.accumulate(values[present])[rank[seen]]
    return out, seen


def running_reduce(df: DataFrame, key: str, seq: str, value: str, ufunc: np.ufunc, out: str,
                   hot_rows: int = DEFAULT_SPAN,
                   key_groups: int = DEFAULT_KEY_GROUPS) -> DataFrame:
    """Each row with its key's running fold of ``value`` by ``ufunc`` in
    ``seq`` order: ``seq, key, value, out``.  Integral values fold as 64-bit
    integers, others as doubles."""
    integral = dict(df.dtypes)[value] in ("tinyint", "smallint", "int", "bigint")
    vtype, np_type = (LongType(), "int64") if integral else (DoubleType(), "float64")
    key_type = df.schema[key].dataType
    data = assign_buckets(df.select(seq, key, value), [key], seq, hot_rows)
    hot = F.col("_scan_rows").isNotNull()
    group = F.when(hot, F.xxhash64(F.col(key), F.col("_scan_bucket"))) \
        .otherwise(F.pmod(F.xxhash64(F.col(key)), F.lit(key_groups)))
    inner_schema = StructType([
        StructField(seq, LongType()), StructField(key, key_type),
        StructField(value, df.schema[value].dataType), StructField("_scan_bucket", LongType()),
        StructField("_in", vtype), StructField("_in_has", BooleanType()),
        StructField("_last", BooleanType()), StructField("_hot", BooleanType())])

    def fold_groups(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([seq], kind="stable").reset_index(drop=True)
        ins, has = np.zeros(len(frame), dtype=np_type), np.zeros(len(frame), dtype=bool)
        last = np.zeros(len(frame), dtype=bool)
        groups = frame.groupby([key, "_scan_bucket"], sort=False, dropna=False).indices
        for idx in groups.values():
            vals = frame[value].to_numpy()[idx]
            present = ~pd.isna(vals)
            folded, seen = _fold(np.where(present, vals, 0).astype(np_type), present, ufunc)
            ins[idx], has[idx] = folded, seen
            last[idx[-1]] = True
        return frame.assign(_in=ins, _in_has=has, _last=last,
                            _hot=frame["_scan_rows"].notna())[
            [seq, key, value, "_scan_bucket", "_in", "_in_has", "_last", "_hot"]]

    inner = data.withColumn("_group", group).groupBy("_group") \
        .applyInPandas(fold_groups, inner_schema)

    # Offsets: fold of the totals of a hot key's earlier buckets (other keys
    # have a single bucket and no offset).
    totals = inner.filter(F.col("_last") & F.col("_hot"))
    offset_schema = StructType([StructField(key, key_type), StructField("_scan_bucket", LongType()),
                                StructField("_off", vtype), StructField("_off_has", BooleanType())])

    def fold_buckets(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("_scan_bucket", kind="stable").reset_index(drop=True)
        vals = frame["_in"].to_numpy().astype(np_type)
        present = frame["_in_has"].to_numpy().astype(bool)
        folded, seen = _fold(vals, present, ufunc)
        # Exclusive: a bucket sees the buckets before it.
        off = np.concatenate([np.zeros(1, dtype=np_type), folded[:-1]])
        off_has = np.concatenate([[False], seen[:-1]])
        return pd.DataFrame({key: frame[key], "_scan_bucket": frame["_scan_bucket"],
                             "_off": off, "_off_has": off_has})

    offsets = totals.select(key, "_scan_bucket", "_in", "_in_has").groupBy(key) \
        .applyInPandas(fold_buckets, offset_schema)
    joined = inner.join(offsets.withColumnRenamed(key, "_key2")
                        .withColumnRenamed("_scan_bucket", "_bucket2"),
                        on=[F.col(key).eqNullSafe(F.col("_key2")),
                            F.col("_scan_bucket") == F.col("_bucket2")], how="left")

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            off_has = frame["_off_has"].fillna(False).to_numpy(dtype=bool)
            in_has = frame["_in_has"].to_numpy(dtype=bool)
            off = frame["_off"].fillna(0).to_numpy().astype(np_type)
            ins = frame["_in"].to_numpy().astype(np_type)
            both = ufunc(off, ins)
            result = np.where(off_has & in_has, both, np.where(in_has, ins, off))
            yield pd.DataFrame({seq: frame[seq], key: frame[key], value: frame[value],
                                out: result, "_null": ~(off_has | in_has)})

    combined_schema = StructType([StructField(seq, LongType()), StructField(key, key_type),
                                  StructField(value, df.schema[value].dataType),
                                  StructField(out, vtype), StructField("_null", BooleanType())])
    result = joined.select(seq, key, value, "_in", "_in_has", "_off", "_off_has") \
        .mapInPandas(combine, combined_schema)
    return result.select(seq, key, value, F.when(~F.col("_null"), F.col(out)).alias(out))
