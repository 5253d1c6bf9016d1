"""Folds of each key's rows with any function, in order.

A function that is not associative needs its rows one after the other.  Spark sorts them by key
and order, spilling to disk where needed; each task then walks through its rows and carries
one value, so no key is ever held in memory.  The rows of one key are read by one task: use
:mod:`tidemark.operators.scan` or :mod:`tidemark.operators.reduce` for sums, maxima and other
associative functions, which spread a hot key over many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def running_fold(df: DataFrame, key: str, order: str, value: str, function: Callable[[Any, Any], Any],
                 out: str, out_type: str) -> DataFrame:
    """``order``, ``key`` and ``out`` for each row: ``function(so_far, value)`` with the result
    of the key's row before it, None at first.

    Null keys form one group, and the function gets null values as None.  Rows equal in ``order``
    follow each other by value.
    """
    rows = df.select(order, F.col(key).alias("_key"), F.col(value).alias("_value"))
    schema = rows.select(order, F.col("_key").alias(key), F.lit(None).cast(out_type).alias(out)).schema

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, so_far = object(), None
        for batch in batches:
            results = []
            for k, v in zip(batch["_key"].to_pylist(), batch["_value"].to_pylist()):
                if k != last:
                    last, so_far = k, None
                so_far = function(so_far, v)
                results.append(so_far)
            yield pa.record_batch([batch[order], batch["_key"], pa.array(results, types[2])],
                                  names=[order, key, out])

    types = df.sparkSession.createDataFrame([], schema).toArrow().schema.types
    return rows.repartition("_key").sortWithinPartitions("_key", order, "_value").mapInArrow(fold, schema)
