"""The general associative running reduce against row-by-row folds and the
built-in running operators, with hot keys cut into buckets."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import aggregates
from tidemark.operators.reduce import running_reduce


def _model(rows, fn):
    state, out = defaultdict(lambda: None), {}
    for seq, k, v in sorted(rows, key=lambda r: r[0]):
        if v is not None:
            state[k] = v if state[k] is None else fn(state[k], v)
        out[seq] = state[k]
    return out


@pytest.mark.parametrize("ufunc,fn", [(np.add, lambda a, b: a + b),
                                      (np.maximum, max),
                                      (np.multiply, lambda a, b: a * b)])
def test_reduce_matches_row_by_row_fold(spark, ufunc, fn):
    # Values are small so products stay exact; one key is hot.
    rows = [(i, "hot" if i % 2 else f"k{i % 7}" if i % 5 else None,
             None if i % 9 == 0 else (i % 3) - 1 if ufunc is np.multiply else (i * 37) % 11 - 5)
            for i in range(1, 301)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    got = {r.seq: r.total for r in running_reduce(df, "k", "seq", "v", ufunc, "total",
                                                  hot_rows=16, key_groups=4).collect()}
    assert got == _model(rows, fn)


def test_reduce_agrees_with_built_in_sum(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    orders = spark.read.parquet(f"{d}/timed_orders.parquet").select("seq", "user_id", "money")
    got = running_reduce(orders, "user_id", "seq", "money", np.add, "total", hot_rows=200)
    want = aggregates.running_total(orders, "user_id", "seq", "money", "total")
    cols = ["seq", "user_id", "total"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
    assert got.filter(F.col("total").isNull()).count() == want.filter(F.col("total").isNull()).count()
