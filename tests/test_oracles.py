"""Every job with reference SQL returns exactly what the SQL returns over the
same tables, on the regular tables and on the odd ones (nulls, repeated rows
and keys).  Running scans are forced into many small buckets so the
cross-bucket paths are exercised."""

import inspect
import os

import pytest

from oracle import diff
from tidemark.plans import (basket_jobs, line_jobs, order_jobs, sensor_jobs, text_jobs,
                            topic_jobs, word_jobs)

MODULES = [word_jobs, sensor_jobs, order_jobs, line_jobs, basket_jobs, topic_jobs, text_jobs]

CASES = sorted(
    (m.__name__.rsplit(".", 1)[-1], name[:-4].lower())
    for m in MODULES for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_"))


def _job(module_name, query):
    module = next(m for m in MODULES if m.__name__.endswith(module_name))
    return getattr(module, query), getattr(module, query.upper() + "_SQL")


@pytest.mark.parametrize("module_name,query", CASES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, module_name, query, tables):
    data_dir = os.path.join(data_root, tables)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), tables)
    fn, sql = _job(module_name, query)
    params = inspect.signature(fn).parameters
    small = {k: v for k, v in (("span", 8), ("hot_rows", 8)) if k in params}
    extra, missing = diff(fn(spark, data_dir, **small), sql, data_dir)
    assert not extra and not missing, (extra[:3], missing[:3])


def test_every_job_with_sql_is_covered():
    assert len(CASES) >= 40
