"""Loading the input tables of the jobs from a data folder.

Each table is one Parquet file (or folder) named ``<table>.parquet``.  Jobs
select only the columns they use, so the scans read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
