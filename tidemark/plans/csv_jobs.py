"""Jobs over headerless CSV files of sensor readings: a typed table with a
declared schema, a filtered CSV sink, and a per-sensor report.

The files are read with :func:`tidemark.sources.csv_table.read_sensor_csv`;
malformed lines never become rows of nulls, they go to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates
from tidemark.sources import csv_table

SELECTED_SENSOR = "sensor_6"


def sensor_csv_table(spark: SparkSession, csv_path: str, view: str,
                     quarantine_path: str) -> DataFrame:
    """The CSV files as the typed table ``id, timestamp, temp`` registered
    under ``view``; malformed lines are written to ``quarantine_path``, and how many lines were
    valid and invalid to ``<quarantine_path>.counts``."""
    counts = Observation()
    csv_table.read_sensor_csv(spark, csv_path, view=view, quarantine_path=quarantine_path, counts=counts)
    found = counts.get
    (spark.range(1).select(*(F.lit(found[c]).alias(c) for c in ("valid_lines", "invalid_lines")))
     .write.mode("errorifexists").parquet(f"{quarantine_path}.counts"))
    return spark.table(view)


def sensor_csv_filter_sink(spark: SparkSession, csv_path: str, sink_path: str,
                           sensor: str = SELECTED_SENSOR) -> DataFrame:
    """One sensor's ``id, temp`` appended by position to a CSV sink with
    columns ``id, temperature``; returns the sink read back."""
    table = csv_table.read_sensor_csv(spark, csv_path)
    kept = table.filter(F.col("id") == sensor).select("id", "temp")
    csv_table.append_csv(kept, sink_path, csv_table.SENSOR_SINK_SCHEMA)
    return csv_table.read_csv_sink(spark, sink_path, csv_table.SENSOR_SINK_SCHEMA)


def sensor_file_report(spark: SparkSession, csv_path: str, quarantine_path: str) -> DataFrame:
    """Per sensor id, the number of valid readings and their mean temperature;
    malformed lines are written to ``quarantine_path``."""
    table = csv_table.read_sensor_csv(spark, csv_path, quarantine_path=quarantine_path)
    return aggregates.group_count_avg(table, "id", "temp")
