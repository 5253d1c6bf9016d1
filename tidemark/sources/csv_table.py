"""Headerless CSV tables of sensor readings with a declared schema.

The files carry no quoting, so each line is read as text and parsed with the
record rule of :func:`tidemark.functions.records.sensor_record` into the
declared schema ``id STRING, timestamp BIGINT, temp DOUBLE`` (never an
inferred one).  Lines that do not parse go to a quarantine output instead of
becoming rows of nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidemark.functions.records import sensor_record

SENSOR_TABLE_SCHEMA = StructType([
    StructField("id", StringType(), True),
    StructField("timestamp", LongType(), True),
    StructField("temp", DoubleType(), True),
])

SENSOR_SINK_SCHEMA = StructType([
    StructField("id", StringType(), True),
    StructField("temperature", DoubleType(), True),
])


def parse_sensor_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lines with a ``_rec`` struct column, null where the line is invalid."""
    return lines.withColumn("_rec", sensor_record(F.col(line)))


def valid_rows(parsed: DataFrame, schema: StructType = SENSOR_TABLE_SCHEMA) -> DataFrame:
    """Rows of the declared schema from parsed lines (positions map to names)."""
    rec = F.col("_rec")
    fields = ["id", "timestamp", "temperature"]
    return parsed.filter(rec.isNotNull()).select(
        *[F.col(f"_rec.{f}").cast(t.dataType).alias(t.name) for f, t in zip(fields, schema.fields)])


def quarantined(parsed: DataFrame, *keep: str) -> DataFrame:
    """The raw rows whose line did not parse."""
    return parsed.filter(F.col("_rec").isNull()).select(*keep)


def read_sensor_csv(spark: SparkSession, path: str, view: str | None = None,
                    quarantine_path: str | None = None,
                    counts: Observation | None = None) -> DataFrame:
    """Read headerless sensor CSV files into the declared schema.

    With ``view`` the table is registered under that name for SQL queries;
    with ``quarantine_path`` the malformed lines are written there as text.
    ``counts`` receives ``valid_lines`` and ``invalid_lines`` while the malformed lines are
    written or else when the table is first read, without a pass of its own.
    """
    lines = spark.read.format("text").schema("value string").load(path)
    parsed = parse_sensor_lines(lines, "value")
    counted = parsed
    if counts is not None:
        counted = parsed.observe(counts, F.count("_rec").alias("valid_lines"),
                                 F.count(F.when(F.col("_rec").isNull(), 1)).alias("invalid_lines"))
    if quarantine_path:
        quarantined(counted, "value").write.mode("errorifexists").text(quarantine_path)
        counted = parsed
    table = valid_rows(counted)
    if view:
        table.createOrReplaceTempView(view)
    return table


def append_csv(df: DataFrame, path: str, schema: StructType,
               checkpoint: str | None = None):
    """Append a result to a CSV sink whose columns are taken by position.

    The sink's own column names replace the result's (so ``temp`` lands in
    ``temperature``).  A sink of files can only be appended to; a streaming
    result that updates earlier rows (such as a grouped count) is refused by
    Spark's append-mode check.  Returns the streaming query for streams.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"sink takes {len(schema.fields)} columns, result has {len(df.columns)}")
    positioned = df.select(*[F.col(c).cast(f.dataType).alias(f.name)
                             for c, f in zip(df.columns, schema.fields)])
    # Keep values exactly: the CSV writer trims edge spaces unless told not to.
    exact = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if positioned.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming sink needs a checkpoint folder")
        return (positioned.writeStream.format("csv").outputMode("append").options(**exact)
                .option("path", path).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())
    positioned.write.mode("append").options(**exact).csv(path)
    return None


def read_csv_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A CSV sink read back with its own schema."""
    return spark.read.schema(schema).csv(path)


def stream_sensor_csv(spark: SparkSession, path: str, max_files_per_trigger: int) -> DataFrame:
    """New headerless sensor CSV files of a folder as a stream of parsed
    lines: ``id, timestamp, temp`` (the declared schema), ``route``
    (``valid`` or ``quarantine``) and the raw ``line``.  Writing with
    ``partitionBy("route")`` sends the rows and the quarantined lines to their
    own folders in one query."""
    lines = (spark.readStream.format("text").schema("value string")
             .option("maxFilesPerTrigger", max_files_per_trigger).load(path))
    parsed = parse_sensor_lines(lines, "value")
    rec = F.col("_rec")
    return parsed.select(rec["id"].alias("id"), rec["timestamp"].alias("timestamp"),
                         rec["temperature"].alias("temp"),
                         F.when(rec.isNotNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
                         .alias("route"),
                         F.col("value").alias("line"))
