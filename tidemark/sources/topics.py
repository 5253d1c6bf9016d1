"""Topic records: reading, decoding and encoding message values.

Jobs work on a topic-shaped DataFrame with columns ``topic``, ``partition``,
``offset``, ``timestamp``, ``key`` and ``value`` (text).  :func:`read_topic`
builds one from a Kafka cluster (the Kafka connector must be on the
classpath); :func:`from_table` builds one from a table of captured records.
A record delivered twice has the same topic, partition and offset and is kept
once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.formatting import shortest_decimal
from tidemark.functions.records import INTEGER_PATTERN, sensor_record

RECORD_KEY = ["topic", "partition", "offset"]


def read_topic(spark: SparkSession, servers: str, topics: list[str],
               streaming: bool = True, starting_offsets: str = "earliest") -> DataFrame:
    """Records of ``topics`` from the earliest (or given) offsets, values as text."""
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", ",".join(topics))
          .option("startingOffsets", starting_offsets).load())
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"))


def from_table(df: DataFrame, topic: str = "topic", partition: str = "part_no",
               offset: str = "msg_offset", timestamp: str = "msg_time",
               key: str = "msg_key", value: str = "msg_value") -> DataFrame:
    """A topic-shaped DataFrame from a table of captured records."""
    return df.select(F.col(topic).alias("topic"), F.col(partition).alias("partition"),
                     F.col(offset).alias("offset"), F.col(timestamp).alias("timestamp"),
                     F.col(key).alias("key"), F.col(value).alias("value"))


def distinct_records(records: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Records of the subscribed topics, each (topic, partition, offset) once."""
    if topics is not None:
        records = records.filter(F.col("topic").isin(topics))
    return records.dropDuplicates(RECORD_KEY)


PAGE_EVENT_FIELDS = "user_id: string, page_id: string, status: string"


def _json_long(text: Column) -> Column:
    """A 64-bit integer from a JSON integer or a JSON string holding one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def page_event(value: Column) -> Column:
    """``user_id, page_id, status`` of a value that is exactly one JSON object; null for
    any other value."""
    # The value is read as the first of two array elements.  Text after the object, or one that
    # closes the array early, leaves an error or no second element with this name.
    end = f"end_{uuid.uuid4().hex}"
    both = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{end}": 1}}]')),
                       f"array<struct<{PAGE_EVENT_FIELDS}, {end}: string>>", {"allowSingleQuotes": "false"})
    event = F.get(both, F.lit(0))
    whole = (F.size(both) == 2) & F.get(both, F.lit(1))[end].isNotNull() & event.isNotNull()
    return F.when(whole, F.struct(_json_long(event["user_id"]).alias("user_id"),
                                  _json_long(event["page_id"]).alias("page_id"),
                                  event["status"].alias("status")))


def decode_page_events(records: DataFrame) -> DataFrame:
    """``user_id, page_id, status`` from JSON object values; values that are
    null, empty, malformed or not a single object are skipped."""
    return records.select(page_event(F.col("value")).alias("event")).filter("event is not null").select("event.*")


def encode_json(df: DataFrame) -> DataFrame:
    """One ``value`` per row: a JSON object of all columns, nulls written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))


def decode_sensor_csv(records: DataFrame) -> DataFrame:
    """``id, timestamp, temperature`` from CSV line values; null values and
    lines failing the record rule give nothing."""
    rec = sensor_record(F.col("value"))
    return records.select(rec.alias("r")).filter(F.col("r").isNotNull()).select("r.*")


def encode_sensor_csv(df: DataFrame, id_col: str = "id", temp_col: str = "temperature") -> DataFrame:
    """``id,temperature`` values with the temperature as its shortest decimal."""
    return df.select(F.concat(F.col(id_col), F.lit(","), shortest_decimal(F.col(temp_col)))
                     .alias("value"))


def write_topic(values: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Write a ``value`` column to a Kafka topic (batch or stream)."""
    if values.isStreaming:
        return (values.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    values.write.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("topic", topic).save()
    return None


def write_topic_files(values: DataFrame, path: str) -> None:
    """Write a ``value`` column as text lines, a stand-in for an output topic
    where no broker is reachable."""
    values.write.mode("errorifexists").text(path)
