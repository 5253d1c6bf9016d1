"""Jobs over topic records (``topic, part_no, msg_offset, msg_time, msg_key,
msg_value``): scanning topics from their earliest offsets and filtering
pipelines that decode JSON or CSV values and write them to another topic.

A record delivered twice keeps its topic, partition and offset and is
processed once.  Where no broker is reachable the output topic is a folder
of value lines (:func:`tidemark.sources.topics.write_topic_files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import topics
from tidemark.session import run_dir
from tidemark.tables import read_table

PAGE_EVENTS, SENSOR_CSV = "page_events", "sensor_csv"
SELECTED_SENSOR = "sensor_6"
SUCCESS = "success"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.from_table(read_table(spark, data_dir, "topic_messages"))


def topic_scan(spark: SparkSession, data_dir: str,
               subscribed: tuple[str, ...] = (PAGE_EVENTS, SENSOR_CSV)) -> DataFrame:
    """Every distinct record of the subscribed topics from the earliest
    offsets, with its partition and offset and its value as text."""
    recs = topics.distinct_records(_records(spark, data_dir), list(subscribed))
    return recs.select("topic", F.col("partition").alias("part_no"),
                       F.col("offset").alias("msg_offset"), "value")


TOPIC_SCAN_SQL = """
SELECT DISTINCT topic, part_no, msg_offset, msg_value AS value FROM topic_messages
WHERE topic IN ('page_events', 'sensor_csv')
"""


def page_event_topic_filter(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Page events with status exactly 'success', decoded from JSON values and
    written to the output topic, the new folder ``out``, as JSON objects (nulls kept as null).
    Returns the kept events."""
    recs = topics.distinct_records(_records(spark, data_dir), [PAGE_EVENTS])
    kept = topics.decode_page_events(recs).filter(F.col("status") == SUCCESS)
    out = out or run_dir(spark, "page_event_topic_filter")
    topics.write_topic_files(topics.encode_json(kept), out)
    return spark.read.schema("value string").text(out).select(
        F.from_json("value", "user_id bigint, page_id bigint, status string").alias("e")) \
        .select("e.*")


def sensor_topic_filter(spark: SparkSession, data_dir: str,
                        sensor: str = SELECTED_SENSOR, out: str | None = None) -> DataFrame:
    """CSV readings of one sensor from the sensor topic, written to the output
    topic, the new folder ``out``, as ``id,temperature`` values.  Returns the values written."""
    recs = topics.distinct_records(_records(spark, data_dir), [SENSOR_CSV])
    kept = topics.decode_sensor_csv(recs).filter(F.col("id") == sensor)
    out = out or run_dir(spark, "sensor_topic_filter")
    topics.write_topic_files(topics.encode_sensor_csv(kept), out)
    return spark.read.schema("value string").text(out)


PAGE_EVENT_TOPIC_FILTER_SQL = """
WITH r AS (
  SELECT DISTINCT part_no, msg_offset, msg_value FROM topic_messages
  WHERE topic = 'page_events'
), j AS (
  SELECT CAST(msg_value AS JSON) AS j FROM r
  WHERE msg_value IS NOT NULL AND json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
), f AS (
  SELECT CASE WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
               AND regexp_full_match(json_extract_string(j, '$.user_id'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT) END AS user_id,
         CASE WHEN json_type(j, '$.page_id') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
               AND regexp_full_match(json_extract_string(j, '$.page_id'), '[+-]?[0-9]+')
              THEN TRY_CAST(json_extract_string(j, '$.page_id') AS BIGINT) END AS page_id,
         json_extract_string(j, '$.status') AS status
  FROM j
)
SELECT user_id, page_id, status FROM f WHERE status = 'success'
"""


SENSOR_TOPIC_FILTER_SQL = """
WITH r AS (
  SELECT DISTINCT part_no, msg_offset, msg_value AS line FROM topic_messages
  WHERE topic = 'sensor_csv' AND msg_value IS NOT NULL
), f AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM r
), v AS (
  SELECT fields[1] AS id, len(fields) AS nf,
         CASE WHEN len(fields) >= 2 AND regexp_full_match(fields[2], '[+-]?[0-9]+')
              THEN TRY_CAST(fields[2] AS BIGINT) END AS ts,
         regexp_replace(fields[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t3
  FROM f
), t AS (
  SELECT id, nf, ts, CASE WHEN nf >= 3 AND regexp_full_match(t3,
               '[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)')
            THEN TRY_CAST(t3 AS DOUBLE) END AS temp
  FROM v
)
SELECT id || ',' || CAST(temp AS VARCHAR) AS value FROM t
WHERE nf >= 3 AND ts IS NOT NULL AND temp IS NOT NULL AND id = 'sensor_6'
"""
