"""Jobs over word-weight records (``seq, word, frequency``): grouped sums,
filtered sums, running totals and their changelogs, and a two-typed merge.

Words compare as exact text (case and spaces matter, the empty string is a
word) and null words form one group.  Sums are 64-bit over non-null weights,
null while every weight seen is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import aggregates
from tidemark.operators.scan import DEFAULT_SPAN
from tidemark.tables import read_table

#: Summed weight the filtered jobs look for by default.
TARGET_WEIGHT = 2


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_weights").select("seq", "word", "frequency")


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of weights per word."""
    return aggregates.group_sum(_weights(spark, data_dir), "word", "frequency")


GROUP_SUM_SQL = """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency
FROM word_weights GROUP BY word
"""


def group_having(spark: SparkSession, data_dir: str, target: int = TARGET_WEIGHT) -> DataFrame:
    """Words whose summed weight equals ``target``."""
    return aggregates.group_having(_weights(spark, data_dir), "word", "frequency", target)


GROUP_HAVING_SQL = """
SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency
FROM word_weights GROUP BY word HAVING sum(frequency) = 2
"""


def running_sum(spark: SparkSession, data_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Each record with its word's total so far; with weight 1 this is a
    streaming word count."""
    return aggregates.running_total(_weights(spark, data_dir), "word", "seq", "frequency",
                                    "total", span).select("seq", "word", "total")


RUNNING_SUM_SQL = """
SELECT seq, word,
       CAST(sum(frequency) OVER (PARTITION BY word ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM word_weights
"""


def aggregate_changelog(spark: SparkSession, data_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """The per-word sum's history as withdraw and add rows."""
    return aggregates.sum_changelog(_weights(spark, data_dir), "word", "seq", "frequency", span)


_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, word,
         CAST(sum(frequency) OVER (PARTITION BY word ORDER BY seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS new_v,
         CAST(sum(frequency) OVER (PARTITION BY word ORDER BY seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS BIGINT) AS old_v,
         row_number() OVER (PARTITION BY word ORDER BY seq) AS k
  FROM word_weights
), changes AS (
  SELECT seq, word, true AS is_add, new_v AS frequency FROM r
  WHERE k = 1 OR new_v IS DISTINCT FROM old_v
  UNION ALL
  SELECT seq, word, false AS is_add, old_v AS frequency FROM r
  WHERE k > 1 AND new_v IS DISTINCT FROM old_v
)
"""

AGGREGATE_CHANGELOG_SQL = _CHANGELOG_SQL + "SELECT * FROM changes"


def having_changelog(spark: SparkSession, data_dir: str, target: int = TARGET_WEIGHT,
                     span: int = DEFAULT_SPAN) -> DataFrame:
    """Change rows of the per-word sum that carry ``target``: a word appears
    when its sum reaches the value and is withdrawn when it moves away."""
    log = aggregates.sum_changelog(_weights(spark, data_dir), "word", "seq", "frequency", span)
    return log.filter(F.col("frequency") == F.lit(target).cast("long"))


HAVING_CHANGELOG_SQL = _CHANGELOG_SQL + "SELECT * FROM changes WHERE frequency = 2"


def connect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and weights merged into one text stream, one mapping per side.

    Both sides come from the same table here, so each row is mapped to its two
    outputs in one pass instead of reading the table once per side (the
    general two-input form is :func:`tidemark.operators.routing.connect_map`).
    """
    w = _weights(spark, data_dir)
    word_side = F.concat(F.lit("String->String:"), F.coalesce(F.col("word"), F.lit("null")))
    number_side = F.concat(F.lit("Long->String:"),
                           F.coalesce(F.col("frequency").cast("string"), F.lit("null")))
    return w.select(F.explode(F.array(word_side, number_side)).alias("value"))


CONNECT_MAP_SQL = """
SELECT 'String->String:' || coalesce(word, 'null') AS value FROM word_weights
UNION ALL
SELECT 'Long->String:' || coalesce(CAST(frequency AS VARCHAR), 'null') AS value FROM word_weights
"""
