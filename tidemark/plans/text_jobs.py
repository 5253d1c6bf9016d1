"""Jobs over text lines (``line_id, file_name, line``): tokenising and word
counts.

Tokens follow :mod:`tidemark.functions.tokens`: split at every single space
after cutting trailing spaces, with case, punctuation and Unicode kept as
they are.  Counting is a grouped aggregate, combined map-side, so a very
common word costs one partial row per partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.tokens import line_tokens
from tidemark.tables import read_table

#: Words the stop-word job drops by default; any set of exact strings can be
#: passed.
DEFAULT_BLOCKED = ("meal",)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines").select("line_id", "line")


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: ``line_id, pos`` (1-based) and ``word``."""
    return lines.select("line_id", F.posexplode(line_tokens(F.col("line")))) \
        .select("line_id", (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("word"))


def word_count(words: DataFrame) -> DataFrame:
    """Occurrences of each distinct word (a grouped count, combined map-side)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's space-separated tokens, one row per token."""
    return tokens(_lines(spark, data_dir))


_TOKENS_SQL = """
WITH tk AS (
  SELECT line_id,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines
), t AS (
  SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word
  FROM tk
)
"""

TOKENIZE_SQL = _TOKENS_SQL + "SELECT line_id, pos, word FROM t"


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole batch job: every line split into words, each word's total count."""
    return word_count(tokens(_lines(spark, data_dir)))


BATCH_WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, count(*) AS count FROM t GROUP BY word"


def stopword_word_count(spark: SparkSession, data_dir: str,
                        blocked: tuple[str, ...] = DEFAULT_BLOCKED) -> DataFrame:
    """Word counts after dropping tokens exactly equal to a blocked word."""
    words = tokens(_lines(spark, data_dir))
    return word_count(words.filter(~F.col("word").isin(list(blocked))))


STOPWORD_WORD_COUNT_SQL = _TOKENS_SQL + \
    "SELECT word, count(*) AS count FROM t WHERE word NOT IN ('meal') GROUP BY word"
