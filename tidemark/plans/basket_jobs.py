"""Jobs over product orders arriving on two feeds
(``seq, feed, user_id, product, amount``): merging the feeds and filtered
merges written in SQL over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import routing
from tidemark.tables import read_table

BASKET_COLUMNS = ["seq", "feed", "user_id", "product", "amount"]


def _feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, data_dir, "basket_orders").select(*BASKET_COLUMNS)
    return orders.filter(F.col("feed") == "a"), orders.filter(F.col("feed") == "b")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed A and feed B merged into one stream, duplicates kept."""
    a, b = _feeds(spark, data_dir)
    return routing.union_all(a, b)


UNION_ALL_SQL = """
SELECT seq, feed, user_id, product, amount FROM basket_orders WHERE feed = 'a'
UNION ALL
SELECT seq, feed, user_id, product, amount FROM basket_orders WHERE feed = 'b'
"""

#: The filtered merge as it runs in Spark SQL over the two registered views.
FILTERED_UNION_QUERY = """
SELECT * FROM feed_a WHERE amount > 2
UNION ALL
SELECT * FROM feed_b WHERE amount < 2
"""


def filtered_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed A orders with amount above 2 plus feed B orders with amount below 2
    (duplicates kept), combined in SQL over the views ``feed_a`` and ``feed_b``."""
    a, b = _feeds(spark, data_dir)
    a.createOrReplaceTempView("feed_a")
    b.createOrReplaceTempView("feed_b")
    return spark.sql(FILTERED_UNION_QUERY)


FILTERED_UNION_SQL = """
SELECT seq, feed, user_id, product, amount FROM basket_orders WHERE feed = 'a' AND amount > 2
UNION ALL
SELECT seq, feed, user_id, product, amount FROM basket_orders WHERE feed = 'b' AND amount < 2
"""
