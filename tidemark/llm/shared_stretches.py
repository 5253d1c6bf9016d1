"""Finds the stretches of text that could repeat, before anything is compared.

A scan cuts each document into *stretches*: runs of consecutive windows with the
same anchor (see ``rolling``).  Equal windows have equal anchors, so windows of a
stretch whose anchor occurs nowhere else are unique, and most of a corpus is done
with after one aggregation of anchors.
"""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import materialize

#: One stretch: anchor, hash of everything its windows cover, document, place of the
#: first window and number of windows.
STRETCH = "anchor long, content long, doc_id long, mark int, at int, n int"


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs.  It does so once the
    collectors of Python and the JVM have found that nothing refers to them."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def step(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result and free the disk that making it took."""
    written = materialize(df, job)
    free_shuffles(df.sparkSession)
    return written


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``mark`` and ``text``; the mark tells different texts with one
    id apart."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.hash(text).alias("mark"), text.alias("text"))


def with_shared_anchors(found: DataFrame, shared: Column, job: str) -> DataFrame:
    """The stretches whose anchor fulfils ``shared``, an aggregate condition."""
    anchors = found.groupBy("anchor").agg(shared.alias("shared")).filter("shared").select("anchor")
    return step(found.join(anchors, "anchor"), job)


def several_contents(contents: DataFrame) -> DataFrame:
    """Anchors whose stretches differ; ``contents`` has one row for each anchor and
    content."""
    return contents.groupBy("anchor").agg(F.count("*").alias("c")).filter("c > 1").select("anchor")
