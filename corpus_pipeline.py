"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each is a function of ``(spark, docs,
data_dir)``; all but the last return the columns of ``docs`` with fewer rows or
shorter texts, and the last returns the token pieces and their places in sequences.
Null texts count as empty, repeated rows are handled like any others until the
near-duplicate stage leaves one of them, and empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, line_dedup, near_dedup, packing, quality_rules
from tidemark.llm.columns import row_mark
from tidemark.llm.key_filter import split_by_keys
from tidemark.session import materialize
from tidemark.tables import read_table


def _set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others as ``row``, so that no name clashes with what an
    operator adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("set aside"), *others).alias("row"))


def _restored(docs: DataFrame, columns: list[str], *used: str) -> DataFrame:
    return docs.select(*(F.col(c) if c in used else F.col("row")[c].alias(c) for c in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    used = ["doc_id", "text", "source"]
    judged = quality_rules.judge_documents(_set_aside(docs, *used))
    return _restored(judged.filter("quality.kept"), docs.columns, *used)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents without lines that many repeat; ``n_chars`` follows."""
    used = ["doc_id", "text"]
    shorter = _restored(line_dedup.drop_repeated_lines(_set_aside(docs, *used)), docs.columns, *used)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.length("text").cast("long"))
    return shorter


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; of different
    texts with that id, one."""
    key = ["doc_id", "mark"]
    other = F.coalesce(F.expr("class_id != doc_id or class_mark != mark"), F.lit(False))
    checked = materialize(near_dedup.near_duplicate_classes(docs).groupBy(*key).agg(
        F.count("*").alias("held"), F.max(other).alias("other")).filter("other or held > 1"), "near-duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       row_mark(F.coalesce("text", F.lit(""))).alias("mark"))
    # Rows without copies stay as they are; only the others are gathered by their key.
    copies, single = split_by_keys(rows, checked, key)
    left = copies.join(checked.filter("other").select(*key), key, "left_anti").dropDuplicates(key)
    return single.select("row.*").union(left.select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    # Texts are known by their marks, since ids may be missing or shared.
    mark = row_mark(F.coalesce("text", F.lit("")))
    leaks = decontamination.find_leaks(docs.select(mark.alias("doc_id"), "text"),
                                       read_table(spark, data_dir, "benchmark"))
    # Written first, so that its real size decides whether it is broadcast.
    leaking = materialize(leaks.select(F.col("doc_id").alias("mark")).distinct(), "leaking-texts")
    rows = docs.select(F.struct("*").alias("row"), mark.alias("mark"))
    return rows.join(leaking, "mark", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("near dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the ``documents`` table of ``data_dir`` through all stages.  Each stage
    writes its result, so a later one never repeats an earlier one's work."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
