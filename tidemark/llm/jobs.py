"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)`` and returns one row per document, page or
piece with counts and digests, from which runs can be compared without moving
texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, line_dedup, near_dedup, packing, phrases, pii,
                          quality_rules, shingle_join, substring_dedup, suffix_dedup, url_rules)
from tidemark.llm import vector_codes as compress
from tidemark.tables import read_table

#: Address rules of the crawl: host, path prefix, verdict.
CRAWL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
               ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
               ("net", "/fr/", "block")]


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document and how many of them other documents repeat."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents")
                                          .select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and where it stands."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    base = found.select("doc_id", "spans", F.filter("spans", lambda s: s["by_form"]).alias("base"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in pii.KINDS]
    return base.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                       _joined(F.col("spans")).alias("spans"))


def crawl_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules allow each page's address."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in each document, and whether it is kept."""
    judged = quality_rules.judge_documents(read_table(spark, data_dir, "documents")
                                           .select("doc_id", "text", "source"))
    reasons = ["failures", "failure_rate"]  # of the verdict, so they follow it
    return judged.select("doc_id", F.col("quality").dropFields(*reasons).alias("q"),
                         *(F.col("quality")[r].alias(r) for r in reasons)).select("doc_id", "q.*", *reasons)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document and how many of them earlier documents have."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document and how many of them stand in repeated strings."""
    kept = suffix_dedup.drop_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token pieces of all documents and their places in training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with their places."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"),
                                      read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_duplicate_classes(read_table(spark, data_dir, "documents")).drop("mark", "class_mark")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of each vector, its error, and the summed error of its label."""
    codes, books = compress.encode_vectors(read_table(spark, data_dir, "embeddings"))
    label = F.struct("label").alias("group")  # as a struct, null labels are equal
    of_label = codes.groupBy(label).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.withColumn("group", F.struct("label")).join(of_label, "group").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of each document's shingle set and the component it belongs to."""
    return shingle_join.similar_documents(read_table(spark, data_dir, "documents"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most telling phrases of each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
