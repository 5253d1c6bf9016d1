"""Joins documents whose sets of word shingles are nearly equal, without losing a pair.

``set_links`` searches the sets, by prefixes of their rarest shingles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import rolling
from tidemark.llm.columns import row_mark
from tidemark.llm.components import connected
from tidemark.llm.set_links import SETS, linked_sets, read_sets
from tidemark.llm.shared_stretches import step

#: Words in a shingle; shorter documents are one shingle.
SHINGLE = 4
#: Documents are linked when they share this percentage of their different shingles.
SHARE = 85
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each different shingle, ordered by text and hash."""
    data = _LOWER[data]
    starts, ends = rolling.word_bounds(data, limits)
    sums = rolling.prefix_sums(rolling.span_hash(
        rolling.prefix_sums(rolling.byte_values(data)), starts, ends))
    text = np.searchsorted(limits, starts, "right") - 1
    borders = np.searchsorted(text, np.arange(len(limits)))
    begin = np.arange(len(text))
    end = np.minimum(begin + SHINGLE, borders[text + 1])
    used = (end - begin == SHINGLE) | (borders[text] == begin)
    hashes, text = rolling.span_hash(sums, begin[used], end[used]), text[used]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return text[new], hashes[new]


def similar_documents(docs: DataFrame, share: int = SHARE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``: the size of its set
    of SHINGLE-word shingles, and the smallest ``doc_id`` it is linked with, directly or
    through others.

    Two documents are linked when they share at least ``share`` percent of the different shingles
    that either has; A-Z count as lower case.  A document with fewer words is one shingle.  Null
    and empty texts have none and are linked with nothing.  Rows without ``doc_id`` are linked
    with nothing and get no component.  Repeated rows are linked; an empty table gives an empty
    result.  Texts of any length are compared whole, and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), row_mark(text).alias("mark"), text.alias("text"))
    sets = step(texts.mapInArrow(read_sets(shingle_sets, False, share), SETS), "first-shingles")
    known = sets.filter("size > 0 and doc_id is not null")
    # Documents with equal sets are one node.
    first = step(known.groupBy("node", "size").agg(
        F.min(F.struct("doc_id", "mark")).alias("first"), F.any_value("elements").alias("elements"))
        .select("node", "size", "first.*", "elements"), "different-sets")

    def whole(nodes: DataFrame) -> DataFrame:
        return (texts.join(first.join(nodes, "node").select("doc_id", "mark"), ["doc_id", "mark"])
                .dropDuplicates(["doc_id", "mark"])
                .mapInArrow(read_sets(shingle_sets, True, share), SETS).select("node", "elements"))

    classes = connected(linked_sets(first.select("node", "size", "elements"), whole, share))
    placed = sets.select("doc_id", "size", F.when(F.col("doc_id").isNotNull(), F.col("node")).alias("node")) \
        .join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    least = placed.filter("size > 0").groupBy("class").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return placed.join(least, "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
