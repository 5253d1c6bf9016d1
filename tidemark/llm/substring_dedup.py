"""Removes word passages that an earlier document already has.

Every run of ``WINDOW`` words is an edge of a De Bruijn graph of the corpus.  Runs
of edges under one anchor are compacted while the documents are read: where
documents agree on such a path it never branches, and the whole path is compared
and joined as one row.  Only where paths under an anchor part do their single
edges become rows.  Each repeated edge knows the place of its first occurrence;
edges whose places advance in step with their source are joined into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import rolling
from tidemark.llm.shared_stretches import (STRETCH, identified, several_contents, step,
                                           with_shared_anchors)

#: Words in an edge, and in the grams from which its anchor is chosen.
WINDOW, GRAM = 13, 5


def _word_sums(data: np.ndarray, limits: np.ndarray):
    """Bounds and text of each word, and prefix sums of word hashes."""
    starts, ends = rolling.word_bounds(data, limits)
    hashes = rolling.span_hash(rolling.prefix_sums(rolling.byte_values(data)), starts, ends)
    return starts, ends, np.searchsorted(limits, starts, "right") - 1, rolling.prefix_sums(hashes)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, limits in rolling.text_parts(batch["text"]):
            _, _, text, sums = _word_sums(data, limits)
            if len(text) < WINDOW:
                continue
            places = np.flatnonzero(text[:1 - WINDOW] == text[WINDOW - 1:])
            anchors = rolling.sliding_minimum(rolling.gram_hash(sums, GRAM), WINDOW - GRAM + 1)[places]
            first, last = rolling.stretches(anchors, places)
            begin, end = places[first], places[last]
            texts = text[begin]
            yield pa.record_batch({
                "anchor": anchors[first].view(np.int64),
                "content": rolling.span_hash(sums, begin, end + WINDOW).view(np.int64),
                "doc_id": batch["doc_id"].take(pa.array(row + texts)),
                "mark": batch["mark"].take(pa.array(row + texts)),
                "at": (begin - np.searchsorted(text, texts)).astype(np.int32),
                "n": (end - begin + 1).astype(np.int32)})


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single edges of the stretches listed beside each text."""
    for batch in batches:
        for row, data, limits in rolling.text_parts(batch["text"]):
            _, _, text, sums = _word_sums(data, limits)
            edges = rolling.gram_hash(sums, WINDOW)
            paths = batch["paths"].slice(row, len(limits) - 1)
            anchor, at, n = (np.asarray(c) for c in paths.flatten().flatten())
            texts = np.repeat(np.arange(len(paths)), np.asarray(paths.value_lengths()))
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(at, n) + inner
            texts = np.repeat(texts, n)
            yield pa.record_batch({
                "anchor": np.repeat(anchor, n),
                "edge": edges[np.searchsorted(text, texts) + at].view(np.int64),
                "doc_id": batch["doc_id"].take(pa.array(row + texts)),
                "mark": batch["mark"].take(pa.array(row + texts)), "at": at.astype(np.int32)})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Spans of each document whose words an earlier document has too.

    Returns ``doc_id``, ``mark`` (see ``identified``), ``start`` and ``words`` of each
    span, and ``source``, the smallest ``doc_id`` with these words.  Spans may
    overlap.
    """
    texts = identified(docs)
    found = with_shared_anchors(texts.mapInArrow(_scan, STRETCH),
                                F.min("doc_id") < F.max("doc_id"), "shared-passages")
    path = ["anchor", "content"]
    firsts = step(found.groupBy(*path).agg(F.min("doc_id").alias("source")), "first-passages")
    known = found.join(firsts, path)
    whole = known.filter("source < doc_id").select(
        "doc_id", "mark", F.col("at").alias("start"), (F.col("n") + WINDOW - 1).alias("words"), "source")

    # The first document with a path may share some of its edges with other paths.
    parting = (known.filter("source = doc_id").join(several_contents(firsts), "anchor")
               .groupBy("doc_id", "mark")
               .agg(F.collect_list(F.struct("anchor", "at", "n")).alias("paths")))
    edges = step(texts.join(parting, ["doc_id", "mark"]).mapInArrow(
        _edges, "anchor long, edge long, doc_id long, mark int, at int"), "passage-edges")
    sources = edges.groupBy("anchor", "edge").agg(
        F.min(F.struct("doc_id", "mark", "at")).alias("source"), F.max("doc_id").alias("last"))
    repeated = (edges.join(sources.filter("source.doc_id < last"), ["anchor", "edge"])
                .filter("source.doc_id < doc_id")
                .withColumn("ahead", F.col("at") - F.col("source.at")))
    lane = ["doc_id", "mark", F.col("source.doc_id"), F.col("source.mark"), "ahead"]
    in_step = F.col("at") - F.row_number().over(Window.partitionBy(*lane).orderBy("at"))
    joined = (repeated.dropDuplicates(["doc_id", "mark", "at"])
              .withColumn("path", in_step)
              .groupBy("doc_id", "mark", F.col("source.doc_id").alias("source"),
                       F.col("source.mark").alias("source_mark"), "ahead", "path")
              .agg(F.min("at").alias("start"), (F.count("*") + WINDOW - 1).cast("int").alias("words")))
    return step(whole.unionByName(joined.select(whole.columns)), "repeated-passages")


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, limits in rolling.text_parts(batch["text"]):
            starts, ends = rolling.word_bounds(data, limits)
            text = np.searchsorted(limits, starts, "right") - 1
            spans = batch["spans"].slice(row, len(limits) - 1)
            begin, words = (np.asarray(c) for c in spans.flatten().flatten())
            begin = begin + np.repeat(np.searchsorted(text, np.arange(len(spans))),
                                      np.asarray(spans.value_lengths().fill_null(0)))
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, begin + words, -1)
            gone = np.cumsum(depth[:-1]) > 0

            # Mark the bytes of kept words, with one space after all but the last.
            left = np.flatnonzero(~gone)
            more = np.append(text[left][1:] == text[left][:-1], False)[:len(left)]
            data, inside = data.copy(), np.zeros(len(data) + 1, np.int8)
            inside[starts[left]] += 1
            inside[ends[left]] -= 1
            keep = np.cumsum(inside[:-1], dtype=np.int8) > 0
            data[ends[left][more]] = 32
            keep[ends[left][more]] = True
            rows = len(limits) - 1
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(row, rows),
                "text": rolling.cut_texts(data, limits, keep).cast(pa.large_string()).cast(pa.string()),
                "n_words": np.bincount(text, minlength=rows).astype(np.int64),
                "n_removed": np.bincount(text[gone], minlength=rows).astype(np.int64)})


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove from each document the passages of ``WINDOW`` or more words that a
    document with a smaller ``doc_id`` has.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored.  Words are what stands between blanks, compared unchanged; passages
    are judged on the texts as given.  Returns ``doc_id``, ``text`` (the remaining words,
    joined by one space), ``n_words`` and ``n_removed``, one row for each row.
    A null or empty text has no words.  Rows that repeat an id never remove words
    from each other; a null id removes nothing and loses nothing.
    """
    spans = (repeated_passages(docs).groupBy("doc_id", "mark")
             .agg(F.collect_list(F.struct("start", "words")).alias("spans")))
    return identified(docs).join(spans, ["doc_id", "mark"], "left").mapInArrow(
        _keep_words, "doc_id long, text string, n_words long, n_removed long")
