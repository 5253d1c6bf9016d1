"""Removes byte strings that occur twice or more in a corpus, by sorted suffixes.

Only stretches of text whose anchors recur can hold a repeat (``shared_stretches``).
Equal stretches are one text with a count; where stretches under an anchor differ,
their suffixes are sorted in two stages: suffixes that are smaller than their
successor are sorted directly, all others follow from scans over the buckets of
first bytes.  Neighbours that share ``WINDOW`` bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import rolling
from tidemark.llm.shared_stretches import (STRETCH, identified, several_contents, step,
                                           with_shared_anchors)

#: Bytes that must recur, and in the grams from which an anchor is chosen.
WINDOW, GRAM = 200, 24
#: Bytes of stretches that are sorted together; one anchor's stretches always are.
BLOCK = 2 << 20


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, limits in rolling.text_parts(batch["text"]):
            if len(data) < WINDOW:
                continue
            sums = rolling.prefix_sums(rolling.byte_values(data))
            grams = rolling.gram_hash(sums, GRAM)
            text = np.repeat(np.arange(len(limits) - 1, dtype=np.int32), np.diff(limits))
            places = np.flatnonzero(text[:1 - WINDOW] == text[WINDOW - 1:])
            anchors = rolling.sliding_argmin(grams, WINDOW - GRAM + 1)[places]
            first, last = rolling.stretches(anchors, places)
            begin, end = places[first], places[last]
            texts = text[begin]
            yield pa.record_batch({
                "anchor": grams[anchors[first]].view(np.int64),
                "content": rolling.span_hash(sums, begin, end + WINDOW).view(np.int64),
                "doc_id": batch["doc_id"].take(pa.array(row + texts)),
                "mark": batch["mark"].take(pa.array(row + texts)),
                "at": (begin - limits[texts]).astype(np.int32),
                "n": (end - begin + 1).astype(np.int32)})


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches listed beside each text."""
    for batch in batches:
        for row, data, limits in rolling.text_parts(batch["text"]):
            listed = batch["stretches"].slice(row, len(limits) - 1)
            anchor, content, at, n, held = listed.flatten().flatten()
            start = np.asarray(at) + np.repeat(limits[:-1], np.asarray(listed.value_lengths()))
            stop = start + np.asarray(n) + WINDOW - 1
            yield pa.record_batch({
                "anchor": anchor, "content": content, "held": held,
                "bytes": pa.array([data[a:b].tobytes() for a, b in zip(start, stop)], pa.binary())})


def sort_suffixes(text: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` places of ``text`` in the order of the suffixes that start
    there; suffixes that agree in their first ``WINDOW`` bytes come in any order.

    ``text`` has a 0 in front, after each string and nowhere else, and at least
    ``WINDOW`` more zeros at its end.
    """
    change = np.diff(text.astype(np.int16), append=1)
    changes = np.flatnonzero(change)
    following = changes[np.searchsorted(changes, np.arange(len(text)))]
    smaller = change[following] > 0  # than its successor

    # An induced suffix needs its successor, up to the first that is sorted directly.
    active = wanted.copy()
    edge = np.flatnonzero(wanted & ~smaller & ~np.append(wanted[1:], False))
    while len(edge):
        active[edge + 1] = True
        edge = edge[~smaller[edge + 1]] + 1

    direct = np.flatnonzero(active & smaller)
    views = np.lib.stride_tricks.sliding_window_view(text, WINDOW)
    direct = direct[np.argsort(views[direct].view(f"S{WINDOW}").ravel(), kind="stable")]
    borders = np.searchsorted(text[direct], np.arange(257))
    induced = active & ~smaller
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket, fresh = waiting[byte], waiting[byte]
        while fresh:  # the same byte again in front of one just placed
            ahead = np.concatenate(fresh) - 1
            ahead = ahead[induced[ahead] & (text[ahead] == byte)]
            fresh = [ahead] if len(ahead) else []
            bucket = bucket + fresh
        placed = np.concatenate([*bucket, direct[borders[byte]:borders[byte + 1]]])
        if not len(placed):
            continue
        order.append(placed)
        ahead = placed[placed > 0] - 1
        ahead = ahead[induced[ahead] & (text[ahead] > byte)]
        ahead = ahead[np.argsort(text[ahead], kind="stable")]
        heads, at = np.unique(text[ahead], return_index=True)
        for head, part in zip(heads, np.split(ahead, at[1:])):
            waiting[head].append(part)
    order = np.concatenate(order) if order else direct
    return order[wanted[order]]


def same_prefix(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether the suffixes at ``left`` and ``right`` share ``WINDOW`` bytes."""
    eights = np.ndarray(len(text) - 7, np.uint64, text, strides=(1,))
    equal = np.arange(len(left))
    for k in range(0, WINDOW, 8):
        equal = equal[eights[left[equal] + k] == eights[right[equal] + k]]
    out = np.zeros(len(left), bool)
    out[equal] = True
    return out


def repeated_windows(strings: list[bytes], held: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that occur twice or more in ``strings``, each of which stands
    ``held`` times in the corpus: index of the string, first window, windows."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    starts = 1 + np.cumsum(sizes + 1) - sizes - 1
    raw = np.frombuffer(b"\xff" + b"\xff".join(strings) + b"\xff" * (WINDOW + 8), np.uint8)
    text = raw + np.uint8(1)  # UTF-8 has no byte 255
    edges = np.zeros(len(text) + 1, np.int8)
    edges[starts] += 1
    edges[starts + sizes - WINDOW + 1] -= 1
    order = sort_suffixes(text, np.cumsum(edges[:-1], dtype=np.int8) > 0)
    group = np.cumsum(np.append(False, ~same_prefix(text, order[:-1], order[1:])))
    string = np.searchsorted(starts, order, "right") - 1
    twice = np.bincount(group, held[string])[group] > 1
    places = np.sort(order[twice])
    string = np.searchsorted(starts, places, "right") - 1
    first, last = rolling.stretches(string, places)
    return string[first], places[first] - starts[string[first]], last - first + 1


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the stretches of some anchors at a time; rows come ordered by anchor."""
    def judge(rows: pa.Table) -> pa.RecordBatch:
        string, at, n = repeated_windows(rows["bytes"].to_pylist(),
                                         rows["held"].to_numpy().astype(np.float64))
        return pa.record_batch({
            "anchor": rows["anchor"].to_numpy()[string], "content": rows["content"].to_numpy()[string],
            "ahead": at.astype(np.int32), "repeated": n.astype(np.int32)})

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = rows if rest is None else pa.concat_tables([rest, rows])
        while rest.nbytes > BLOCK:
            anchors = rest["anchor"].to_numpy()
            borders = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if not len(borders):
                break
            size = np.cumsum(pc.binary_length(rest["bytes"]).to_numpy())
            cut = int(borders[max(0, np.searchsorted(size[borders - 1], BLOCK, "right") - 1)])
            yield judge(rest.slice(0, cut))
            rest = rest.slice(cut)
    if rest is not None and len(rest):
        yield judge(rest)


def repeated_byte_spans(docs: DataFrame) -> DataFrame:
    """Spans (``doc_id``, ``mark``, ``start``, ``size`` in bytes) covered by strings of
    ``WINDOW`` bytes that also start elsewhere; spans may overlap."""
    texts = identified(docs)
    found = with_shared_anchors(texts.mapInArrow(_scan, STRETCH), F.count("*") > 1, "shared-bytes")
    stretch = ["anchor", "content"]
    contents = step(found.groupBy(*stretch).agg(
        F.count("*").alias("held"), F.min(F.struct("doc_id", "mark", "at", "n")).alias("place")),
        "distinct-stretches")
    differing = several_contents(contents)
    listed = (contents.join(differing, "anchor").select("*", "place.*").groupBy("doc_id", "mark")
              .agg(F.collect_list(F.struct(*stretch, "at", "n", "held")).alias("stretches")))
    cut = texts.join(listed, ["doc_id", "mark"]).mapInArrow(
        _cut_stretches, "anchor long, content long, held long, bytes binary")
    repeated = step(cut.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare, "anchor long, content long, ahead int, repeated int"), "repeated-suffixes")

    parts = found.join(repeated, stretch).select(
        "doc_id", "mark", (F.col("at") + F.col("ahead")).alias("start"),
        (F.col("repeated") + WINDOW - 1).alias("size"))
    alike = found.join(differing, "anchor", "left_anti").select(
        "doc_id", "mark", F.col("at").alias("start"), (F.col("n") + WINDOW - 1).alias("size"))
    return step(parts.unionByName(alike), "repeated-bytes")


def _keep_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, limits in rolling.text_parts(batch["text"]):
            rows = len(limits) - 1
            spans = batch["spans"].slice(row, rows)
            start, size = (np.asarray(c) for c in spans.flatten().flatten())
            start = start + np.repeat(limits[:-1], np.asarray(spans.value_lengths().fill_null(0)))
            depth = np.zeros(len(data) + 1, np.int32)
            np.add.at(depth, start, 1)
            np.add.at(depth, start + size, -1)
            gone = np.cumsum(depth[:-1]) > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            opens[limits[:-1][np.diff(limits) > 0]] = gone[limits[:-1][np.diff(limits) > 0]]

            def count(marks: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(marks))[limits]).astype(np.int64)

            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(row, rows),
                "kept": rolling.cut_texts(data, limits, ~gone).cast(pa.binary()),
                "n_bytes": np.diff(limits), "n_removed": count(gone), "n_spans": count(opens)})


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove from each document all bytes of strings of ``WINDOW`` bytes that also
    start anywhere else, in the same document or another.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored.  Strings are judged on the texts as given and never cross documents.
    Returns ``doc_id``, ``kept`` (the remaining bytes, which need not be valid
    UTF-8), ``n_bytes``, ``n_removed`` and ``n_spans``, one row for each row.  A null or
    empty text has no bytes; repeated rows repeat each other's text.  Rows without an
    id count as places but keep their text.
    """
    spans = (repeated_byte_spans(docs).groupBy("doc_id", "mark")
             .agg(F.collect_list(F.struct("start", "size")).alias("spans")))
    return identified(docs).join(spans, ["doc_id", "mark"], "left").mapInArrow(
        _keep_bytes, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
