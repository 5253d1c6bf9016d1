"""Groups documents whose word shingles overlap, by BagMinHash signatures.

A document is a multiset of shingles.  Each shingle owns a Poisson process over the
unit steps of its weight, the same in every document; the process is split into
dyadic ranges, so a weight takes as many ranges as it has binary digits.
The first point of all processes in each register makes the signature, and two
signatures agree in a register with the probability of their weighted Jaccard
similarity.  Points come in order of time and only as many are made as fill the
registers.

Documents that agree in a band of registers are compared by their real multisets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import rolling
from tidemark.llm.columns import row_mark
from tidemark.llm.components import connected
from tidemark.llm.key_filter import split_by_keys
from tidemark.llm.set_links import SETS, linked_sets, read_sets
from tidemark.llm.shared_stretches import step

#: Words in a shingle; shorter documents are one shingle.
SHINGLE = 5
#: Registers of a signature: BANDS bands of ROWS.  Documents of similarity 0.8 share
#: a band with a probability of 1 - (1 - 0.8 ** 5) ** 24, over 0.9999.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
_STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and count of each different shingle, ordered by text and hash."""
    starts, ends = rolling.word_bounds(data, limits)
    words = rolling.span_hash(rolling.prefix_sums(rolling.byte_values(data)), starts, ends)
    sums = rolling.prefix_sums(words)
    text = np.searchsorted(limits, starts, "right") - 1
    borders = np.searchsorted(text, np.arange(len(limits)))
    begin = np.arange(len(text))
    whole = borders[text] == begin  # a short text gives one shingle of all its words
    end = np.minimum(begin + SHINGLE, borders[text + 1])
    used = (end - begin == SHINGLE) | whole
    hashes = rolling.span_hash(sums, begin[used], end[used])
    text = text[used]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return text[first], hashes[first], np.diff(np.append(first, len(text)))


def multiset_elements(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each shingle, ordered by both; one that a text holds several times has
    as many different hashes, so multisets become sets."""
    text, shingles, weights = weighted_shingles(data, limits)
    level = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
    text, hashes = np.repeat(text, weights), rolling.mix(np.repeat(shingles, weights) + _STEP * level.astype(np.uint64))
    order = np.lexsort((hashes, text))
    return text[order], hashes[order]


def signatures(text: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """One row of REGISTERS times for each text; infinite for texts without shingles."""
    registers = np.full(texts * REGISTERS, np.inf)
    total = np.bincount(text, weights, texts)
    # Long enough that a register stays empty in one text of a few hundred.
    horizon = REGISTERS * (np.log(REGISTERS) + 6) / np.maximum(total, 1)
    missing = total > 0
    while missing.any():
        kept = missing[text]
        for low, size in _ranges(int(weights[kept].max())):
            has = np.flatnonzero(kept & (weights > low))
            state = rolling.mix(shingles[has] + rolling.mix(np.array([low + 1], np.uint64)))
            time = np.zeros(len(has))
            while len(has):
                state = rolling.mix(state + _STEP)
                time = time - np.log1p((state >> np.uint64(11)) * -2.0**-53) / size
                early = time < horizon[text[has]]
                has, state, time = has[early], state[early], time[early]
                where = rolling.mix(state ^ _STEP)
                # Points beyond the weight belong to heavier shingles only.
                inside = low + (where >> np.uint64(32)) * 2.0**-32 * size < weights[has]
                register = ((where & np.uint64(0xFFFFFFFF)) % np.uint64(REGISTERS)).astype(np.int64)
                np.minimum.at(registers, text[has][inside] * REGISTERS + register[inside], time[inside])
        missing = (total > 0) & np.isinf(registers.reshape(texts, REGISTERS)).any(axis=1)
        horizon = np.where(missing, 2 * horizon, horizon)
    return registers.reshape(texts, REGISTERS)


def _ranges(most: int) -> Iterator[tuple[int, int]]:
    """Start and size of the dyadic ranges up to a weight: 0-1, 1-2, 2-4, 4-8, ..."""
    low, size = 0, 1
    while low < most:
        yield low, size
        low, size = low + size, low + size


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, limits in rolling.text_parts(batch["text"]):
            rows = len(limits) - 1
            text, shingles, weights = weighted_shingles(data, limits)
            times = signatures(text, shingles, weights, rows).view(np.uint64)
            bands = np.zeros((rows, BANDS), np.uint64)
            for k in range(ROWS):
                bands = rolling.mix(bands * _STEP + times[:, k::ROWS])
            content = np.zeros(rows, np.uint64)
            np.add.at(content, text, rolling.mix(shingles ^ (weights.astype(np.uint64) * _STEP)))
            size = np.bincount(text, weights, rows).astype(np.int64)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(row, rows), "mark": batch["mark"].slice(row, rows),
                "content": content.view(np.int64), "size": size,
                "bands": pa.ListArray.from_arrays(
                    pa.array(np.arange(rows + 1) * BANDS, pa.int32()), bands.ravel().view(np.int64))})


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of ``text`` and ``other``."""
    for batch in batches:
        overlap = []
        for side in ("text", "other"):
            rows = [(row + t, s, w) for row, data, limits in rolling.text_parts(batch[side])
                    for t, s, w in [weighted_shingles(data, limits)]]
            overlap.append([np.concatenate(c) for c in zip(*rows)])
        (t, s, w), (u, v, x) = overlap
        text, shingle, weight = np.append(t, u), np.append(s, v), np.append(w, x)
        order = np.lexsort((shingle, text))
        text, shingle, weight = text[order], shingle[order], weight[order]
        same = np.flatnonzero((text[1:] == text[:-1]) & (shingle[1:] == shingle[:-1]))
        common = np.bincount(text[same], np.minimum(weight[same], weight[same + 1]), len(batch))
        total = np.bincount(text, weight, len(batch))
        yield pa.record_batch({"a": batch["a"], "b": batch["b"],
                               "similarity": common / np.maximum(total - common, 1)})


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``mark`` (see ``row_mark``), ``class_id`` and ``class_mark`` for each row of
    ``docs``: the last two are the smallest ``doc_id`` and its mark among the documents it
    is linked with, directly or through others.

    Documents are linked when their multisets of SHINGLE words have a weighted
    Jaccard similarity of at least ``similarity``.  Equal multisets are one document
    from the start.  In each band, documents are first compared with the
    most central one.  Where that leaves several classes among documents that share
    bands, ``linked_sets`` searches those for all further links, so none is lost.
    ``similarity`` counts in whole percent.
    A null or empty text, or a row without id, is linked with nothing.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), row_mark(text).alias("mark"), text.alias("text"))
    signed = step(texts.mapInArrow(
        _sign, "doc_id long, mark long, content long, size long, bands array<long>"), "signatures")
    alike = ["content", "size"]
    firsts = step(signed.filter("size > 0 and doc_id is not null").groupBy(*alike).agg(
        F.min(F.struct("doc_id", "mark", "bands")).alias("first")).select(*alike, "first.*"),
        "different-texts")
    node = F.struct("doc_id", "mark").alias("node")
    bands = firsts.select(node, F.posexplode("bands").alias("band", "value"))
    band = ["band", "value"]
    held = bands.groupBy(*band).agg(F.count("*").alias("held")).filter("held > 1")
    bands = step(bands.join(held, band), "common-bands")
    nodes = step(bands.groupBy("node").agg(F.sum("held").alias("company")), "band-members")
    # Most texts share no band, and those stay where they are.
    members, key = nodes.select("node.*"), ["doc_id", "mark"]
    compared = step(split_by_keys(texts, members, key)[0].join(members, key)
                    .dropDuplicates(key).select(node, "text"), "compared-texts")

    bands = step(bands.join(nodes, "node"), "common-bands")

    # Copies of one original agree with it more often than with each other, so in
    # each band all are compared with the member that shares most bands.
    central = bands.groupBy(*band).agg(F.max(F.struct("company", "node"))["node"].alias("head"))
    pairs = step(bands.join(central, band).filter("node != head").select(
        F.col("node").alias("a"), F.col("head").alias("b")).distinct(), "central-pairs")
    classes = _with_classes(nodes, connected(_linked(pairs, compared, similarity)))
    classes = step(classes, "linked-classes")
    parted = step(_different_classes(pairs, classes), "parted-classes")
    if not parted.isEmpty():
        # Classes are joined by the links found among their documents.
        found = _links_of_parted(parted, classes, compared, round(100 * similarity))
        merged = connected(step(_different_classes(found, classes), "links-between-classes"))
        whole = merged.select(F.col("node").alias("class"), F.col("class").alias("whole"))
        classes = classes.join(whole, "class", "left").select(
            "node", F.coalesce("whole", "class").alias("class"))

    own = F.struct("doc_id", "mark")
    of_content = firsts.join(classes.select("node.*", "class"), ["doc_id", "mark"], "left").select(
        *alike, F.coalesce("class", own).alias("class"))
    first = F.when(F.col("doc_id").isNotNull(), F.coalesce("class", own)).otherwise(own)
    return signed.join(of_content, alike, "left").select(
        "doc_id", "mark", first["doc_id"].alias("class_id"), first["mark"].alias("class_mark"))


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    sides = (pairs.distinct().join(texts.withColumnRenamed("node", "a"), "a")
             .join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b"))
    node = "struct<doc_id: long, mark: long>"
    return step(sides.select("a", "b", "text", "other").mapInArrow(
        _similarity, f"a {node}, b {node}, similarity double").filter(
        F.col("similarity") >= similarity).select("a", "b"), "near-duplicate-links")


def _with_classes(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``class`` for all nodes; those without links are their own class."""
    return nodes.select("node").join(classes, "node", "left").select(
        "node", F.coalesce("class", "node").alias("class"))


def _different_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Every two classes, ``a`` and ``b``, that some pair joins."""
    return (pairs.join(classes.select(F.col("node").alias("a"), F.col("class").alias("x")), "a")
            .join(classes.select(F.col("node").alias("b"), F.col("class").alias("y")), "b")
            .filter("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())


def _links_of_parted(parted: DataFrame, classes: DataFrame, texts: DataFrame, share: int) -> DataFrame:
    """All links that matter between documents whose classes stand in ``parted``; texts are compared
    by the hashes of their shingles."""
    open_classes = parted.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    texts = step(classes.join(open_classes, "class").join(texts, "node").select("node.*", "text"), "open-texts")
    sets = step(texts.mapInArrow(read_sets(multiset_elements, False, share), SETS), "first-elements")

    def whole(nodes: DataFrame) -> DataFrame:
        return (texts.join(sets.join(nodes, "node").select("doc_id", "mark"), ["doc_id", "mark"])
                .mapInArrow(read_sets(multiset_elements, True, share), SETS).select("node", "elements"))

    links = linked_sets(sets.select("node", "size", "elements"), whole, share)
    one, other = (sets.select(F.col("node").alias(n), F.struct("doc_id", "mark").alias(f"{n}_node")) for n in "ab")
    return links.join(one, "a").join(other, "b").select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
