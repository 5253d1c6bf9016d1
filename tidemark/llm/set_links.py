"""Links sets of hashes that are nearly equal, without losing a link.

The search keeps a *prefix* of each set: its rarest elements, so many that similar sets must
share one there.  A longer prefix must share correspondingly more, which leaves fewer
pairs to verify but costs more to search; each set takes the length with the lowest
estimated cost.

A large group of near copies would still meet pair by pair, since all hold the same elements.
So each set is first compared with a *hub*, the most connected one it meets.  Sets of
one hub are then described by what sets them apart from the *usual* set, which holds what more
than half of them hold.  All are compared with the one nearest to it.  Two sets without a common
difference are only similar if both are linked with that one, so the rest of the search needs to
look at common differences alone, and random edits seldom have any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import rolling
from tidemark.llm.components import connected
from tidemark.llm.shared_stretches import step

#: The longest prefix asks for so many matches.
MOST_MATCHES = 6
#: Verifying one pair costs as much as finding so many matches.
VERIFYING = 20
#: A set is described by its differences if it has this part (1 / CLOSE) of its elements in common
#: with its hub.  A passage that many documents hold then leads to no pairs.
CLOSE = 8


def sure_matches(size, share: int):
    """How many of their first ``first_elements`` two similar sets share at least, if the smaller
    has ``size`` elements."""
    return np.maximum(1, size * (100 - share) // 100)


def first_elements(size, share: int):
    """How many of a set's elements, those with the smallest hashes, are searched first."""
    return size * (100 - share) // 100 + sure_matches(size, share)


def read_sets(elements: Callable, whole: bool, share: int) -> Callable:
    """Sets of texts: all elements or only the first ones, with the size and a hash of all.
    ``elements`` gives text and hash of each, ordered by both."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, limits in rolling.text_parts(batch["text"]):
                rows = len(limits) - 1
                text, hashes = elements(data, limits)
                size = np.bincount(text, minlength=rows)
                content = np.zeros(rows, np.uint64)
                np.add.at(content, text, rolling.mix(hashes))
                content = rolling.mix(content + size.astype(np.uint64))
                if not whole:
                    rank = np.arange(len(text)) - (np.cumsum(size) - size)[text]
                    first = rank < first_elements(size, share)[text]
                    text, hashes = text[first], hashes[first]
                borders = np.searchsorted(text, np.arange(rows + 1)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, rows), "mark": batch["mark"].slice(row, rows),
                    "node": content.view(np.int64), "size": size,
                    "elements": pa.ListArray.from_arrays(pa.array(borders), hashes.view(np.int64))})

    return read


#: The columns of ``read_sets``.
SETS = "doc_id long, mark long, node long, size long, elements array<long>"


def compare_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Sizes of the sets ``x`` and ``y`` of each row and of what they share, then row and hash
    of each element that only one of them has."""
    sizes = [np.diff(batch[side].offsets.to_numpy()) for side in "xy"]
    row = np.concatenate([np.repeat(np.arange(len(batch)), n) for n in sizes])
    hashes = np.concatenate([batch[side].flatten().to_numpy() for side in "xy"])
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    same = np.append((row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1]), False)
    apart = ~same
    apart[1:] &= ~same[:-1]
    return *sizes, np.bincount(row[same], minlength=len(batch)), row[apart], hashes[apart]


def _compare(share: int) -> Callable:
    """Whether ``a`` and ``b`` are linked and, if they are near enough, what sets them apart."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, common, row, hashes = compare_sets(batch)
            either = x + y - common
            near = CLOSE * common >= either
            kept = near[row]
            borders = np.searchsorted(row[kept], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.record_batch({
                "a": batch["a"], "b": batch["b"], "x": x.astype(np.int64), "y": y.astype(np.int64),
                "linked": 100 * common >= share * either, "near": near,
                "apart": pa.ListArray.from_arrays(pa.array(borders), hashes[kept])})

    return compare


def _compared(pairs: DataFrame, sets: DataFrame, share: int) -> DataFrame:
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(
                _compare(share), "a long, b long, x long, y long, linked boolean, near boolean, "
                                 "apart array<long>"))


def prefixes(tokens: DataFrame, sure: DataFrame, job: str) -> DataFrame:
    """The prefix of each ``node``: ``token``, ``matches`` (how many the whole prefix must share
    with another), ``left`` (how many of the node's shared tokens are no rarer than this one) and
    ``company`` (matches that the node can have with all others).

    ``tokens`` has each ``token`` of a node, and ``sure`` how many of them it shares with any
    similar one at least.
    """
    held = step(tokens.groupBy("token").agg(F.count("*").alias("held")).filter("held > 1"),
                f"{job}-shared-tokens")
    shared = (tokens.join(held, "token").groupBy("node")
              .agg(F.array_sort(F.collect_list(F.struct("held", "token"))).alias("shared"))
              .join(sure, "node").withColumn("spare", F.size("shared") - F.col("sure")).filter("spare >= 0"))
    costs = F.expr(f"""transform(sequence(1, cast(least(sure, {MOST_MATCHES}) as int)), m -> struct(
        aggregate(slice(shared, 1, cast(greatest(0, spare + m) as int)), 0D, (s, t) -> s + t.held - 1)
        * (1 + {VERIFYING} / m) as cost, m as matches))""")
    return step(shared.withColumn("matches", F.array_min(costs)["matches"])
                .withColumn("kept", F.expr("slice(shared, 1, cast(greatest(0, spare + matches) as int))"))
                .withColumn("company", F.expr("aggregate(kept, 0L, (s, t) -> s + t.held - 1)"))
                .select("node", "matches", "company", F.size("shared").alias("all"), F.posexplode("kept").alias("at", "t"))
                .select("node", "matches", "company", "t.token", (F.col("all") - F.col("at")).alias("left")), job)


def _meeting(members: DataFrame, apart: Column, sure: Column) -> DataFrame:
    """Pairs of nodes, ``a`` below ``b``, that share as much of their prefixes as the shorter one
    asks for and differ in ``class``; ``apart`` says of ``side`` and ``other_side`` which pairs are
    searched.

    ``sure`` tells from ``weight`` and ``other_weight`` how many tokens two nodes share at least if
    they are similar.  That is often more than a node shares with any similar one, so a common
    token with too few behind it does not count.
    """
    other = members.select("token", *(F.col(c).alias(f"other_{c}") for c in (
        "node", "matches", "left", "side", "class", "weight")))
    matches = F.least("matches", "other_matches")
    return (members.join(other, "token")
            .filter((F.col("node") < F.col("other_node")) & (F.col("class") != F.col("other_class")) & apart)
            .filter(sure < F.least("left", "other_left") + matches)
            .groupBy(F.col("node").alias("a"), F.col("other_node").alias("b"))
            .agg(F.count("*").alias("found"), F.first(matches).alias("asked"))
            .filter("found >= asked").select("a", "b"))


def _classes(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``class`` for all nodes; those without links are their own class."""
    return nodes.select("node").join(classes, "node", "left").select(
        "node", F.coalesce("class", "node").alias("class"))


def _apart(x: str, y: str) -> Column:
    """What only one of two arrays has."""
    return F.array_union(F.array_except(x, y), F.array_except(y, x))


def _described(compared: DataFrame, share: int) -> DataFrame:
    """The sets of each ``hub`` by what sets them ``apart`` from its usual set, and whether they are
    ``linked`` with ``nearest``, the one of them that is nearest to it.

    ``excess`` is (100 + share) * differences - (100 - share) * size.  Two sets are similar if their
    summed excess is at most 2 * (100 + share) for each difference they share.  So without
    any, neither may exceed what the nearest one leaves, and both are linked with that.
    """
    near = compared.filter("near")
    hubs = near.select(F.col("b").alias("hub"), F.col("b").alias("node"), F.col("y").alias("size")).distinct()
    members = step(near.select(F.col("b").alias("hub"), F.col("a").alias("node"), F.col("x").alias("size"), "apart")
                   .unionByName(hubs.withColumn("apart", F.array().cast("array<long>"))), "hub-members")
    usual = (members.select("hub", F.explode("apart").alias("element")).groupBy("hub", "element")
             .agg(F.count("*").alias("held")).join(members.groupBy("hub").agg(F.count("*").alias("all")), "hub")
             .filter("2 * held > all").groupBy("hub").agg(F.collect_list("element").alias("usual")))
    sets = step(members.join(usual, "hub", "left")
                .withColumn("usual", F.coalesce("usual", F.array().cast("array<long>")))
                .select("hub", "node", "size", _apart("apart", "usual").alias("apart"))
                .withColumn("excess", (100 + share) * F.size("apart") - (100 - share) * F.col("size")),
                "apart-from-usual")
    nearest = sets.groupBy("hub").agg(F.min(F.struct("excess", "node", "size", "apart")).alias("nearest"))
    between = F.size(_apart("apart", "nearest.apart"))
    return step(sets.join(nearest, "hub").select(
        "hub", "node", "size", "apart", "excess", F.col("nearest.node").alias("nearest"),
        F.col("nearest.excess").alias("least"),
        ((100 + share) * between <= (100 - share) * (F.col("size") + F.col("nearest.size"))).alias("linked")),
        "compared-with-nearest")


def _fellow_links(sets: DataFrame, classes: DataFrame, share: int) -> DataFrame:
    """Links between different classes of one hub; ``sets`` as ``_described`` returns them."""
    sets = sets.filter("node != hub")  # the hub has met them all
    far = sets.filter("not linked").groupBy("hub").agg(F.min("excess").alias("least_far"))
    sets = step(sets.join(far, "hub").join(classes, "node"), "unlinked-groups")

    def shared(excess: Column) -> Column:
        return F.greatest(F.lit(1), F.ceil(excess / (2 * (100 + share)))).cast("long")

    def search(some: DataFrame, partner: Column, pairs: Column, job: str) -> DataFrame:
        sure = shared(F.col("excess") + partner)
        tokens = some.select("node", F.explode("apart").alias("t"), "hub").select(
            "node", F.xxhash64("hub", "t").alias("token"))
        found = prefixes(tokens, some.select("node", sure.alias("sure")), job)
        return _meeting(found.join(some.select(
            "node", "class", F.col("linked").alias("side"), F.col("excess").alias("weight")), "node"),
            pairs, shared(F.col("weight") + F.col("other_weight")))

    # Those far from the nearest one share many differences with each other, if they are similar.
    pairs = search(sets.filter("not linked"), F.col("least_far"), F.lit(True), "far-prefixes").union(
        search(sets, F.when(F.col("linked"), F.col("least_far")).otherwise(F.col("least")),
               F.expr("side != other_side"), "near-prefixes"))
    one, other = (sets.select(F.col("node").alias(n), F.col("size").alias(f"{n}_size"), F.col("apart").alias(f"{n}_apart"))
                  for n in "ab")
    between = F.size(_apart("a_apart", "b_apart"))
    return (step(pairs, "fellow-pairs").join(one, "a").join(other, "b")
            .filter((100 + share) * between <= (100 - share) * (F.col("a_size") + F.col("b_size"))).select("a", "b"))


def linked_sets(first: DataFrame, read_whole: Callable[[DataFrame], DataFrame], share: int) -> DataFrame:
    """Links ``a`` and ``b`` that connect every two sets of which ``share`` percent of all their
    elements are common, directly or through others; every link is between such sets.

    ``first`` has one row for each different set: ``node``, ``size`` and its ``first_elements`` as
    ``elements``.  ``read_whole`` returns ``node`` and all ``elements`` of the nodes it is given.
    """
    def shared(smaller: Column) -> Column:
        return F.greatest(F.lit(1), F.floor(smaller * (100 - share) / 100)).cast("long")

    ceiling = F.ceil(F.col("size") * share / 100)  # the smallest partner's size
    members = prefixes(first.select("node", F.explode("elements").alias("token")),
                       first.select("node", shared(ceiling).alias("sure")), "prefixes")

    heads = members.groupBy("token").agg(F.max(F.struct("company", "node")).alias("head"))
    hubs = step(members.join(heads, "token").groupBy("node").agg(F.max("head")["node"].alias("hub")), "hubs")
    whole = step(read_whole(hubs.select("node")), "whole-sets")
    compared = step(_compared(hubs.filter("node != hub").select(
        F.col("node").alias("a"), F.col("hub").alias("b")), whole, share), "compared-with-hubs")

    described = _described(compared, share)
    known = step(compared.filter("linked").select("a", "b").union(
        described.filter("linked and node != nearest").select("node", "nearest")), "first-links")
    # What these link already needs no search.
    classes = step(_classes(hubs, connected(known)), "first-classes")
    groups = hubs.join(compared.filter("near").select(F.col("a").alias("node"), F.col("b").alias("near")),
                       "node", "left").select("node", F.coalesce("near", "node").alias("side"))
    smaller, larger = F.least("weight", "other_weight"), F.greatest("weight", "other_weight")
    strangers = step(_meeting(
        members.join(groups, "node").join(classes, "node").join(first.select("node", F.col("size").alias("weight")), "node"),
        F.expr("side != other_side") & (100 * smaller >= share * larger), shared(smaller)), "stranger-pairs")
    return step(_compared(strangers, whole, share).filter("linked").select("a", "b")
                .union(_fellow_links(described, classes, share)).union(known), "links")
