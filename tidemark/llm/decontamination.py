"""Finds benchmark items inside documents, also with small changes.

An item with few edits still shares many of its q-grams with the copy, and all of
them on nearby diagonals (place in the text minus place in the item).  Shared
grams are counted in overlapping bands of diagonals; only bands that reach the
number the q-gram lemma demands are aligned.

Long items are also searched for by overlapping passages, so copies of a part are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import rolling

#: Bytes in a gram; shorter items are ignored.
Q = 8
#: Bytes in a passage of a longer item; passages begin half as many bytes apart.
PASSAGE = 128
#: Bytes of benchmark text that are broadcast at a time.
BLOCK = 4 << 20
#: Pairs of equal grams that are listed at a time.
LISTED = 1 << 20
#: Bytes of text that are aligned together, unless a single region has more.
ALIGNED = 4 << 20
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    return np.ndarray(max(0, len(data) - Q + 1), np.uint64, data, strides=(1,)).copy()


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def _with_passages(text: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """An item and, if it is longer than that, its different passages, with their places."""
    last = len(text) - PASSAGE
    starts = [*range(0, last, PASSAGE // 2), last] if last > 0 else []
    passages: dict[bytes, int] = {}
    for at in starts:
        passages.setdefault(text[at:at + PASSAGE].tobytes(), at)
    return [(0, text), *((at, np.frombuffer(passage, np.uint8)) for passage, at in passages.items())]


def _runs(grams: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of each run of equal grams in one text."""
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (texts[1:] != texts[:-1])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(grams)))


def index_items(ids: list[int], texts: list[str], edit_share: float) -> dict:
    """Benchmark items and their passages with the runs of grams they contain, sorted: arrays
    that workers can read without this package."""
    folded = [(i, _FOLD[np.frombuffer(t.encode(), np.uint8)]) for i, t in zip(ids, texts)]
    folded = [(i, t) for i, t in folded if len(t) >= Q]
    found = [_with_passages(t) for _, t in folded]
    offsets, parts = zip(*(part for of_item in found for part in of_item)) if found else ((), ())
    sizes = np.array([len(t) for t in parts], np.int64)
    # As many edits as are asked for, while one common gram must remain.
    edits = np.minimum((sizes * edit_share).astype(np.int64), sizes // Q - 1)
    several = np.array([len(of_item) for of_item in found], np.int64)

    count = np.array([len(t) - Q + 1 for _, t in folded], np.int64)
    grams = np.concatenate([_grams(t) for _, t in folded] or [np.zeros(0, np.uint64)])
    item = np.repeat(np.arange(len(folded)), count)
    first, length = _runs(grams, item)
    order = np.argsort(grams[first], kind="stable")
    first, length = first[order], length[order]
    known = np.zeros(1 << 22, bool)
    known[_slot(grams)] = True
    return {"ids": np.repeat(np.array([i for i, _ in folded], np.int64), several), "texts": parts,
            "whole": np.concatenate([np.arange(n) == 0 for n in several] or [known[:0]]), "sizes": sizes,
            "edits": edits, "shared": sizes + 1 - Q * (edits + 1), "width": int(edits.max(initial=0)) + 1,
            "offset": np.array(offsets, np.int64), "parts": several, "first_part": np.cumsum(several) - several,
            "grams": grams[first], "item": item[first], "at": first - (np.cumsum(count) - count)[item[first]],
            "length": length, "known": known}


def _pairs_below(limit: np.ndarray, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many pairs of i < ``some`` and k < ``others`` have i + k < ``limit``."""
    def corner(n: np.ndarray) -> np.ndarray:
        n = np.maximum(n, 0)
        return n * (n + 1) // 2
    return corner(limit) - corner(limit - some) - corner(limit - others) + corner(limit - some - others)


def candidates(items: SimpleNamespace, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Item or passage, and first diagonal, of each band with enough common grams.  A passage's grams
    stand on the diagonals of its item, so only those of whole items are counted.

    Where a run of equal grams meets another, the pairs on each diagonal are counted by a
    formula, not listed; the rest is listed in slices of about LISTED pairs.
    """
    grams = _grams(data)
    places, run = _runs(grams, np.zeros(len(grams), np.uint8))
    known = items.known[_slot(grams[places])]
    places, run = places[known], run[known]
    low = np.searchsorted(items.grams, grams[places], "left")
    n = np.searchsorted(items.grams, grams[places], "right") - low
    # A diagonal may start before the text, by the length of an item at most.
    before = int(items.sizes.max(initial=0)) // items.width + 2
    bands = len(data) // items.width + before + 2
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    slices = np.flatnonzero(np.diff(np.cumsum(n) // LISTED, prepend=-1))
    for start, stop in zip(slices, np.append(slices[1:], len(n))):
        m = n[start:stop]
        hit = np.repeat(low[start:stop] - np.cumsum(m) + m, m) + np.arange(m.sum())
        some, others = np.repeat(run[start:stop], m), items.length[hit]
        lowest = np.repeat(places[start:stop], m) - items.at[hit] - others + 1
        band = lowest // items.width
        key = items.item[hit] * bands + band + before
        long = np.flatnonzero(some + others > 2)
        single, common = np.delete(key, long), np.zeros(0, np.int64)
        if len(long):
            key, lowest, band, some, others = (c[long] for c in (key, lowest, band, some, others))
            touched = (lowest + some + others - 2) // items.width - band + 1
            offset = lowest - band * items.width
            step = np.arange(touched.sum()) - np.repeat(np.cumsum(touched) - touched, touched)
            key, offset, some, others = (np.repeat(c, touched) for c in (key, offset, some, others))
            end, key = (step + 1) * items.width - offset, key + step
            common = _pairs_below(end, some, others) - _pairs_below(end - items.width, some, others)
        key, where = np.unique(np.append(single, key[:len(common)]), return_inverse=True)
        keys.append(key)
        counts.append(np.bincount(where, np.append(np.ones(len(single), np.int64), common), len(key)).astype(np.int64))
    # A band is two widths wide, so each gram counts for two of them.
    key, where = np.unique(np.concatenate([*keys, *(k - 1 for k in keys)]), return_inverse=True)
    count = np.bincount(where, np.concatenate(counts * 2), len(key))
    item, band = np.divmod(key, bands)
    several = items.parts[item]
    part = np.repeat(items.first_part[item] - np.cumsum(several) + several, several) + np.arange(several.sum())
    enough = np.repeat(count, several) >= items.shared[part]
    part = part[enough]
    return part, np.repeat((band - before) * items.width, several)[enough] + items.offset[part]


def align(items: list[np.ndarray], texts: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """Banded alignment of many items at once.

    Column k of ``texts`` holds the bytes around a possible copy of ``items[k]``, and the
    rows of ``edits`` are the band: what it costs to begin that many bytes into
    the column.  Returns, in the same shape, the fewest edits that turn the item into
    bytes that end as far behind the item's length.  Items come longest first.
    """
    sizes = np.array([len(t) for t in items])
    wanted = np.zeros((int(sizes.max()), len(items)), np.uint8)
    for k, item in enumerate(items):
        wanted[:len(item), k] = item
    step = np.arange(len(edits), dtype=np.int32)[:, None]
    for i, byte in enumerate(wanted):
        k = np.searchsorted(-sizes, -i)  # the others have ended
        new = edits[:, :k] + (texts[i:i + len(edits), :k] != byte[:k])
        np.minimum(new[:-1], edits[1:, :k] + 1, out=new[:-1])
        edits[:, :k] = np.minimum.accumulate(new - step) + step
    return edits


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """Places in ``docs`` (``doc_id``, ``text``) that hold an item of ``benchmark``
    (``item_id``, ``text``) with at most ``edit_share`` edits for each of its bytes.

    A-Z count as lower case and all blanks as spaces.  Returns ``doc_id``,
    ``item_id``, ``start``, ``end`` (bytes) and ``edits``.  Where only a part of an item longer
    than PASSAGE bytes is copied, there is a row for each of its passages found; any copy of
    1.5 * PASSAGE bytes holds one.  An item of n bytes may have n // Q - 1 edits at most, so those of
    fewer than 2 * Q bytes are found unchanged only, and those of fewer than Q bytes, like null
    texts, match nothing.  Repeated rows of ``docs`` have a row each.  Empty tables give an empty
    result.  Texts of any length are searched whole.  Benchmarks of any size are searched, in
    blocks of about BLOCK bytes that are broadcast one after another.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def search(block: list) -> DataFrame:
        index = spark.sparkContext.broadcast(
            index_items([r.item_id for r in block], [r.text for r in block], edit_share))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = SimpleNamespace(**index.value)
            for batch in batches:
                for row, data, limits in rolling.text_parts(batch["text"]):
                    found = sorted(_leaks(items, _FOLD[data], limits))
                    if found:
                        text, item, start, end, edits = map(np.array, zip(*found))
                        yield pa.record_batch({
                            "doc_id": batch["doc_id"].take(pa.array(row + text)),
                            "item_id": items.ids[item], "start": start, "end": end, "edits": edits})

        return texts.mapInArrow(scan, "doc_id long, item_id long, start long, end long, edits long")

    found, block, size = None, [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    for item in rows.toLocalIterator():
        block.append(item)
        size += len(item.text) * (3 if len(item.text) > PASSAGE else 1)  # with passages
        if size >= BLOCK:
            found = search(block) if found is None else found.unionByName(search(block))
            block, size = [], 0
    if block or found is None:
        found = search(block) if found is None else found.unionByName(search(block))
    return found


def _leaks(items: SimpleNamespace, data: np.ndarray, limits: np.ndarray) -> set[tuple[int, ...]]:
    """Text, item, start, end and edits of each leak in some texts."""
    regions = []
    for item, diagonal in zip(*candidates(items, data)):
        size, edits = items.sizes[item], items.edits[item]
        low, high = diagonal - edits, diagonal + 2 * items.width + size + edits
        # The band may touch several texts; each is searched by itself.
        first = max(0, np.searchsorted(limits, max(low, 0), "right") - 1)
        regions += [(-size, item, diagonal, text)
                    for text in range(first, min(len(limits) - 1, np.searchsorted(limits, high)))
                    if min(high, limits[text + 1]) - max(low, limits[text]) >= size - edits]
    regions = np.array(sorted(regions), np.int64).reshape(-1, 4)
    whole = items.whole[regions[:, 1]]
    found = _aligned(items, data, limits, regions[whole])
    copies: dict[tuple, list] = {}
    for text, item, start, end, _ in found:
        copies.setdefault((text, items.ids[item]), []).append((start, end))

    def new(text: int, item: int, first: int, last: int) -> bool:
        """Passages of a copy that is whole say nothing new."""
        return not any(first < end and last > start for start, end in copies.get((text, items.ids[item]), []))

    # Wherever it stands in its region, a passage may be sure to touch such a copy.
    rest = [(size, item, diagonal, text) for size, item, diagonal, text in regions[~whole].tolist()
            if new(text, item, diagonal + 2 * items.width + items.edits[item] - limits[text],
                   diagonal - size - 2 * items.edits[item] - limits[text])]
    parts = _aligned(items, data, limits, np.array(rest, np.int64).reshape(-1, 4))
    return found | {leak for leak in parts if new(*leak[:4])}


def _aligned(items: SimpleNamespace, data: np.ndarray, limits: np.ndarray, regions: np.ndarray) -> set[tuple[int, ...]]:
    """The leaks among ``regions``: negative size, item, diagonal and text, longest first."""
    found, done = set(), 0
    while done < len(regions):
        together = max(1, ALIGNED // int(4 * items.width - regions[done, 0]))
        _, item, diagonal, text = regions[done:done + together].T
        found |= _verified(items, data, limits, item, diagonal, text)
        done += together
    return found


def _verified(items: SimpleNamespace, data: np.ndarray, limits: np.ndarray, item: np.ndarray,
              diagonal: np.ndarray, text: np.ndarray) -> set[tuple[int, ...]]:
    """The leaks among regions of texts, by their items (longest first) and diagonals."""
    most = int(items.edits[item].max())

    def around(begin: np.ndarray, rows: int, direction: int) -> np.ndarray:
        """Bytes from ``begin`` on, one column each; 255 outside of the text."""
        at = begin + direction * np.arange(rows)[:, None]
        inside = (at >= limits[text]) & (at < limits[text + 1])
        return np.where(inside, data[np.clip(at, 0, len(data) - 1)], np.uint8(255))

    longest, band = int(items.sizes[item[0]]), 2 * items.width + 2 * most + 1
    begin = diagonal - most
    edits = align([items.texts[i] for i in item], around(begin, longest + band, 1),
                  np.zeros((band, len(item)), np.int32))
    best, cost = edits.argmin(axis=0), edits.min(axis=0)
    good = cost <= items.edits[item]
    if not good.any():
        return set()
    item, text, cost = item[good], text[good], cost[good]
    end = (begin + best)[good] + items.sizes[item]
    # Backwards from its end, the same number of edits leads to where the copy starts.
    skipped = np.arange(-most, most + 1, dtype=np.int32)
    skipped[:most] = np.iinfo(np.int32).max // 2
    edits = align([items.texts[i][::-1] for i in item],
                  around(end - 1 + most, int(items.sizes[item[0]]) + len(skipped), -1),
                  np.repeat(skipped[:, None], len(item), axis=1))
    start = end - items.sizes[item] - (edits.argmin(axis=0) - most)
    start, end = np.maximum(start, limits[text]), np.minimum(end, limits[text + 1])
    return set(zip(text.tolist(), item.tolist(), (start - limits[text]).tolist(),
                   (end - limits[text]).tolist(), cost.tolist()))
