"""Rolling hashes and minimum anchors of long sequences, as NumPy arrays.

A *window* is a fixed number of consecutive items (words or bytes).  Its anchor
is the gram inside it with the smallest hash, so equal windows have equal
anchors wherever they stand.  Jobs that look for repeated windows therefore
compare anchors first, about one for every ``(windows + 1) / 2`` items, and
look closer only where an anchor occurs twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: A random 64-bit value for each byte.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size``."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, 1 << 16), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        _powers[int(base)] = table
    return table[:size]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums, from which ``span_hash`` takes any span's hash."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the items from ``starts`` to ``ends``, the same at any place."""
    shift = _power_table(_INVERSE, len(sums))[starts]
    return mix((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64))


def gram_hash(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` items."""
    count = max(0, len(sums) - size)
    return mix((sums[size:] - sums[:count]) * _power_table(_INVERSE, count))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def word_bounds(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in UTF-8 ``data``; words are separated by
    spaces, tabs and line breaks, and never cross the text borders ``limits``."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = limits[:-1][limits[:-1] < limits[1:]]
    begins[first] = inside[first]
    last = limits[1:][limits[:-1] < limits[1:]] - 1
    ends[last] = inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of every ``width`` consecutive values; the first
    of equal ones."""
    place, span = np.arange(len(values)), 1
    best = values
    while span < width:
        step = min(span, width - span)
        left, right = best[:-step], best[step:]
        later = right < left
        best = np.where(later, right, left)
        place = np.where(later, place[step:], place[:-step])
        span += step
    return place


def text_parts(texts: pa.Array, size: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """UTF-8 bytes of consecutive texts, about ``size`` bytes at a time: the row of
    the first text, the bytes and the borders between texts.  A longer text comes
    alone.  Nothing is copied, and texts must not be null."""
    texts = texts.cast(pa.large_string())
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(limits, limits[row] + size, "right")) - 1)
        yield row, data[limits[row]:limits[stop]], limits[row:stop + 1] - limits[row]
        row = stop


def stretches(anchors: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive ``places`` with one anchor."""
    if not len(places):
        return places, places
    new = np.ones(len(places), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (places[1:] != places[:-1] + 1)
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(places)) - 1


def cut_texts(data: np.ndarray, limits: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The bytes of each text that ``keep`` marks."""
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(keep, out=before[1:])
    return pa.Array.from_buffers(pa.large_binary(), len(limits) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(before[limits])), pa.py_buffer(data[keep])])
