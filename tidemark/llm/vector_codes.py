"""Compresses vectors to short codes: one codebook entry for each part of a vector.

Vectors become whole numbers and are cut into equal parts.  Each part has a
codebook, refined by rounds of k-means with exact arithmetic, so results do not
depend on how the rows are spread.

The nearest entry is found through a coarse grid.  An entry cannot be nearest to any
point of a grid cell if its least distance to the cell exceeds another
entry's greatest.  The entries that remain are remembered for each cell, and only
those are compared with the vectors in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Whole numbers in a unit of a component.
SCALE = 256
#: Larger components would let distances exceed 64 bits.
LARGEST = 2**16
#: Edge of a grid cell, in whole numbers.
CELL = 32
#: Cells remembered for one part; beyond it they are worked out anew.
REMEMBERED_CELLS = 1 << 16


class Codebook:
    """The entries of one part, and for each grid cell those that can be nearest."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def _rivals(self, cell: np.ndarray) -> np.ndarray:
        """Entries that are nearest to some point of the cell, in order."""
        known = self.cells.get(cell.tobytes())
        if known is None:
            low = self.entries - cell * CELL
            high = low - (CELL - 1)
            # Low and high have different signs where the entry lies beside the cell's middle.
            least = np.where((low > 0) & (high < 0), 0, np.minimum(abs(low), abs(high)))
            most = np.maximum(abs(low), abs(high))
            known = np.flatnonzero((least**2).sum(axis=1) <= (most**2).sum(axis=1).min())
            if len(self.cells) >= REMEMBERED_CELLS:
                self.cells.clear()
            self.cells[cell.tobytes()] = known
        return known

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to each point's nearest entry; the first of
        equally near ones."""
        cells, which = np.unique(points // CELL, axis=0, return_inverse=True)
        rivals = [self._rivals(cell) for cell in cells]
        sizes = np.array([len(r) for r in rivals])
        begins = np.cumsum(sizes) - sizes
        which = which.ravel()
        held = sizes[which]
        first = np.cumsum(held) - held
        point = np.repeat(np.arange(len(points)), held)
        entry = np.concatenate(rivals)[np.repeat(begins[which] - first, held) + np.arange(held.sum())]
        distance = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance * len(self.entries) + entry, first)
        return best % len(self.entries), best // len(self.entries)


def _points(vectors: pa.Array) -> np.ndarray:
    """Whole numbers, one row for each vector; all have one length."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(vectors), -1)


def _assign(batch: pa.RecordBatch, books: list[Codebook]) -> Iterator[tuple]:
    for part, points in enumerate(np.split(_points(batch["vector"]), len(books), axis=1)):
        yield part, points, *books[part].nearest(points)


def _refined(kept: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it, rounded down; unused ones
    stay.  Only sums, one for each entry, leave the tasks."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [Codebook(b) for b in books]
        total = np.zeros(books.shape, np.int64)
        count = np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            if len(batch):
                for part, points, entry, _ in _assign(batch, tables):
                    np.add.at(total[part], entry, points)
                    count[part] += np.bincount(entry, minlength=books.shape[1])
        place = np.flatnonzero(np.repeat(count.ravel() > 0, books.shape[2]))
        yield pa.record_batch({"place": place, "total": total.ravel()[place],
                               "held": np.repeat(count.ravel(), books.shape[2])[place]})

    found = (kept.select("vector").mapInArrow(sums, "place long, total long, held long")
             .groupBy("place").agg(F.sum("total"), F.sum("held")).collect())
    new = books.copy()
    for place, total, held in found:
        new.reshape(-1)[place] = total // held
    return new


def encode_vectors(vectors: DataFrame, vector: str = "embedding", parts: int = PARTS,
                   entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``code`` (two hexadecimal digits for each part) and
    ``error`` (squared distance to what the code stands for) of each vector, and the
    codebooks, indexed by part, entry and place.

    Codebooks start from the ``entries`` smallest ``vec_id``; among equal ids the smaller
    vector comes first.  Rows are left out if their vector is null, holds a null, NaN or a
    component beyond LARGEST, or has another length than the first one left.  Repeated
    rows count as often as they occur.  Without any vector the result is empty, and so are
    the codebooks.  Columns other than ``vec_id``, ``label`` and ``vector`` are ignored.
    """
    whole = F.forall(vector, lambda x: F.abs(x) <= LARGEST)
    kept = vectors.select("vec_id", "label", F.col(vector).alias("vector")).filter(
        whole & (F.size("vector") > 0))
    if (first := kept.orderBy("vec_id", "vector").select(F.size("vector")).first()) is not None:
        kept = kept.filter(F.size("vector") == first[0])
        if first[0] % parts:
            raise ValueError(f"vectors of {first[0]} components cannot be cut into {parts} equal parts")
    start = kept.orderBy("vec_id", "vector").select("vector").limit(entries).toArrow()["vector"]
    books = np.zeros((parts, 0, 0), np.int64)
    if len(start):
        books = np.ascontiguousarray(
            _points(start.combine_chunks()).reshape(len(start), parts, -1).transpose(1, 0, 2))
        for _ in range(rounds):
            books = _refined(kept, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [Codebook(b) for b in books]
        digits = np.array([f"{i:02x}" for i in range(entries)], "S2")
        for batch in batches:
            if len(batch):
                found = list(_assign(batch, tables))
                code = np.stack([digits[entry] for _, _, entry, _ in found], axis=1)
                yield pa.record_batch({
                    "vec_id": batch["vec_id"], "label": batch["label"],
                    "code": pa.array(code.view(f"S{2 * parts}").ravel().astype(str)),
                    "error": sum(error for *_, error in found)})

    schema = kept.select("vec_id", "label", F.lit("").alias("code"),
                         F.lit(0).cast("long").alias("error")).schema
    return materialize(kept.mapInArrow(encode, schema), "vector-codes"), books
