"""Count windows on a stream: each key's last rows, however the stream is cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructType


class _LastRows(StatefulProcessor):
    """Keeps the number of a key's rows and the values of its last window."""

    def __init__(self, key: str, seq: str, value: str, kept: StructType, size: int, slides: list[int]):
        self.key, self.seq, self.value, self.kept = key, seq, value, kept
        self.size, self.slides = size, slides

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", StructType().add("n", LongType()))
        self.last = handle.getListState("last", self.kept)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        n = self.count.get()[0] if self.count.exists() else 0
        last = deque((v for v, in self.last.get()) if self.last.exists() else (), self.size)
        for row in sorted(rows, key=lambda r: r[self.seq]):
            n += 1
            last.append(row[self.value])
            for slide in self.slides:
                if n % slide == 0:
                    yield Row(**{self.key: key[0], "slide": slide, "last_n": n, "members": list(last)})
        self.count.update((n,))
        self.last.put([(v,) for v in last])

    def close(self) -> None:
        pass


def last_values(rows: DataFrame, key: str, seq: str, value: str, size: int, slides: list[int]) -> DataFrame:
    """On every ``slide``-th row of a key, for each of ``slides``, its last ``size`` values or
    fewer: ``key, slide, last_n, members``.

    Rows are numbered in the order of ``seq``, which must rise from batch to batch.  Aggregate the
    array with Spark's array functions; 64-bit values stay exact.
    """
    kept = rows.select(key, seq, value)
    out = rows.select(key, F.lit(0).alias("slide"), F.lit(0).cast("long").alias("last_n"),
                      F.array(value).alias("members")).schema
    return kept.groupBy(key).transformWithState(
        _LastRows(key, seq, value, kept.select(value).schema, size, slides), out, "Append", "None")
