"""Tells which rows can match a table of keys without moving them.

A join with a table too large to broadcast shuffles both sides whole, texts included, even
if few of them have a partner.  The keys are therefore first marked in a bitmap that every
task can hold.  A row whose bit is not set matches no key; only the others need the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key; about one row in so many passes by chance.
BITS_PER_KEY = 16
#: The bitmap never takes more than 8 MB.  With very many keys, more rows pass by chance.
MOST_BITS = 1 << 26


def split_by_keys(rows: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` that may match one of ``keys`` in the columns ``on``, and those that match
    none.  Rows with equal columns ``on`` stay together, and nulls count as equal.

    ``keys`` is a written table; its columns ``on`` have the types of those of ``rows``.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(max(1, min(MOST_BITS, BITS_PER_KEY * keys.count()))))
    # Dealt by part of the bitmap first, so that each part is built once.
    marked = (keys.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
              .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(marked["bits"], F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = (F.bitmap_bucket_number(place) == marked["part"]) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    marked = F.broadcast(marked)
    return rows.join(marked, held, "left_semi"), rows.join(marked, held, "left_anti")
