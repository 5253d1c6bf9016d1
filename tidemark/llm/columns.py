"""Column expressions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters between words: space, tab, line feed, vertical tab, form feed
#: and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_PATTERN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body uses it, also inside array functions."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, unchanged; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_PATTERN, -1), "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def total(numbers: Column) -> Column:
    """Sum of an array of whole numbers; 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def row_mark(text: Column) -> Column:
    """Tells rows with the same document id but different texts apart."""
    return F.xxhash64(F.lit("text"), text)
