"""Parsing comma-separated records into typed columns.

Lines are split at every comma and trailing empty fields are dropped, the way
the feeds' producers split them, so ``a,b,,`` has two fields and ``a,,b`` has
three.  A line that fails a rule is not an error: the parse returns a null
struct and callers route the raw line to a quarantine output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal number with optional sign, fraction and exponent, or NaN or Infinity.
DECIMAL_PATTERN = r"\A[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\z"
# Patterns are anchored with \A and \z: Java's $ would also match before a
# final line terminator, and lines may end in a carriage return.
# Characters up to U+0020 (space, tab, carriage return and other controls).
EDGE_CONTROL_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def split_fields(line: Column) -> Column:
    """Fields of a comma-separated line with trailing empty fields dropped."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)


def _field(fields: Column, index: int) -> Column:
    return F.when(F.size(fields) >= index, F.element_at(fields, index))


def parse_integer(text: Column, type_name: str) -> Column:
    """Strict integer text (sign and digits, no spaces) within ``type_name``."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def parse_decimal(text: Column) -> Column:
    """A decimal number, NaN or Infinity, after trimming edge control characters."""
    trimmed = F.regexp_replace(text, EDGE_CONTROL_PATTERN, "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def sensor_record(line: Column) -> Column:
    """``id,timestamp,temperature`` as a struct, or null when the line is invalid.

    Valid when at least three fields remain, the timestamp is a 64-bit integer
    and the temperature a decimal number; extra fields are ignored and the id
    is kept exactly as written.
    """
    fields = split_fields(line)
    ts = parse_integer(_field(fields, 2), "bigint")
    temp = parse_decimal(_field(fields, 3))
    ok = (F.size(fields) >= 3) & ts.isNotNull() & temp.isNotNull()
    return F.when(ok, F.struct(
        F.element_at(fields, 1).alias("id"),
        ts.alias("timestamp"),
        temp.alias("temperature")))


def traffic_record(line: Column) -> Column:
    """``signalId,count`` as a struct, or null when the line is invalid.

    Valid when at least two fields remain and the count is a 32-bit integer
    written as an optional sign and digits; extra fields are ignored.
    """
    fields = split_fields(line)
    count = parse_integer(_field(fields, 2), "int")
    ok = (F.size(fields) >= 2) & count.isNotNull()
    return F.when(ok, F.struct(
        F.element_at(fields, 1).alias("signal_id"),
        count.alias("vehicles")))
