"""Value formatting for output records."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def clock_time(epoch_ms: Column) -> Column:
    """``HH:mm:ss`` of an epoch-millisecond instant in UTC, independent of the
    session time zone."""
    sec = F.pmod(F.floor(epoch_ms / 1000), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (sec / 3600).cast("int"),
                           ((sec % 3600) / 60).cast("int"), (sec % 60).cast("int"))


def _shortest(x: float) -> str:
    if np.isnan(x):
        return "NaN"
    if np.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    return np.format_float_positional(x, unique=True, trim="0")


@F.pandas_udf(StringType())
def _shortest_decimal_udf(values: pd.Series) -> pd.Series:
    # Arrow hands nulls over as NaN; the caller masks null inputs.
    return values.map(_shortest)


def shortest_decimal(value: Column) -> Column:
    """The shortest plain decimal that reads back to the same double, with at
    least one fractional digit (``2.35e+01`` becomes ``23.5``).  NaN and the
    infinities are written ``NaN``, ``Infinity`` and ``-Infinity``.

    Spark's own double-to-string uses exponent notation outside 1e-3..1e7, so
    this one formatter runs as a vectorised pandas function.
    """
    return F.when(value.isNotNull(), _shortest_decimal_udf(value))
