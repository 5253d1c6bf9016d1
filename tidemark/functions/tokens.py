"""Splitting text lines into space-separated tokens.

An empty line is one empty token.  Otherwise trailing spaces (U+0020 only) are
cut; a line left empty has no tokens, and the rest splits at every single
space, so leading or doubled spaces give empty tokens.  Tabs, carriage
returns, punctuation, case and Unicode are left as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_tokens(line: Column) -> Column:
    """Array of the line's tokens under the rule above."""
    # rtrim removes U+0020 only, which is the rule.
    trimmed = F.rtrim(line)
    return (F.when(line == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
