"""Quality rules for documents, judged together with the host they come from.

A single odd feature says little about a document from a good host and much about
one from a bad host.  The share of failing documents of each host is therefore
estimated first, drawn towards the average of all hosts by a beta prior fitted to
them, and decides how many failures a document may have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import BLANKS, let, total, words
from tidemark.session import materialize

#: Words in a window that must not occur twice.
WINDOW = 8


def _repeated_words(words_: Column) -> Column:
    """Words inside windows that occur twice or more in the text."""
    def covered(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

        def count(in_order: Column) -> Column:
            twice = F.filter(in_order, lambda x, k:
                             F.coalesce(F.get(in_order, k - 1)["h"] == x["h"], F.lit(False))
                             | F.coalesce(F.get(in_order, k + 1)["h"] == x["h"], F.lit(False)))
            starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
            return let(starts, lambda s: total(F.transform(s, lambda p, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW))).cast("long"))))

        once = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(once, F.lit(0).cast("long")).otherwise(
            let(F.sort_array(placed), count))

    windows = F.transform(F.sequence(F.lit(1), F.size(words_) - WINDOW + 1),
                          lambda i: F.xxhash64(F.slice(words_, i, WINDOW)))
    return F.when(F.size(words_) > WINDOW, let(windows, covered)).otherwise(
        F.lit(0).cast("long"))


def text_features(text: Column) -> Column:
    """Counts that the rules use, as one struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    symbols = F.length(F.regexp_replace(text, "[^#*$%&|<>]+", ""))
    return let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words")))


def judge_documents(docs: DataFrame, min_words: int = 20, repeated_percent: int = 30,
                    host_limit: float = 0.5) -> DataFrame:
    """Add ``kept`` and what led to it to each row of ``docs`` (``text`` and
    ``source``, its host), as the struct ``quality``.

    A document fails outright (``base_failed``) with fewer than ``min_words`` words
    or with more than ``repeated_percent`` percent of its words in repeated windows.
    Three softer rules concern symbols, word lengths and repeated lines: a
    document may fail one of them, but none if its host's estimated share of
    documents with failures exceeds ``host_limit``.

    All rows and columns stay; a column named ``quality`` is replaced.  A null text
    has no words and fails.  Rows without source form one host, repeated rows count
    each, and an empty table gives an empty table.
    """
    f = F.col("features")
    soft = [f["n_symbols"] * 5 > f["n_words"],
            (f["word_chars"] < 2 * f["n_words"]) | (f["word_chars"] > 20 * f["n_words"]),
            (f["n_dup_lines"] >= 3) & (f["n_dup_lines"] * 40 > f["n_words"])]
    failures = sum((rule.cast("int") for rule in soft), F.lit(0))
    base = ((f["n_words"] < min_words)
            | (100 * f["n_repeat_words"] > repeated_percent * f["n_words"]))
    judged = (docs.select(F.struct("*").alias("row"), text_features(F.col("text")).alias("features"))
              .select("row", "features", base.alias("base_failed"), failures.alias("failures")))
    hosts = host_failure_rates(judged.select(
        F.col("row")["source"].alias("host"),
        (F.col("base_failed") | (F.col("failures") > 0)).alias("failed")))
    allowed = F.when(F.col("failure_rate") > host_limit, 0).otherwise(1)
    quality = F.struct("features.*", "base_failed", "failures", "failure_rate",
                       (~F.col("base_failed") & (F.col("failures") <= allowed)).alias("kept"))
    out = judged.join(hosts, F.col("row")["source"].eqNullSafe(F.col("host")), "left")
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c != "quality"]
    return out.select(*columns, quality.alias("quality"))


def host_failure_rates(outcomes: DataFrame) -> DataFrame:
    """``failure_rate`` for each ``host``: its share of ``failed`` rows, drawn
    towards the mean of all hosts by a beta prior whose weight follows from how
    much hosts differ (method of moments).

    The counts are written first, so the planner knows the real size of the table
    when it decides how to join it back."""
    hosts = materialize(outcomes.groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failed")),
        "host-failures")
    rate = F.col("failed") / F.col("n")
    mean, spread = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread else 1e6
    return hosts.select("host", ((F.col("failed") + (mean or 0.0) * weight)
                                 / (F.col("n") + weight)).alias("failure_rate"))
