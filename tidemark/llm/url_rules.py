"""Allow and block rules for web addresses, matched by a sort-merge range join.

A rule names a host and a path prefix and covers the host's subdomains too.  Host
names are written backwards (``com.example``), followed by the path, so all
addresses under a rule's own host and path form one interval of the sort order.
Addresses and rules are sorted together; a sweep in that order keeps the stack of
nested rules that are open, one column for each nesting depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import UPPER, LOWER
from tidemark.session import materialize


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _reversed(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _nesting(rules: DataFrame) -> DataFrame:
    """The sort key of each rule and how many other rules' intervals hold it."""
    keys = (rules.select(F.concat(_reversed(F.split("host", r"\.", -1)), F.lit("\n"), "path")
                         .alias("key"), F.concat("host", "path").alias("rule"), "verdict")
            .groupBy("key", "rule").agg(F.max("verdict").alias("verdict")))
    start = F.instr("key", "\n")
    ends = F.sequence(start, F.length("key"))
    inside = (keys.select("key", F.explode(F.transform(ends, lambda n: F.left("key", n)))
                          .alias("outer"))
              .join(keys.select(F.col("key").alias("outer")), "outer")
              .groupBy("key").agg((F.count("*") - 1).cast("int").alias("depth")))
    return materialize(keys.join(inside, "key"), "url-rules")


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge each row of ``pages`` (``page_id``, ``url``) by the longest rule that
    fits it.

    ``rules`` has ``host`` (lower case), ``path`` (a prefix; empty for all paths) and
    ``verdict`` (``allow`` or ``block``; of two verdicts for one rule ``block``
    counts).  Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    rule, or null) and ``verdict`` (``default`` without a rule), one row for each
    page; repeated rows each keep their row.  A null address, or one without
    ``://``, has an empty host and path and fits no rule.
    """
    rules = _nesting(rules.filter(F.col("host") != ""))
    depths = (rules.agg(F.max("depth")).first()[0] or 0) + 1

    split = pages.select("page_id", host_of(F.col("url")).alias("host"),
                         path_of(F.col("url")).alias("path"))
    addresses = split.select("host", "path").distinct()
    labels = F.split("host", r"\.", -1)
    # An address is looked up under its host and under each parent domain.
    looked_up = addresses.select(
        "host", "path", labels.alias("labels"),
        F.explode(F.sequence(F.lit(1), F.size(labels))).alias("n"))
    events = (looked_up.select(
        F.concat(_reversed(F.expr("slice(labels, n, size(labels))")), F.lit("\n"), "path").alias("key"),
        F.lit(1).alias("is_address"), "host", "path",
        *(F.lit(None).cast("string").alias(c) for c in ("rule", "verdict")),
        F.lit(None).cast("int").alias("depth"))
        .unionByName(rules.select("key", F.lit(0).alias("is_address"), "rule", "verdict", "depth"),
                     allowMissingColumns=True))
    order = ["key", "is_address", "host", "path"]
    # Written, so that both readers below see the same ranges.
    events = materialize(events.repartitionByRange(*order)
                         .withColumn("range", F.spark_partition_id()), "url-events")

    opened = F.struct("key", "rule", "verdict")
    slots = [f"open_{d}" for d in range(depths)]
    at_depth = {s: F.when(F.col("depth") == d, opened) for d, s in enumerate(slots)}
    # What earlier ranges leave open: at most one row for each range.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    left_open = (events.groupBy("range").agg(*(F.max(at_depth[s]).alias(s) for s in slots))
                 .select("range", *(F.max(s).over(before).alias(f"earlier_{s}") for s in slots)))
    sweep = Window.partitionBy("range").orderBy(*order)
    swept = (events.select("*", *(F.last(at_depth[s], ignorenulls=True).over(sweep).alias(s)
                                  for s in slots))
             .filter("is_address = 1").join(left_open, "range"))

    def if_open(slot: str) -> Column:
        rule = F.coalesce(slot, f"earlier_{slot}")
        return F.when(F.startswith("key", rule["key"]),
                      F.struct(F.length(rule["rule"]).alias("length"), rule["rule"].alias("rule"),
                               rule["verdict"].alias("verdict")))

    innermost = F.coalesce(*(if_open(s) for s in reversed(slots)))
    best = (swept.select("host", "path", innermost.alias("fits")).filter("fits is not null")
            .groupBy("host", "path").agg(F.max("fits").alias("fits")))
    return split.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("fits")["rule"].alias("rule"),
        F.coalesce(F.col("fits")["verdict"], F.lit(default)).alias("verdict"))
