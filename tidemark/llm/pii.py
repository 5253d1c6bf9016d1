"""Finds personal data in texts: first by form, then by context.

E-mail addresses, IP addresses, card and phone numbers have a recognisable form.
They serve as seeds: the word in front of a known identifier is a *pattern*, and
patterns and the identifiers they introduce form a graph.  Scores run back and
forth over it a few times; identifiers without a known form that stand behind
patterns of high confidence are then reported as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import ascii_lower, row_mark
from tidemark.session import materialize

# Forms of personal data.  Possessive quantifiers and the guards in front keep the
# search linear on long runs of similar characters.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@"
         r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Words that could be identifiers of an unknown form: 8 characters or more, one a digit.
OTHER = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D0-9]*+[0-9])[^\x20\x09-\x0D]{8,}+"
#: The last word of what stands in front of an identifier.
LEAD = r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]*+$"
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    size = F.length(digits)

    def worth(i: Column) -> Column:
        digit = F.substr(digits, size - i, F.lit(1)).cast("int")
        double = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 1, double).otherwise(digit)
    places = F.sequence(F.lit(0), size - 1)
    return F.aggregate(places, F.lit(0), lambda a, i: a + worth(i)) % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    size = F.length(digits)
    return (F.when(kind == 1, F.rlike(found, F.lit(rf"^{_PART}(?:\.{_PART}){{3}}$")))
            .when(kind == 2, F.when(size.between(12, 19), _luhn(digits)).otherwise(False))
            .when(kind == 3, size.between(9, 15)).otherwise(True))


def _mentions(docs: DataFrame) -> DataFrame:
    """Every place where a text has the form of an identifier: ``start``, ``end``
    (code points), ``kind`` (its place in KINDS, or one more for unknown forms),
    the ``found`` text and the ``lead``, the word in front of it."""
    def matches(kind: int, pattern: str) -> Column:
        found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        return F.transform(F.arrays_zip(F.split("text", pattern, -1).alias("gap"),
                                        found.alias("found")), lambda m, k: F.struct(
            F.lit(kind).alias("kind"), k.alias("k"), m["found"].alias("found"),
            F.length(m["gap"]).cast("long").alias("gap"), F.regexp_extract(m["gap"], LEAD, 1).alias("lead")))

    every = F.concat(*(F.when(F.rlike("text", F.lit(needed)), matches(k, pattern))
                       .otherwise(F.array()) for k, (pattern, needed) in enumerate(
        zip([*KINDS.values(), OTHER], ["@", r"[0-9]\.[0-9]", "[0-9]{2}|[0-9][ -]", r"\+[0-9]", "[0-9]"]))))
    rows = (docs.select("doc_id", row_mark(F.col("text")).alias("mark"), F.explode(every).alias("m"))
            .select("doc_id", "mark", "m.*").filter("found is not null"))
    # Rows that repeat a document would count its places twice.
    rows = rows.dropDuplicates(["doc_id", "mark", "kind", "k"])
    before = Window.partitionBy("doc_id", "mark", "kind").orderBy("k")
    end = F.sum(F.col("gap") + F.length("found")).over(before)
    return (rows.select("doc_id", "mark", "kind", "found", end.alias("end"),
                        ascii_lower(F.col("lead")).alias("lead"))
            .withColumn("start", F.col("end") - F.length("found")))


def _discover(mentions: DataFrame, rounds: int, confidence: float, min_seeds: int) -> DataFrame:
    """Mentions of unknown form that trusted patterns introduce, with the kind that
    their patterns stand for."""
    around = Window.partitionBy("doc_id", "mark").orderBy("start", "end")
    known = F.col("kind") < len(KINDS)
    earlier = F.max(F.when(known, F.col("end"))).over(
        around.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(known, F.col("start"))).over(
        around.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(earlier <= F.col("start"), F.lit(True))
            & F.coalesce(later >= F.col("end"), F.lit(True)))
    apart = mentions.withColumn("free", known | free).filter("free and lead != ''")
    edges = materialize(apart.groupBy("lead", F.xxhash64("found").alias("instance"), "kind")
                        .agg(F.count("*").alias("n")), "identifier-graph")

    # A seed belongs to its kind for certain; other identifiers start without one.
    seeds = edges.filter(known).select("instance", "kind", F.lit(1.0).alias("score")).distinct()
    scores, unknown = seeds, edges.filter(~known).select("lead", "instance")
    all_edges = edges.select("lead", "instance").distinct()
    sizes = all_edges.groupBy("lead").agg(F.count("*").alias("instances"))
    for _ in range(rounds):
        patterns = (all_edges.join(scores, "instance").groupBy("lead", "kind")
                    .agg(F.sum("score").alias("hits")).join(sizes, "lead")
                    .filter(F.col("hits") >= min_seeds)
                    .select("lead", "kind", (F.col("hits") / (F.col("instances") + 1)).alias("trust")))
        patterns = materialize(patterns, "identifier-patterns")
        found = (unknown.join(patterns, "lead").groupBy("instance", "kind")
                 .agg(F.avg("trust").alias("score")))
        scores = seeds.unionByName(found)
    best = (patterns.filter(F.col("trust") >= confidence).groupBy("lead")
            .agg(F.max_by("kind", "trust").alias("as_kind")))
    return (apart.filter(~known).join(best, "lead")
            .select("doc_id", "mark", "start", "end", F.col("as_kind").alias("kind")))


def find_personal_data(docs: DataFrame, rounds: int = 3, confidence: float = 0.6,
                       min_seeds: int = 5) -> DataFrame:
    """Personal data in each document of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``end`` (code points, end
    exclusive), ``kind`` and ``by_form`` (false for those that only their context
    gave away), ordered by start and then kind as in KINDS.  A pattern counts
    once it introduces ``min_seeds`` different known identifiers of a kind, and is
    trusted when at least the share ``confidence`` of what it introduces is of it.

    There is one row for each row of ``docs``; a null or empty text has no spans.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    mentions = materialize(_mentions(texts).filter(_valid(F.col("kind"), F.col("found"))),
                           "identifier-mentions")
    by_form = (mentions.filter(F.col("kind") < len(KINDS))
               .select("doc_id", "mark", "start", "end", "kind", F.lit(True).alias("by_form")))
    by_context = _discover(mentions, rounds, confidence, min_seeds).withColumn(
        "by_form", F.lit(False))
    names = F.array(*map(F.lit, KINDS))
    spans = (by_form.unionByName(by_context).groupBy("doc_id", "mark")
             .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "by_form"))).alias("s"))
             .select("doc_id", "mark", F.transform("s", lambda s: F.struct(
                 s["start"].alias("start"), s["end"].alias("end"),
                 F.get(names, s["kind"]).alias("kind"), s["by_form"].alias("by_form"))).alias("spans")))
    none = F.array().cast(spans.schema["spans"].dataType)
    return (texts.select("doc_id", row_mark(F.col("text")).alias("mark"))
            .join(spans, ["doc_id", "mark"], "left")
            .select("doc_id", F.coalesce("spans", none).alias("spans")))
