"""Finds phrases whose words stand together more often than by chance.

Every word of a text begins one *window*: itself and the next words, up to the
longest phrase.  Only these windows are counted.  ROLLUP over their words then sums them
for every shorter beginning, which gives the counts of all phrases at once.

A phrase is not frequent unless all shorter ones in it are.  Frequent words, pairs and so on
are marked first, and windows end where a rare phrase would begin; they are padded
with empty words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import rolling
from tidemark.llm.shared_stretches import free_shuffles, step

#: Words in the longest phrase.
LONGEST = 5
#: Frequent phrases of one length are marked in a table of so many bits, 4 MB, whatever the
#: size of the corpus, and counted by hashes below SLOTS.  Several may share a bit or a slot,
#: which costs work but changes no result.
BITS, SLOTS = 1 << 25, 1 << 40
#: Bytes of text whose words are counted at a time.  Their arrays take many times as much memory.
PART = 1 << 19
#: A language's phrases are ranked in so many parts before the best of all parts meet.
RANKED_PARTS = 256
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
#: Lower case, and a line feed for every character that ends a piece.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = 10


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Bytes, word starts, word ends, hashes by language, and whether the next word follows
    in the same piece, for some texts at a time."""
    languages = batch["language"].to_numpy().view(np.uint64)
    for row, data, limits in rolling.text_parts(batch["text"], PART):
        data = _PLAIN[data]
        starts, ends = rolling.word_bounds(data, limits)
        if not len(starts):
            continue
        text = np.searchsorted(limits, starts, "right") - 1
        breaks = np.cumsum(data == 10)[starts] + text
        hashes = rolling.span_hash(rolling.prefix_sums(rolling.byte_values(data)), starts, ends)
        follows = np.append((breaks[1:] == breaks[:-1]) & (text[1:] == text[:-1]), False)
        yield row + text, data, starts, ends, rolling.mix(hashes ^ languages[row + text]), follows


def _marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % np.uint64(BITS)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _grams(hashes: np.ndarray, follows: np.ndarray, marks: list[np.ndarray]) -> Iterator[tuple]:
    """For each length up to one more than there are ``marks``: the hash of so many words from
    each word on, and whether they stand in one piece and all shorter phrases in them are marked."""
    gram, good = hashes, np.ones(len(hashes), bool)
    for length in range(1, len(marks) + 2):
        if length > 1:
            gram = rolling.mix(rolling.mix(gram) + np.roll(hashes, 1 - length))
            good = good & np.roll(good, -1) & follows
        if length <= len(marks):
            good = good & _marked(marks[length - 1], gram)
        yield gram, good


def _frequent(texts: DataFrame, least: int, marks: list[np.ndarray]) -> np.ndarray:
    """Marks of the phrases found ``least`` times that are one word longer than the longest of
    ``marks``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, hashes, follows in _words(batch):
                *_, (gram, good) = _grams(hashes, follows, marks)
                found, n = np.unique(gram[good] % np.uint64(SLOTS), return_counts=True)
                yield pa.record_batch({"slot": found.view(np.int64), "n": n})

    bit = F.col("slot") % BITS
    rows = (texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= least)
            .select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bits"))
            .groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow())
    free_shuffles(texts.sparkSession)
    table = np.zeros(BITS // 64, np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def _windows(texts: DataFrame, marks: list[np.ndarray]) -> DataFrame:
    """``lang``, the words of a window and how often some texts have it; one window
    for each word of the texts."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, data, starts, ends, hashes, follows in _words(batch):
                known, first, word = np.unique(hashes, return_index=True, return_inverse=True)
                window = np.full((LONGEST, len(word)), len(known))  # stands for an empty word
                key = np.zeros_like(hashes)
                for i, (gram, good) in enumerate(_grams(hashes, follows, marks)):
                    window[i, good] = np.roll(word, -i)[good]
                    key[good] = gram[good]
                language = batch["language"].to_numpy()[text].view(np.uint64)
                _, kept, n = np.unique(rolling.mix(key ^ language), return_index=True, return_counts=True)
                sizes = np.append(ends[first] - starts[first], 0)
                at = np.append(0, np.cumsum(sizes))
                flat = data[np.repeat(np.append(starts[first], 0) - at[:-1], sizes) + np.arange(at[-1])]
                spelt = pa.Array.from_buffers(pa.string(), len(sizes), [
                    None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(flat)])
                yield pa.record_batch({"lang": batch["lang"].take(pa.array(text[kept]))} | {
                    name: spelt.take(pa.array(window[i, kept])) for i, name in enumerate(_WORDS)} | {"n": n})

    columns = ", ".join(f"{w} string" for w in _WORDS)
    return texts.mapInArrow(lead, f"lang string, {columns}, n long")


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``words`` and ``n`` of every phrase of one to LONGEST words that is found
    ``least`` times; an empty array of words has the number of all words."""
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"),
                        F.coalesce("text", F.lit("")).alias("text"))
    marks = []
    for _ in range(LONGEST - 1):
        marks.append(_frequent(texts, least, marks))
    longest = _windows(texts, marks).groupBy("lang", *_WORDS).agg(F.sum("n").alias("n"))
    found = F.array_compact(F.array(*_WORDS))  # ROLLUP leaves null what it sums over
    return step(longest.rollup("lang", *_WORDS).agg(F.sum("n").alias("n"))
                .select("lang", found.alias("words"), "n")
                .filter("lang is not null and (size(words) = 0 or n >= {} and words[size(words) - 1] != '')"
                        .format(int(least))), "phrase-counts")


def _exact_score(a: str, n: str, left: str, right: str) -> Column:
    """floor(1000 * a * n / (left * right)) in 38 decimal digits."""
    return F.expr(f"(cast({a} * 1000 as decimal(19, 0)) * cast({n} as decimal(18, 0))) div "
                  f"(cast({left} as decimal(18, 0)) * cast({right} as decimal(18, 0)))")


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a`` (how often
    it is found), ``l`` and ``r`` (the same for its two parts), ``n`` (words of the language)
    and ``score``, 1000 times the ratio of ``a`` to what chance would give.

    A phrase is scored at the cut between two parts that gives the lowest score, the first of
    equal ones.  Phrases that occur only within longer ones are left out.  Words are divided by
    spaces and tabs, and phrases do not go beyond punctuation or line breaks.  Documents
    without ``lang`` count as ``und``; null and empty texts have no words; repeated documents
    count each time; an empty table gives an empty result.  Other columns are ignored.
    """
    counts = phrase_counts(docs, least)
    phrases = counts.filter("size(words) > 1").withColumnRenamed("n", "a")
    part = counts.filter("size(words) > 0")
    cuts = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("*", F.expr("slice(words, 1, k)").alias("head"),
                    F.expr("slice(words, k + 1, size(words) - k)").alias("tail"))
            .join(part.select("lang", F.col("words").alias("head"), F.col("n").alias("l")), ["lang", "head"])
            .join(part.select("lang", F.col("words").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
            .join(counts.filter("size(words) = 0").select("lang", "n"), "lang"))
    scored = (cuts.withColumn("score", _exact_score("a", "n", "l", "r"))
              .groupBy("lang", "words", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), s ->
                   transform(sequence(1, size(words) - s + 1), i -> slice(words, i, s))))""")
    longer = (phrases.filter("size(words) > 2").select("lang", F.explode(inner).alias("words"), "a")
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    whole = (scored.join(longer, ["lang", "words"], "left").filter("longer is null or longer < a")
             .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    spread = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    near_top = F.row_number().over(Window.partitionBy("lang", spread).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (whole.withColumn("rank", near_top).filter(F.col("rank") <= best)
            .withColumn("rank", rank.cast("long")).filter(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
