"""Removes lines that many documents repeat, such as menus and notices.

How many documents hold a line is kept in an index of *sorted runs*.  Documents come in batches,
those with the largest ids first.  A line that enough documents of earlier batches hold is settled: its
keeper is known and it goes from all others.  So each batch is anti-joined with the settled lines of
the runs, and what is left becomes a run of its own.  When a level has enough runs they
are merged into one run of the next level.

Each batch holds as many lines as all before it, so the index is read a few times only and
the work stays in proportion to the lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import BLANKS, ascii_lower, row_mark
from tidemark.session import materialize, run_dir

KEY = ["line_hash", "line_check"]
#: Long lines in the first batch; the second has as many and each later one twice as many.
BATCH_LINES = 1 << 20


class LineRuns:
    """Levelled sorted runs of line hashes, each with the number of documents that
    hold the line and the one that keeps it.  A line is settled once ``min_docs`` documents hold it.
    ``folder`` must be on storage that all executors share; runs are written once and never changed."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, runs_per_level: int = 4):
        self.spark, self.folder, self.min_docs = spark, folder, min_docs
        self.runs_per_level = runs_per_level
        self.levels: list[list[str]] = []

    def read(self) -> DataFrame | None:
        """All lines seen so far: ``line_hash``, ``line_check``, ``held_by``, ``keeper``.  ``held_by`` of
        settled lines leaves out the batches after that."""
        paths = [path for level in self.levels for path in level]
        return self._merged(paths) if paths else None

    def add(self, batch: DataFrame) -> None:
        """Add the lines of ``batch`` that are not settled.  It has the columns of ``read`` and one row
        for each line, and its documents have smaller ids than those of all batches before it."""
        seen = self.read()
        if seen is not None:
            batch = batch.join(seen.filter(F.col("held_by") >= self.min_docs), KEY, "left_anti")
        self._write(batch, 0)

    def _merged(self, paths: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*paths)
        return rows if len(paths) == 1 else rows.groupBy(*KEY).agg(
            F.sum("held_by").alias("held_by"), F.max("keeper").alias("keeper"))

    def _write(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        path = f"{self.folder}/level={level}/{uuid.uuid4().hex}"
        rows.repartitionByRange(*KEY).sortWithinPartitions(*KEY).write.parquet(path)
        self.levels[level].append(path)
        if len(self.levels[level]) == self.runs_per_level:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row for each line of at least ``min_chars`` characters."""
    key = ascii_lower(F.btrim("line", F.lit(BLANKS)))
    return (docs.select("doc_id", row_mark(F.col("text")).alias("mark"),
                        F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
            .filter(F.length("line") >= min_chars)
            .select("doc_id", "mark", "at", key.alias("key"))
            .filter(F.length("key") >= min_chars)
            .select("doc_id", "mark", "at", F.xxhash64("key").alias("line_hash"),
                    F.xxhash64(F.lit(1), "key").alias("line_check")))


def batch_borders(lines: DataFrame, batch_lines: int) -> list[float]:
    """Values of ``doc_id``, falling, that cut ``lines`` into batches: the first has about ``batch_lines``
    rows and each other one as many as all before it."""
    rows, before, shares = lines.count(), batch_lines, []
    while before < rows:
        shares.append(1 - before / rows)
        before *= 2
    found = lines.approxQuantile("doc_id", shares, 0.1 * batch_lines / rows) if shares else []
    return sorted(set(found), reverse=True)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40,
                        batch_lines: int = BATCH_LINES) -> DataFrame:
    """Drop each long line that at least ``min_docs`` documents hold from all of
    them but the one with the largest ``doc_id``.

    Lines are compared without the blanks around them and with A-Z in lower case;
    lines shorter than ``min_chars`` characters always stay.  Documents go through
    the run index in batches by ranges of ``doc_id``, the first with about ``batch_lines`` long lines.

    Returns the rows and columns of ``docs`` (``doc_id`` a whole number, ``text``)
    with ``text`` shortened, and adds ``n_lines`` (before dropping) and
    ``n_dropped``, which replace columns of those names.  A null or empty text is
    one empty line and becomes or stays empty.  A document without id keeps its
    lines.  Rows that repeat a ``doc_id`` count as one document; the one that
    keeps a line keeps it everywhere.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = materialize(_lines(texts.filter("doc_id is not null"), min_chars), "long-lines")

    index = LineRuns(spark, run_dir(spark, "line-runs"), min_docs)
    borders = batch_borders(lines, batch_lines)
    for low, high in zip([*borders, None], [None, *borders]):
        batch = lines
        if low is not None:
            batch = batch.filter(F.col("doc_id") >= low)
        if high is not None:
            batch = batch.filter(F.col("doc_id") < high)
        index.add(batch.groupBy(*KEY).agg(F.count_distinct("doc_id").alias("held_by"),
                                          F.max("doc_id").alias("keeper")))

    common = materialize(index.read().filter(F.col("held_by") >= min_docs), "common-lines")
    dropped = (lines.join(common, KEY).filter(F.col("doc_id") != F.col("keeper"))
               .groupBy("doc_id", "mark").agg(F.collect_set("at").alias("dropped")))
    rows = docs.select(F.struct("*").alias("row"), "doc_id",
                       row_mark(F.coalesce("text", F.lit(""))).alias("mark"))
    every = F.split(F.coalesce("row.text", F.lit("")), "\n", -1)
    out = rows.join(dropped, ["doc_id", "mark"], "left").select(
        "row", "dropped", every.alias("lines"))
    # array_except looks positions up in a hash set, so long documents take time
    # in proportion to their lines.
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(F.col("dropped").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n"))
    return _with(out, docs.columns, text=text, n_lines=F.size("lines").cast("long"),
                 n_dropped=F.coalesce(F.size("dropped"), F.lit(0)).cast("long"))


def _with(rows: DataFrame, columns: list[str], **changed) -> DataFrame:
    """The columns of ``row`` with some replaced or added."""
    kept = [F.col("row")[name].alias(name) for name in columns if name not in changed]
    new = {name: value.alias(name) for name, value in changed.items()}
    order = [*columns, *(name for name in changed if name not in columns)]
    by_name = dict(zip([name for name in columns if name not in changed], kept)) | new
    return rows.select(*(by_name[name] for name in order))
