"""Streaming word count that emits each word's updated count after every word.

Lines arrive as a stream of ``line_id, line``; arrival order is ``line_id``,
then the token's position in its line.  The counts so far are kept in keyed
streaming state (``applyInPandasWithState``), saved in the checkpoint with
every micro-batch, so a restart resumes them.  Results do not depend on how
the stream is cut into batches, as long as ``line_id`` rises from one batch
to the next.

State is keyed by a hash bucket of the word rather than by the word itself:
one Python call then numbers all words of a bucket at once with vectorised
pandas operations, instead of one call per distinct word per batch.  Each
bucket's state holds the counts of the words hashed to it, so
``state_buckets`` should grow with the vocabulary (about ten thousand words
per bucket is comfortable).  A bucket's rows of one micro-batch are handled in
one task, so the work per task is bounded by the batch size
(``maxFilesPerTrigger``), not by the length of the stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidemark.functions.tokens import line_tokens

COUNT_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("pos", IntegerType()),
    StructField("word", StringType()),
    StructField("count", LongType()),
])

STATE_SCHEMA = "words array<string>, counts array<bigint>"

#: Hash buckets of the word counts.  It bounds a stateful batch's parallelism
#: (raise it with the cluster and the vocabulary; each bucket costs one pandas
#: call per batch), and it is part of the state layout: keep it fixed for the
#: life of a checkpoint.
DEFAULT_STATE_BUCKETS = 256


def _number_words(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number the occurrences of every word of one state bucket, continuing
    from the counts stored for the bucket."""
    batch = pd.concat(list(chunks), ignore_index=True)
    batch = batch.sort_values(["line_id", "pos"], kind="stable")
    if state.exists:
        words, counts = state.get
        prior = pd.Series(np.asarray(counts, dtype="int64"), index=pd.Index(words, dtype=object))
    else:
        prior = pd.Series([], dtype="int64", index=pd.Index([], dtype=object))
    rank = batch.groupby("word", sort=False).cumcount().to_numpy() + 1
    start = batch["word"].map(prior).fillna(0).to_numpy(dtype="int64")
    batch["count"] = start + rank
    latest = batch.groupby("word", sort=False)["count"].max()
    merged = latest.combine_first(prior).astype("int64")
    state.update((merged.index.tolist(), merged.to_numpy().tolist()))
    yield batch[["line_id", "pos", "word", "count"]]


def stream_tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``line_id, pos, word``."""
    return lines.select("line_id", F.posexplode(line_tokens(F.col("line")))) \
        .select("line_id", (F.col("pos") + 1).cast("int").alias("pos"), F.col("col").alias("word"))


def running_word_counts(lines: DataFrame, state_buckets: int = DEFAULT_STATE_BUCKETS) -> DataFrame:
    """Each token occurrence of a stream of lines with its word's count so far."""
    bucket = F.pmod(F.xxhash64("word"), F.lit(state_buckets))
    return (stream_tokens(lines).withColumn("_bucket", bucket).groupBy("_bucket")
            .applyInPandasWithState(_number_words, COUNT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))
