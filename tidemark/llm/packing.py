"""Cuts documents into token pieces and packs them into sequences of equal length.

Packing follows the sum-of-squares rule: a piece goes where the squared numbers of
open sequences, counted by the room they have left, add up to the least.  That
keeps open sequences of many different gaps, so later pieces find one they fill.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import rolling
from tidemark.session import materialize

#: Pieces that one task packs.  Each task leaves a few sequences partly filled.
PIECES_PER_TASK = 200_000


class WordTokens:
    """Token ids of single words for a byte-pair vocabulary with word ends.

    ``path`` is a tokenizer file in the JSON format of the ``tokenizers`` library,
    whose ids this gives; blanks never join tokens, so a text's ids are those of its
    words in turn.  Most words go through a faster merge loop.  The library itself
    takes those with a special token, which has an id of its own, and those with a
    character newer than Python's Unicode tables, which it may split elsewhere.
    """

    #: How the vocabulary splits lower-case text before it merges bytes.
    PIECES = r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self._path, self._special = path, [t["content"] for t in content["added_tokens"]]
        # The file writes bytes as printable characters: those that are printable
        # stand for themselves, the others follow from code point 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {}
        for token, number in content["model"]["vocab"].items():
            end = token.endswith("</w>") and len(token) > 4
            ranks[bytes(byte_of[c] for c in (token[:-4] if end else token)) + b" " * end] = number
        self._end = ranks[b"\n "]
        self._merge = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks,
                                        special_tokens={})
        self._split = regex.compile(self.PIECES)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_file(self._path)

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in turn, and the border after each word's ids."""
        text = "\n".join(words)
        new = {c for c in set(text) if unicodedata.category(c) == "Cn"}
        special = [token for token in self._special if token in text]
        apart = {i: self._library.encode(word, add_special_tokens=False).ids for i, word in enumerate(words)
                 if not new.isdisjoint(word) or any(t in word for t in special)} if new or special else {}
        ids, borders = self._merged(["" if i in apart else word for i, word in enumerate(words)])
        sizes = np.zeros(len(words), np.int64)
        sizes[list(apart)] = [len(found) for found in apart.values()]
        flat = np.fromiter(chain.from_iterable(apart.values()), np.uint32)
        return np.insert(ids, np.repeat(borders, sizes), flat), borders + np.cumsum(sizes)

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = unicodedata.normalize("NFC", "\n".join([*words, ""])).replace("Σ", "σ").lower()
        pieces = " ".join([*self._split.findall(text), ""])
        ids = np.array(self._merge.encode_ordinary(pieces), np.uint32)
        ends = np.flatnonzero(ids == self._end)
        return np.delete(ids, ends), ends - np.arange(len(ends))


def cut_into_pieces(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of each document, with ``end_id`` after the last, in pieces of at
    most ``size`` ids; only longer documents are cut, into full pieces and a rest.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; ``tokenizer`` is the path
    of a vocabulary (see ``WordTokens``) that all executors can read.  Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids`` (unsigned,
    little-endian, 32 bits each).  A null or empty text has only the end id, and
    repeated rows give repeated pieces.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer)
        for batch in batches:
            parts = []
            for row, data, limits in rolling.text_parts(batch["text"]):
                starts, ends = rolling.word_bounds(data, limits)
                sums = rolling.prefix_sums(rolling.byte_values(data))
                parts.append((row, data, limits, starts, ends, rolling.span_hash(sums, starts, ends)))
            # Each different word is looked up once for the whole batch.
            _, first, which = np.unique(np.concatenate([p[5] for p in parts] or [[]]),
                                        return_index=True, return_inverse=True)
            before = np.cumsum([0, *(len(p[3]) for p in parts)])
            owner = np.searchsorted(before, first, "right") - 1
            words = [str(parts[o][1][parts[o][3][i]:parts[o][4][i]], "utf-8")
                     for o, i in zip(owner, first - before[owner])]
            ids, borders = tokens.ids(words)
            begins = np.append(0, borders)
            for k, (row, _, limits, starts, _, _) in enumerate(parts):
                word = which[before[k]:before[k + 1]]
                sizes = begins[word + 1] - begins[word]
                flat = ids[np.repeat(begins[word] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
                word_ends = np.searchsorted(starts, limits[1:])
                flat_ends = np.append(0, np.cumsum(sizes))[word_ends]
                flat = np.insert(flat, flat_ends, end_id).astype("<u4")
                lengths = np.diff(np.append(0, flat_ends)) + 1
                pieces = -(-lengths // size)
                text = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(size, lengths[text] - start)
                at = 4 * (np.append(0, np.cumsum(length))).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(row + text)), "piece": piece.astype(np.int32),
                    "start": start, "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(text),
                                                 [None, pa.py_buffer(at), pa.py_buffer(flat)])})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def place_pieces(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, by the sum-of-squares rule, longest
    pieces first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_ = np.zeros(size + 1, np.int64)  # sequences by the room they have left
    with_gap: list[list[int]] = [[] for _ in range(size + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        # Squares change by 1 - 2 * open_[gap] and, unless it is filled, by
        # 1 + 2 * open_[rest].  A new sequence is begun only when no open one has room.
        rest = 2 * open_[:size + 1 - need] + 1
        rest[0] = 0
        change = np.where(open_[need:] > 0, rest + 1 - 2 * open_[need:], np.iinfo(np.int64).max)
        if not open_[need:].any():
            change[-1] = rest[-1]
        gap = need + int(np.argmin(change))
        if gap == size:
            sequence[i], made = made, made + 1
        else:
            sequence[i] = with_gap[gap].pop()
            open_[gap] -= 1
        offset[i] = size - gap
        if gap > need:
            with_gap[gap - need].append(sequence[i])
            open_[gap - need] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which has ``length`` (1 to ``size``):
    pieces of one sequence follow each other without gaps from 0.

    Other columns stay; keep only small ones and join ids later.  Pieces are
    packed in groups of about PIECES_PER_TASK, however many there are.
    """
    groups = max(1, round(pieces.count() / PIECES_PER_TASK))
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(*names, F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place_pieces(rows["length"].to_numpy(), size)
        return rows[names].assign(sequence_id=sequence * groups + key[0], offset=offset)

    group = F.pmod(F.xxhash64(*(F.col(c) for c in names)), F.lit(groups))
    return pieces.groupBy(group.alias("group")).applyInPandas(pack, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 4096) -> DataFrame:
    """Tokenize and pack ``docs``; ``tokenizer`` defaults to ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names.  Returns the pieces without their ids but
    with ``ids_crc32``, and where each is placed."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_into_pieces(docs, tokenizer, size).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(materialize(pieces, "token-pieces"), size)
