r"""Formats conversations as training text with a loss mask.

The template writes each run of turns by one role as

    <|role:ROLE|>TEXT<|more|>TEXT<|end|>

where ``<|more|>`` separates turns that the same role took one after another.
Inside roles and texts a backslash is doubled, ``<|`` becomes ``<\|`` and ``|>``
becomes ``|\>``, so no text can pass for a mark and ``read_turns`` gets every
turn back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import let

ROLE, CLOSE, MORE, END = "<|role:", "|>", "<|more|>", "<|end|>"
_ESCAPES = [("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")]


def escape(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    for plain, written in [*_ESCAPES[1:], _ESCAPES[0]]:
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``; other columns are ignored).

    Returns ``conv_id``, ``text`` (the formatted conversation) and ``segments``,
    the same text cut into pieces with ``trained`` set on those that count for
    the loss: exactly the texts of ``trained_role``, without any mark.

    Turns are ordered by ``turn``, ties by role and text; repeated rows stay
    repeated turns.  A null role or text is empty, and rows without ``conv_id``
    form one conversation.  An empty table gives an empty table.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def pieces(all_turns: Column) -> Column:
        def one(turn: Column, i: Column) -> Column:
            opens = (i == 0) | (F.get(all_turns, i - 1)["role"] != turn["role"])
            closes = ((i == F.size(all_turns) - 1)
                      | (F.get(all_turns, i + 1)["role"] != turn["role"]))
            head = F.when(opens, F.concat(F.lit(ROLE), escape(turn["role"]), F.lit(CLOSE)))
            return F.array(
                piece(head.otherwise(F.lit(MORE)), F.lit(False)),
                piece(escape(turn["text"]), turn["role"] == trained_role),
                piece(F.when(closes, F.lit(END)).otherwise(F.lit("")), F.lit(False)))
        return F.flatten(F.transform(all_turns, one))

    cut = grouped.select("conv_id", let(F.col("turns"), pieces).alias("segments"))
    return cut.select("conv_id", F.array_join(F.col("segments")["text"], "").alias("text"),
                      "segments")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds."""
    def block(written: Column) -> Column:
        head = F.substring_index(written, CLOSE, 1)
        role = unescape(F.substr(head, F.lit(len(ROLE) + 1)))
        texts = F.split(F.substr(written, F.length(head) + len(CLOSE) + 1), r"<\|more\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"),
                                                     unescape(t).alias("text")))
    blocks = F.filter(F.split(text, r"<\|end\|>", -1), lambda b: b != "")
    return F.flatten(F.transform(blocks, block))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    trained = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of every formatted conversation, taken from the
    formatted output, to compare exports without moving their texts."""
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("text")).alias("turns"),
        trained_text(F.col("segments")).alias("loss"),
        F.length("text").cast("long").alias("formatted_chars"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
