"""Chat logs to training text: rebuild each conversation from its events, then format it.

A log holds what happened to each message: streamed pieces of text, edits and
regenerations.  It is partitioned by conversation and each message's events
are folded in order of their sequence numbers into the text that stood at the
end.  The messages are then set in a template with a mask of the texts to
learn from.  Everything is Spark SQL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Events that add to a message's text, and those that start it anew with their own.
APPEND, RESTART = ("delta",), ("edit", "regenerate")
LEARNT_ROLE = "assistant"
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Strings that tokenizers of chat models read as commands.
CONTROL_STRINGS = (TURN_START, TURN_END, "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")
_REST = "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS)


def escape(text: Column) -> Column:
    """The text with a backslash behind the first character of each control string.

    Where backslashes stand there already, one more is added, so that
    ``unescape`` gives back any text exactly.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", "$1$2$3")


def _escape_role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def fold_log(events: DataFrame) -> DataFrame:
    """Each message as it stood at the end of the log: conv_id, turn, role, text.

    ``events`` has ``conv_id``, ``turn`` (any type that has an order; it tells
    the messages of a conversation apart), ``seq``, ``event``, ``role`` and
    ``text``; other columns are ignored.  An edit or regeneration discards the
    message's earlier text.  The order of the rows does not matter, repeated
    rows count once, and unknown events change nothing.  A null text is empty;
    the role is the last one given, empty if none is.
    """
    step = F.struct("seq", F.col("event").isin(*RESTART).alias("restarts"), "role", F.coalesce("text", F.lit("")).alias("text"))
    known = events.where(F.col("event").isin(*APPEND, *RESTART)).repartition("conv_id")
    steps = known.groupBy("conv_id", "turn").agg(
        F.array_sort(F.collect_set(step)).alias("steps"), F.max(F.when(step["restarts"], F.col("seq"))).alias("anew")
    )
    standing = F.filter("steps", lambda s: F.col("anew").isNull() | (s["seq"] >= F.col("anew")))
    roles = F.filter(F.transform("steps", lambda s: s["role"]), lambda r: r.isNotNull())
    return steps.select(
        "conv_id", "turn", F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(standing, lambda s: s["text"]), "").alias("text"),
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """One training text per conversation: conv_id, formatted, loss_mask.

    Takes ``conv_id``, ``turn``, ``role`` and ``text`` and sets the messages in
    order of ``turn``.  ``loss_mask`` lists the assistant's texts as start and
    length in bytes of the UTF-8 text.  Control strings inside roles and texts
    are escaped.  A conversation becomes one string, so it must fit into one.
    """
    head = F.concat(F.lit(TURN_START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    pieces = messages.select(
        "conv_id", "turn", (F.col("role").eqNullSafe(LEARNT_ROLE)).alias("learnt"), head.alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    size = F.octet_length("head") + F.octet_length("body") + len(TURN_END) + 1
    up_to = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    placed = pieces.withColumn("end", F.sum(size).over(up_to))
    length = F.octet_length("body")
    start = F.col("end") - len(TURN_END) - 1 - length
    turns = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        start.cast("int").alias("start"), length.cast("int").alias("length"), "learnt",
        F.concat("head", "body", F.lit(TURN_END + "\n")).alias("piece"),
    ))).alias("turns"))
    mask = F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return turns.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("formatted"), mask.alias("loss_mask")
    )


def read_turns(formatted: Column) -> Column:
    """The roles and texts of a formatted conversation, as they were."""
    parts = F.filter(F.split(formatted, re.escape(TURN_START)), lambda part, at: at > 0)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        body = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(TURN_END))
        return F.struct(_unescape_role(role).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def learnt_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, as they were."""
    # The outer lambda binds the bytes, so that they are made once.
    cut = lambda data: F.transform(loss_mask, lambda m: unescape(F.substring(data, m["start"] + 1, m["length"]).cast("string")))
    return F.get(F.transform(F.array(formatted.cast("binary")), cut), F.lit(0))


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation says when read back, as counts and checksums."""
    read = formatted.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learnt_texts(F.col("formatted"), F.col("loss_mask")), "").alias("learnt"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars",
    )
