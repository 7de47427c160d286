"""Rebuilding conversations from their event logs and formatting them for training.

A log holds what happened to the messages of a conversation, in the order of
``seq``: a ``message`` opens one, a ``delta`` adds streamed text to it, an
``edit`` replaces its text, and a ``regenerate`` starts it anew and discards all
that came after it.

A formatted turn is ``<|role|>user<|text|>...<|end|>`` and a line end.  Control
strings inside roles and texts get a backslash after their ``<`` (one more where
some are there already), so every text reads back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def log_of_messages(conversations: DataFrame) -> DataFrame:
    """An event log from finished messages: one event per row, in order of turn.

    Rows that share a turn stay apart, ordered by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select("conv_id", place.alias("seq"), place.alias("message"), F.lit("message").alias("kind"),
                                "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of every conversation: conv_id, message, role, text.

    ``events`` has conv_id, seq, message (its place in the conversation), kind,
    role and text.  Null roles and texts count as empty, repeated events are
    applied once, and events for a message that was never opened open it.
    """
    events = events.select("conv_id", "seq", "message", "kind", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text")).distinct()
    up_to_here = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, 0)
    restart = F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(up_to_here)
    # The window brings the events of a conversation, however long, into one task in order of their messages.
    grouped = events.withColumn("restart", restart).groupBy("conv_id", "message").agg(
        F.max(F.when(F.col("kind") != "delta", F.col("seq"))).alias("written"), F.max("seq").alias("last"),
        F.max("restart").alias("restart"), F.sort_array(F.collect_list(F.struct("seq", "role", "text"))).alias("events"))
    since = F.greatest("written", "restart")
    kept = F.filter("events", lambda e: since.isNull() | (e["seq"] >= since))
    role = F.filter(F.transform("events", lambda e: e["role"]), lambda r: r != "")
    return grouped.where("restart is null or last >= restart").select(
        "conv_id", "message", F.coalesce(F.try_element_at(role, F.lit(1)), F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its segments (text, and loss: whether to train on it).

    The segments joined are the formatted conversation.  The loss covers what
    assistants say, without role and control strings.  A conversation becomes one
    value, so it must fit in memory.
    """
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    turns = messages.select("conv_id", "message", F.struct(
        segment(F.concat(F.lit(ROLE), escaped(F.col("role")), F.lit(TEXT)), F.lit(False)).alias("head"),
        segment(escaped(F.col("text")), F.col("role") == "assistant").alias("body"),
        segment(F.lit(END), F.lit(False)).alias("tail")).alias("turn"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "turn"))).alias("turns"))
    return ordered.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(
        t["turn"]["head"], t["turn"]["body"], t["turn"]["tail"]))).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: str = "segments") -> Column:
    """All text under the loss, as it was before formatting."""
    said = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(said, lambda s: unescaped(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    turns = F.split(formatted, r"<\|role\|>")
    return F.transform(F.slice(turns, F.lit(2), F.greatest(F.size(turns) - 1, F.lit(0))), lambda turn: F.struct(
        unescaped(F.substring_index(turn, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(turn, TEXT, -1), END, 1)).alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from them."""
    text = formatted.select("conv_id", "segments", formatted_text().alias("formatted"))
    read = text.select("conv_id", read_turns(F.col("formatted")).alias("turns"), trained_text().alias("trained"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(spoken, 256).alias("turns_sha256"),
                       F.char_length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def chat_format(conversations: DataFrame) -> DataFrame:
    """Rebuild, format and read back all conversations of a table of messages."""
    return conversation_digests(format_conversations(fold_events(log_of_messages(conversations))))
