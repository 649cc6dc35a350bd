"""Chat transcripts for training, rebuilt from a log of events.

A conversation is a log: whole messages, streamed pieces of them, edits and
regenerations. The log is folded into its final messages and rendered with a
template that marks each turn:

    <|start|>role<|text|>what was said<|end|>

A marker that occurs inside a role or a text gets a backslash after its ``<``, one
more than it has, so every text can be read back exactly as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"

#: Kinds of events. ``delta`` appends to the turn's message, ``edit`` replaces its text,
#: ``regenerate`` drops it to stream it anew; ``message`` is a message of its own.
KINDS = ("message", "delta", "edit", "regenerate")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (``conv_id``, ``turn``, ``position``, ``role``, ``text``) of a log.

    ``events`` has ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``.
    A turn's events apply in the order of ``seq``; ties go by kind, role and text, so
    the result never depends on the order of rows. The first event of a turn begins a
    message whatever its kind, and each ``message`` event begins another. A NULL kind
    is a ``message``, a NULL role or text is empty, NULL turns come first, and rows with
    a NULL conversation form one. ``position`` counts a conversation's messages from 0.
    """
    rows = events.select(
        "conv_id", "turn", "seq", F.coalesce("kind", F.lit("message")).alias("kind"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    log = Window.partitionBy("conv_id").orderBy("turn", "seq", rank, "role", "text")
    begins = (F.col("kind") == "message") | ~F.lag("turn").over(log).eqNullSafe(F.col("turn")) | (F.row_number().over(log) == 1)
    rows = rows.withColumns({"begins": begins.cast("int"), "at": F.row_number().over(log)})
    so_far = Window.partitionBy("conv_id").orderBy("at")
    resets = (F.col("begins") == 1) | F.col("kind").isin("edit", "regenerate")
    rows = rows.withColumns({"position": F.sum("begins").over(so_far) - 1, "version": F.sum(resets.cast("int")).over(so_far)})
    message = Window.partitionBy("conv_id", "position")
    rows = rows.withColumn("last_version", F.max("version").over(message)).where("version = last_version")
    pieces = F.array_sort(F.collect_list(F.struct("at", "text")))
    return rows.groupBy("conv_id", "position").agg(F.min("turn").alias("turn"), F.min_by("role", "at").alias("role"), F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"))


def format_conversations(messages: DataFrame, learn_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``conv_id``, ``position``, ``role`` and ``text``. ``loss_spans``
    holds the character range (``start``, ``length``) of the texts of ``learn_roles``
    in ``formatted``, in order: the part a model learns to write.
    """
    turn = F.struct("position", escape(F.col("role")).alias("role"), F.col("role").isin(*learn_roles).alias("learn"), escape(F.col("text")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def head(t):
        return F.concat(F.lit(START), t["role"], F.lit(TEXT))

    sizes = F.transform("turns", lambda t: F.struct(F.length(head(t)).alias("head"), F.length(t["text"]).alias("text"), t["learn"].alias("learn")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(done, t):
        span = F.array(F.struct((done["at"] + t["head"]).alias("start"), t["text"].alias("length")))
        return F.struct((done["at"] + t["head"] + t["text"] + len(END)).alias("at"), F.when(t["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    rendered = F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(END))), "")
    return turns.select("conv_id", rendered.alias("formatted"), F.aggregate(sizes, nothing, add, lambda done: done["spans"]).alias("loss_spans"))


def parse_formatted(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda t: t != "")
    parts = F.transform(turns, lambda t: F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|text\|>"))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, with markers inside it as they were."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")
