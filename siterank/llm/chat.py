"""Chat logs rebuilt from events and rendered as training text.

A chat service logs events, not messages: text arrives in deltas, users edit
what they wrote, and answers are generated again. Folding a message's events in
order gives its final text. A conversation is then rendered as a list of
segments, each marked as counting for the training loss or not.

Turns look like ``<turn>role<text>words</turn>``. Where a text itself holds one
of these marks, a backslash goes in after its ``<``; one more if there are some
already. So marks in the output are always real, and texts can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"

# Events that discard what a message held before.
RESTARTS = ("edit", "regenerate")


def escape(text: Column) -> Column:
    """Make sure that ``text`` holds no mark of the template."""
    return F.regexp_replace(text, r"<(\\*)(/?turn>|text>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)(/?turn>|text>)", r"<$1$2")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events into messages: ``conv_id``, ``message_id``, ``seq``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message_id``, ``seq``, ``kind``, ``role`` and
    ``text``; other columns are not read. Per message, in order of ``seq``, an
    ``edit`` or ``regenerate`` event discards the text so far and every event
    adds its own. A message stands where its first event was; its role is the
    first one given. Null texts add nothing, other kinds (null too) just add
    text, a null ``seq`` comes first, and events of equal ``seq`` are taken by
    kind, then text. A null conversation or message id is an id of its own.
    """
    message = Window.partitionBy("conv_id", "message_id")
    in_order = message.orderBy("seq", "kind", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    restarts = F.count_if(F.coalesce(F.col("kind").isin(*RESTARTS), F.lit(False)))
    folded = (
        events.select("conv_id", "message_id", "seq", "kind", "role", "text")
        .withColumn("version", restarts.over(in_order))
        .withColumn("n", F.row_number().over(message.orderBy("seq", "kind", "text")))
        .withColumn("last_version", F.max("version").over(message))
    )
    part = F.when(F.col("version") == F.col("last_version"),
                  F.struct("n", F.coalesce("text", F.lit("")).alias("text")))
    parts = F.array_sort(F.collect_list(part))
    return folded.groupBy("conv_id", "message_id").agg(
        F.min_by("seq", "n").alias("seq"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("n"))).alias("role"),
        F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"),
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments`` (``text``, ``loss``).

    The segments' texts, put together, are the formatted conversation. Those
    with ``loss`` set are the texts of ``trained_role``. Messages come in order
    of ``seq``, then ``message_id``; a null role is written as an empty one.
    """
    mark = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    turn = lambda m: F.array(
        mark(F.concat(F.lit(TURN), escape(F.coalesce(m["role"], F.lit(""))), F.lit(TEXT))),
        F.struct(escape(m["text"]).alias("text"),
                 F.coalesce(m["role"] == trained_role, F.lit(False)).alias("loss")),
        mark(F.lit(END)),
    )
    turns = F.array_sort(F.collect_list(F.struct("seq", "message_id", "role", "text")))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", turn)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """All text that counts for the loss, as it was before escaping."""
    kept = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(kept, lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Roles and texts, read back from a formatted conversation."""
    pieces = F.split(text, END)
    body = lambda piece: F.substring(piece, len(TURN) + 1, F.length(piece))
    role = lambda piece: F.substring_index(body(piece), TEXT, 1)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda piece: F.struct(
            unescape(role(piece)).alias("role"),
            unescape(F.substring(body(piece), F.length(role(piece)) + len(TEXT) + 1,
                                 F.length(piece))).alias("text")),
    )
