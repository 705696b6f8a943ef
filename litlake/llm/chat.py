"""Training text from conversation logs.

A log holds events: whole messages, streamed pieces of them, edits and
regenerations. It is partitioned by conversation and sorted by sequence
number once; everything after that works within the partitions. Each
message's events fold into its final text, and the messages are rendered with
control marks between them. Control strings inside texts are escaped in a way
that can be undone, so a text can never end its turn or start another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line break in a role, as a real one ends the role.
ROLE_BREAK = "<|br|>"
#: Streamed piece of a message; events of every other kind replace its text.
DELTA = "delta"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where some are there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def turns_as_events(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """A log with one event for each row of ``conversation``, ``turn``,
    ``role`` and ``text``. Rows of the same turn follow each other by role and
    text; repeated rows are turns of their own."""
    order = Window.partitionBy(conversation).orderBy(turn, "role", "text")
    sequence = F.row_number().over(order).cast("long")
    events = turns.select(conversation, "role", "text", sequence.alias("seq"))
    return events.select(conversation, F.col("seq").alias("message"), "seq", F.lit("message").alias("kind"), "role", "text")


def final_messages(events: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Fold events into messages: ``conversation``, ``position``, ``role``, ``text``.

    ``events`` has ``message`` (which one it belongs to), ``seq`` (its place in
    the log), ``kind``, ``role`` and ``text``. A ``message``, ``edit`` or
    ``regenerate`` event sets the text anew, which is empty where the event
    has none; a ``delta`` adds to it. The last role given counts. Messages
    stand in the order of their first events. Events with the same number are
    taken by kind, then text, so new texts never cut off their own deltas."""
    adds = F.coalesce(F.col("kind") == DELTA, F.lit(False))
    event = F.struct("seq", adds.alias("adds"), "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy(conversation, "message").agg(F.sort_array(F.collect_list(event)).alias("log"))
    newest = F.array_max(F.transform("log", lambda e, i: F.when(~e["adds"], i)))
    kept = F.slice("log", F.coalesce(newest, F.lit(0)) + 1, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return log.select(
        conversation,
        F.struct(F.col("log")[0]["seq"], F.col("message")).alias("position"),
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame, conversation: str = "conv_id", learnt: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``, the
    ``start`` (from 0) and ``length`` in code points of every text of the role
    ``learnt``. The marks around a text are never part of a span."""
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK))
    head, body = F.concat(F.lit(START), role, F.lit("\n")), escape(F.col("text"))
    parts = messages.select(conversation, "position", "role", head.alias("head"), body.alias("body"))
    parts = parts.withColumn("part", F.concat("head", "body", F.lit(END + "\n")))
    so_far = Window.partitionBy(conversation).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum(F.length("part").cast("long")).over(so_far) - F.length("part") + F.length("head")
    span = F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))
    parts = parts.select(conversation, "position", "part", F.when(F.col("role") == learnt, span).alias("span"))
    whole = parts.groupBy(conversation).agg(F.sort_array(F.collect_list(F.struct("position", "part", "span"))).alias("parts"))
    return whole.select(
        conversation,
        F.array_join("parts.part", "").alias("formatted"),
        F.filter("parts.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"<\|im_start\|>")
    parts = F.slice(parts, F.lit(2), F.size(parts))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = part.substr(F.length(role) + 2, F.length(part) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def read_learnt(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped, one after the other."""
    return F.array_join(F.transform(spans, lambda s: unescape(formatted.substr(s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as turns and report what can be read back
    from each: turns, their digest, the text under the loss mask and sizes."""
    rendered = render(final_messages(turns_as_events(turns)))
    turns, learnt = read_turns(F.col("formatted")), read_learnt(F.col("formatted"), F.col("loss_spans"))
    found = rendered.select("conv_id", "formatted", turns.alias("turns"), learnt.alias("learnt"))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spelled, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
