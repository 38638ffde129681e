"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds one row per event. Within a conversation, events are folded in the order of
``seq``: a ``message`` starts a message, ``delta`` appends streamed text to it, ``edit``
replaces its text and ``regenerate`` discards it so that new deltas can follow. The final
messages are rendered with turn markers; the spans of assistant text form the loss mask.

Only DataFrame functions are used. Text is folded per message before conversations are
put together, so only final text is shuffled by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Strings that chat templates treat as control tokens. Inside a text each gets one more
# backslash after its first character, which reading removes again.
CONTROL = r"(?=(?:\|im_start\||\|im_end\||/?s)>|/?INST\]|</?SYS>>)"
RESETS = ["message", "edit", "regenerate"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log: ``conv_id``, ``message_id``, ``seq``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. A
    message stands where it started and has the role it started with. Null text is empty.
    Events with an unknown kind, or before the start of their message, are ignored. Events
    with equal ``seq`` are folded by kind, then text.
    """
    order = F.struct("seq", F.array_position(F.array(*map(F.lit, [*RESETS, "delta"])), F.col("kind")).alias("place"),
                     F.coalesce("text", F.lit("")).alias("text"), "kind", F.coalesce("role", F.lit("")).alias("role"))
    log = F.sort_array(F.collect_list("_event"))
    start = F.expr("filter(_log, e -> e.kind = 'message')[0]")
    resets = F.expr("transform(filter(_log, e -> e.kind IN ('message', 'edit', 'regenerate')), e -> struct(e.seq, e.place))")
    final = F.expr("filter(_log, e -> struct(e.seq, e.place) >= _reset AND e.kind != 'regenerate')")
    return (events.filter(F.col("kind").isin(*RESETS, "delta")).withColumn("_event", order)
            .groupBy("conv_id", "message_id").agg(log.alias("_log"))
            .filter(F.exists("_log", lambda e: e.kind == "message"))
            .withColumn("_reset", F.array_max(resets))
            .select("conv_id", "message_id", start.seq.alias("seq"), start.role.alias("role"),
                    F.array_join(F.transform(final, lambda e: e.text), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    A turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>`` with a line
    break; control strings in role and text are escaped, and so are line breaks in a role.
    ``loss_spans`` holds start (from 1) and length, in code points, of every assistant text.
    """
    role = F.replace(F.replace(escape(F.col("role")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    tail = f"{END}\n"
    # Where a text ends: a running sum over the turns, each of which is measured once.
    order = Window.partitionBy("conv_id").orderBy("seq", "message_id").rowsBetween(Window.unboundedPreceding, 0)
    measured = (messages.select("conv_id", "seq", "message_id", head.alias("head"), escape(F.col("text")).alias("body"),
                                (F.col("role") == "assistant").alias("loss"))
                .withColumn("length", F.length("body"))
                .withColumn("end", F.sum(F.length("head") + F.col("length") + len(tail)).over(order) - len(tail)))
    turns = F.sort_array(F.collect_list(F.struct("seq", "message_id", "head", "body", "loss", "length", "end")))
    return measured.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(tail))), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t.loss), lambda t: F.struct(
            (t.end - t.length + 1).cast("int").alias("start"), t.length.alias("length"))).alias("loss_spans"))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    head = lambda t: F.substring_index(t, "\n", 1)
    role = lambda t: F.replace(F.replace(F.substr(head(t), F.lit(len(START) + 1)), F.lit("%0A"), F.lit("\n")),
                               F.lit("%25"), F.lit("%"))
    return F.transform(turns, lambda t: F.struct(unescape(role(t)).alias("role"),
                                                 unescape(F.substr(t, F.length(head(t)) + 2)).alias("text")))


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    # Four bytes a character, so that a span is found without reading what comes before it. The
    # array of one element keeps the encoded text from being made again for every span.
    cut = lambda wide, s: F.decode(F.substr(wide, (s.start - 1) * 4 + 1, s.length * 4), "UTF-32")
    texts = F.transform(F.array(F.encode(formatted, "UTF-32")), lambda wide: F.transform(spans, lambda s: unescape(cut(wide, s))))
    return F.array_join(F.flatten(texts), "")


def messages_as_events(messages: DataFrame) -> DataFrame:
    """A log for complete messages (``conv_id``, ``turn``, ``role``, ``text``), one event per row.

    Rows with the same turn become separate messages, ordered by role and text; rows
    without a turn come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return messages.select("conv_id", F.row_number().over(order).alias("message_id"),
                           F.row_number().over(order).alias("seq"), F.lit("message").alias("kind"), "role", "text")


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and describe what reading the result back gives."""
    rendered = render(fold_events(messages_as_events(conversations)))
    text = masked_text(F.col("formatted"), F.col("loss_spans"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return (rendered.withColumns({"turns": parse(F.col("formatted")), "loss": text})
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                    F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
                    F.length("loss").cast("bigint").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("bigint").alias("formatted_chars")))
