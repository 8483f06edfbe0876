"""Conversations rebuilt from event logs and rendered as training text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<turn>", "<text>", "</turn>\n"


def escape(text: Column) -> Column:
    """Text without ``<``, so that no control string can stand in it; :func:`unescape` reverts it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\s")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\s"), F.lit("\\"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into messages: conv_id, place, role, text.

    An event has conv_id, message_id, seq, kind, role and text.  ``delta`` appends to the message;
    ``edit`` and ``regenerate`` replace all that came before; ``delete`` removes it.  A message stands
    where its first event stood.  Null texts are empty; a message whose events name no role has an
    empty one; events with equal seq are taken by kind, role and text.
    """
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", "role", "text")))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate", "delete"), i + 1).otherwise(1))
    live = F.slice("log", F.array_max(resets), F.size("log"))
    return (
        events.select("conv_id", "message_id", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("conv_id", "message_id").agg(log.alias("log"))
        .select("conv_id", "message_id", F.col("log")[0]["seq"].alias("place"),
                F.coalesce(F.get(F.array_compact(F.transform("log", lambda e: e["role"])), F.lit(0)), F.lit("")).alias("role"),
                live.alias("live"))
        .where(F.col("live")[0]["kind"] != "delete")
        .select("conv_id", "message_id", "place", "role", F.array_join(F.transform("live", lambda e: e["text"]), "").alias("text")))


def format_conversations(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Render each conversation of an event log: conv_id and its ``segments``, in order.

    The segments' texts put together are the training text; ``loss`` marks those to learn from: the
    texts of ``learned_role``, without any markup.  A conversation without messages gives no row.
    """
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    turn = F.array(segment(F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(BODY)), F.lit(False)),
                   segment(escape(F.col("text")), F.col("role") == learned_role),
                   segment(F.lit(CLOSE), F.lit(False)))
    turns = F.array_sort(F.collect_list(F.struct("place", "message_id", turn.alias("turn"))))
    return (final_messages(events).groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: t["turn"])).alias("segments")))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation."""
    pieces = F.filter(F.split(formatted, CLOSE), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring(p, len(OPEN) + 1, 1 << 30), BODY, 1)).alias("role"),
        unescape(F.substring_index(p, BODY, -1)).alias("text")))


def format_digests(formatted: DataFrame) -> DataFrame:
    """Digests of rendered conversations, read back from the output of :func:`format_conversations`."""
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    rows = formatted.select("conv_id", F.length(text).cast("long").alias("formatted_chars"),
                            read_turns(text).alias("turns"), learned.alias("learned"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")
