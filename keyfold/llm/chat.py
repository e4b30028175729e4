"""Chat logs as events, folded into final messages and rendered for training.

A log holds, in the order of ``seq``, what happened to each message: streamed pieces (``delta``),
replacements of the whole text (``edit``), new starts (``regenerate``: what was there goes, and
further pieces follow) and ``delete``.  Events are folded per message first, so a conversation is
only gathered when each of its messages is one row.

Rendered conversations are a run of ``<|turn|>role<|text|>text<|end|>``.  Inside texts and roles a
backslash is doubled, and one is put into whatever would read as a control string of this or other
common chat templates.  Dropping single backslashes and halving double ones restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: After these characters, what follows them here would make a control string.
CONTROL = r"(<)(?=\||/?s>|</?SYS>)|(\[)(?=/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """One row per message: ``conversation``, ``message``, ``role`` and ``text``.

    ``events`` has ``conversation``, ``message`` (orders the messages), ``seq``, ``kind``, ``role`` and
    ``text``.  Null texts are empty; the role is the last one given, or empty.  An event without a
    known kind counts as a delta.  A deleted message is left out unless a later event brings it back.
    Events with the same ``seq`` apply by kind and text, so that the result never depends on chance.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    rows = events.groupBy("conversation", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    fresh = F.transform("log", lambda e, at: F.when(e["kind"].isin("edit", "regenerate", "delete"), at).otherwise(0))
    rows = rows.withColumn("first", F.array_max(fresh))
    live = F.slice("log", F.col("first") + 1, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    gone = (F.element_at("log", -1)["kind"] == "delete") & F.lit(True)
    return rows.where(~F.coalesce(gone, F.lit(False))).select(
        "conversation",
        "message",
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: F.when(e["kind"] == "delete", "").otherwise(e["text"])), "").alias("text"),
    )


def render(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss``, the (start, length) of each text to learn.

    Messages follow each other by ``message``, nulls first, then by role and text.  Starts and
    lengths count code points of ``formatted``.
    """
    turn = F.struct("message", "role", "text")
    rows = messages.groupBy("conversation").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"),
            escaped(t["text"]).alias("body"),
            (t["role"] == learned_role).alias("learned"),
        ),
    )
    rows = rows.withColumn("parts", parts)
    lengths = F.transform("parts", lambda p: F.struct(F.length(p["head"]).alias("head"), F.length(p["body"]).alias("body"), p["learned"]))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("spans"))
    loss = F.aggregate(
        lengths,
        nothing,
        lambda a, n: F.struct(
            (a["at"] + n["head"] + n["body"] + len(END)).alias("at"),
            F.when(n["learned"], F.concat(a["spans"], F.array(F.struct((a["at"] + n["head"]).alias("start"), n["body"].alias("length")))))
            .otherwise(a["spans"])
            .alias("spans"),
        ),
        lambda a: a["spans"],
    )
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return rows.select("conversation", text.alias("formatted"), loss.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of each turn of a rendered conversation."""
    turns = F.split(formatted, r"<\|end\|>", -1)
    whole = F.slice(turns, 1, F.size(turns) - 1)
    return F.transform(
        whole,
        lambda t: F.struct(
            unescaped(F.substring(F.substring_index(t, TEXT, 1), len(TURN) + 1, F.length(t))).alias("role"),
            unescaped(F.substring(t, F.length(F.substring_index(t, TEXT, 1)) + len(TEXT) + 1, F.length(t))).alias("text"),
        ),
    )


def learned_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask as they were before escaping."""
    return F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"])))


def digests(rendered: DataFrame) -> DataFrame:
    """What each rendered conversation holds, read back from it alone."""
    turns, learned = read_turns(F.col("formatted")), F.array_join(learned_texts(F.col("formatted"), F.col("loss")), "")
    rows = rendered.withColumns({"read": turns, "learned": learned})
    listed = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        F.col("conversation").alias("conv_id"),
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
