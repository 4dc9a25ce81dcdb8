"""Training examples from conversations: one per assistant turn.

Each assistant turn becomes an example of its own.  All turns before it are its
context, and only the reply itself is under the loss mask.  What follows the
last reply, or a conversation without one, is kept as an example that trains
nothing, so the conversation can be read back whole from the examples.

The template marks turns with ``<|turn|>``, ``<|says|>`` and ``<|end|>``.
Control strings inside a text, those and the common ones of other templates,
get a backslash after their first character; strings that already have some
get one more, which makes the step reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.sources.storage import stored

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL_ENDS = r"\||/?s>|/?SYS>>|/?INST\]"
REPLY_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL_ENDS})", r"$1$2\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={CONTROL_ENDS})", "$1")


def chat_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """(conversation, example, text, loss_start, loss_chars, last) for every reply.

    ``loss_start`` counts code points from 0.  NULL texts and roles are empty.
    Turns follow ``turn``, NULL first; ties follow role and text, and repeated
    rows are repeated turns.  Rows with a NULL conversation form one
    conversation.  Other columns are not read.
    """
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("said"))
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    parts = rows.withColumn("head", head).withColumn("said", escape(F.col("said"))).select(
        "conversation", "turn", "role", "said", "head", F.concat("head", "said", F.lit(END)).alias("part"))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = parts.select(
        "conversation", "part", F.row_number().over(order).alias("place"), (F.col("role") == REPLY_ROLE).alias("reply"),
        F.char_length("head").alias("head_chars"), F.char_length("said").alias("said_chars"),
        F.sum(F.char_length("part")).over(so_far).alias("end"))
    whole = placed.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("place", "part", "reply", "head_chars", "said_chars", "end"))).alias("turns"))
    start = lambda t: t["end"] - F.char_length(t["part"]) + t["head_chars"]
    replies = F.transform(F.filter("turns", lambda t: t["reply"] | (t["place"] == F.size("turns"))), lambda t: F.struct(
        t["place"].alias("example"), t["end"].alias("end"), F.when(t["reply"], start(t)).otherwise(t["end"]).alias("loss_start"),
        F.when(t["reply"], t["said_chars"]).otherwise(0).alias("loss_chars"), (t["place"] == F.size("turns")).alias("last")))
    # The context is cut from the formatted conversation after the explode, one example at a time.
    formatted = whole.select("conversation", F.array_join(F.transform("turns", lambda t: t["part"]), "").alias("formatted"),
                             F.explode(replies).alias("e"))
    return formatted.select(
        "conversation", F.col("e.example").cast("long").alias("example"),
        F.substring("formatted", F.lit(1), F.col("e.end").cast("int")).alias("text"),
        F.col("e.loss_start").cast("long").alias("loss_start"), F.col("e.loss_chars").cast("long").alias("loss_chars"),
        F.col("e.last").alias("last"))


def read_back(examples: DataFrame) -> DataFrame:
    """(conversation, turns, replies, formatted_chars) parsed from the formatted examples.

    ``turns`` is an array of (role, text) and ``replies`` holds each trained
    text once, in order, all without escapes.
    """
    ended = F.slice(F.split("text", r"<\|end\|>"), 1, F.size(F.split("text", r"<\|end\|>")) - 1)
    turns = F.transform(ended, lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^<\|turn\|>(.*?)<\|says\|>", 1)).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)^<\|turn\|>.*?<\|says\|>(.*)$", 1)).alias("text")))
    trained = F.substring("text", (F.col("loss_start") + 1).cast("int"), F.col("loss_chars").cast("int"))
    parsed = examples.select(
        "conversation", "example", F.when(F.col("last"), turns).alias("turns"), F.char_length("text").alias("chars"),
        F.when(F.col("loss_chars") > 0, unescape(trained)).alias("reply"))
    grouped = parsed.groupBy("conversation").agg(
        F.first("turns", ignorenulls=True).alias("turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"))
    return grouped.select("conversation", "turns", F.transform("replies", lambda r: r["reply"]).alias("replies"),
                          "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, store the examples and digest what can be read back from them."""
    back = read_back(stored(chat_examples(turns), "chat-examples"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return back.select(F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.char_length(trained).cast("long").alias("loss_chars"),
                       F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
