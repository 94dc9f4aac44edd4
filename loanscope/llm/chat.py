"""Chat formatting by prefix-target expansion, in DataFrame functions only.

Every assistant turn becomes one training example: all preceding turns as
context, and only that reply under the loss mask.  Turns that follow the last
reply form a final example without a target, so the output holds every turn
and can be read back.

The template writes a turn as ``### role: text``, a line break, and
``</turn>`` with a line break.  Inside texts a backslash is put before
anything that reads like one of these markers.  A real marker never follows a
backslash, so taking one backslash from before each marked string restores
the text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = r"(?i)(### [A-Za-z0-9%+_.*-]*: |</turn>)"
ESCAPED_MARKER = r"(?i)\\(### [A-Za-z0-9%+_.*-]*: |</turn>)"
TURN_END = "\n</turn>\n"
TURN_BREAK = r"(?<=\n)</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(MARKER), F.lit(r"\\$1"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(ESCAPED_MARKER), F.lit("$1"))


def chat_examples(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row per example: ``conversation``, ``example`` (from 0), ``n_turns``,
    ``text``, ``loss_start``, ``loss_chars`` (code points) and ``is_last``.

    Rows are ordered by turn, ties by role and text; repeated rows are repeated
    turns.  Null roles and texts count as empty.  A conversation without
    replies gives one example without a target.  Conversations are the unit of
    work: one must fit into a task, as its longest example does anyway.
    Examples repeat their context, so the output grows with the square of the
    number of turns; it is made where the turns already are, without a shuffle.
    """
    clean = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    talks = (df.select(F.col(conversation).alias("conversation"),
                       F.struct(F.col(turn).alias("turn"), clean(role).alias("role"), clean(text).alias("text"))
                       .alias("row"))
             .groupBy("conversation").agg(F.sort_array(F.collect_list("row")).alias("turns")))
    header = lambda x: F.concat(F.lit("### "), F.url_encode(x["role"]), F.lit(": "))
    talks = talks.select("conversation", F.transform("turns", lambda x: F.struct(
        (x["role"] == "assistant").alias("reply"), header(x).alias("header"), escape(x["text"]).alias("body")))
        .alias("turns"))
    n = F.size("turns")
    replies = F.filter(F.transform("turns", lambda x, i: F.when(x["reply"], i + 1)), lambda i: i.isNotNull())
    talks = talks.select(
        "conversation", "turns", replies.alias("ends"),
        F.transform("turns", lambda x: F.concat(x["header"], x["body"], F.lit(TURN_END))).alias("written"))
    trailing = F.size("ends") == 0
    trailing = trailing | (F.try_element_at("ends", F.lit(-1)) < n)
    examples = talks.select(
        "conversation", "turns", "written", n.alias("n_all"),
        F.posexplode(F.concat("ends", F.when(trailing, F.array(n)).otherwise(F.array().cast("array<int>"))))
        .alias("example", "n_turns"))
    final = F.element_at("turns", F.col("n_turns"))
    return (examples.select(
        "conversation", "example", "n_turns", final.alias("final"), (F.col("n_turns") == F.col("n_all")).alias("is_last"),
        F.array_join(F.slice("written", 1, F.col("n_turns") - 1), "").alias("context"))
        .select(F.col("conversation").alias(conversation), "example", "n_turns",
                F.concat("context", "final.header", "final.body", F.lit(TURN_END)).alias("text"),
                F.when(F.col("final.reply"), F.length("context") + F.length("final.header"))
                .otherwise(F.lit(0)).alias("loss_start"),
                F.when(F.col("final.reply"), F.length("final.body")).otherwise(F.lit(0)).alias("loss_chars"),
                "is_last"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    written = F.filter(F.split(text, TURN_BREAK, -1), lambda x: x != "")
    return F.transform(written, lambda x: F.struct(
        F.url_decode(F.regexp_extract(x, r"\A### ([^:]*): ", 1)).alias("role"),
        unescape(F.regexp_replace(F.regexp_replace(x, r"\A### [^:]*: ", ""), r"\n\z", "")).alias("text")))


def loss_text(text: str = "text", start: str = "loss_start", chars: str = "loss_chars") -> Column:
    """The original text under the loss mask of an example."""
    return unescape(F.substring(text, F.col(start) + 1, F.col(chars)))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read examples back: per conversation its turns and its trainable text,
    as counts and SHA-256 digests.  The examples of a conversation lie in one
    partition after ``chat_examples``, so this adds no shuffle."""
    turns = F.when(F.col("is_last"), read_turns(F.col("text")))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return (examples.select(conversation, "example", F.length("text").cast("long").alias("chars"),
                            loss_text().alias("loss"), turns.alias("turns"))
            .select(conversation, "example", "chars", "loss", F.size("turns").alias("n_turns"),
                    F.sha2(lines.cast("binary"), 256).alias("turns_sha256"))
            .groupBy(conversation)
            .agg(F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
                 F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))),
                                          lambda x: x["loss"]), "").alias("loss"),
                 F.sum("chars").alias("formatted_chars"))
            .select(conversation, "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
