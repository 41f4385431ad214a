"""Format conversations as training examples, one for each assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, TURN_END = "### ", "</turn>\n"
# Control strings of the template.  Inside a text, a backslash goes into each,
# one more than it has, so that no text holds a control string and any number
# of backslashes comes back as it was.
CONTROLS = (("#", "## "), ("<", "/turn>"))
ROLE_CONTROLS = (*CONTROLS, (":", " "))


def escaped(text: Column, controls: tuple = CONTROLS) -> Column:
    for first, rest in controls:
        text = F.regexp_replace(text, rf"{first}(\\*){rest}", rf"{first}$1\\{rest}")
    return text


def unescaped(text: Column, controls: tuple = CONTROLS) -> Column:
    for first, rest in controls:
        text = F.regexp_replace(text, rf"{first}\\(\\*){rest}", f"{first}$1{rest}")
    return text


def turn_text(role: Column, text: Column) -> Column:
    return F.concat(F.lit(HEAD), escaped(role, ROLE_CONTROLS), F.lit(": "), escaped(text), F.lit(TURN_END))


def chat_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training example for each reply, with all earlier turns as its context.

    Returns conv_id, example (from 0), text, and loss_start and loss_chars: the
    code points of ``text`` that are trained on, which are that reply alone.
    Turns after the last reply, or a conversation without one, make a last
    example with no loss, so that the examples hold every turn.

    Turns are ordered by turn, then role and text; null turns come first, and
    repeated rows stay.  A null role or text is empty.  Rows are gathered by
    conversation once.  All later steps keep that partitioning.
    """
    turns = (conversations
             .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
             .select("conv_id", F.transform("turns", lambda t: F.struct(
                 (t.role == trained_role).alias("reply"), turn_text(t.role, t.text).alias("text"),
                 F.length(escaped(t.text)).alias("chars"))).alias("turns")))
    # Where each turn ends in the text of the whole conversation.
    ends = F.aggregate("turns", F.array().cast("array<int>"), lambda ends, t: F.concat(
        ends, F.array(F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)) + F.length(t.text))))
    examples = F.filter(
        F.transform(F.arrays_zip("turns", "ends"), lambda t, i: F.struct(
            t.ends.alias("end"), t.turns.reply.alias("reply"), t.turns.chars.alias("chars"),
            (i == F.size("turns") - 1).alias("last"))),
        lambda e: e.reply | e.last)
    return (turns.withColumn("ends", ends)
            .select("conv_id", F.array_join("turns.text", "").alias("whole"),
                    F.posexplode(examples).alias("example", "e"))
            .select("conv_id", "example", F.col("whole").substr(F.lit(1), F.col("e.end")).alias("text"),
                    F.when(F.col("e.reply"), F.col("e.end") - len(TURN_END) - F.col("e.chars")).alias("loss_start"),
                    F.when(F.col("e.reply"), F.col("e.chars")).otherwise(0).alias("loss_chars")))


def read_turns(text: Column) -> Column:
    """The turns (role and text) that a formatted example holds."""
    parts = F.split(text, TURN_END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescaped(F.substring_index(part, ": ", 1).substr(F.lit(len(HEAD) + 1), F.length(part)), ROLE_CONTROLS)
        .alias("role"),
        unescaped(part.substr(F.instr(part, ": ") + 2, F.length(part))).alias("text")))


def read_replies(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say when read back.

    Returns conv_id, turns (from the longest example), loss_text (all text
    under a loss mask, in order) and formatted_chars over all examples.
    """
    loss = unescaped(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_chars")))
    return (examples.groupBy("conv_id")
            .agg(F.max_by("text", "example").alias("text"),
                 F.sort_array(F.collect_list(F.when(F.col("loss_chars") > 0, F.struct("example", loss.alias("text")))))
                 .alias("losses"),
                 F.sum(F.length("text")).alias("formatted_chars"))
            .select("conv_id", read_turns(F.col("text")).alias("turns"),
                    F.array_join("losses.text", "").alias("loss_text"), "formatted_chars"))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and trained text, read back from the examples."""
    read = read_replies(chat_examples(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
