"""Turn conversations into training examples, one for each assistant reply.

An example holds every turn up to its reply, and only the reply is trainable: the loss mask is a
range of characters. A turn is written as ``<|turn|>role<|text|>text</s>``. Strings that steer a
chat model are broken up with a backslash where they occur inside roles and texts, and backslashes are doubled, so the text
can be read back exactly and cannot pose as a mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "</s>"
#: Marks of this template and of other common ones. None contains a backslash.
CONTROL = (TURN, TEXT, END, "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")


def escaped(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in CONTROL:
        text = F.replace(text, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
    return text


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: conv_id, example, n_examples, text, loss_start and loss_chars.

    ``conversations`` has conv_id, turn, role and text. Turns are ordered by ``turn``, nulls first, equal ones by
    role and text; repeated rows stay repeated. A null role or text counts as empty, and a null conv_id is a conversation too. ``loss_start`` counts characters
    from 0. If turns follow the last reply, or there is no reply, one more example without a loss holds the whole conversation,
    so the last example always does. Each text repeats all turns before it, as training on every reply with its context
    needs, so a conversation's examples grow with the square of its length; they are made one after another from one row.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit(""))
    turns = conversations.select("conv_id", F.struct("turn", blank("role").alias("role"), blank("text").alias("text")).alias("t"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    head = lambda t: F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT))
    turns = turns.withColumn("written", F.transform("turns", lambda t: F.struct(head(t).alias("head"), escaped(t["text"]).alias("body"), (t["role"] == "assistant").alias("reply"))))
    whole = F.transform("written", lambda w: F.concat(w["head"], w["body"], F.lit(END)))
    turns = turns.select("conv_id", "written", whole.alias("whole"))
    numbers = F.sequence(F.lit(1), F.size("written"))
    ends = F.filter(numbers, lambda i: F.element_at("written", i)["reply"] | (i == F.size("written")))
    examples = turns.select("conv_id", "written", "whole", F.size(ends).alias("n_examples"), F.posexplode(ends).alias("example", "last"))
    own = F.element_at("written", F.col("last"))
    before = F.array_join(F.slice("whole", F.lit(1), F.col("last") - 1), "")
    examples = examples.select("conv_id", "example", "n_examples", before.alias("before"), own.alias("own"))
    return examples.select(
        "conv_id", "example", "n_examples",
        F.concat("before", "own.head", "own.body", F.lit(END)).alias("text"),
        (F.length("before") + F.length("own.head")).alias("loss_start"),
        F.when(F.col("own.reply"), F.length("own.body")).otherwise(0).alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""
    parts = F.filter(F.split(text, END), lambda p: p != "")
    parts = F.transform(parts, lambda p: F.split(F.substr(p, F.lit(len(TURN) + 1)), r"<\|text\|>", 2))
    return F.transform(parts, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))


def read_loss(text: Column, start: Column, chars: Column) -> Column:
    """The text under the loss mask, with control strings restored."""
    return unescaped(F.substr(text, start + 1, chars))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read formatted examples back and digest them, one row per conversation.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per turn), loss_chars and loss_sha256 (all
    text under the loss masks, in order) and formatted_chars (of all examples).
    """
    read = examples.select(
        "conv_id", F.struct("example", read_loss(F.col("text"), F.col("loss_start"), F.col("loss_chars")).alias("loss")).alias("loss"), F.length("text").alias("chars"),
        F.when(F.col("example") == F.col("n_examples") - 1, read_turns(F.col("text"))).alias("turns"),
    )
    digest = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read.select("conv_id", "loss", "chars", F.size("turns").alias("n"), F.when(F.col("turns").isNotNull(), F.sha2(digest, 256)).alias("digest"))
    found = read.groupBy("conv_id").agg(F.max("n").alias("n"), F.max("digest").alias("digest"), F.sort_array(F.collect_list("loss")).alias("loss"), F.sum("chars").alias("chars"))
    loss = F.array_join(F.transform("loss", lambda x: x["loss"]), "")
    return found.select(
        "conv_id", F.col("n").cast("long").alias("n_turns"), F.col("digest").alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.col("chars").alias("formatted_chars"),
    )
