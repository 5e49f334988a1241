"""Formatting conversations as training text with a loss mask, in Spark expressions only.

The template opens each turn with ``<|role|>`` and closes it with ``<|end|>``
and a line break.  Neighbouring turns of one role share an opening and a
closing mark, with ``<|+|>`` between their texts.  Strings that could pass for
control marks, here or in other common templates, get a backslash after their
first character; backslashes themselves are doubled, so texts can be restored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
NEXT, END = "<|+|>", "<|end|>\n"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(f"{c[0]}\\{c[1:]}")), CONTROL, doubled)


def unescape(text: Column) -> Column:
    restored = reduce(lambda t, c: F.replace(t, F.lit(f"{c[0]}\\{c[1:]}"), F.lit(c)), reversed(CONTROL), text)
    return F.replace(restored, F.lit("\\\\"), F.lit("\\"))


def bind(value: Column, body) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.transform(F.array(value), body)[0]


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and segments.

    ``segments`` (text, in_loss) cuts ``formatted`` into consecutive stretches;
    in_loss marks the texts of learn_role, which training learns to write.

    Uses conv_id, turn, role and text.  Turns are ordered by turn, then role,
    then text, so ties and repeated rows (all kept) have one order; null turns
    come first.  A null role or text counts as empty.  A null conv_id is a
    conversation of its own; an empty table gives no rows.
    """
    def empty(name):
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    collected = (turns.select("conv_id", F.struct("turn", empty("role"), empty("text")).alias("t"))
                 .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")))

    def blocks(t: Column) -> Column:
        # Where a role begins, and the stretch of turns up to the next beginning.
        starts = F.filter(F.sequence(F.lit(0), F.size(t) - 1),
                          lambda i: (i == 0) | (F.get(t, i)["role"] != F.get(t, i - 1)["role"]))
        return bind(starts, lambda s: F.transform(
            s, lambda at, k: F.slice(t, at + 1, F.coalesce(F.get(s, k + 1), F.size(t)) - at)))

    def part(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("in_loss"))

    def segments(block: Column) -> Column:
        role, no = block[0]["role"], F.lit(False)
        texts = F.transform(block, lambda t, i: F.array(
            part(F.when(i == 0, F.concat(F.lit("<"), escape(F.concat(F.lit("|"), role)), F.lit("|>")))
                 .otherwise(F.lit(NEXT)), no),
            part(escape(t["text"]), role == learn_role)))
        return F.concat(F.flatten(texts), F.array(part(F.lit(END), no)))

    merged = collected.select("conv_id", bind(F.col("turns"), blocks).alias("blocks"))
    cut = merged.select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments"))
    return cut.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                      "segments")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Restore (role, text) turns and the text under the loss mask from formatted conversations.

    Returns conv_id, formatted, turns and loss_text.
    """
    def turns(block: Column) -> Column:
        # A block is the role, escaped with the stroke before it, the closing of its mark and the texts.
        head = F.substring_index(block, "|>", 1)
        body = F.substr(block, F.length(head) + 3)
        role = F.substr(unescape(F.substr(head, F.lit(2))), F.lit(2))
        return F.transform(F.split(body, r"<\|\+\|>", -1), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    blocks = F.split("formatted", r"<\|end\|>\n", -1)
    return formatted.select(
        "conv_id", "formatted",
        F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns)).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
        .alias("loss_text"))
