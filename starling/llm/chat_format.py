"""Chat transcripts as training texts, with the parts that count towards the loss marked.

A conversation becomes ``<|start|>role<|text|>first text<|next|>second text<|end|>`` for each
run of turns of one role.  Control strings inside a role or text get a backslash after their
first character (and one more if they already have some), so that they are ordinary text and
can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
# This template's marks and those of widespread others, each as its first character and the rest.
CONTROL = r"(\|(?:start|text|next|end|im_start|im_end|endoftext|eot_id)\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """``text`` with its control strings disarmed."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``segments`` and their concatenation ``formatted``.

    A segment is a piece of the text and whether it counts towards the loss; only the texts of
    ``learned_role`` do.  Turns are put in order by ``turn``, then role and text; adjacent turns
    of one role share a block.  Null roles and texts are empty ones, rows with a null
    ``conv_id`` form one conversation, repeated rows are repeated turns, other columns are
    ignored.  A conversation is one text, so it must fit into a row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    runs = (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (
                F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])))
            .withColumn("blocks", F.transform("starts", lambda start, k: F.slice(
                "turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start))))

    def segment(text: Column, learned: Column | bool) -> Column:
        return F.struct(text.alias("text"), (learned if isinstance(learned, Column) else F.lit(learned)).alias("learned"))

    def block_segments(block: Column) -> Column:
        role = F.get(block, F.lit(0))["role"]
        texts = F.flatten(F.transform(block, lambda turn, k: F.array(
            segment(F.when(k == 0, F.concat(F.lit(START), escaped(role), F.lit(TEXT))).otherwise(F.lit(NEXT)), False),
            segment(escaped(turn["text"]), role == learned_role))))
        return F.concat(texts, F.array(segment(F.lit(END), False)))

    segments = runs.select("conv_id", F.flatten(F.transform("blocks", block_segments)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text), one for each original row."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>"), lambda block: block != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(START) + 1, 1 << 30), TEXT, 1)
        body = F.substring(block, F.length(role) + len(START) + len(TEXT) + 1, F.length(block))
        return F.transform(F.split(body, r"<\|next\|>"), lambda text: F.struct(
            unescaped(role).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text that counts towards the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescaped(s["text"])), "")
