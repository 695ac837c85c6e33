"""Chat training examples: one per assistant turn, with all earlier turns as context.

The template marks turns with control strings. The same strings inside a text
are escaped, so that no text can open or close a turn, and are restored when
an example is read back. Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Put a backslash into each ``<|`` (one more where some are already there)."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def prefix_target_examples(conversations: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Expand conversations (conv_id, turn, role, text) into training examples.

    Returns conv_id, target (the place of the reply among the turns, from 0),
    text (all turns up to the reply, in the template) and the half-open range
    loss_start, loss_end of code points to train on: the reply's escaped text.
    Turns after the last reply, or a conversation without one, give a last
    example with an empty range, so that every turn is in the output.

    Turns are ordered by ``turn``, ties by role and text; repeated rows are
    turns of their own. Null texts and roles are empty strings, rows with a
    null conv_id form one conversation, and a null ``turn`` comes first.
    """
    turns = F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))))
    marked = F.transform("turns", lambda t: F.struct(
        (t["role"] == target_role).alias("is_target"),
        F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body")))
    places = F.filter(F.sequence(F.lit(0), F.size("marked") - 1), lambda i: (
        F.get("marked", i)["is_target"] | (i == F.size("marked") - 1)))
    whole = F.array_join(F.transform(
        F.slice("marked", 1, F.col("target") + 1),
        lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "")
    reply = F.get("marked", F.col("target"))
    loss_end = F.char_length("text") - len(END) - 1
    return (conversations.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", marked.alias("marked"))
            .select("conv_id", "marked", F.explode(places).alias("target"))
            .select("conv_id", "target", whole.alias("text"),
                    F.when(reply["is_target"], F.char_length(reply["body"]))
                    .otherwise(0).alias("n_loss"))
            .select("conv_id", "target", "text", (loss_end - F.col("n_loss")).alias("loss_start"),
                    loss_end.alias("loss_end")))


def read_turns(text: Column) -> Column:
    """The turns of an example's text: an array of (role, text), unescaped."""
    parts = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        _unescape_role(F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1))
        .alias("role"),
        unescape(F.substr(part, F.instr(part, "\n") + 1)).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its examples.

    The turns come from the longest example, the trained text from every
    example's range. Returns n_turns and turns_sha256 (role, line feed, text,
    line feed per turn), loss_chars and loss_sha256 (all trained texts, joined),
    n_examples and formatted_chars (code points of all examples).
    """
    loss = unescape(F.substr("text", F.col("loss_start") + 1,
                             F.col("loss_end") - F.col("loss_start")))
    read = examples.groupBy("conv_id").agg(
        read_turns(F.max_by("text", "target")).alias("turns"),
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("target", loss.alias("loss")))),
            lambda x: x["loss"]), "").alias("loss"),
        F.count("*").alias("n_examples"),
        F.sum(F.char_length("text")).cast("long").alias("formatted_chars"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "n_examples", "formatted_chars")
