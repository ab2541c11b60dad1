"""Formatting conversations for training: one example per assistant turn.

An example holds all turns before the reply as context, then the reply; only the reply's text is
trained on. A turn is written ``<turn:ROLE>``, its text and ``</turn>`` on lines of their own. Where
a text itself holds ``<turn:`` or ``</turn>``, it gets one more backslash in front than it had, so a
mark without a backslash is always the template's own and texts can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A mark of the template with all backslashes before it. It is looked for only where these begin, once.
MARK = r"\\*+<(?:turn:|/turn>)"
START = r"(?<!\\)"
CLOSE = "\n</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"{START}({MARK})", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"{START}\\({MARK})", "$1")


def alone() -> Column:
    """A number of its own for every row without a conversation id, so that these are never gathered."""
    return F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, example, text, loss_start, loss_chars)``: one row per reply, numbered from 0.

    ``text`` is the formatted conversation up to and with the reply; the reply's characters start
    at ``loss_start`` (from 0). A conversation that goes on after its last reply, or has none,
    gives one more example with all its turns and nothing to train on, so no turn is lost. Turns are
    ordered by number, then role and text. Null roles and texts are empty; each row without a
    conversation id is a conversation of its own. Extra columns are left out; no rows give no examples.
    """
    role = F.coalesce(F.col(f"`{role_col}`"), F.lit(""))
    head = F.concat(F.lit("<turn:"), F.url_encode(role), F.lit(">\n"))
    turn = F.struct(
        F.col(f"`{turn_col}`").alias("turn"),
        role.alias("role"),
        head.alias("head"),
        escape(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("body"),
    )
    talks = turns.select(F.col(f"`{conv_col}`").alias("conv_id"), turn.alias("turn"))
    talks = talks.withColumn("alone", alone()).groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(CLOSE)))
    # Where each turn ends: running sums of the turns' lengths.
    ends = F.aggregate(
        F.transform("turns", lambda t: F.char_length(t.head) + F.char_length(t.body) + len(CLOSE)),
        F.array().cast("array<int>"),
        lambda sums, size: F.array_append(sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0)) + size),
    )
    talks = talks.select("conv_id", "turns", F.array_join(written, "").alias("whole"), ends.alias("ends"))
    targets = F.filter(
        F.transform(
            "turns",
            lambda t, i: F.struct(
                F.get("ends", i).alias("end"),
                F.char_length(t.body).alias("chars"),
                (t.role == trained_role).alias("trained"),
                (i == F.size("turns") - 1).alias("last"),
            ),
        ),
        lambda t: t.trained | t["last"],
    )
    examples = talks.select("conv_id", "whole", F.posexplode(targets).alias("example", "target"))
    return examples.select(
        "conv_id",
        "example",
        F.substring("whole", F.lit(1), F.col("target.end")).alias("text"),
        (F.col("target.end") - len(CLOSE) - F.col("target.chars")).alias("loss_start"),
        F.when(F.col("target.trained"), F.col("target.chars")).otherwise(0).alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """The ``(role, text)`` of every turn in a formatted text, as they were before formatting."""
    parts = F.split(text, r"(?<!\\)<turn:")
    parts = F.slice(parts, F.lit(2), F.size(parts))
    return F.transform(
        parts,
        lambda part: F.struct(
            F.url_decode(F.substring_index(part, ">\n", 1)).alias("role"),
            unescape(
                F.substring(
                    part,
                    F.char_length(F.substring_index(part, ">\n", 1)) + 3,
                    F.char_length(part) - F.char_length(F.substring_index(part, ">\n", 1)) - 2 - len(CLOSE),
                )
            ).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation's examples hold, read back from them, to compare with their source.

    Per conversation: turns and their hash (role and text, each followed by a line break), trained
    characters and their hash, and the characters of all its examples.
    """
    trained = unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.select("conv_id", "example", "text", F.char_length("text").alias("chars"), trained.alias("trained"))
    whole = read.withColumn("alone", alone()).groupBy("conv_id", "alone").agg(
        F.max_by("text", "example").alias("text"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("example", "trained"))), lambda e: e.trained), ""
        ).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = whole.withColumn("turns", read_turns(F.col("text")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("trained").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
