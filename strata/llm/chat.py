"""Chat formatting: conversation turns to one marked training text, and back.

A conversation's turns are collected and sorted, and each becomes a marker and its
text. Adjacent turns of one role share a message, parted by a marker of their own,
so nothing is lost. Control strings inside texts and roles are escaped, which the
reader undoes; a text therefore never opens or closes a message. Assistant texts
are the part that a model is trained on. All of it is column expressions.

Null texts and roles count as empty. Turns with equal numbers are ordered by role
and text, and repeated rows stay repeated; a null turn number comes first. Rows
without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE, END, NEXT_TURN = "<|im_start|>", "<|im_end|>\n", "<|turn|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up every ``<|`` (and mark every ``<!``) so that no marker can stand in a text."""
    return F.replace(F.replace(text, F.lit("<!"), F.lit("<!!")), F.lit("<|"), F.lit("<!|"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.replace(F.replace(text, F.lit("<!|"), F.lit("<|")), F.lit("<!!"), F.lit("<!"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<!n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<!n"), F.lit("\n")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and its ``segments`` (text, and whether it is trained on).

    Reads conv_id, turn, role and text. The segments' texts joined are ``formatted``.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(each: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        opening = F.concat(F.lit(MESSAGE), _escape_role(each["role"]), F.lit("\n"))
        marker = (
            F.when(i == 0, opening).when(before == each["role"], F.lit(NEXT_TURN)).otherwise(F.concat(F.lit(END), opening))
        )
        return F.array(
            F.struct(marker.alias("text"), F.lit(False).alias("trained")),
            F.struct(escape(each["text"]).alias("text"), (each["role"] == TRAINED_ROLE).alias("trained")),
        )

    closing = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("trained")))
    marked = ordered.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), closing).alias("segments"))
    return marked.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    messages = F.split(formatted, rf"\Q{END}\E")
    split = F.transform(
        F.slice(messages, F.lit(1), F.size(messages) - 1),
        lambda message: F.transform(
            F.split(F.substring(message, F.locate("\n", message) + 1, F.length(message)), rf"\Q{NEXT_TURN}\E"),
            lambda text: F.struct(
                _unescape_role(F.substring(F.substring_index(message, "\n", 1), F.lit(len(MESSAGE) + 1), F.length(message))).alias("role"),
                unescape(text).alias("text"),
            ),
        ),
    )
    return F.flatten(split)


def trained_text(segments: Column) -> Column:
    """All text that is trained on, unescaped, in order."""
    trained = F.filter(segments, lambda segment: segment["trained"])
    return F.array_join(F.transform(trained, lambda segment: unescape(segment["text"])), "")
