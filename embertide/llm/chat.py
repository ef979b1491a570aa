"""Chat formatting: a finite-state machine over roles and a declarative template.

A conversation becomes text segments, each with a flag that says whether a
model learns from it. Texts may contain the template's control strings; a
backslash keeps those apart from real ones, so the output can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings around a turn, and the roles whose text is learnt.
HEADER, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
LEARNT_ROLES = ("assistant",)

# Role order: state -> {role: next state}. Anything else is out of turn.
START, DONE, INVALID = 0, 2, -1
TURN_ORDER = {0: {"system": 1, "user": 2}, 1: {"user": 2}, 2: {"assistant": 3}, 3: {"user": 2}}
END_STATES = (3,)

# A backslash goes behind each of these, which breaks up every control string.
BREAK_AFTER = r"\\|#(?=##)|<(?=/turn>)"


def escape(text: Column) -> Column:
    """Text without control strings; ``unescape`` gives the original back."""
    return F.regexp_replace(text, BREAK_AFTER, r"$0\\")


def escape_role(role: Column) -> Column:
    """An escaped role, in which a colon is never followed by a space."""
    return F.regexp_replace(role, BREAK_AFTER + "|:(?= )", r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _next_state(state: Column, role: Column) -> Column:
    step = F.lit(INVALID)
    for at, moves in TURN_ORDER.items():
        for name, to in moves.items():
            step = F.when((state == at) & (role == name), to).otherwise(step)
    return step


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``valid``, ``segments``, ``formatted``.

    Turns are ordered by ``turn``, null first, then by role and text. A null
    role or text is empty. ``valid`` says whether roles follow ``TURN_ORDER``;
    conversations that don't are formatted all the same. Repeated rows are
    turns of their own, rows without ``conv_id`` form one conversation, other
    columns are ignored, and an empty table gives an empty result.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    state = F.aggregate("turns", F.lit(START), lambda s, t: _next_state(s, t["role"]))
    segment = lambda text, learn: F.struct(text.alias("text"), learn.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(HEADER), escape_role(t["role"]), F.lit(AFTER_ROLE)), F.lit(False)),
                segment(escape(t["text"]), t["role"].isin(*LEARNT_ROLES)),
                segment(F.lit(END), F.lit(False)),
            ),
        )
    )
    return conversations.select(
        "conv_id", state.isin(*END_STATES).alias("valid"), segments.alias("segments")
    ).withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """Roles and texts read back from formatted conversations."""
    pieces = F.split(formatted, END)
    turns = F.slice(pieces, 1, F.size(pieces) - 1)
    # The first colon before a space ends the role.
    role_end = lambda p: F.locate(AFTER_ROLE, p)
    return F.transform(
        turns,
        lambda p: F.struct(
            unescape(F.substring(p, F.lit(len(HEADER) + 1), role_end(p) - len(HEADER) - 1)).alias("role"),
            unescape(F.substring(p, role_end(p) + len(AFTER_ROLE), F.length(p))).alias("text"),
        ),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and digests of formatted conversations, as read back from them."""
    turns = read_turns(F.col("formatted"))
    learnt = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
    )
    return (
        formatted.withColumns({"turns": turns, "learnt": learnt})
        .withColumn(
            "listed",
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
        )
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2("listed", 256).alias("turns_sha256"),
            F.char_length("learnt").cast("long").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.char_length("formatted").cast("long").alias("formatted_chars"),
            "valid",
        )
    )
