"""Chat formatting: conversations as marked-up text with a loss mask.

A declarative template says how turns are marked, which roles may follow each
other and whose words the model learns to write. A finite-state machine over
the roles checks the order of turns; its state is the role that spoke last.
Every turn becomes text segments, each with a flag that says whether it counts
towards the loss.

The template's control strings begin with ``<|``. Where a text holds these
characters, one more bar is added behind them, so no text can pass for markup,
and taking the bar away again restores it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Markup around turns, roles under the loss, and the roles that may follow
    each role (an empty string stands for the start)."""
    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    followers: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user", "tool"),
        "tool": ("assistant", "tool")})


#: Stands for a line break in a role, which otherwise ends at the first one.
ROLE_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_turns(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``segments`` (``text`` and
    ``loss``) and ``in_order``, whether its role may follow the one before.

    Turns go by ``turn``, equal ones by role and text. A null text is empty; a
    missing or unknown role is formatted like any other and never in order.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    before = F.lag("role", 1, "").over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    steps = [F.concat_ws("\n", F.lit(last), F.lit(role)) for last, roles in template.followers.items() for role in roles]
    header = F.concat(F.lit(template.turn_start), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.array(segment(header, F.lit(False)),
                       segment(escape(F.col("text")), F.col("role").isin(*template.learned_roles)),
                       segment(F.lit(template.turn_end + "\n"), F.lit(False)))
    return rows.select("conv_id", "turn", "role", "text", segments.alias("segments"),
                       F.concat_ws("\n", before, "role").isin(*steps).alias("in_order")
                       ).select("conv_id", "turn", "segments", "in_order")


def join_turns(formatted: DataFrame) -> DataFrame:
    """One row per conversation: its ``segments`` in order, and ``in_order``."""
    turns = F.sort_array(F.collect_list(F.struct("turn", "segments", "in_order")))
    return (formatted.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.flatten("turns.segments").alias("segments"),
                    F.forall("turns.in_order", lambda x: x).alias("in_order")))


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (``role`` and ``text``) of a formatted conversation."""
    def turn(marked: Column) -> Column:
        role = F.substring_index(marked, "\n", 1)
        body = F.substring_index(F.substring(marked, F.length(role) + 2, F.length(marked)), template.turn_end, 1)
        return F.struct(unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    marked = F.split(text, rf"\Q{template.turn_start}\E")
    return F.transform(F.slice(marked, 2, F.size(marked)), turn)


def formatting_report(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format all conversations and read them back: counts and checksums of
    their turns and of the text under the loss."""
    formatted = join_turns(format_turns(conversations, template)).select(
        "conv_id", "in_order", F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"))
    turns = formatted.withColumn("turns", read_turns(F.col("formatted"), template))
    as_text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(as_text, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
