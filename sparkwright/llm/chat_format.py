"""Chat formatting: conversations to training text, with a loss flag for every piece of it.

A template declares the roles, which role may follow which, the text that stands before and after
each turn, and whose texts are trained on. The turn order is checked as a finite-state machine whose
state is the role that spoke last. Texts are escaped so that control strings inside them
cannot be taken for turn marks, and :func:`read_back` undoes that exactly. Only built-in functions run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTS = "array<struct<text: string, loss: boolean>>"


@dataclass(frozen=True)
class Template:
    """``follows`` maps a state (the last role, or "" at the start) to the roles that may speak next."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    trained: tuple[str, ...] = ("assistant",)
    last: tuple[str, ...] = ("assistant",)


CHATML = Template()


def escape(text: Column) -> Column:
    """Double the bar of every "<|", so that no control string is left; "<||" becomes "<|||"."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def valid_order(roles: Column, template: Template = CHATML) -> Column:
    """Whether an array of roles is a run of the template's state machine that ends in a final state."""
    steps = F.array(*(F.lit(f"{state}\n{role}") for state, roles_ in template.follows.items() for role in roles_))
    before = F.concat(F.array(F.lit("")), F.slice(roles, 1, F.greatest(F.size(roles) - 1, F.lit(0))))
    taken = F.zip_with(before, roles, lambda a, b: F.concat(a, F.lit("\n"), b))
    return F.forall(taken, lambda step: F.array_contains(steps, step)) & F.element_at(roles, -1).isin(*template.last)


def format_conversations(turns: DataFrame, template: Template = CHATML) -> DataFrame:
    """One row per conversation: conv_id, valid, segments (text and loss flag, in order).

    ``turns`` has conv_id, turn, role and text. Turns are ordered by turn, then role and text where
    numbers repeat; a null text or role counts as empty. Conversations in a wrong
    order are formatted too, with ``valid`` false. A conversation is one row of text by nature,
    so the longest one has to fit a task.
    """
    clean = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    whole = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    pieces = F.transform("said", lambda s: F.array(
        segment(F.concat(F.lit(template.start), escape_role(s["role"]), F.lit("\n")), F.lit(False)),
        segment(escape(s["text"]), s["role"].isin(*template.trained)),
        segment(F.lit(template.end), F.lit(False))))
    return whole.select("conv_id", valid_order(F.col("said.role"), template).alias("valid"),
                        F.flatten(pieces).cast(SEGMENTS).alias("segments"))


def read_back(formatted: DataFrame, template: Template = CHATML) -> DataFrame:
    """Conversations out of formatted text: conv_id, turns (role and text), loss_text, formatted_chars, valid.

    The turns are parsed from the joined text alone; ``loss_text`` is what the loss flags cover, unescaped.
    """
    text = F.array_join("segments.text", "")
    parts = F.transform(F.slice(F.split("formatted", _literal(template.start)), 2, 1 << 30), lambda part: F.struct(
        unescape_role(F.substring_index(part, "\n", 1)).alias("role"),
        unescape(_body(part, template.end)).alias("text")))
    loss = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.select("conv_id", "valid", "segments", text.alias("formatted")).select(
        "conv_id", parts.alias("turns"), F.array_join(loss, "").alias("loss_text"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")


def _literal(text: str) -> str:
    return "\\Q" + text + "\\E"


def _body(part: Column, end: str) -> Column:
    """Text of a turn: what stands between the role's line end and the end mark."""
    head = F.length(F.substring_index(part, "\n", 1))
    return F.substring(part, head + 2, F.length(part) - head - 1 - len(end))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the output, and sum up what came back.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end per turn), loss_chars,
    loss_sha256 (of the text under the loss flags), formatted_chars and valid (whether the turns were in an allowed order).
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars", "valid")
