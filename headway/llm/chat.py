"""Chat formatting: conversations as one marked-up string, with the segments that a loss is taken on.

A declarative template gives the strings around each turn, the roles whose texts are learned, and the role order
as a finite-state machine. Control strings inside a text are escaped, so that nobody can forge a turn, and reading
a formatted string back gives every role and text as they were. All steps are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Opens every control string. Inside a text, one bar is added after each "<" that bars follow.
CONTROL, ESCAPED = "<|", "<||"
#: Stands for a line break inside a role, where a plain one ends the role.
BREAK = "<|br|>"


@dataclass(frozen=True)
class Template:
    """`before` + role + line break + text + `after` for each turn; both strings begin with "<|" and no bar after it.

    `order` maps a state, at first "start", and a role to the next state; a pair that it lacks is an error.
    A conversation is complete if it ends in one of `final`.
    """

    before: str = "<|im_start|>"
    after: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    order: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "told",
            ("start", "user"): "asked",
            ("told", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    final: tuple[str, ...] = ("answered",)


def escape(text: Column) -> Column:
    return F.replace(text, F.lit(CONTROL), F.lit(ESCAPED))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED), F.lit(CONTROL))


def format_chats(turns: DataFrame, template: Template = Template(), key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: `key`, `formatted`, `segments` (text and loss flag, in order) and `valid`.

    The segments' texts joined are `formatted`. Turns are in the order of `turn`, null first; rows of equal turn
    are all kept, by role and then text. A null role or text counts as empty. `valid` tells whether the roles keep
    the template's order; conversations that break it are formatted all the same.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    chats = turns.groupBy(key).agg(F.sort_array(F.collect_list(said)).alias("said"))

    moves = F.create_map(*(F.lit(x) for (state, by), then in template.order.items() for x in (f"{state}\n{by}", then)))

    def step(state: Column, x: Column) -> Column:
        return F.coalesce(F.element_at(moves, F.concat(state, F.lit("\n"), x["role"])), F.lit("error"))

    valid = F.aggregate("said", F.lit("start"), step).isin(*template.final)

    def marked(x: Column) -> Column:
        head = F.concat(F.lit(template.before), F.replace(escape(x["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
        parts = (head, F.lit(False)), (escape(x["text"]), x["role"].isin(*template.learned)), (F.lit(template.after), F.lit(False))
        return F.array(*(F.struct(t.alias("text"), loss.alias("loss")) for t, loss in parts))

    segments = F.flatten(F.transform("said", marked))
    chats = chats.select(key, segments.alias("segments"), valid.alias("valid"))
    return chats.select(key, F.array_join("segments.text", "").alias("formatted"), "segments", "valid")


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted string as an array of `role` and `text`, unescaped."""
    literal = "".join("\\" + c if c in "|<>.\\[](){}*+?^$" else c for c in template.after)
    pieces = F.filter(F.split(formatted, literal, -1), lambda x: x.startswith(template.before))

    def turn(x: Column) -> Column:
        border = F.instr(x, "\n")
        own_role = F.substring(x, F.lit(len(template.before) + 1), border - F.lit(len(template.before) + 1))
        text = F.substring(x, border + 1, F.length(x))
        return F.struct(unescape(F.replace(own_role, F.lit(BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, turn)


def chat_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, checksums and lengths of its turns and of its learned text, read back from the formatted
    string and its segments."""
    chats = format_chats(turns, template)
    read = chats.withColumn("turns", read_turns(F.col("formatted"), template))
    everything = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    read = read.select("conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"), everything.alias("everything"), learned.alias("learned"), "valid")
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("everything", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
