"""Conversation records of many layouts as training text with a loss mask.

A record is a JSON object. Its nested field paths (``messages[].role``,
``instruction``, ...) are hashed into a fingerprint, and the fingerprint selects
the declared mapping that turns the record into canonical turns of a role and a
text. Turns are then written in one template, in segments that say whether they
count towards the training loss.

The template marks a turn as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed. Marks of common chat templates inside a text get
a backslash after their first character (one more if it already has some), so no
text can open or close a turn, and removing it restores the text exactly.

All steps are DataFrame functions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
START, END = "<|im_start|>", "<|im_end|>\n"

#: Marks that chat templates use, without their first character.
_MARKS = (
    r"(?:\|(?:im_start|im_end|im_sep|endoftext|begin_of_text|end_of_text|start_header_id|end_header_id"
    r"|eot_id|eom_id|user|assistant|system|end|pad)\|>|/?s>|(?:start|end)_of_turn>|/?INST\]|</?SYS>>)"
)
_ESCAPE = r"([<\[])(?=\\*" + _MARKS + ")"
_UNESCAPE = r"([<\[])\\(?=\\*" + _MARKS + ")"


class Layout(NamedTuple):
    """A record layout: its field paths and the turns of a parsed record."""

    paths: tuple[str, ...]
    schema: str
    turns: Callable[[Column], Column]


def _turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), text.alias("text"))


def _listed(field: str, role: str, text: str) -> Callable[[Column], Column]:
    return lambda r: F.transform(r[field], lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))


def _asked(question: Callable[[Column], Column], answer: str) -> Callable[[Column], Column]:
    return lambda r: F.array(_turn("user", question(r)), _turn("assistant", r[answer]))


def _with_input(r: Column) -> Column:
    return F.when(F.coalesce(r["input"], F.lit("")) == "", r["instruction"]).otherwise(
        F.concat_ws("\n\n", r["instruction"], r["input"])
    )


#: The layouts known by default. ``from`` values keep their own role names.
LAYOUTS = (
    Layout(("messages[].content", "messages[].role"), "messages array<struct<role: string, content: string>>",
           _listed("messages", "role", "content")),
    Layout(("conversations[].from", "conversations[].value"),
           "conversations array<struct<`from`: string, value: string>>", _listed("conversations", "from", "value")),
    Layout(("completion", "prompt"), "prompt string, completion string", _asked(lambda r: r["prompt"], "completion")),
    Layout(("prompt", "response"), "prompt string, response string", _asked(lambda r: r["prompt"], "response")),
    Layout(("instruction", "output"), "instruction string, output string",
           _asked(lambda r: r["instruction"], "output")),
    Layout(("input", "instruction", "output"), "instruction string, input string, output string",
           _asked(_with_input, "output")),
)
#: Role names of other layouts and what they are called here.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def layout_fingerprint(paths: tuple[str, ...]) -> str:
    """The fingerprint of a layout, from its sorted field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def used_fields(layouts: tuple[Layout, ...]) -> list[str]:
    """Names of the outermost fields that any of the layouts reads."""
    return sorted({re.split(r"\[|\.", path)[0] for layout in layouts for path in layout.paths})


def record_fingerprint(record: str, fields: list[str]) -> Column:
    """Fingerprint of a JSON record column: SHA-256 of its sorted nested field paths.

    Lists contribute the fields of all their objects as ``name[].field``, objects
    theirs as ``name.field``. Only the outermost ``fields`` count, so that an id or a
    source beside them makes no new layout. Null if the record is no JSON object.
    """
    names = ", ".join(f"'{name}'" for name in fields)
    return F.expr(
        f"""sha2(array_join(array_sort(array_distinct(flatten(transform(
            filter(map_entries(from_json({record}, 'map<string, string>')), f -> f.key IN ({names})), f -> CASE
                WHEN f.value LIKE '[{{%' THEN transform(
                    array_distinct(flatten(transform(from_json(f.value, 'array<string>'),
                        e -> coalesce(json_object_keys(e), array())))),
                    k -> concat(f.key, '[].', k))
                WHEN f.value LIKE '{{%' THEN coalesce(
                    transform(json_object_keys(f.value), k -> concat(f.key, '.', k)), array(f.key))
                ELSE array(f.key) END)))), '\\n'), 256)"""
    )


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``turns`` (array of role and text) to rows that hold a JSON ``record``.

    A record whose fingerprint matches no layout keeps its row with null turns, so
    it can be counted and mapped later. Null roles and texts become empty.
    """
    marked = records.withColumn("_layout", record_fingerprint(record, used_fields(layouts)))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        parsed = layout.turns(F.from_json(record, layout.schema)).cast(TURNS)
        turns = F.when(F.col("_layout") == layout_fingerprint(layout.paths), parsed).otherwise(turns)
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    clean = F.transform(
        "turns",
        lambda t: F.struct(
            F.coalesce(F.element_at(names, t["role"]), t["role"], F.lit("")).alias("role"),
            F.coalesce(t["text"], F.lit("")).alias("text"),
        ),
    )
    return marked.withColumn("turns", turns).withColumn("turns", clean).drop("_layout")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1")


def format_turns(rows: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``segments``, an array of ``text`` and ``loss``.

    The segments of a row joined are its training text. Only what assistants say
    has ``loss`` set; marks and role names never do. Role names are written URL
    encoded, which changes nothing in ordinary names.
    """
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return rows.withColumn("segments", segments).drop("turns")


def training_text(segments: Column | str) -> Column:
    """The whole formatted text of a row's segments."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column | str) -> Column:
    """What the loss covers, with escapes undone."""
    covered = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(covered, lambda s: unescape(s["text"])), "")


def read_turns(text: Column | str) -> Column:
    """The turns of a formatted text: the inverse of the template."""
    parts = F.filter(F.split(text, r"<\|im_start\|>", -1), lambda p: p != "")
    return F.transform(
        parts,
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescape(F.regexp_replace(F.regexp_replace(p, r"\A[^\n]*\n", ""), r"<\|im_end\|>\n\z", "")).alias("text"),
        ),
    )


def conversation_records(turns: DataFrame) -> DataFrame:
    """Gather rows of single turns (``conv_id, turn, role, text``) into JSON records.

    Turns follow ``turn``, ties ``role`` and ``text``; repeated rows stay. A null
    role or text becomes empty. One conversation is one record, as it is one
    training example.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    said = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(said, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content")))
    return (
        turns.select("conv_id", "turn", empty("role"), empty("text"))
        .groupBy("conv_id").agg(messages.alias("messages"))
        .select("conv_id", F.to_json(F.struct("messages")).alias("record"))
    )


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Format conversations given as rows of turns and digest what reads back.

    Per ``conv_id``: ``n_turns``, ``turns_sha256`` (role, line feed, text, line
    feed of each turn), ``loss_chars`` and ``loss_sha256`` of the text under the
    loss mask, and ``formatted_chars`` of the whole formatted text.
    """
    formatted = format_turns(canonical_turns(conversation_records(turns))).select(
        "conv_id", training_text("segments").alias("formatted"), loss_text("segments").alias("learned")
    )
    back = formatted.withColumn("turns", read_turns("formatted"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
