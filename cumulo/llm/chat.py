"""Formatting conversations for training, with any template.

A template is a black box that renders a list of turns. To find out where a turn
ends up, the conversation is rendered turn by turn and each output is compared with
the one before: what is new belongs to the new turn. An output that does not carry
on from the one before shows a template that rewrites history.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]

_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<]|<(?!/turn>))*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before backslashes and whatever could pass for a control string."""
    return text.replace("\\", "\\\\").replace("###", r"\#\#\#").replace("</turn>", r"\</turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render_marked(turns: list[Turn]) -> str:
    """``### role: text</turn>`` and a line end for each turn, with texts escaped."""
    return "".join(f"### {escape(role).replace(':', chr(92) + ':')}: {escape(text)}</turn>\n" for role, text in turns)


def read_marked(formatted: str) -> list[Turn]:
    """The turns that ``render_marked`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _common(a: str, b: str) -> int:
    """How many characters two strings share at their start."""
    return len(a) if b.startswith(a) else len(os.path.commonprefix([a, b]))


@dataclass
class Located:
    """A rendered conversation, and where the text of each turn stands in it."""

    formatted: str
    spans: list[tuple[int, int]]
    rewrites_history: bool


def locate_turns(turns: list[Turn], render: Callable[[list[Turn]], str]) -> Located:
    """Render ever longer prefixes of a conversation and find each turn's text.

    The last turn of each prefix is also rendered with two one-letter texts. Where
    these outputs part is where the turn's text starts, and what follows the letter
    follows the text as well. If a later output changes what stood before, apart from
    an ending that moves along, ``rewrites_history`` is true and spans cannot be relied on.
    """
    before, spans, rewrites = render([]) if turns else "", [], False
    for count, (role, _) in enumerate(turns, 1):
        output = render(turns[:count])
        first, second = (render([*turns[: count - 1], (role, letter)]) for letter in "ab")
        start = _common(first, second)
        end = len(output) - (len(first) - start - 1)
        ending = before[_common(before, output):]
        rewrites |= not output.endswith(ending) or bool(spans) and len(before) - len(ending) < spans[-1][1]
        spans.append((start, end))
        before = output
    return Located(before, spans, rewrites)


def _format(batches: Iterator[pa.RecordBatch], render: Callable[[list[Turn]], str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [locate_turns([(t["role"] or "", t["text"] or "") for t in turns.as_py()], render)
                 for turns in batch.column("turns")]
        spans = [[{"first": a, "last": b} for a, b in f.spans] for f in found]
        yield pa.record_batch({
            "conv_id": batch.column("conv_id"),
            "roles": pa.array([[t["role"].as_py() or "" for t in turns] for turns in batch.column("turns")], pa.list_(pa.string())),
            "formatted": pa.array([f.formatted for f in found], pa.string()),
            "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
            "rewrites_history": pa.array([f.rewrites_history for f in found], pa.bool_())})


def formatted_conversations(conversations: DataFrame, render: Callable[[list[Turn]], str] = render_marked) -> DataFrame:
    """Each conversation as one text, with the place of every turn's text in it.

    Turns are ordered by ``turn``, unnumbered ones last, and by role and text where
    numbers repeat. Null roles and texts are empty. Only ``conv_id``, ``turn``,
    ``role`` and ``text`` are read. Returns ``conv_id``, ``roles``, ``formatted``,
    ``spans`` (first character, and the one after the last) and ``rewrites_history``.
    """
    key = conversations.schema["conv_id"].dataType.simpleString()
    turns = F.array_sort(F.collect_list(F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")))
    return conversations.groupBy("conv_id").agg(turns.alias("turns")).mapInArrow(
        lambda batches: _format(batches, render),
        f"conv_id {key}, roles array<string>, formatted string, spans array<struct<first: int, last: int>>, "
        "rewrites_history boolean")
