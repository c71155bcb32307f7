"""Chat formatting with any template, and a mask of the text that a model learns from."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Render = Callable[[list[Turn]], str]

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
_CONTROL = "|".join(map(re.escape, CONTROLS))
_TO_ESCAPE = re.compile(rf"\\|{_CONTROL}")
_ESCAPED = re.compile(rf"\\(\\|{_CONTROL})")
_PLAIN = r"[^\\<\[]*"  # nothing that may start a control string or an escape
_INSIDE = rf"({_PLAIN}(?:(?:\\(?:\\|{_CONTROL})|(?!{_CONTROL})[<\[]){_PLAIN})*)"
_TURN = re.compile(rf"\[INST\] {_INSIDE} \[/INST\]|(?:\[ROLE\] {_INSIDE} \[/ROLE\])? {_INSIDE} </s>", re.DOTALL)
# Conversations that are rendered or read back at a time.
SLICE_ROWS = 500
_PROBE = "\ue000"  # a private-use character


@lru_cache(maxsize=4096)
def escape(text: str) -> str:
    """Put a backslash before each control string and each backslash."""
    return _TO_ESCAPE.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def instruction_template(turns: list[Turn]) -> str:
    """``<s>``, then ``[INST] text [/INST]`` for users, `` text </s>`` for assistants, and
    ``[ROLE] role [/ROLE] text </s>`` for other roles. Control strings in texts are escaped."""
    parts = ["<s>"]
    for role, text in turns:
        if role == "user":
            parts.append(f"[INST] {escape(text)} [/INST]")
        else:
            parts.append(f"{'' if role == 'assistant' else f'[ROLE] {escape(role)} [/ROLE]'} {escape(text)} </s>")
    return "".join(parts)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text made by ``instruction_template``."""
    turns, at = [], len("<s>")
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        user, role, text = found.groups()
        turns.append(("user", unescape(user)) if user is not None else ("assistant" if role is None else unescape(role), unescape(text)))
        at = found.end()
    return turns


def turn_spans(render: Render, turns: list[Turn]) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The rendered conversation, each turn's span and its text's span, and whether history changed.

    ``render`` is a black box. Successive prefixes of the turns are rendered; what a prefix adds to
    the one before is its last turn, and a marker rendered in place of the text shows where in the
    turn the text stands. When a prefix does not begin with the one before, the template rewrites
    history: no span is given then, as none would hold in the end.
    """
    before = render([])
    spans = []
    for n in range(1, len(turns) + 1):
        now = render(turns[:n])
        probe = render([*turns[: n - 1], (turns[n - 1][0], _PROBE)])
        start = probe.find(_PROBE, len(before))
        end = len(now) - (len(probe) - start - 1)
        if not now.startswith(before) or start < 0 or now[:start] != probe[:start] or now[end:] != probe[start + 1 :]:
            return render(turns), [], True
        spans.append((len(before), len(now), start, end))
        before = now
    return before, spans, False


def format_conversations(messages: DataFrame, render: Render = instruction_template, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``rewrites_history`` and the ``mask``.

    ``messages`` has conv_id, turn, role and text, one row per turn, ordered by turn, then role and
    text; repeated rows are turns of their own, and null roles and texts count as empty. ``mask``
    lists start and end, in code points, of the texts whose role is in ``learn``. A conversation
    becomes one text, so its turns meet in one row; rendering costs the square of their number.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    grouped = grouped.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    kinds = pa.string(), pa.bool_(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part, rows = batch.slice(at, SLICE_ROWS), []
                for roles, texts in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    formatted, spans, rewrites = turn_spans(render, list(zip(roles, texts)))
                    rows.append((formatted, rewrites, [{"start": s[2], "end": s[3]} for role, s in zip(roles, spans) if role in learn]))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["conv_id", "formatted", "rewrites_history", "mask"])

    kind = messages.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"conv_id {kind}, formatted string, rewrites_history boolean, mask array<struct<start: long, end: long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: digests of their turns and of the text under the mask."""

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part, rows = batch.slice(at, SLICE_ROWS), []
                for text, mask in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    turns = read_turns(text)
                    learnt = "".join(unescape(text[span["start"] : span["end"]]) for span in mask)
                    rows.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), digest(learnt), len(text)))
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows))], names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "mask").mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
