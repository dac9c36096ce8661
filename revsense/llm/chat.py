"""Format conversations for training, with the spans that a loss applies to.

The template is a black box that renders a list of turns. Successive prefixes
of a conversation are rendered, and what a prefix adds to the one before is
the span of its last turn. A template that changes what it has already
written is found out by the same comparison.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Render = Callable[[Sequence[Turn]], str]

SEGMENT = 32
# A private character that no template writes; where it is rendered, the text of a turn begins.
_PROBE = "\ue000"
# Strings that mark turns here or in other common templates.
CONTROLS = ("<|", "|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<s>", "</s>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
_TURN = re.compile(r"<\|(.*?)\|>(.*?)<\|end\|>\n", re.DOTALL)


class RewritesHistory(ValueError):
    """The template changed the text of earlier turns when a turn was added."""


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\-{m[0][1:]}", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """What ``escape`` made ``text`` from."""
    return re.sub(r"\\([\\-])", lambda m: "\\" if m[1] == "\\" else "", text)


def marked(turns: Sequence[Turn]) -> str:
    """The default template: role and text of each turn between marks."""
    return "".join(f"<|{escape(role)}|>{escape(text)}<|end|>\n" for role, text in turns)


def parse(formatted: str) -> list[Turn]:
    """The turns that ``marked`` has rendered."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def turn_spans(render: Render, turns: Sequence[Turn], known: int = 0) -> tuple[str, list[tuple[int, int]]]:
    """What ``render`` writes for the turns after the first ``known``, and each one's span in it."""
    before = render(turns[:known]) if known else ""
    begin, spans = len(before), []
    for k in range(known + 1, len(turns) + 1):
        now = render(turns[:k])
        if not now.startswith(before):
            raise RewritesHistory(f"turn {k} changes the text before it")
        spans.append((len(before) - begin, len(now) - begin))
        before = now
    return before[begin:], spans


def format_conversations(
    conversations: DataFrame, render: Render = marked, learn: str = "assistant", joins: bool = False
) -> DataFrame:
    """Rows of ``conv_id``, ``segment``, ``formatted`` and ``loss``, the spans of text to learn.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored, null roles and texts are empty, repeated rows are turns. The text
    of turns with the role ``learn`` is under the loss. Turns stream through
    the tasks in order. A long conversation fills several segments of
    ``SEGMENT`` turns. Every turn is rendered after all turns before it, which
    takes time with the square of a conversation's length. ``joins`` declares
    that ``render`` only joins what it writes for each turn, whatever the
    earlier ones are, as ``marked`` does; then the last turn before a segment
    stands for all of them. Raises ``RewritesHistory`` for templates that
    can't be masked by spans.
    """
    joins = joins or render is marked
    kind = dict(conversations.dtypes)["conv_id"]

    def finish(conv: object, segment: int, turns: list[Turn], known: int) -> dict:
        formatted, spans = turn_spans(render, turns, known)
        loss = []
        begin = len(render(turns[:known])) if known else 0
        for k, ((role, text), (a, b)) in enumerate(zip(turns[known:], spans, strict=True), known):
            if role == learn:
                at = render([*turns[:k], (role, _PROBE)]).find(_PROBE, begin + a) - begin
                end = at + len(escape(text))
                if at < a or end > b or formatted[at:end] != escape(text):
                    raise ValueError("the template changes a text that is to be learned")
                loss.append({"begin": at, "end": end})
        return {"conv_id": conv, "segment": segment, "formatted": formatted, "loss": loss}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, segment, turns, known, done = None, 0, [], 0, []
        for batch in batches:
            for now, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if turns and (now != conv or len(turns) - known == SEGMENT):
                    done.append(finish(conv, segment, turns, known))
                    segment, turns = (segment + 1, turns[-1:] if joins else turns) if now == conv else (0, [])
                    known = len(turns)
                conv = now
                turns.append((role or "", text or ""))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if turns:
            yield pa.RecordBatch.from_pylist([finish(conv, segment, turns, known)], schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    ddl = f"conv_id {kind}, segment int, formatted string, loss array<struct<begin: int, end: int>>"
    schema = to_arrow_schema(_parse_datatype_string(ddl))
    ordered = conversations.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, ddl)


def digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: counts and digests of their turns and of the learned text.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text and line
    end of each turn), loss_chars, loss_sha256 and formatted_chars.
    """
    kind = dict(formatted.dtypes)["conv_id"]
    ddl = (
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
        " formatted_chars bigint"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        row, turns, loss = None, sha256(), sha256()
        for batch in batches:
            done = []
            for conv, segment, text, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if segment == 0:
                    if row:
                        done.append([row[0], row[1], turns.hexdigest(), row[2], loss.hexdigest(), row[3]])
                    row, turns, loss = [conv, 0, 0, 0], sha256(), sha256()
                for role, said in parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    row[1] += 1
                for span in spans:
                    learned = unescape(text[span["begin"] : span["end"]])
                    loss.update(learned.encode())
                    row[2] += len(learned)
                row[3] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in done], schema)
        if row:
            last = [row[0], row[1], turns.hexdigest(), row[2], loss.hexdigest(), row[3]]
            yield pa.RecordBatch.from_pylist([dict(zip(names, last, strict=True))], schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(ddl))
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return ordered.select("conv_id", "segment", "formatted", "loss").mapInArrow(run, ddl)
