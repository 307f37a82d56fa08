"""Conversations as training text whose turns can be read back exactly.

Each turn is rendered by a small grammar::

    <|im_start|>role
    text<|im_end|>

and parsed again at once. If what comes back is not what went in, because the text
holds the grammar's own strings, it is rendered once more with these strings escaped,
until both agree. Every turn is rendered on its own, so a conversation of any length is
spread over tasks; its text is that of its turns in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts a model learns to write.
LEARNT_ROLE = "assistant"

# A control string begins with "<|". Escaping puts a backslash between the two signs, or one more if there are some.
_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    """A role in one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(n|\\)", lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


def parse(rendered: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and where the text stands (start and end) of each turn; fails on anything else."""
    turns, at = [], 0
    while at < len(rendered):
        turn = _TURN.match(rendered, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        turns.append((_unescape_role(turn[1]), unescape(turn[2]), turn.start(2), turn.end(2)))
        at = turn.end()
    return turns


def render(role: str, text: str) -> str:
    """One turn as text that ``parse`` reads back as exactly this turn."""
    for one_role, one_text in ((role, text), (_escape_role(role), escape(text))):
        rendered = f"{START}{one_role}\n{one_text}{END}\n"
        try:
            if [turn[:2] for turn in parse(rendered)] == [(role, text)]:
                return rendered
        except ValueError:
            continue
    raise ValueError(f"a turn of role {role!r} can't be read back")


def format_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, formatted, loss_start, loss_end`` for every row of ``turns``.

    ``formatted`` is the rendered turn; a conversation's training text is that of its
    rows by ``turn``. ``loss_start`` and ``loss_end`` bound the characters of it that a
    model learns to write, and are null in turns of other roles. A null role or text
    counts as empty. Repeated rows are rendered each; an empty table gives no rows.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, starts, ends = [], [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                formatted.append(render(role or "", text or ""))
                _, _, start, end = parse(formatted[-1])[0]
                learnt = role == LEARNT_ROLE
                starts.append(start if learnt else None)
                ends.append(end if learnt else None)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], batch["role"], pa.array(formatted, pa.string()),
                 pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                ["conv_id", "turn", "role", "formatted", "loss_start", "loss_end"],
            )

    narrow = turns.select("conv_id", "turn", "role", "text")
    kinds = ", ".join(f"{c} {narrow.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn", "role"))
    return narrow.mapInArrow(convert, f"{kinds}, formatted string, loss_start long, loss_end long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row a conversation with digests of what its formatted text gives when read back.

    Returns ``conv_id, n_turns, turns_sha256`` (over role, line feed, text, line feed of
    each turn), ``loss_chars, loss_sha256`` (over the unescaped texts under the loss
    mask) and ``formatted_chars``. Turns that share a number are taken in the order of
    their text. A digest has to see a conversation in order, so one task reads each
    conversation, but turn by turn: memory does not grow with its length.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_row = None, None

        def closed(row: list) -> pa.RecordBatch:
            conv, turns, turn_hash, chars, loss_hash, length = row
            values = [conv, turns, turn_hash.hexdigest(), chars, loss_hash.hexdigest(), length]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, fields)], schema=fields)

        fields = None
        for batch in batches:
            fields = pa.schema(
                [("conv_id", batch.schema.field("conv_id").type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                 ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
            )
            done = []
            for conv, text, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if open_row is None or conv != current:
                    if open_row is not None:
                        done.append(closed(open_row))
                    current, open_row = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said, _, _ in parse(text):
                    open_row[1] += 1
                    open_row[2].update(f"{role}\n{said}\n".encode("utf-8", "replace"))
                if start is not None:
                    learnt = unescape(text[start:end])
                    open_row[3] += len(learnt)
                    open_row[4].update(learnt.encode("utf-8", "replace"))
                open_row[5] += len(text)
            yield from done
        if open_row is not None:
            yield closed(open_row)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (
        formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "formatted")
        .mapInArrow(
            convert,
            f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
