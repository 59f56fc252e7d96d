"""Chat transcripts from event logs, rendered with turn marks and a loss mask.

A log holds, per conversation, numbered events: whole messages, streamed
deltas, edits and regenerations. Events are gathered per conversation, sorted
and folded into the final messages, and those are rendered. Control strings
inside a text are escaped, so a rendered conversation reads back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
LEARNED = "assistant"  # the role whose texts count for the loss

# What a tokenizer or another template could take for a control string: its first
# character, any escapes, and what follows. Escaping adds one backslash in between.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def fold(events: Iterable[dict]) -> list[tuple[str, str]]:
    """The final (role, text) of each message of a conversation, from its events in order.

    ``message`` (or no kind) starts a message. ``delta`` adds to the last
    message of its turn, ``edit`` replaces its text. ``regenerate`` does so
    too and drops all later messages, which answered the old text. The last
    three start a message if their turn has none.
    """
    messages: list[dict] = []
    for e in events:
        text, kind = e["text"] or "", e["kind"] or "message"
        at = next((i for i in reversed(range(len(messages))) if messages[i]["turn"] == e["turn"]), None) if kind != "message" else None
        if at is None:
            messages.append({"turn": e["turn"], "role": e["role"] or "", "parts": [text]})
        elif kind == "delta":
            messages[at]["parts"].append(text)
        elif kind in ("edit", "regenerate"):
            messages[at]["parts"] = [text]
            if kind == "regenerate":
                del messages[at + 1 :]
        else:
            raise ValueError(f"unknown kind of event: {kind}")
    return [(m["role"], "".join(m["parts"])) for m in messages]


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The transcript, and the stretches (in characters) of the texts to learn."""
    parts, size, spans = [], 0, []
    for role, text in messages:
        head, body = START + escape(role) + TEXT, escape(text)
        if role == LEARNED:
            spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
        parts += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_back(transcript: str) -> list[tuple[str, str]]:
    """The messages of a transcript."""
    turns = transcript.split(START)[1:]
    return [tuple(map(unescape, t.removesuffix(END).split(TEXT))) for t in turns]


def format_conversations(events: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col``, ``formatted`` and ``loss_spans`` per conversation.

    ``events`` has ``id_col``, ``seq``, ``turn``, ``role``, ``kind`` and
    ``text``. Events are sorted by ``seq``, nulls first; ties by the other
    columns in this order. Null roles and texts are empty. Repeated events
    count as often as they occur. Rows without an id are one conversation.
    """
    columns = ["seq", "turn", "role", "kind", "text"]
    logs = events.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("events"))

    def run(batches):
        for batch in batches:
            done = [render(fold(e)) for e in batch.column(1).to_pylist()]
            spans = pa.array([s for _, s in done], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.record_batch([batch.column(0), pa.array([t for t, _ in done], pa.string()), spans], [id_col, "formatted", "loss_spans"])

    return logs.mapInArrow(run, f"`{id_col}` {logs.dtypes[0][1]}, formatted string, loss_spans array<struct<start:long,end:long>>")
