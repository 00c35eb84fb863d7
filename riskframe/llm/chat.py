"""Chat formatting: conversations to training strings with the model's own text marked."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.templates import END_OF_ITEM, Controls, Template
from riskframe.session import ship_with_tasks

CONTROLS = ("[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "<s>", "</s>")
INSTRUCTION_FORMAT = (
    "{% for message in messages %}"
    "{% if message.role == 'user' %}[INST]{{ message.text | escape }}[/INST]"
    "{% elif message.role == 'assistant' %}<s>{% generation %}{{ message.text | escape }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ message.role | escape }}[/ROLE]{{ message.text | escape }}</s>{% endif %}"
    "{% endfor %}"
)
# Reads INSTRUCTION_FORMAT back: user text, assistant text, or another role and its text.
_TURN = re.compile(r"\[INST\](.*?)\[/INST\]|<s>(.*?)</s>|\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.S)

# A conversation longer than this many characters is given out in several rows, cut between messages.
CHUNK_CHARS = 4_000_000
_FORMATTED = "chunk long, text string, generated array<struct<start:long,end:long>>"


def _chunks(pieces: Iterator[tuple[str, bool]], limit: int) -> Iterator[tuple[str, list[dict]]]:
    """Join pieces to (text, generated spans), ending a chunk only where an item of the outer loop ends."""
    texts, spans, size, given = [], [], 0, False
    for piece in pieces:
        text, generated = piece
        if generated and text:
            if spans and spans[-1]["end"] == size:
                spans[-1]["end"] += len(text)
            else:
                spans.append({"start": size, "end": size + len(text)})
        texts.append(text)
        size += len(text)
        if piece is END_OF_ITEM and size >= limit:
            yield "".join(texts), spans
            texts, spans, size, given = [], [], 0, True
    if texts or not given:
        yield "".join(texts), spans


def format_conversations(
    conversations: DataFrame, template: str = INSTRUCTION_FORMAT, controls: tuple[str, ...] = CONTROLS, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Render each conversation with a template.

    Takes conv_id, turn, role, text; returns conv_id, chunk, text, generated
    (spans of model text in code points, end exclusive).  Nearly every
    conversation is one row with chunk 0; only one longer than ``chunk_chars``
    has more, which follow each other.  Messages are ordered by turn, ties by
    role and text; repeated rows are repeated messages.  Null roles and texts
    are empty, and rows with a null conv_id form one conversation.  Each task
    streams its sorted rows, so no conversation is held whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = Template(template, controls).render
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out, size = [], 0
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            messages = ({"role": r or "", "text": t or ""} for _, r, t in turns)
            for n, (text, spans) in enumerate(_chunks(render({"messages": messages}), chunk_chars)):
                out.append({"conv_id": conv_id, "chunk": n, "text": text, "generated": spans})
                size += len(text)
                if size >= chunk_chars:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    ship_with_tasks()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", {"bigint": pa.int64(), "int": pa.int32()}.get(id_type, pa.string())),
                        ("chunk", pa.int64()), ("text", pa.string()), ("generated", pa.list_(span))])
    return (
        conversations.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(run, f"conv_id {id_type}, {_FORMATTED}")
    )


def read_turns(text: str, controls: Controls) -> Iterator[tuple[str, str]]:
    """(role, text) of every message in a text of INSTRUCTION_FORMAT."""
    for m in _TURN.finditer(text):
        user, assistant, role, other = m.groups()
        if user is not None:
            yield "user", controls.unescape(user)
        elif assistant is not None:
            yield "assistant", controls.unescape(assistant)
        else:
            yield controls.unescape(role), controls.unescape(other)


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back, to prove that nothing is lost.

    Per conversation: turns and a SHA-256 of all (role, newline, text, newline)
    read back from the formatted text; length and SHA-256 of the unescaped text
    marked as generated; length of the formatted text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        controls = Controls(CONTROLS)
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        out = []
        for conv_id, chunks in groupby(rows, key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in chunks:
                formatted_chars += len(text)
                for role, said in read_turns(text, controls):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in spans:
                    learnt = controls.unescape(text[span["start"] : span["end"]])
                    loss_chars += len(learnt)
                    loss.update(learnt.encode())
            out.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars))
            if len(out) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    formatted = format_conversations(conversations)
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    types = [{"bigint": pa.int64(), "int": pa.int32()}.get(id_type, pa.string()), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return formatted.select("conv_id", "text", "generated").mapInArrow(
        run, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
