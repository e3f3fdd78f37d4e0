"""Formatting conversations for training, with the spans a model should learn.

The template marks turns with control strings.  Where a text holds one itself,
a backslash after its first character takes it out of force; a string that
already has backslashes there gets one more, so reading back takes away exactly
what was added.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kassa.llm.rows import batches_of, rows_of
from kassa.llm.templates import compile_template
from kassa.session import ship_package

CHUNK_CHARS = 1 << 20

#: Users ask between [INST] marks, assistants answer up to </s>, other roles are named.
TEMPLATE = (
    "<s>{% for message in messages %}"
    "{% if message.role == 'user' %}[INST] {{ message.text | escape }} [/INST]"
    "{% elif message.role == 'assistant' %} {% generation %}{{ message.text | escape }}{% endgeneration %}</s>"
    "{% else %}[ROLE]{{ message.role | escape }}[TEXT]{{ message.text | escape }}[/TEXT]{% endif %}"
    "{% endfor %}"
)

_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|/?ROLE\]|/?TEXT\])")
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[ROLE\](.*?)\[TEXT\](.*?)\[/TEXT\]| (.*?)</s>", re.S)

FORMATTED = "chunk int, start bigint, text string, spans array<struct<start:bigint,end:bigint>>"
DIGESTS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    """``text`` with every control string in it out of force."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in formatted text."""
    at = 3 if text.startswith("<s>") else 0
    while at < len(text):
        turn = _TURN.match(text, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        user, role, other, assistant = turn.groups()
        if user is not None:
            yield "user", unescape(user)
        elif assistant is not None:
            yield "assistant", unescape(assistant)
        else:
            yield unescape(role), unescape(other)
        at = turn.end()


def _schemas(df: DataFrame, columns: str) -> tuple[T.StructType, pa.Schema]:
    """``columns`` behind the conversation's id, for Spark and for Arrow."""
    schema = T.StructType([df.schema["conv_id"], *T.StructType.fromDDL(columns).fields])
    return schema, to_arrow_schema(schema)


def format_conversations(turns: DataFrame, template: str = TEMPLATE, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) into one text per conversation.

    Each row has the ``text`` and the ``spans`` marked for learning, as
    characters of the conversation from its beginning.  A conversation of more
    than ``chunk_chars`` characters continues in further rows, by whole turns:
    ``chunk`` numbers them and ``start`` is the characters before.

    Turns go by ``turn``, and by role and text where that is equal; every row
    is a turn, repeated ones too.  Null roles and texts are empty.  The rows of
    a conversation are streamed through one task, a turn at a time, so a very
    long one takes time but no memory.
    """
    ship_package(turns.sparkSession)
    schema, arrow_schema = _schemas(turns, FORMATTED)

    def rows(messages: Iterator[dict]) -> Iterator[dict]:
        render = compile_template(template, {"escape": escape})
        for conv_id, own in groupby(messages, key=lambda r: r["conv_id"]):
            parts, spans, at, start, chunk = [], [], 0, 0, 0
            for piece in render({"messages": own}):
                if piece is not None:
                    text, learn = piece
                    if learn:
                        spans.append({"start": at, "end": at + len(text)})
                    parts.append(text)
                    at += len(text)
                elif at - start >= chunk_chars:
                    yield {"conv_id": conv_id, "chunk": chunk, "start": start, "text": "".join(parts), "spans": spans}
                    parts, spans, start, chunk = [], [], at, chunk + 1
            if parts:
                yield {"conv_id": conv_id, "chunk": chunk, "start": start, "text": "".join(parts), "spans": spans}

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(rows(rows_of(batches)), arrow_schema, chunk_chars)

    ordered = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.mapInArrow(formatted, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: one row each, with digests of what they say.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_chars`` and ``loss_sha256`` cover what the spans mark, with
    escapes taken out; ``formatted_chars`` is the length as formatted.
    """
    ship_package(formatted.sparkSession)
    schema, arrow_schema = _schemas(formatted, DIGESTS)

    def rows(chunks: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in groupby(chunks, key=lambda r: r["conv_id"]):
            said, learnt = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for chunk in own:
                text = chunk["text"]
                formatted_chars += len(text)
                for role, turn in read_turns(text):
                    n_turns += 1
                    said.update(f"{role}\n{turn}\n".encode())
                for span in chunk["spans"]:
                    learn = unescape(text[span["start"] - chunk["start"] : span["end"] - chunk["start"]])
                    loss_chars += len(learn)
                    learnt.update(learn.encode())
            yield {
                "conv_id": conv_id,
                "n_turns": n_turns,
                "turns_sha256": said.hexdigest(),
                "loss_chars": loss_chars,
                "loss_sha256": learnt.hexdigest(),
                "formatted_chars": formatted_chars,
            }

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(rows(rows_of(batches)), arrow_schema)

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(digests, schema)
