r"""Rebuild conversations from their event log and format them for training.

The log of a chat service holds, for each message, a ``start`` with its role, the streamed
``delta`` pieces of its text, an ``edit`` that replaces the text, and a ``regenerate`` that
drops it so that later pieces begin anew.  Events are grouped by conversation and message, sorted by
sequence number, and folded into final messages, one at a time.

A message is written as ``### role: text</turn>`` and a line break.  A backslash goes before every
backslash and control string inside roles and texts, so reading takes the marks for marks and gives the
texts back unchanged.  The result has a row for each message, which keeps very long
conversations in small pieces; the rows of a conversation in order of ``turn`` and ``message`` are its training text.

Edge cases: null texts and roles are empty.  An event delivered twice (same message and number)
counts once.  Events without a conversation id form one conversation.  Turns that share a number
are ordered by message name.  A message without events does not exist.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = ["conv_id", "turn", "message", "seq", "kind", "role", "text"]
# What names a message, and orders the messages of a conversation.
MESSAGE = EVENT_COLUMNS[:3]
TURN, END = "### ", "</turn>"
_CONTROL = re.compile(r"\\|###|</turn>")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_RENDERED = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\])*?)</turn>\n", re.DOTALL)
# Messages handed on together.
GROUP = 500


def escape(text: str) -> str:
    """``text`` with a backslash before each backslash and control string."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int]:
    """One message as training text, and where its text begins."""
    head = f"{TURN}{escape(role).replace(':', chr(92) + ':')}: "
    return f"{head}{escape(text)}{END}\n", len(head)


def fold(events: Iterable[dict]) -> tuple[str, str]:
    """Final role and text of a message from its events in order."""
    role, pieces, last = "", [], None
    for e in events:
        if e["seq"] is not None and e["seq"] == last:
            continue
        last = e["seq"]
        if e["role"] is not None:
            role = e["role"]
        if e["kind"] in ("edit", "regenerate"):
            pieces = []
        if e["kind"] in ("delta", "edit"):
            pieces.append(e["text"] or "")
    return role, "".join(pieces)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _pack(rows: Iterable[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    group: list[tuple] = []
    for row in rows:
        group.append(row)
        if len(group) >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*group), schema)], schema=schema)
            group = []
    if group:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*group), schema)], schema=schema)


def format_log(events: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """The training text of every conversation in ``events`` (``EVENT_COLUMNS``), a row for each message.

    Columns: ``conv_id``, ``turn``, ``message``, ``text``, and the part of it to learn from, ``loss_start``
    and ``loss_length`` in characters (length zero for roles other than ``learn_role``).
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("turn", pa.int64()), ("message", pa.string()), ("text", pa.string()), ("loss_start", pa.int64()), ("loss_length", pa.int64())]
    )

    def messages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, log in groupby(_rows(batches), key=lambda e: (e["conv_id"], e["turn"], e["message"])):
            role, text = fold(log)
            out, start = render(role, text)
            learnt = len(out) - start - len(END) - 1 if role == learn_role else 0
            yield *key, out, start, learnt

    # A conversation may be very long, so its messages are spread over the tasks.
    log = events.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *EVENT_COLUMNS[2:])
    log = log.repartition(*MESSAGE).sortWithinPartitions(*MESSAGE, "seq")
    return log.mapInArrow(lambda it: _pack(messages(it), schema, GROUP), "conv_id long, turn long, message string, text string, loss_start long, loss_length long")


def read_messages(formatted: DataFrame) -> DataFrame:
    """What each row of ``format_log`` says when read: ``turns``, ``said`` (role, line break, text, line break of each), ``learnt`` and ``chars``."""
    schema = pa.schema(
        [("conv_id", pa.int64()), ("turn", pa.int64()), ("message", pa.string()), ("turns", pa.int64()), ("said", pa.string()), ("learnt", pa.string()), ("chars", pa.int64())]
    )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for row in _rows(batches):
            turns = [f"{unescape(role)}\n{unescape(text)}\n" for role, text in _RENDERED.findall(row["text"])]
            learnt = unescape(row["text"][row["loss_start"] : row["loss_start"] + row["loss_length"]])
            yield row["conv_id"], row["turn"], row["message"], len(turns), "".join(turns), learnt, len(row["text"])

    return formatted.mapInArrow(lambda it: _pack(read(it), schema, GROUP), "conv_id long, turn long, message string, turns long, said string, learnt string, chars long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Check ``format_log`` rows by reading them: per conversation its turns, the text to learn from and their digests.

    ``turns_sha256`` is over role, line break, text, line break of every turn, ``loss_sha256`` over the
    text to learn from; ``loss_chars`` and ``formatted_chars`` count characters.  A digest needs its input in
    order, so one task passes over the read messages of a conversation, a few at a time.
    """
    columns = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in columns.split(", ")])

    def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, rest in groupby(_rows(batches), key=lambda m: m["conv_id"]):
            turns, learnt = hashlib.sha256(), hashlib.sha256()
            count = learnt_chars = chars = 0
            for m in rest:
                turns.update(m["said"].encode())
                learnt.update(m["learnt"].encode())
                count += m["turns"]
                learnt_chars += len(m["learnt"])
                chars += m["chars"]
            yield conv, count, turns.hexdigest(), learnt_chars, learnt.hexdigest(), chars

    ordered = read_messages(formatted).repartition("conv_id").sortWithinPartitions(*MESSAGE)
    return ordered.mapInArrow(lambda it: _pack(conversations(it), schema, GROUP), columns)
