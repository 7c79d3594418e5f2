"""Write conversations as marked-up training text, and read them back.

A turn is ``### role``, a line end, its text, and ``</turn>`` with a line end.
Inside roles and texts the backslash, ``###``, ``</turn>`` and, in roles, line ends
are escaped, so no text can imitate a mark.  Batches of turns are assembled column
by column: numpy computes each segment's length and place, and scatters headers
and contents into one buffer that Arrow takes as it is.

Turns are ordered by turn (null first), then role and text, so repeated rows stay
and ties have one order.  Null texts and roles count as empty.  An empty table
gives no rows.  A conversation of any length is written in chunks, so memory is
bounded by an Arrow batch.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, END = b"### ", b"</turn>\n"
ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\t"}
ORIGINAL = {v: k for k, v in ESCAPES.items()} | {"\\n": "\n"}
CHUNK_BYTES = 4 << 20
CHUNK_SCHEMA = "conv_id long, formatted string, loss_starts array<int>, loss_lengths array<int>"


def escape(values: pa.Array) -> pa.Array:
    for plain, escaped in ESCAPES.items():
        values = pc.replace_substring(values, plain, escaped)
    return values


def unescape(text: str) -> str:
    return re.sub(r"\\[\\htn]", lambda m: ORIGINAL[m[0]], text) if "\\" in text else text


def _segments(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the lengths of its values."""
    values = pa.concat_arrays([values.cast(pa.large_string())])
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, np.diff(offsets)


def assemble(conv_ids: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row per run of equal ``conv_ids``: its formatted turns and the byte spans that count for the loss."""
    n = len(conv_ids)
    roles, texts = escape(roles.fill_null("")), escape(texts.fill_null(""))
    learned = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
    roles = pc.replace_substring(roles, "\n", "\\n")
    fixed = [np.frombuffer(x, np.uint8) for x in (OPEN, b"\n", END)]
    role_bytes, role_sizes = _segments(roles)
    text_bytes, text_sizes = _segments(texts)
    columns = [(np.tile(fixed[0], n), np.full(n, len(fixed[0]))), (role_bytes, role_sizes),
               (np.tile(fixed[1], n), np.full(n, 1)), (text_bytes, text_sizes), (np.tile(fixed[2], n), np.full(n, len(fixed[2])))]
    sizes = np.stack([s for _, s in columns], axis=1)
    starts = (np.cumsum(sizes) - sizes.ravel()).reshape(sizes.shape)
    buffer = np.empty(int(sizes.sum()), np.uint8)
    for i, (data, size) in enumerate(columns):
        buffer[np.arange(len(data)) + np.repeat(starts[:, i] - (np.cumsum(size) - size), size)] = data
    ids = conv_ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
    firsts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    offsets = np.r_[starts[firsts, 0], len(buffer)]
    run = np.repeat(np.arange(len(firsts)), np.diff(np.r_[firsts, n]))
    lists = np.r_[0, np.cumsum(np.bincount(run[learned], minlength=len(firsts)))]
    spans = [(starts[:, 3] - offsets[run])[learned], text_sizes[learned]]
    return pa.RecordBatch.from_arrays(
        [conv_ids.take(pa.array(firsts)),
         pa.StringArray.from_buffers(len(firsts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(buffer))]
        + [pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(s, pa.int32())) for s in spans],
        ["conv_id", "formatted", "loss_starts", "loss_lengths"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Chunks (conv_id, formatted, loss_starts, loss_lengths) of (conv_id, turn, role, text).

    The chunks of a conversation follow each other in one partition.  Loss spans
    are bytes of the assistant's texts, escaped, within the chunk.
    """

    def rows(batches):
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy())
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK_BYTES, side="right")))
                yield assemble(*(batch.column(i).slice(at, end - at) for i in range(3)))
                at = end

    return (turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(rows, CHUNK_SCHEMA))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted chunk."""
    turns = (part.removeprefix("### ").split("\n", 1) for part in formatted.split("</turn>\n")[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


class _Digest:
    """Running figures of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, starts: list[int], lengths: list[int]) -> None:
        self.chars += len(formatted)
        for role, text in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        data = formatted.encode()
        for start, length in zip(starts, lengths):
            text = unescape(data[start:start + length].decode())
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self):
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


def read_back(chunks: DataFrame) -> DataFrame:
    """Per conversation, from the chunks in the order they were written: turn and loss digests."""
    fields = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def rows(batches):
        now = None
        for batch in batches:
            done = []
            for conv_id, *chunk in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Digest(conv_id)
                now.add(*chunk)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], fields)
        if now:
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], pa.int64() if v is None else None) for v in now.row()], fields)

    return chunks.mapInArrow(rows, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                   "loss_sha256 string, formatted_chars long")
