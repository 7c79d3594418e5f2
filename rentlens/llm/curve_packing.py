"""Pack documents into training sequences along a space-filling curve.

A document's token ids are hashed into a vector, projected to three dimensions
and ranked on a Hilbert curve, so documents of like wording lie near each other.
Documents are range-sorted by that rank and their ids laid end to end, cut every
``length`` ids.  What is left at the end of a range is cut into sequences of
powers of two, which need no padding, so no sequence is padded at all.

Null texts count as empty; each document ends with ``end_id``.  Equal texts share
a curve key; the document id orders them.  Repeated rows are all packed; an
empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.tokens import tokenizer_file, word_ids
from rentlens.session import new_work_dir
from rentlens.sources.tables import materialize

DIMENSIONS, BITS = 3, 10
BATCH_ROWS = 400
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
                "ids binary")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Rank on the Hilbert curve of each row of ``points`` (unsigned integers below 2**bits)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of each level
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def place(ids: np.ndarray) -> np.ndarray:
    """Grid point of a document: signed sums of its hashed ids, over the norm of their counts.

    Equal wording has one point at any length.
    """
    different, counts = np.unique(ids, return_counts=True)
    hashed = different.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    sums = np.array([counts[(hashed >> np.uint64(40 + i) & np.uint64(1)).astype(bool)].sum() for i in range(DIMENSIONS)])
    spread = (2 * sums - len(ids)) / max(np.sqrt(np.square(counts).sum()), 1)
    return np.clip((spread / 16 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)


def tokenize(docs: DataFrame, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, key, ids): the curve key and the ids, as unsigned 32-bit bytes."""

    def rows(batches):
        table, end = word_ids(tokenizer or tokenizer_file()), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            coded = table.ids(batch.column(1))
            for i in range(0, len(batch), BATCH_ROWS):
                ids = list(islice(coded, BATCH_ROWS))
                keys = hilbert_keys(np.array([place(x) for x in ids]).reshape(-1, DIMENSIONS))
                data = pa.array([x.tobytes() + end for x in ids], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, BATCH_ROWS), pa.array(keys, pa.int64()), data], ["doc_id", "key", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, key long, ids binary")


def cuts(n: int, length: int) -> list[int]:
    """Sequence lengths for the last ``n`` ids of a range: powers of two, largest first."""
    return [1 << b for b in range(length.bit_length(), -1, -1) if n >> b & 1]


def pack(docs: DataFrame, end_id: int, length: int = 2048, tokenizer: str | None = None,
         with_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence, with its ids unless ``with_ids`` is false.

    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's.  The tokenized documents are written to the session's shared
    folder once, so the range sort never tokenizes again.
    """
    tokens = materialize(tokenize(docs, end_id, tokenizer), new_work_dir(docs.sparkSession, "curve-tokens"))

    schema = PIECE_SCHEMA if with_ids else PIECE_SCHEMA.removesuffix(", ids binary")

    def rows(batches):
        sequence = TaskContext.get().partitionId() << 40
        waiting, n_waiting = [], 0  # (doc_id, start, ids, doc_tokens) of the open sequence

        def close(size):
            """Pieces of one sequence of ``size`` ids from the front of those waiting."""
            nonlocal sequence, waiting, n_waiting
            out, offset = [], 0
            while offset < size:
                doc_id, start, ids, total = waiting.pop(0)
                if len(ids) > size - offset:
                    waiting.insert(0, (doc_id, start + size - offset, ids[size - offset:], total))
                    ids = ids[:size - offset]
                data = ids.tobytes()
                out.append((doc_id, start, len(ids), zlib.crc32(data), total, sequence, offset, data))
                offset += len(ids)
            sequence, n_waiting = sequence + 1, n_waiting - size
            return out

        def as_batch(out):
            columns = [pa.array(c, pa.int64()) for c in list(zip(*out))[:7]]
            if with_ids:
                columns.append(pa.array([x[7] for x in out], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

        for batch in batches:
            out = []
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                ids, at = np.frombuffer(data, "<u4"), 0
                while at < len(ids):  # never more than one sequence waits
                    part = ids[at:at + length - n_waiting]
                    waiting.append((doc_id, at, part, len(ids)))
                    at, n_waiting = at + len(part), n_waiting + len(part)
                    if n_waiting == length:
                        out += close(length)
            if out:
                yield as_batch(out)
        if n_waiting:
            yield as_batch([piece for size in cuts(n_waiting, length) for piece in close(size)])

    return (tokens.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
            .mapInArrow(rows, schema))
