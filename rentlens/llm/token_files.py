"""Token ids of a corpus as compressed files, in document order.

Documents are range-sorted by id; each task tokenizes its range and writes rows
of a few million ids: the documents' ids and lengths beside one payload of
:mod:`rentlens.llm.id_coder`.  Nothing but per-range totals leaves the tasks.
Null texts count as empty; every document ends with ``end_id``, so none is
without ids.  An empty table gives no rows.  Repeated rows are all written.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm import id_coder
from rentlens.llm.tokens import tokenizer_file, word_ids

ROW_IDS = 4_000_000
FILE_SCHEMA = ("part int, row long, part_start long, doc_ids array<long>, lengths array<long>, n_ids long, "
               "before long, after long, payload binary")
READ_SCHEMA = "part int, doc_id long, part_start long, n_tokens long, ids_crc32 long"
CRC32 = 0xEDB88320  # the checksum's polynomial, lowest power in the highest bit


def _times(a: int, b: int) -> int:
    """Product of two polynomials modulo that of the checksum."""
    out = 0
    for bit in range(31, -1, -1):
        if a >> bit & 1:
            out ^= b
        b = b >> 1 ^ (CRC32 if b & 1 else 0)
    return out


def crc_ahead(crc: int, n_bytes: int) -> int:
    """What a piece with checksum ``crc`` adds, by exclusive or, to that of a text with ``n_bytes`` more after it."""
    power = 1 << 23  # x to the 8th: one byte
    while n_bytes:
        if n_bytes & 1:
            crc = _times(power, crc)
        power, n_bytes = _times(power, power), n_bytes >> 1
    return crc


def write_token_files(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Write the ids of ``docs`` (doc_id, text) to the new Parquet folder ``path``.

    Documents longer than a row's ids are written in several rows.  ``before`` counts
    the ids that a row's first document has in earlier rows, ``after`` those that its
    last document has in later ones.
    """

    def rows(batches):
        table, part = word_ids(tokenizer or tokenizer_file()), TaskContext.get().partitionId()
        held, held_ids, start, row = [], 0, 0, 0
        before = after = 0

        def flush():
            nonlocal held, held_ids, start, row, before
            ids = np.concatenate([x[1] for x in held])
            out = {"part": [part], "row": [row], "part_start": [start], "doc_ids": [[x[0] for x in held]],
                   "lengths": [[len(x[1]) for x in held]], "n_ids": [len(ids)], "before": [before],
                   "after": [after], "payload": [id_coder.encode(ids)]}
            before = (before if len(held) == 1 else 0) + len(held[-1][1]) if after else 0
            held, held_ids, start, row = [], 0, start + len(ids), row + 1
            return pa.RecordBatch.from_pydict(out, schema=schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), table.ids(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id))
                for i in range(0, len(ids), ROW_IDS):
                    held.append((doc_id, ids[i:i + ROW_IDS]))
                    held_ids += len(held[-1][1])
                    after = max(len(ids) - i - ROW_IDS, 0)
                    if held_ids >= ROW_IDS:
                        yield flush()
        if held:
            yield flush()

    schema = pa.schema([("part", pa.int32()), ("row", pa.int64()), ("part_start", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("n_ids", pa.int64()), ("before", pa.int64()), ("after", pa.int64()), ("payload", pa.binary())])
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(rows, FILE_SCHEMA).write.mode("errorifexists").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read back: doc_id, start (ids before it), n_tokens and ids_crc32."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, at = id_coder.decode(row["payload"]).astype("<u4"), 0
                out = []
                for doc_id, n in zip(row["doc_ids"], row["lengths"]):
                    start = row["part_start"] + at - (0 if at else row["before"])
                    out.append((row["part"], doc_id, start, n, zlib.crc32(ids[at:at + n].tobytes())))
                    at += n
                out[-1] = (*out[-1][:4], crc_ahead(out[-1][4], 4 * row["after"]))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([x[0] for x in out], pa.int32()), "doc_id": pa.array([x[1] for x in out], pa.int64()),
                    "part_start": pa.array([x[2] for x in out], pa.int64()),
                    "n_tokens": pa.array([x[3] for x in out], pa.int64()),
                    "ids_crc32": pa.array([x[4] for x in out], pa.int64())})

    # One row per range: their number is that of the write's tasks, whatever the corpus holds.
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    # The pieces of a long document start at one place and may be read by several tasks.
    whole = files.mapInArrow(documents, READ_SCHEMA).groupBy("part", "doc_id", "part_start").agg(
        F.sum("n_tokens").alias("n_tokens"), F.bit_xor("ids_crc32").alias("ids_crc32"))
    return (whole.join(F.broadcast(before), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"))
