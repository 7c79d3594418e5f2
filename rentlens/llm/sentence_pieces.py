"""SentencePiece encoding and decoding of whole texts, all words of a batch at once.

For BPE models with byte fallback and without user-defined or unused pieces.  A text is
normalized by the model's rules and cut wherever no piece holds the two neighbouring
bytes; what lies between two cuts never merges with the rest.  The distinct words of a
batch are encoded together: their symbols lie in one flat array, and each round merges
the pair of best rank of every word, leftmost first, until no pair is left
(:mod:`rentlens.llm.pair_merging`).

Null and empty texts have no ids.  Repeated rows are all encoded; further columns are
left out.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rentlens.llm.pair_merging import PairMerger, joined_bytes

SPACE = "▁"  # stands for a space inside pieces
SLICE_BYTES = 4 << 20  # of text whose words are encoded together
DECODED_ROWS = 1000


def model_file(name: str = "piece_bpe_32k.model", folder: str | None = None) -> str:
    """Path of a model file; the folder defaults to ``$TOKENIZER_DIR`` of the process that asks."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceModel:
    """A model's pieces as arrays: ids below ``size`` are pieces, those above it other characters."""

    def __init__(self, path: str):
        self.processor = sp = SentencePieceProcessor(model_file=path)
        self.size = sp.vocab_size()
        names = [sp.id_to_piece(i) for i in range(self.size)]
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(self.size)]
        if not all(sp.is_byte(int(i)) for i in self.byte_ids) or any(map(sp.is_unused, range(self.size))):
            raise ValueError("only models with byte fallback and without unused pieces are supported")
        self.pieces = {name.replace(SPACE, " "): i for i, name in enumerate(names) if not special[i]}
        self.char_ids = np.arange(0x110000, dtype=np.int32) + self.size
        self.touching = np.zeros(1 << 16, bool)  # pairs of bytes that stand side by side in a piece
        pairs = []
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
            data = np.frombuffer(piece.encode(), np.uint8).astype(np.int64)
            self.touching[data[:-1] << 8 | data[1:]] = True
            for cut in range(1, len(piece)):
                left, right = self._part(piece[:cut]), self._part(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left, right, i))
        # Equal scores share a rank, so that the leftmost of them comes first.
        scores = np.array([-sp.get_score(i) for i in range(self.size)])
        self.merger = PairMerger(*np.array(pairs, np.int64).T, np.unique(scores, return_inverse=True)[1])

        texts = [b"" if sp.is_control(i) else b" \xe2\x81\x87 " if sp.is_unknown(i) else name.replace(SPACE, " ").encode()
                 for i, name in enumerate(names)]
        for b, i in enumerate(self.byte_ids):
            texts[i] = bytes([b])
        self.texts = pa.array(texts, pa.binary())
        self.starts_with_space = np.array([t[:1] == b" " and not (sp.is_byte(i) or sp.is_unknown(i)) for i, t in enumerate(texts)])
        self.silent = np.array([not t for t in texts])

    def _part(self, text: str) -> int | None:
        return self.pieces.get(text, self.size + ord(text) if len(text) == 1 else None)

    def _spell(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece as the ids of their bytes."""
        other = np.flatnonzero(symbols >= self.size)
        if not len(other):
            return symbols, counts
        spelled = [self.byte_ids[list(chr(c - self.size).encode())] for c in symbols[other].tolist()]
        widths = np.ones(len(symbols), np.int64)
        widths[other] = [len(s) for s in spelled]
        ids = np.repeat(symbols, widths)
        ids[np.repeat(np.isin(np.arange(len(symbols)), other, assume_unique=True), widths)] = np.concatenate(spelled)
        ends = np.r_[0, np.cumsum(widths)][np.r_[0, np.cumsum(counts)]]
        return ids, np.diff(ends)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct normalized ``words`` in a row, and their number per word."""
        data = joined_bytes(words)
        chars = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        starts = np.r_[0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)]
        ends = np.r_[0, np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False))]
        return self._spell(*self.merger.merge(self.char_ids[chars], np.diff(starts[ends])))

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of ``texts``, some texts at a time."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, side="right")))
            plain = [self.processor.normalize(t or "").replace(SPACE, " ").encode() for t in texts.slice(at, end - at).to_pylist()]
            lengths = np.fromiter(map(len, plain), np.int64, len(plain))
            data = b"".join(plain)
            at = end
            raw = np.frombuffer(data, np.uint8)
            cut = ((raw[1:] & 0xC0) != 0x80) & ~self.touching[raw[:-1].astype(np.uint16) << 8 | raw[1:]]
            border = np.zeros(len(raw) + 1, bool)
            border[1:-1] = cut
            bounds = np.r_[0, np.cumsum(lengths)]
            border[bounds] = True
            edges = np.flatnonzero(border)
            if not len(raw):
                yield pa.ListArray.from_arrays(np.zeros(len(plain) + 1, np.int32), pa.array([], pa.int32()))
                continue
            words = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
            coded = words.dictionary_encode()
            ids, counts = self.encode_words(coded.dictionary)
            of_word = coded.indices.to_numpy()
            n = counts[of_word]
            after = np.cumsum(n)
            shift = (np.cumsum(counts) - counts)[of_word] - (after - n)
            flat = ids[np.arange(after[-1]) + np.repeat(shift, n)]
            offsets = np.r_[0, after][np.searchsorted(edges, bounds)]
            yield pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(flat, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that ``ids`` spell; the space that encoding puts first is taken off again."""
        flat, offsets = ids.flatten(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
        flat = flat.to_numpy()
        if self.silent[flat].any():  # control ids say nothing, also before the first piece
            heard = ~self.silent[flat]
            flat, offsets = flat[heard], np.r_[0, np.cumsum(heard)][offsets]
        spelled = self.texts.take(pa.array(flat))
        ends = np.r_[0, np.cumsum(pc.binary_length(spelled).to_numpy(zero_copy_only=False), dtype=np.int64)][offsets]
        begins, has_ids = ends[:-1].copy(), offsets[1:] > offsets[:-1]
        begins[has_ids] += self.starts_with_space[flat[offsets[:-1][has_ids]]]
        data = joined_bytes(spelled)
        out = []
        for i, (a, b) in enumerate(zip(begins.tolist(), ends[1:].tolist())):
            try:
                out.append(data[a:b].decode())
            except UnicodeDecodeError:  # no text has these ids
                out.append(self.processor.decode(ids[i].as_py()))
        return pa.array(out, pa.string())


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """The model of this Python worker for the file ``path``."""
    return PieceModel(path)


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids) of every text of ``docs`` (doc_id, text), without begin or end ids."""

    def rows(batches):
        pieces = piece_model(model or model_file())
        for batch in batches:
            at = 0
            for ids in pieces.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ids)), ids], ["doc_id", "ids"])
                at += len(ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, model: str | None = None) -> DataFrame:
    """``tokens`` (doc_id, ids) with ``text``, what the ids spell; null ids spell nothing."""

    def rows(batches):
        pieces = piece_model(model or model_file())
        for batch in batches:
            for at in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, pieces.decode(part.column(1))], ["doc_id", "ids", "text"])

    given = tokens.select(F.col("doc_id").cast("long"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return given.mapInArrow(rows, "doc_id long, ids array<int>, text string")
