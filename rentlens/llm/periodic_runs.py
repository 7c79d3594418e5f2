"""Words that repeat with a period, found exactly and collapsed to one period.

A run is a longest stretch of words that repeats its first ``period`` words four times
or more (and has at least six words).  The words of a batch of documents are compressed
to a run-length grammar by recompression: blocks of one symbol become a symbol, then
pairs across a two-way split of the symbols do, in turns.  Equal stretches are
compressed alike except at their ends, so how far two places agree is read off the
grammar by walking up its levels and down again.  A run of period q holds some
multiple of 3q and the place q further; these candidates are harmonically few, and
the grammar tells exactly how far each extends both ways.

Words are what white space (blank, tab to carriage return) parts; null texts have none.
Repeated rows are all judged; further columns are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_REPEATS, LEAST_WORDS = 4, 6
SLICE_BYTES = 4 << 20  # of text in one grammar
TOGETHER = 1 << 19  # candidates extended together


class Grammar:
    """The levels of a run-length grammar of one sequence that starts and ends with symbols found once.

    ``first[k]`` has, per symbol of level k, the place of its first part in level k - 1,
    and their number at the end; ``above[k]`` has, per symbol of level k, its place in level k + 1.
    """

    def __init__(self, symbols: np.ndarray | None = None):
        self.symbols, self.first, self.above, self.of_blocks = [symbols], [None], [], [False]
        if symbols is None:
            return
        fresh, turn, blocks = int(symbols.max()) + 1, 0, True
        now = symbols.astype(np.int64)
        while len(now) > 4:
            if blocks:
                begins = now[1:] != now[:-1]
            else:  # neighbours differ here: some split of the symbols parts them
                turn += 1
                left = (now * (2 * turn + 0x9E3779B1) >> 13 & 1).astype(bool)
                begins = ~(left[:-1] & ~left[1:])
            first = np.flatnonzero(np.r_[True, begins])
            ends = np.r_[first[1:], len(now)]
            wide = np.flatnonzero(ends - first > 1)
            if len(wide):
                up = now[first]
                other = (ends - first)[wide] if blocks else now[first[wide] + 1]
                named = pa.array(up[wide] << 32 | other).dictionary_encode()
                up[wide] = fresh + named.indices.to_numpy()
                fresh += len(named.dictionary)
                self.above.append(np.cumsum(np.r_[False, begins]))
                self.symbols.append(up)
                self.first.append(np.r_[first, len(now)])
                self.of_blocks.append(blocks)
                now = up
            blocks = not blocks

    def mirrored(self) -> Grammar:
        """The grammar of the sequence read backwards."""
        other = Grammar()
        other.of_blocks = self.of_blocks
        other.symbols = [np.ascontiguousarray(s[::-1]) for s in self.symbols]
        other.first = [None] + [len(below) - f[::-1] for below, f in zip(self.symbols, self.first[1:])]
        other.above = [len(up) - 1 - a[::-1] for a, up in zip(self.above, self.symbols[1:])]
        return other

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from places ``a`` on equal those from the other places ``b`` on."""
        found, begin = np.zeros(len(a), np.int64), a
        query, parted = np.arange(len(a)), []  # per level, the queries whose symbols differ there
        for level, symbols in enumerate(self.symbols):
            same = symbols[a] == symbols[b]
            parted.append([(query[~same], a[~same], b[~same])])
            query, a, b = query[same], a[same], b[same]
            if level == len(self.symbols) - 1:
                while len(query):  # at most a few symbols are left at the top
                    a, b = a + 1, b + 1
                    same = symbols[a] == symbols[b]
                    parted[-1].append((query[~same], a[~same], b[~same]))
                    query, a, b = query[same], a[same], b[same]
                break
            first, above = self.first[level + 1], self.above[level]
            up_a, up_b = above[a], above[b]
            rest_a, rest_b = first[up_a + 1] - a, first[up_b + 1] - b
            whole = (first[up_a] == a) & (first[up_b] == b)
            step = np.where(whole, 0, np.minimum(rest_a, rest_b))
            a, b = a + step, b + step
            uneven = ~whole & (rest_a != rest_b)  # one block of a symbol goes on where the other has ended
            parted[-1].append((query[uneven], a[uneven], b[uneven]))
            query, a, b = query[~uneven], above[a[~uneven]], above[b[~uneven]]
        query, a, b = (np.concatenate(x) for x in zip(*parted[-1]))
        for level in range(len(parted) - 1, 0, -1):
            first, symbols = self.first[level], self.symbols[level - 1]
            part_a, part_b = first[a], first[b]
            step = np.minimum(first[a + 1] - part_a, first[b + 1] - part_b) if self.of_blocks[level] else 1
            step = np.where(symbols[part_a] == symbols[part_b], step, 0)
            query, a, b = (np.concatenate(x) for x in zip((query, part_a + step, part_b + step), *parted[level - 1]))
        found[query] = a - begin[query]
        return found


def find_runs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, length, period) of every run; ``words`` holds the documents' word numbers in a row."""
    order = np.argsort(-counts, kind="stable")  # long periods concern long documents alone
    sizes = counts[order]
    begins = np.cumsum(sizes + 1) - sizes  # after one mark before each document
    text = np.arange(len(words) + len(counts) + 1, dtype=np.int64) + (int(words.max()) + 1 if len(words) else 0)
    own = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text[own + np.repeat(begins, sizes)] = words[own + np.repeat((np.cumsum(counts) - counts)[order], sizes)]

    at, period = [], []
    for q in range(1, int(sizes[0]) // LEAST_REPEATS + 1 if len(sizes) else 1):
        n = int(np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_REPEATS * q), side="right"))
        if n:
            end, step = begins[n - 1] + sizes[n - 1], (LEAST_REPEATS - 1) * q
            equal = np.flatnonzero(text[:end - q:step] == text[q:end:step]) * step
            at.append(equal)
            period.append(np.full(len(equal), q))
    at, period = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (at, period))
    if not len(at):
        return at, at, at, at
    grammar = Grammar(text)
    back, last, found = grammar.mirrored(), len(text) - 1, []
    for i in range(0, len(at), TOGETHER):
        a, q = at[i:i + TOGETHER], period[i:i + TOGETHER]
        end = a + q + grammar.common(a, a + q)
        start = a + 1 - back.common(last - a, last - a - q)
        good = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * q)
        found.append((start[good], end[good], q[good]))
    start, end, q = (np.concatenate(x) for x in zip(*found))
    by = np.lexsort((q, end, start))  # a stretch also repeats with multiples of its period
    start, end, q = start[by], end[by], q[by]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, q = start[new], end[new], q[new]
    doc = np.searchsorted(begins, start, side="right") - 1
    start, length = start - begins[doc], end - start
    by = np.lexsort((q, start, order[doc]))
    return order[doc][by], start[by], length[by], q[by]


def collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Per text its number of words, its runs, and its words without those that repeat a run's first period."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    offsets = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))][split.offsets.to_numpy() - split.offsets[0].as_py()]
    words = words.filter(real)
    doc, start, length, period = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), np.diff(offsets))
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, offsets[doc] + start + period, 1)
    np.add.at(covered, offsets[doc] + start + length, -1)
    keep = np.cumsum(covered)[:-1] == 0
    kept = pa.ListArray.from_arrays(np.r_[0, np.cumsum(keep)][offsets].astype(np.int32), words.filter(pa.array(keep)))
    runs = pa.ListArray.from_arrays(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32), pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"]))
    return pa.array(np.diff(offsets), pa.int64()), runs, pc.binary_join(kept, " ")


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per text of ``docs`` (doc_id, text): n_words, its runs by start and period, and the ``collapsed`` text."""

    def rows(batches):
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            at = 0
            while at < len(batch):
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, side="right")))
                part = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays([part.column(0), *collapse(part.column(1))], ["doc_id", "n_words", "runs", "collapsed"])
                at = end

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
