"""Byte-pair merges of many words at once, in flat numpy arrays.

Every round merges the pair of best rank of each word, leftmost first, until no pair of
any word is left.  This gives the same symbols as merging each word by a queue.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa

LONG_WORD = 400  # symbols from which a word is merged on its own
NEVER = np.int32(2**31 - 1)
SLOTS = 1 << 20  # of the pair table


def joined_bytes(values: pa.Array) -> bytes:
    """All of a binary or string array's values in a row."""
    if not len(values):
        return b""
    start, end = (np.frombuffer(values.buffers()[1], "<i4")[values.offset + i] for i in (0, len(values)))
    return values.buffers()[2][int(start):int(end)].to_pybytes() if end > start else b""


class PairMerger:
    """``merged[i]`` is what the symbols ``left[i]`` and ``right[i]`` become.

    ``rank`` orders the symbols below ``size``; larger numbers are symbols that are in no
    pair or only in given ones.  Pairs of equal rank merge from the left.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, rank: np.ndarray):
        self.rank, self.size = rank.astype(np.int32), len(rank)
        ties = np.bincount(self.rank[np.unique(merged)], minlength=self.size + 1) > 1
        self.urgent = ties[self.rank]  # symbols that may merge again before others of their rank
        for part in (left, right):
            known = part < self.size
            self.urgent[part[known][self.rank[merged[known]] <= self.rank[part[known]]]] = True
        self._fill(self._keys(left, right), merged.astype(np.int32))

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)

    def _fill(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """Put each pair into the first free slot from its own on."""
        self.slot_keys, self.slot_ids = np.full(SLOTS, -1, np.int64), np.full(SLOTS, NEVER)
        at, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.slot_keys[at] < 0
            first = np.zeros(len(keys), bool)
            first[np.unique(np.where(free, at, -1), return_index=True)[1]] = True
            put = first & free
            self.slot_keys[at[put]], self.slot_ids[at[put]] = keys[put], merged[put]
            keys, merged, at = keys[~put], merged[~put], (at[~put] + 1) % SLOTS
            self.probes += 1

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pieces that pairs of symbols form, or ``NEVER``."""
        keys = self._keys(left, right)
        at = self._slot(keys)
        found = self.slot_keys[at]
        ids = np.where(found == keys, self.slot_ids[at], NEVER)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) % SLOTS
            found = self.slot_keys[at[open_]]
            hit = found == keys[open_]
            ids[open_[hit]] = self.slot_ids[at[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return ids

    def _merge_word(self, symbols: np.ndarray) -> np.ndarray:
        """One long word, its pairs kept in a heap by rank and place."""
        symbols, ids = symbols.tolist(), self.pairs(symbols[:-1], symbols[1:]).tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        rank, last = self.rank.tolist(), len(symbols)
        heap = [(rank[m], i, i + 1, symbols[i], symbols[i + 1], m) for i, m in enumerate(ids) if m != NEVER]
        heapq.heapify(heap)
        while heap:
            _, i, j, left, right, merged = heapq.heappop(heap)
            if symbols[i] != left or after[i] != j or symbols[j] != right:
                continue  # one of the two has merged since
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[j] < last:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < last:
                    piece = self.pair(symbols[a], symbols[b])
                    if piece is not None:
                        heapq.heappush(heap, (rank[piece], a, b, symbols[a], symbols[b], piece))
        return np.array([s for s in symbols if s >= 0], np.int32)

    def pair(self, left: int, right: int) -> int | None:
        found = int(self.pairs(np.array([left]), np.array([right]))[0])
        return None if found == NEVER else found

    def merge(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and their number per word once no pair of a word merges any more."""
        done, word = np.full(len(symbols), -1, np.int32), np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        place = np.arange(len(symbols), dtype=np.int32)
        ends = np.cumsum(counts)
        for long in np.flatnonzero(counts > LONG_WORD):
            own = slice(ends[long] - counts[long], ends[long])
            merged = self._merge_word(symbols[own])
            done[own.start:own.start + len(merged)] = merged
        short = (counts <= LONG_WORD)[word]
        now, of, place = symbols[short], word[short], place[short]
        piece = np.full(len(now), NEVER)
        inside = np.flatnonzero(of[1:] == of[:-1])
        piece[inside] = self.pairs(now[inside], now[inside + 1])
        rank_of = np.append(self.rank, NEVER)
        while len(now):
            rank = rank_of[np.minimum(piece, self.size)]
            starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.r_[starts, len(now)])
            if (best == NEVER).any():  # these words are done
                over = np.repeat(best == NEVER, sizes)
                done[place[over]] = now[over]
                now, of, place, piece, rank = now[~over], of[~over], place[~over], piece[~over], rank[~over]
                best, sizes = best[best != NEVER], sizes[best != NEVER]
                if not len(now):
                    break
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            first = np.r_[True, of[at[1:]] != of[at[:-1]]]
            # Of pairs that overlap, every second one from the left.
            alone = np.r_[True, at[1:] != at[:-1] + 1]
            run = np.maximum.accumulate(np.where(alone, np.arange(len(at)), 0))
            at = at[first | (((np.arange(len(at)) - run) % 2 == 0) & ~self.urgent[piece[at]])]
            now[at] = piece[at]
            keep = np.ones(len(now), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))  # places once the right symbols are gone
            now, of, place, piece = now[keep], of[keep], place[keep], piece[keep]
            changed = np.concatenate([at, at[at > 0] - 1])
            piece[changed] = NEVER
            changed = changed[changed + 1 < len(now)]
            changed = changed[of[changed] == of[changed + 1]]
            piece[changed] = self.pairs(now[changed], now[changed + 1])
        left = done >= 0
        return done[left], np.bincount(word[left], minlength=len(counts))
