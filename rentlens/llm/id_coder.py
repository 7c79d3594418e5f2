"""An adaptive range coder for token ids, run over many blocks at once.

How often each id occurs is counted once and stored beside the blocks (order 0).  A
block is coded alone: its model starts afresh and its checksum is its own, so a damaged
block never harms another.  Each id is predicted by the one that last followed the
previous two (order 2) and by the one that last followed the previous one (order 1);
failing both, it is coded by its frequency.  Two adaptive counts of which prediction
came true are mixed, one over the whole block and one for the present state of the
predictions, and their sum drives the arithmetic coding.  numpy advances all blocks of a
payload by one id per step.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
SLOTS = 512  # remembered contexts per block and order
NONE = np.int32(-1)
SHARE_BITS = np.uint64(18)  # an id's share of 2**18, its frequency
MOST_IDS = 1 << 17  # different ids in one table; payloads with more have several
DENSE = 1 << 24  # ids below this are counted by place
# The interval has 48 bits; a 16-bit word leaves it when less than 32 remain.
MOST, LEAST, WORD = np.uint64((1 << 48) - 1), np.uint64(1 << 32), np.uint64(16)
PART = np.dtype([("n_ids", "<u4"), ("table_bytes", "<u4"), ("table_crc32", "<u4"), ("body_bytes", "<u4")])
HEAD = np.dtype([("n_words", "<u4"), ("crc32", "<u4")])


class _Shares:
    """The different ids of a payload and the share of each; ids are coded as their places here."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids, self.shares = ids, shares.astype(np.uint64)
        self.starts = np.cumsum(self.shares) - self.shares

    @staticmethod
    def of(known: np.ndarray, counts: np.ndarray) -> _Shares:
        room = (1 << int(SHARE_BITS)) - len(known)
        return _Shares(known, 1 + counts.astype(np.int64) * room // int(counts.sum()))

    def to_bytes(self) -> bytes:
        steps = np.diff(self.ids.astype(np.int64), prepend=0)
        return zlib.compress(np.r_[steps, self.shares.astype(np.int64)].astype("<u4").tobytes())

    @staticmethod
    def from_bytes(data: bytes) -> _Shares:
        steps, shares = np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1)
        return _Shares(np.cumsum(steps, dtype=np.int64).astype(np.uint32), shares)


class _Model:
    """The predictions and counts of ``n`` blocks."""

    def __init__(self, n: int):
        self.blocks = n
        self.after_two, self.after_one = np.full(n * SLOTS, NONE), np.full(n * SLOTS, NONE)
        self.own = np.ones(12 * n, np.int32)  # by event, state and block
        self.all = np.ones(3 * n, np.int32)  # by event and block
        self.one, self.two = np.zeros(n, np.int64), np.zeros(n, np.int64)
        self.keep(n)

    def keep(self, n: int) -> None:
        """Go on with the first ``n`` blocks alone."""
        self.n, self.rows, self.one, self.two = n, np.arange(n), self.one[:n], self.two[:n]
        self.base = self.rows * SLOTS

    def predict(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """What orders 2 and 1 predict, and the counts of order 2, order 1 and neither."""
        self.at_two = self.base + ((self.two * 5 ^ self.one * 73) & (SLOTS - 1))
        self.at_one = self.base + (self.one & (SLOTS - 1))
        by_two, by_one = self.after_two.take(self.at_two), self.after_one.take(self.at_one)
        self.state = self.rows + ((by_two != NONE) + 2 * (by_one != by_two)) * self.blocks
        counts = []
        for event in range(3):
            count = self.own[4 * event * self.blocks:].take(self.state)
            count *= 3
            count += self.all[event * self.blocks:][:self.n]
            counts.append(count)
        return by_two, by_one, counts

    def learn(self, event: np.ndarray, places: np.ndarray) -> None:
        block = event * self.blocks
        self.own[self.state + 4 * block] += 1
        self.all[self.rows + block] += 1
        self.after_two[self.at_two] = places
        self.after_one[self.at_one] = places
        self.two, self.one = self.one, places


def _chosen(counts: list[np.ndarray], missed_two: np.ndarray, missed_both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counts below each block's event and that of the event."""
    two, one, rest = counts
    return ((two * missed_two + one * missed_both).astype(np.uint64),
            (two + (one - two) * missed_two + (rest - one) * missed_both).astype(np.uint64))


def _lengths(n_ids: int) -> np.ndarray:
    """Ids per block: whole blocks and a last shorter one."""
    full, rest = divmod(n_ids, BLOCK_IDS)
    return np.array([BLOCK_IDS] * full + [rest] * (rest > 0), np.int64)


def _encode_blocks(places: np.ndarray, table: _Shares) -> bytes:
    lengths = _lengths(len(places))
    n = len(lengths)
    columns = np.zeros(n * BLOCK_IDS, np.int64)
    columns[:len(places)] = places
    columns = np.ascontiguousarray(columns.reshape(n, BLOCK_IDS).T)
    out = np.zeros((n, 2 * BLOCK_IDS + 4), np.uint32)
    size = np.zeros(n, np.int64)
    low, width = np.zeros(n, np.uint64), np.full(n, 1 << 48, np.uint64)
    model = _Model(n)

    def emit(at: np.ndarray) -> None:
        out[at, size[at]] = low[at] >> np.uint64(32)
        size[at] += 1
        low[at] = (low[at] & np.uint64(0xFFFFFFFF)) << WORD

    for step in range(int(lengths[0])):
        if model.n == n > 1 and step == lengths[-1]:
            model.keep(n - 1)  # the last block has ended
        live = model.n
        now = columns[step, :live]
        by_two, by_one, counts = model.predict()
        missed_two = by_two != now
        missed_both = missed_two & (by_one != now)
        below, count = _chosen(counts, missed_two, missed_both)
        part = (width[:live] / sum(counts)).astype(np.uint64)
        wide, start = part * count, part * below
        rest = np.flatnonzero(missed_both)
        unit = wide[rest] >> SHARE_BITS
        place = now[rest]
        start[rest] += unit * table.starts.take(place)
        wide[rest] = unit * table.shares.take(place)
        low[:live] += start
        width[:live] = wide
        for row in np.flatnonzero(low[:live] > MOST):  # carry into the words already written
            low[row] &= MOST
            at = size[row] - 1
            while out[row, at] == 0xFFFF:
                out[row, at] = 0
                at -= 1
            out[row, at] += 1
        model.learn(missed_two.astype(np.int64) + missed_both, now)
        while len(at := np.flatnonzero(width[:live] < LEAST)):
            emit(at)
            width[at] <<= WORD
    for _ in range(3):
        emit(np.arange(n))
    words = [out[i, :size[i]].astype("<u2").tobytes() for i in range(n)]
    heads = np.zeros(n, HEAD)
    heads["n_words"], heads["crc32"] = size, [zlib.crc32(w) for w in words]
    return b"".join([heads.tobytes(), *words])


def encode(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned, up to 32 bits) as tables of frequencies and coded blocks."""
    if not len(ids):
        return b""
    if int(ids.max()) < DENSE:
        counts = np.bincount(ids)
        known = np.flatnonzero(counts)
        counts, place_of = counts[known], np.zeros(len(counts), np.int32)
        place_of[known] = np.arange(len(known))
        places = place_of[ids]
    else:
        known, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    if len(known) > MOST_IDS:
        half = len(ids) // 2
        return encode(ids[:half]) + encode(ids[half:])
    table = _Shares.of(known, counts)
    head, body = table.to_bytes(), _encode_blocks(places, table)
    return np.array([(len(ids), len(head), zlib.crc32(head), len(body))], PART).tobytes() + head + body


def _decode_blocks(body: bytes, n_ids: int, table: _Shares) -> np.ndarray:
    lengths = _lengths(n_ids)
    n = len(lengths)
    heads = np.frombuffer(body, HEAD, n)
    ends = n * HEAD.itemsize + 2 * np.cumsum(heads["n_words"].astype(np.int64))
    starts = ends - 2 * heads["n_words"].astype(np.int64)
    bad = [i for i in range(n) if zlib.crc32(body[starts[i]:ends[i]]) != heads["crc32"][i]]
    if bad:
        raise ValueError(f"damaged blocks: {bad}")
    words = np.zeros((n, int(heads["n_words"].max()) + 3), np.uint64)
    for i in range(n):
        words[i, :heads["n_words"][i]] = np.frombuffer(body[starts[i]:ends[i]], "<u2")
    owner = np.repeat(np.arange(len(table.ids)), table.shares.astype(np.int64))
    last = np.uint64(len(owner) - 1)
    columns = np.zeros((int(lengths[0]), n), np.int32)
    code = (words[:, 0] << np.uint64(32)) | (words[:, 1] << WORD) | words[:, 2]
    at, width, model = np.full(n, 3), np.full(n, 1 << 48, np.uint64), _Model(n)
    for step in range(int(lengths[0])):
        if model.n == n > 1 and step == lengths[-1]:
            model.keep(n - 1)
            code, at, width = code[:n - 1], at[:n - 1], width[:n - 1]
        by_two, by_one, counts = model.predict()
        part = (width / sum(counts)).astype(np.uint64)
        found = (code / part).astype(np.int64)
        found -= found * part.astype(np.int64) > code.astype(np.int64)  # the quotient may have been rounded up
        missed_two = found >= counts[0]
        missed_both = found >= counts[0] + counts[1]
        below, count = _chosen(counts, missed_two, missed_both)
        code, width = code - part * below, part * count
        now = np.where(missed_two, by_one, by_two).astype(np.int64)
        rest = np.flatnonzero(missed_both)
        unit = width[rest] >> SHARE_BITS
        place = owner.take(np.minimum(code[rest] // unit, last).astype(np.int64))
        code[rest] -= unit * table.starts.take(place)
        width[rest] = unit * table.shares.take(place)
        now[rest] = place
        columns[step, :model.n] = now
        model.learn(missed_two.astype(np.int64) + missed_both, now)
        while len(short := np.flatnonzero(width < LEAST)):
            code[short] = (code[short] << WORD) | words[short, at[short]]
            at[short] += 1
            width[short] <<= WORD
    return table.ids[columns.T.reshape(-1)[:n_ids]]


def decode(payload: bytes) -> np.ndarray:
    """The ids of :func:`encode`; raises ``ValueError`` naming what fails its checksum."""
    found, at = [np.zeros(0, np.uint32)], 0
    while at < len(payload):
        n_ids, n_table, crc, n_body = np.frombuffer(payload, PART, 1, at)[0].tolist()
        at += PART.itemsize
        head, body = payload[at:at + n_table], payload[at + n_table:at + n_table + n_body]
        if zlib.crc32(head) != crc:
            raise ValueError("damaged table")
        found.append(_decode_blocks(body, n_ids, _Shares.from_bytes(head)).astype(np.uint32))
        at += n_table + n_body
    return np.concatenate(found)
