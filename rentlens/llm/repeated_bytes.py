"""Remove passages that an earlier document already has, byte for byte.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id.  Strings are judged on the input.

A suffix order built column by column, one symbol of every document a round, takes
as many rounds as the longest document has bytes.  So documents are first cut into
short pieces whose equal strings are sure to meet:

1. Every string is filed under the 14 bytes in it that hash lowest.  Neighbouring
   strings mostly share that anchor; together they form a piece of 50 to 86 bytes.
   A piece whose like is in an earlier document is removed whole.
2. What remains are pieces whose anchor has the same bytes on one side elsewhere,
   but not on both, mostly at the ends of repeated passages.  Laid out in columns around their anchors,
   they are sorted from the last column to the first, by one symbol a round; the
   order and the common prefixes of neighbours are carried from round to round and
   show which strings are equal.

Pieces and documents travel packed, by anchor and by document, in shards whose
number follows the size of the corpus.  Copies inside a batch are combined before
the shuffle, so a passage in a third of all documents stays small.

Null texts count as empty.  Null ids come after all others.  Rows that share an id
do not remove each other's text; a number beside the id tells their texts apart.  It
is zero for all others and so takes next to no room.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH, GRAM = 50, 14
REACH = LENGTH - GRAM  # starts of the strings of one anchor lie at most so far before it
COLUMNS = LENGTH + REACH
SHARD_BYTES = 8 << 20
SLICE_BYTES = 2 << 20
NO_ID = (1 << 63) - 1
SIDE = REACH // 2  # a string reaches at least so far beyond its anchor on one side
PIECE = {"doc": "<i8", "variant": "<u8", "zone": "<u8", "anchor": "<u4", "left": "<u2", "right": "<u2", "start": "<u4", "more": "u1", "back": "u1"}
SPAN = {"doc": "<i8", "variant": "<u8", "start": "<u4", "size": "<u4"}
OPEN = SPAN | {"anchor": "<u4", "back": "u1"}


def _schema(key: str, fields: dict[str, str]) -> tuple[pa.Schema, str]:
    names = [key, *fields]
    return (pa.schema([(key, pa.int32())] + [(f, pa.binary()) for f in fields]),
            ", ".join([f"{names[0]} int", *(f"{f} binary" for f in fields)]))


def _packed(key: str, groups: np.ndarray, columns: dict[str, np.ndarray], fields: dict[str, str]) -> pa.RecordBatch:
    """One row per value of ``groups``, each column's values as bytes."""
    order = np.argsort(groups, kind="stable")
    keys, firsts = np.unique(groups[order], return_index=True)
    ends = np.r_[firsts[1:], len(order)]
    arrays = [pa.array(keys, pa.int32())]
    for name, kind in fields.items():
        values = columns[name][order].astype(kind)
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(firsts, ends)], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, [key, *fields])


def _unpacked(table: pa.Table | pa.RecordBatch, fields: dict[str, str]) -> dict[str, np.ndarray]:
    return {name: np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in fields.items()}


def _grams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position, built from powers of two."""
    out, power, done = None, data.astype(np.uint64) + np.uint64(1), 0
    factor, size = np.uint64(0x9E3779B97F4A7C15), 1
    with np.errstate(over="ignore"):
        while size <= length:
            if length & size:
                part = power[done:]
                out = part if out is None else out[:len(part)] * factor + part
                done += size
            if 2 * size <= length:
                mixed = power * factor
                mixed ^= mixed >> np.uint64(29)
                power = mixed[:-size] * np.uint64(0xBF58476D1CE4E5B9) + power[size:]
            size *= 2
        out = out[:len(data) - length + 1]
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return out ^ (out >> np.uint64(30))


def find_pieces(ids: np.ndarray, variants: np.ndarray, texts: list[bytes]) -> dict[str, np.ndarray]:
    """All strings of the documents as pieces: runs of ``more`` + 1 starts with one anchor, ``back`` bytes on."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    if len(data) < LENGTH:
        return {k: np.zeros(0, v) for k, v in PIECE.items()}
    begin = np.cumsum(sizes) - sizes
    grams = _grams(data, GRAM) >> np.uint64(32)
    lowest = grams << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= REACH + 1:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < REACH + 1:
        lowest = np.minimum(lowest[:len(lowest) - (REACH + 1 - size)], lowest[REACH + 1 - size:])
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(at) + 1, np.int8)  # starts whose string ends in the same document
    long = sizes >= LENGTH
    np.add.at(inside, begin[long], 1)
    np.add.at(inside, (begin + sizes - LENGTH + 1)[long], -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    doc_start = np.zeros(len(at), bool)
    doc_start[begin[long]] = True
    fresh = inside & np.r_[True, (at[1:] != at[:-1]) | ~inside[:-1] | doc_start[1:]]
    first = np.flatnonzero(fresh)
    last = np.r_[first[1:], len(at)] - 1
    doc = np.searchsorted(begin, first, side="right") - 1
    last = np.minimum(last, (begin + sizes - LENGTH)[doc])
    strings = _grams(data, LENGTH)
    with np.errstate(over="ignore"):
        zone = (strings[first] * np.uint64(31) ^ strings[last]) + (last - first).astype(np.uint64)
    sides = _grams(data, GRAM + SIDE).astype(np.uint16)
    return {"left": sides[np.maximum(at[first] - SIDE, 0)], "right": sides[np.minimum(at[first], len(sides) - 1)],
            "doc": ids[doc], "variant": variants[doc], "zone": zone, "anchor": (lowest[first] >> np.uint64(32)).astype(np.uint32),
            "start": first - begin[doc], "more": last - first, "back": at[first] - first}


def _least(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row the least value among rows of its key."""
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    out = np.empty_like(values)
    if len(order):
        out[order] = np.repeat(np.minimum.reduceat(values[order], firsts), np.diff(np.r_[firsts, len(order)]))
    return out


def _several(keys: np.ndarray, docs: np.ndarray, zones: np.ndarray) -> np.ndarray:
    """Rows whose key occurs in several documents and several zones."""
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    out = np.zeros(len(keys), bool)
    if len(order):
        vary = [np.minimum.reduceat(v[order], firsts) != np.maximum.reduceat(v[order], firsts) for v in (docs, zones)]
        out[order] = np.repeat(vary[0] & vary[1], np.diff(np.r_[firsts, len(order)]))
    return out


def shared_strings(table: np.ndarray, docs: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which strings, by piece and first column, also start in a piece of a smaller document.

    ``table`` holds a piece per row.  Each round inserts one column, from the last to
    the first: pieces are dealt out by its symbol and keep their order otherwise.
    ``differ`` is the column at which a piece leaves the one before it; for new
    neighbours it is the least of all that lay between them.
    """
    n = len(table)
    order, differ = np.arange(n), np.full(n + 1, COLUMNS)
    found = np.zeros((n, REACH + 1), bool)
    for column in range(COLUMNS - 1, -1, -1):
        symbols = table[order, column]
        deal = np.argsort(symbols, kind="stable")
        between = np.minimum.reduceat(differ, np.stack([deal[:-1] + 1, deal[1:] + 1], axis=1).ravel())[::2]
        alike = symbols[deal[1:]] == symbols[deal[:-1]]
        order = order[deal]
        differ = np.r_[0, np.where(alike, between, column), COLUMNS]
        if column <= REACH:
            groups = np.cumsum(differ[:-1] < column + LENGTH)
            holds = (first[order] <= column) & (column <= last[order])
            group, own = groups[holds], docs[order[holds]]
            found[order[holds], column] = _least(group, own) < own
    return found


def _spans(s: dict[str, np.ndarray], n_groups: int, fields=SPAN) -> pa.RecordBatch:
    return _packed("part", _part(s["doc"], s["variant"], n_groups), s, fields)


def _part(docs: np.ndarray, variants: np.ndarray, n: int) -> np.ndarray:
    """Part of a document; the same as :func:`remove_repeated` gives its text."""
    return np.where(docs == NO_ID, variants % np.uint64(n), docs % n).astype(np.int32)


def number_variants(ids: np.ndarray, texts: list[bytes], part: int, n: int) -> np.ndarray:
    """For each row of a part, which of the different texts of its id it holds, in byte order.

    Texts without an id are spread over all ``n`` parts; their numbers tell the part too.
    """
    out = np.zeros(len(ids), np.uint64)
    _, at, counts = np.unique(ids, return_inverse=True, return_counts=True)
    before, number = None, 0
    for i in sorted(np.flatnonzero(counts[at] > 1).tolist(), key=lambda i: (ids[i], texts[i])):
        if before is not None and ids[i] == ids[before]:
            number += texts[i] != texts[before]
        else:
            number = 0
        out[i], before = number, i
    return np.where(ids == NO_ID, out * np.uint64(n) + np.uint64(part), out)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every (doc_id, text); ``kept`` is what is left, as bytes."""
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(total // SHARD_BYTES) + 1
    piece_fields = PIECE | {"state": "u1"}
    piece_schema, piece_ddl = _schema("shard", piece_fields)

    def rows_of(key, group):
        """Ids, variants and texts of a part."""
        ids, held = group.column("doc_id").to_numpy(), group.column("text").to_pylist()
        return ids, number_variants(ids, held, key[0].as_py(), n), held

    def pieces(key, group):
        ids, variants, held = rows_of(key, group)
        # Equal rows lose the same bytes, so one of them is enough.
        _, once = np.unique(np.stack([ids.view(np.uint64), variants]), axis=1, return_index=True)
        once.sort()
        ids, variants, held = ids[once], variants[once], [held[i] for i in once]
        ends, at, out = np.cumsum([len(t) for t in held]), 0, []
        while at < len(ids):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES, side="right")))
            found = find_pieces(ids[at:stop], variants[at:stop], held[at:stop])
            # One document of the slice speaks for each piece; the others are settled here.
            found["state"] = found["doc"] > _least(found["zone"], found["doc"])
            settled = found["state"]
            shard = np.where(settled, -1 - _part(found["doc"], found["variant"], n), found["anchor"] % n).astype(np.int32)
            if len(shard):
                for name in ("zone", "anchor", "left", "right", "back"):  # of no more use; zeros travel light
                    found[name] = np.where(settled, 0, found[name])
                out.append(_packed("shard", shard, found, piece_fields))
            at = stop
        return pa.Table.from_batches(out, piece_schema)

    open_fields = OPEN | {"more": "u1", "open": "u1"}

    def settle(key, table):
        p = _unpacked(table, piece_fields)
        if key[0].as_py() < 0:
            done, unsettled = np.ones(len(p["doc"]), bool), np.zeros(len(p["doc"]), bool)
        else:
            done = p["doc"] > _least(p["zone"], p["doc"])
            anchor = p["anchor"].astype(np.uint64) << np.uint64(16)
            several = _several(anchor | p["left"], p["doc"], p["zone"]) | _several(anchor | p["right"], p["doc"], p["zone"])
            unsettled = ~done & several
        keep = done | unsettled
        p = {k: v[keep] for k, v in p.items()}
        p |= {"size": p["more"].astype(np.uint32) + LENGTH, "open": unsettled[keep]}
        return pa.Table.from_batches([_spans(p, n, open_fields)])

    table_fields = SPAN | {"anchor": "<u4", "more": "u1", "back": "u1", "bytes": f"V{COLUMNS}"}

    def look_up(key, group, spans):
        """The bytes of the pieces still open, laid out around their anchors."""
        s = _unpacked(spans, open_fields)
        s = {k: v[s["open"] == 1] for k, v in s.items()}
        ids, variants, texts_held = rows_of(key, group)
        held = dict(zip(zip(ids.tolist(), variants.tolist()), texts_held))
        rows = bytearray(COLUMNS * len(s["doc"]))
        places = zip(*(s[k].tolist() for k in ("doc", "variant", "start", "size", "back")))
        for i, (doc, variant, start, size, back) in enumerate(places):
            at = i * COLUMNS + REACH - back
            rows[at:at + size] = held[doc, variant][start:start + size]
        s["bytes"] = np.frombuffer(bytes(rows), f"V{COLUMNS}")
        return pa.Table.from_batches([_packed("shard", (s["anchor"] % n).astype(np.int32), s, table_fields)])

    span_ddl = _schema("part", SPAN)[1]

    def compare(_, table):
        t = _unpacked(table, table_fields)
        first = REACH - t["back"].astype(np.int64)
        found = shared_strings(t["bytes"].view(np.uint8).reshape(-1, COLUMNS), t["doc"], first, first + t["more"])
        piece, column = np.nonzero(found)
        starts = t["start"][piece] + column - first[piece]
        return pa.Table.from_batches([_spans({"doc": t["doc"][piece], "variant": t["variant"][piece], "start": starts,
                                              "size": np.full(len(piece), LENGTH)}, n)])

    def cut(key, group, spans):
        s = _unpacked(spans, SPAN)
        order = np.lexsort((s["variant"], s["doc"]))
        doc, variant, start = s["doc"][order], s["variant"][order], s["start"][order].astype(np.int64)
        end = start + s["size"][order]
        firsts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (variant[1:] != variant[:-1])][:len(doc)])
        ranges = dict(zip(zip(doc[firsts].tolist(), variant[firsts].tolist()),
                          zip(firsts.tolist(), [*firsts[1:].tolist(), len(doc)])))
        out = []
        ids, variants, held = rows_of(key, group)
        for doc_id, number, text in zip(ids.tolist(), variants.tolist(), held):
            a, b = ranges.get((doc_id, number), (0, 0))
            marks = np.zeros(len(text) + 1, np.int32)
            np.add.at(marks, start[a:b], 1)
            np.add.at(marks, end[a:b], -1)
            gone = np.cumsum(marks[:-1]) > 0
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any())
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            out.append((None if doc_id == NO_ID else doc_id, len(text), len(text) - len(kept), runs, kept))
        return pa.Table.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, [pa.int64()] * 4 + [pa.binary()])],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # The texts are dealt out once; all uses below share that shuffle.
    place = F.when(F.col("doc_id") == NO_ID, F.xxhash64("text")).otherwise(F.col("doc_id"))
    parts = texts.withColumn("part", F.pmod(place, F.lit(n)).cast("int")).groupBy("part")
    judged = parts.applyInArrow(pieces, piece_ddl).groupBy("shard").applyInArrow(settle, _schema("part", open_fields)[1])
    still_open = parts.cogroup(judged.groupBy("part")).applyInArrow(look_up, _schema("shard", table_fields)[1])
    more = still_open.groupBy("shard").applyInArrow(compare, span_ddl)

    def final_only(batches):
        for batch in batches:
            s = _unpacked(batch, open_fields)
            yield _spans({k: s[k][s["open"] == 0] for k in SPAN}, n)

    spans = judged.mapInArrow(final_only, span_ddl).union(more)
    return parts.cogroup(spans.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
