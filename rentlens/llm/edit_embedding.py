"""Fingerprints that keep edit distance, by shared random walks over characters.

A walker reads a text from its first character.  At every step it writes the
character under it, then stays or moves on; a random table shared by all texts
decides by step and character.  Texts a few edits apart soon walk in step again,
so their outputs differ in few places: edit distance becomes Hamming distance.  A
single walk may stay out of step for long, so searches take the best of several.

A fingerprint samples the walk's output every 2**s steps, with s such that 257 to
512 samples cover the whole text (all steps, for short texts).  The steps sampled
for s + 1 are among those for s, so texts of unlike lengths can be compared.  It is
written as s in two hex digits, then one hex digit per sample.  Null texts count
as empty; equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

SAMPLES = 512
PERIOD = 4096  # steps after which the table repeats
OFFSET = 0x5DEECE66D  # of the sampled steps, modulo their distance
PIECE = 1 << 16
# Likeness falls much faster than edit distance grows: to about 0.27 at 20% edits, where
# unrelated texts have 0.1.  Bands this narrow brought all of 100 such pairs together
# (24 bands of 6 samples: 48), and two in five unrelated pairs.
BANDS, BAND_SAMPLES = 48, 3
WALKS = 4  # that a search tries


@lru_cache
def stays(walk: int) -> list[bytes]:
    """For each character class and step: how many steps the walker takes to move on."""
    moves = np.random.default_rng(20_031 + walk).integers(0, 2, (256, PERIOD), dtype=np.uint8).astype(bool)
    moves[:, -1] = True
    steps = np.arange(PERIOD)
    following = np.minimum.accumulate(np.where(moves, steps, PERIOD)[:, ::-1], axis=1)[:, ::-1]
    return [row.tobytes() for row in (following - steps + 1).astype(np.uint8)]


def fingerprint(text: str | None, walk: int = 0) -> str:
    """The fingerprint of a whole text by one of the shared walks."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = (codes * np.uint32(2_654_435_761) >> np.uint32(24)).astype(np.uint8)
    table, step, seen, every = stays(walk), 0, np.zeros(0, np.uint8), 0
    for start in range(0, len(kinds), PIECE):
        piece, arrivals = kinds[start:start + PIECE], []
        first = step
        for row in map(table.__getitem__, piece.tobytes()):
            arrivals.append(step)
            step += row[step & (PERIOD - 1)]
        sampled = np.arange(first + (OFFSET - first) % (1 << every), step, 1 << every)
        seen = np.concatenate([seen, piece[np.searchsorted(arrivals, sampled, side="right") - 1]])
        while len(seen) > SAMPLES:  # keep the steps that the next distance samples too
            seen = seen[OFFSET >> every & 1::2]
            every += 1
    return f"{every:02x}" + (seen >> 4).tobytes().hex()[1::2]


def _thinned(print_: str, every: int) -> np.ndarray:
    """Samples of a fingerprint at the steps that distance 2**every samples."""
    own, samples = int(print_[:2], 16), np.frombuffer(print_[2:].encode(), np.uint8)
    return samples[(OFFSET % (1 << every)) >> own::1 << (every - own)]


def likeness(one: str, other: str) -> float:
    """Share of equal samples, 0 to 1; steps that only the longer text reaches are unlike."""
    every = max(int(one[:2], 16), int(other[:2], 16))
    a, b = _thinned(one, every), _thinned(other, every)
    shared = min(len(a), len(b))
    longest = max(len(a), len(b))
    return float(np.count_nonzero(a[:shared] == b[:shared]) / longest) if longest else 1.0


def fingerprint_of(text: Column | str, walk: int = 0) -> Column:
    """Column of fingerprints of a text column."""

    @arrow_udf(T.StringType())
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), walk) for t in texts], pa.string())

    return prints(text)


@arrow_udf(T.DoubleType())
def likeness_of(ones: pa.Array, others: pa.Array) -> pa.Array:
    """Column of the likeness of two fingerprint columns; null where either is."""
    return pa.array([None if a is None or b is None else likeness(a, b)
                     for a, b in zip(ones.to_pylist(), others.to_pylist())], pa.float64())


def compare_in_order(texts: DataFrame) -> DataFrame:
    """Fingerprints of (doc_id, text, edited), and their likeness to each other and to the next row's text.

    Rows keep their order in each partition.  A row without ``edited`` is only the
    next of the one before it; the last row of a partition must be such a row.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def rows(batches):
        before = None
        for batch in batches:
            out = []
            for doc_id, text, edited in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "edited"))):
                own = fingerprint(text)
                if before:
                    out.append((*before, likeness(before[3], own)))
                before = None
                if edited is not None:
                    other = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    before = doc_id, len(text or ""), digest, own, other, likeness(own, other)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    return texts.mapInArrow(rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double")


def bands(print_: str) -> list[int]:
    """Hashes of bit-sampled bands, at the fingerprint's own sampling distance and the next."""
    own, out = int(print_[:2], 16), []
    picks = np.random.default_rng(7).integers(0, SAMPLES // 2, (BANDS, BAND_SAMPLES))
    for every in (own, own + 1):
        samples = np.full(SAMPLES, ord("-"), np.uint8)
        thin = _thinned(print_, every)[:SAMPLES]
        samples[:len(thin)] = thin
        out += [xxhash.xxh64_intdigest(samples[p].tobytes(), every * BANDS + i) - (1 << 63) for i, p in enumerate(picks)]
    return out


@arrow_udf(T.ArrayType(T.LongType()))
def bands_of(prints: pa.Array) -> pa.Array:
    return pa.array([bands(p) for p in prints.to_pylist()], pa.list_(pa.int64()))


def near_texts(queries: DataFrame, docs: DataFrame, least: float = 0.0, edits: float = 0.2) -> DataFrame:
    """(query_id, doc_id, likeness, distance): documents within ``edits`` per character of a query.

    ``queries`` and ``docs`` hold doc_id and text.  Candidates share a band of one of
    the walks and have lengths that allow so few edits; the edit distance of the texts
    decides.  ``least`` also leaves out pairs of less likeness, which is faster but
    loses near texts.  Copies are compared once: pairs are of the smallest id of each
    distinct text, on both sides.
    """
    def allowed(one: Column, other: Column) -> Column:
        return F.floor(F.greatest(one, other) * edits)

    def classes(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy(F.coalesce("text", F.lit("")).alias(f"{name}_text")).agg(F.min("doc_id").alias(name))

    left, right = classes(queries, "query_id"), classes(docs, "doc_id")

    def candidates(walk: int) -> DataFrame:
        keyed = []
        for frame, name in ((left, "query_id"), (right, "doc_id")):
            prints = frame.select(name, F.length(f"{name}_text").alias(f"{name}_length"),
                                  fingerprint_of(f"{name}_text", walk).alias(f"{name}_print"))
            keyed.append(prints.select("*", F.explode(bands_of(f"{name}_print")).alias("band")))
        one, other = F.col("query_id_length"), F.col("doc_id_length")
        return (keyed[0].join(keyed[1], "band").where("query_id != doc_id")
                .where(F.abs(one - other) <= allowed(one, other)).dropDuplicates(["query_id", "doc_id"])
                .select("query_id", "doc_id", likeness_of("query_id_print", "doc_id_print").alias("likeness")))

    pairs = (reduce(DataFrame.union, map(candidates, range(WALKS))).groupBy("query_id", "doc_id")
             .agg(F.max("likeness").alias("likeness")).where(F.col("likeness") >= least))
    return (pairs.join(left, "query_id").join(right, "doc_id")
            .withColumn("distance", F.levenshtein("query_id_text", "doc_id_text"))
            .where(F.col("distance") <= allowed(F.length("query_id_text"), F.length("doc_id_text"))).select("query_id", "doc_id", "likeness", "distance"))
