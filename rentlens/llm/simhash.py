"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints within ``radius`` differing bits are linked.  Two such fingerprints
agree in at least one of ``radius + 1`` bit blocks, so equal blocks bring every
link together in some shard.  Each shard's distinct fingerprints fill a BK-tree,
whose children are keyed by their bit distance to the parent; a search follows
only the edges within the radius.  Shards go to the tasks by key rather than by
broadcast, since their number grows with the corpus.

Null and blank texts have fingerprint zero and are linked like any other.  Equal
fingerprints form one node, so thousands of copies cost one tree entry.  Null ids
keep a fingerprint and belong to the component of their node.  An empty table
gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.components import connected_components
from rentlens.session import new_work_dir
from rentlens.sources.tables import materialize

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the text's word shingles, repeats included, as an unsigned integer."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    totals, n, digest = np.zeros(64, np.int64), 0, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(g, seed) for g in grams), np.uint64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        totals += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(totals * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, bits): the fingerprint as a signed 64-bit integer."""

    def rows(batches):
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, bits long")


class BKTree:
    """Integers by bit distance: each node's children are keyed by their distance to it."""

    def __init__(self):
        self.root = None

    def add(self, value: int, radius: int) -> list[int]:
        """Insert ``value`` and return the earlier values within ``radius`` of it."""
        if self.root is None:
            self.root = (value, {})
            return []
        found, open_nodes = [], [self.root]
        while open_nodes:
            other, children = open_nodes.pop()
            d = (value ^ other).bit_count()
            if d <= radius:
                found.append(other)
            open_nodes.extend(children[k] for k in range(d - radius, d + radius + 1) if k in children)
        node = self.root
        while (d := (value ^ node[0]).bit_count()) in node[1]:
            node = node[1][d]
        node[1][d] = (value, {})
        return found


def links(nodes: DataFrame, radius: int = 3) -> DataFrame:
    """(a, b): links that join all distinct ``bits`` within ``radius``, as far as paths go.

    Of the links inside a shard those that close a circle are left out.
    """
    edges = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    blocks = F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("bits", 64 - hi), 64 - hi + lo)
                                .alias("value")) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))))
    shards = nodes.select("bits", F.inline(blocks)).repartition("block", "value").sortWithinPartitions(
        "block", "value", "bits")

    def rows(batches):
        shard, tree, up = None, None, {}

        def root(x):
            while up[x] != x:
                up[x] = x = up[up[x]]
            return x

        for batch in batches:
            out = []
            for bits, block, value in zip(*(c.to_pylist() for c in batch.columns)):
                if (block, value) != shard:
                    shard, tree, up = (block, value), BKTree(), {}
                bits &= (1 << 64) - 1
                up[bits] = bits
                for other in tree.add(bits, radius):
                    if (r := root(other)) != (s := root(bits)):
                        up[r] = s
                        out.append((bits, other))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(c, np.uint64).view(np.int64)) for c in zip(*out)], ["a", "b"])

    return shards.mapInArrow(rows, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest document reachable over links."""
    prints = materialize(fingerprints(docs, shingle), new_work_dir(docs.sparkSession, "simhash"))
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    joined = connected_components(links(nodes, radius)).select(F.col("id").alias("bits"), "component")
    grouped = nodes.join(joined, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    of_node = grouped.join(smallest, "component").select("bits", "component_id")
    return prints.join(of_node, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
