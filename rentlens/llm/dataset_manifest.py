"""A Merkle tree over a dataset, with a proof for every row.

A row's leaf is a digest of its columns.  Leaves are ordered by id within their
group (language); every eight consecutive nodes become one digest of their hex
text, level by level, until one is left: the group's root.  The groups' roots, in
order, form the root of the dataset in the same way.

A block of 512 consecutive nodes keeps each of its levels as one string of hex
digests.  Fixed-width substrings of it are hashed to give the next level, and those
beside a node are its siblings.  Blocks are hashed apart, and their roots are the
nodes of the next round, so no task holds more than one block and rounds grow with
the logarithm of the rows.

Null fields have their own mark, so they differ from empty ones.  Rows with a null id
come first; those with one id are ordered by their leaves, and equal rows are all
leaves.  An empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.session import new_work_dir
from rentlens.sources.tables import materialize

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FAN, HEX = 8, 64  # nodes below one digest; hex digits of a digest
BLOCK_LEVELS = 3
BLOCK = FAN ** BLOCK_LEVELS
ROW_BITS = 33  # monotonically_increasing_id: the row's number, below that of its partition


def leaf(changed: dict[str, Column] | None = None) -> Column:
    """Digest of a row: per field ``-`` if null, else its UTF-8 length, a colon and the value."""
    values = [(changed or {}).get(c, F.col(c)).cast("string") for c in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``place``, their number in ``order`` from 0, counted per range."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(ranged.withColumn("place", F.monotonically_increasing_id()), folder)
    sizes = placed.groupBy(F.shiftright("place", ROW_BITS).alias("range")).agg(F.count("*").alias("n"))
    # One row per range: their number is that of the sort's tasks.
    before = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    own = F.col("place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (placed.withColumn("range", F.shiftright("place", ROW_BITS)).join(before, "range")
            .withColumn("place", F.col("before") + own).drop("range", "before"))


def _parents(level: Column) -> Column:
    """The next level's string: a digest of each run of digests."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (FAN * HEX)).cast("int") - 1)
    digest = lambda run: F.sha2(F.substring(level, run * (FAN * HEX) + 1, F.lit(FAN * HEX)).cast("binary"), 256)
    return F.array_join(F.transform(runs, digest), "")


def _blocks(nodes: DataFrame, folder: str) -> DataFrame:
    """Blocks of ``nodes`` (tree, place, n, hash, row) with the strings of all their levels.

    ``n`` is the number of nodes in the tree; a block is hashed up to one digest unless
    the tree's only node is a root already.
    """
    height = F.size(F.filter(F.array(*[F.lit(FAN ** i) for i in range(BLOCK_LEVELS)]), lambda p: p < F.col("n")))
    steps = F.slice(F.array(*map(F.lit, range(BLOCK_LEVELS))), F.lit(1), height)
    gathered = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "n").agg(
        F.array_sort(F.collect_list(F.struct("place", "hash", "row"))).alias("nodes"))
    levels = F.aggregate(steps, F.array(F.array_join(F.col("nodes.hash"), "")),
                         lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
    return materialize(gathered.withColumn("levels", levels), folder)


def _siblings(node: Column) -> Column:
    """Per level of its block, the digests to the left and right of the path from ``node`` up."""
    def beside(level: Column, height: Column) -> Column:
        at = F.floor(node["place"] % BLOCK / F.pow(F.lit(FAN), height)).cast("int")
        own = at % FAN
        return F.struct(F.substring(level, (at - own) * HEX + 1, own * HEX).alias("left"),
                        F.substring(level, (at + 1) * HEX + 1, (FAN - 1 - own) * HEX).alias("right"))

    return F.transform(F.slice("levels", F.lit(1), F.size("levels") - 1), beside)


def _climb(nodes: DataFrame, most: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round, and (tree, root); ``most`` is the number of nodes in the largest tree."""
    rounds = []
    while not rounds or most > 1:
        rounds.append(_blocks(nodes, f"{folder}/{len(rounds)}"))
        most = -(-most // BLOCK)
        nodes = rounds[-1].select("tree", F.col("block").alias("place"), F.ceil(F.col("n") / BLOCK).alias("n"),
                                  F.element_at("levels", -1).alias("hash"), F.lit(None).cast("string").alias("row"))
    return rounds, nodes.select("tree", F.col("hash").alias("root"))


def _descend(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The nodes of the first round with ``root`` and ``path``, the siblings on the way to it."""
    above = roots.select("tree", F.lit(0).alias("block"), "root",
                         F.array().cast("array<struct<left:string,right:string>>").alias("above"))
    for i, blocks in reversed(list(enumerate(rounds))):
        members = F.transform("nodes", lambda node: F.struct(node.alias("node"), _siblings(node).alias("path")))
        found = blocks.join(above, ["tree", "block"]).select("tree", "root", "above", F.inline(members))
        found = found.select("tree", "node.*", "root", F.concat("path", "above").alias("path"))
        if i:
            above = found.select("tree", F.col("place").alias("block"), "root", F.col("path").alias("above"))
    return found


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(
        F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings of ``path``, left to right from the lowest level up."""
    texts = F.transform(path, lambda beside: F.concat(beside["left"], beside["right"]))
    return F.sha2(F.array_join(texts, "").cast("binary"), 256)


def prove(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, leaf, subroot, root, path, and whether it is as the manifest has it.

    ``received`` is the leaf of the row as it arrived, where that may differ, else null;
    ``folded_root`` is the root it leads to, and ``verified`` whether that is the dataset's.
    """
    work = new_work_dir(docs.sparkSession, "manifest")
    received = received if received is not None else F.lit(None)
    leaves = materialize(docs.select(F.col("doc_id").cast("long"), "lang", leaf().alias("leaf"), received.cast("string").alias("received"),
                                     F.monotonically_increasing_id().alias("row")), f"{work}/leaves")
    placed = _numbered(leaves, ["lang", "doc_id", "leaf", "row"], f"{work}/order")
    # A group is known by the place of its first row, which has the order of the groups.
    groups = materialize(placed.groupBy("lang").agg(F.min("place").alias("tree"), F.count("*").alias("n")), f"{work}/groups")
    same = placed["lang"].eqNullSafe(groups["lang"])
    nodes = placed.join(groups, same).select(
        "tree", (F.col("place") - F.col("tree")).alias("place"), "n", F.col("leaf").alias("hash"), F.struct("doc_id", "received").alias("row"))
    n_groups, most = groups.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    rounds, roots = _climb(nodes, most, f"{work}/blocks")
    tops = _numbered(roots, ["tree"], f"{work}/roots").select(
        F.lit(0).alias("tree"), "place", F.lit(n_groups).alias("n"), F.col("root").alias("hash"), F.col("tree").alias("row"))
    top = _descend(*_climb(tops, n_groups, f"{work}/top")).select(
        F.col("row").alias("tree"), F.col("root").alias("top"), F.col("path").alias("rest"))
    whole = _descend(rounds, roots).join(top, "tree").select(
        "row.*", F.col("hash").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("path", "rest").alias("path"))
    folded = whole.withColumn("folded_root", fold(F.coalesce("received", "leaf"), F.col("path"))).drop("received")
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
