"""Connected components of a large link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.session import new_work_dir
from rentlens.sources.tables import materialize


def _star(links: DataFrame) -> DataFrame:
    """Link every node's neighbours to the smallest of them and the node itself.

    ``links`` are (a, b) in the direction to be gathered at ``a``.  Minima are
    combined before the shuffle and joined back, so no node's neighbours meet in
    one row however many they are.
    """
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): for each linked node the smallest node it reaches.

    ``links`` has two columns of one orderable type.  Each round is written to the
    session's shared folder; rounds end when the links no longer change.  Links
    with a null end are left out.
    """
    a, b = links.columns
    folder = new_work_dir(links.sparkSession, "components")
    both = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
    state, before, step = materialize(both.distinct(), f"{folder}/0"), None, 0
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                state.select("b", "b").distinct())
        before, step = now, step + 1
        around = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours go to the node's minimum, then smaller ones and the node itself do.
        large = _star(around).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _star(large.distinct())
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            small.select("a", F.col("low").alias("b")))
        state = materialize(small.where(F.col("a") != F.col("b")).distinct(), f"{folder}/{step}")
