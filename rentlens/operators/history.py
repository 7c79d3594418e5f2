"""Every state a posting has been in, and which one held at a given time.

A posting's records, stored and landed, are put in order of posting time; neighbours
that agree in everything else are one version.  Copies and corrections of one time
are combined before the shuffle, so a posting's window holds one row per time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.schema import LISTING_COLUMNS

STATE_COLUMNS = [c for c in LISTING_COLUMNS if c not in ("postingid", "posted")]


def listing_history(store: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per posting and version, the oldest numbered 1.

    ``valid`` holds typed records with their ``file_name`` and ``line_no``.  Of records
    with one posting time the last landed counts, a store row as the first.  A version
    holds from ``valid_from`` until ``valid_to``, null for the current one; ``records``
    counts the records it joins.  Nulls equal nulls, NaN equals NaN.
    """
    state = F.struct(*STATE_COLUMNS)
    landed = F.struct("file_name", "line_no", state.alias("state"))
    stored = store.withColumns({"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("bigint")})
    columns = ["postingid", "posted", "file_name", "line_no", *STATE_COLUMNS]
    records = (stored.select(columns).unionByName(valid.select(columns)).groupBy("postingid", "posted")
               .agg(F.max(landed)["state"].alias("state")))
    by_time = Window.partitionBy("postingid").orderBy("posted")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(by_time)) | F.lag("posted").over(by_time).isNull()
    numbered = records.withColumn("changed", changed.cast("int")).withColumn(
        "version", F.sum("changed").over(by_time).cast("int"))
    versions = numbered.groupBy("postingid", "version").agg(
        F.min("posted").alias("valid_from"), F.count("*").alias("records"), F.min_by("state", "posted").alias("state"))
    until = F.lead("valid_from").over(Window.partitionBy("postingid").orderBy("version"))
    return versions.select("postingid", "version", "valid_from", until.alias("valid_to"), "records", "state.*")


def with_held_versions(events: DataFrame, history: DataFrame, at: str, columns: list[str]) -> DataFrame:
    """``events`` (with ``postingid``) plus ``held`` and ``newest``: ``columns`` of two versions.

    ``held`` is the version that held at the time in column ``at``, null before the first;
    ``newest`` is the current one.  The versions of a posting travel as one sorted list, so
    each event meets one row, however many versions there are, and a posting with very
    many events can be split over tasks.
    """
    postings = events.select("postingid").distinct()
    version = F.struct("valid_from", *columns)
    lists = (history.join(postings, "postingid", "left_semi").groupBy("postingid")
             .agg(F.array_sort(F.collect_list(version)).alias("_versions")))

    def last(versions: Column) -> Column:
        return F.try_element_at(versions, F.lit(-1))

    before = F.filter("_versions", lambda v: v["valid_from"] <= F.col(at))
    return (events.join(lists, "postingid", "left")
            .withColumns({"held": last(before), "newest": last(F.col("_versions"))}).drop("_versions"))
