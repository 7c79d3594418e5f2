"""Favourite toggles as a stream: rejected requests and current favourite sets.

Requests arrive as files of toggle events, in arrival (``ingested_at``)
order, and may be delivered more than once.

Rejects are a plain Structured Streaming query: copies of a request share
``seq`` and ``ingested_at``, so ``dropDuplicates`` keyed on both removes
redeliveries, however late; a stream-static join with the listing keys finds unknown postings; and the
file sink, whose commits are recorded in the checkpoint, writes each reject
exactly once across stops and restarts.

Favourite sets do not commute with late requests (a request takes its place
in ``(ts, seq)`` order), so they are kept in tables rather than operator
state: every micro-batch merges its new requests into the touched users'
current runs (see :class:`FavoritesUpdate`), recomputes those users' sets
with the closed form of :mod:`rentlens.operators.favorites`, and publishes
these users' rows as a version numbered by the batch id (see
:mod:`rentlens.sources.releases`).  A replay of the same batch publishes the same
rows again, so restarts neither lose nor double
an effect.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators.favorites import (
    advance_runs, locate_requests, odd_toggles, toggle_rejects, valid_toggles)
from rentlens.schema import FAVORITE_SCHEMA, TOGGLE_SCHEMA
from rentlens.sources import versioned
from rentlens.sources.releases import Releases

REJECT_COLUMNS = ["seq", "userid", "postingid", "ts", "reason"]


def _toggle_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None,
                   file_format: str) -> DataFrame:
    reader = spark.readStream.schema(TOGGLE_SCHEMA).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_reject_stream(spark: SparkSession, landing_dir: str, listings: DataFrame, output_dir: str,
                        checkpoint_dir: str, files_per_batch: int | None = None,
                        available_now: bool = True,
                        file_format: str = "parquet") -> StreamingQuery:
    """Append each invalid request (null or unknown posting) to ``output_dir`` once.

    Copies are told by (seq, ingested_at), however late they land; the stream's state
    keeps that key of every invalid request and nothing of valid ones.
    """
    events = _toggle_stream(spark, landing_dir, files_per_batch, file_format)
    known = listings.select(F.col("postingid").alias("_known")).distinct()
    marked = events.join(known, events["postingid"] == known["_known"], "left")
    reason = (F.when(F.col("postingid").isNull(), F.lit("missing"))
              .when(F.col("_known").isNull(), F.lit("unknown")))
    rejects = marked.withColumn("reason", reason).where(F.col("reason").isNotNull())
    rejects = rejects.dropDuplicates(["seq", "ingested_at"]).select(*REJECT_COLUMNS)
    writer = (rejects.writeStream.format("parquet").outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


LIVE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("userid", T.StringType()),
    T.StructField("postingid", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("city", T.StringType())])
BOUND_SCHEMA = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("_boundary", T.StructType([T.StructField("ts", T.TimestampType()),
                                             T.StructField("seq", T.LongType())]))])
REJECT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("userid", T.StringType()),
    T.StructField("postingid", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("reason", T.StringType())])

# Batches after which the state tables are compacted.
COMPACT_EVERY = 16


def state_releases(spark: SparkSession, output_root: str) -> Releases:
    """The versions of the state tables that the favourites stream keeps under ``output_root``."""
    return Releases(spark, f"{output_root.rstrip('/')}/state", "userid",
                    {"bounds": BOUND_SCHEMA, "live": LIVE_SCHEMA, "favorites": FAVORITE_SCHEMA})


class FavoritesUpdate:
    """The ``foreachBatch`` function keeping favourite sets current.

    State is kept in three tables, published together for the users a batch
    touches: ``live``, every user's current run of
    valid toggles (those after the user's last change of city), ``bounds``,
    each user's boundary (the newest toggle in another city, if any), and
    ``favorites``.  A toggle at or before its user's boundary can never change
    a set again, so it is dropped instead of kept, and the state stays the
    size of the current runs rather than of the whole history.  Rejected
    requests go to the ``rejects`` log once per seq.

    Each batch: requests are deduplicated by seq; invalid ones not already
    logged are appended to the rejects log; valid ones not already in a run
    and newer than their user's boundary are merged with the touched users'
    runs, whose run, boundary and set are recomputed.
    """

    def __init__(self, spark: SparkSession, listings: DataFrame, output_root: str):
        self.spark = spark
        self.listings = listings
        self.state = state_releases(spark, output_root)
        self.rejects_root = f"{output_root.rstrip('/')}/rejects"

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with ExitStack() as stack:
            def keep(rows: DataFrame) -> DataFrame:
                stack.callback(rows.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
                return rows

            # Rejects, users and toggles all come from this; the listings are read once.
            batch = (events.select(*TOGGLE_SCHEMA.fieldNames()).groupBy("seq")
                     .agg(*[F.max(c).alias(c) for c in ("userid", "postingid", "ts")]))
            located = keep(locate_requests(batch, self.listings))
            logged = versioned.read_all(self.spark, self.rejects_root, REJECT_SCHEMA, before=version)
            rejects = toggle_rejects(batch, self.listings, located=located)
            if logged is not None:
                rejects = rejects.join(logged.select("seq"), "seq", "left_anti")
            versioned.publish(rejects, self.rejects_root, version)

            valid = valid_toggles(batch, self.listings, located=located).select(*LIVE_SCHEMA.fieldNames())
            state = self.state.read(before=version, keys=valid.select("userid").distinct())
            # Of a request in the run and delivered again, the run's row stays.
            arrived = F.min("_arrived").over(Window.partitionBy("seq"))
            toggles = (state["live"].withColumn("_arrived", F.lit(False))
                       .unionByName(valid.withColumn("_arrived", F.lit(True)))
                       .withColumn("_first", arrived).where(F.col("_arrived") == F.col("_first")))
            candidates = keep(toggles.join(state["bounds"], "userid", "left")
                              .where(F.col("_boundary").isNull()
                                     | (F.struct(F.col("ts"), F.col("seq")) > F.col("_boundary")))
                              .select(*LIVE_SCHEMA.fieldNames(), F.col("_boundary").alias("_prior")))
            run, bounds = advance_runs(candidates, "_prior")
            bounds = keep(bounds)
            run = keep(run.select(*LIVE_SCHEMA.fieldNames()))
            self.state.publish_change(version, {"bounds": bounds, "live": run, "favorites": odd_toggles(run)})
        if self.state.changes() >= COMPACT_EVERY:
            self.state.compact()


def start_favorites_stream(spark: SparkSession, landing_dir: str, listings: DataFrame,
                           output_root: str, checkpoint_dir: str, files_per_batch: int | None = None,
                           available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Start the stream that keeps every user's favourite set current."""
    events = _toggle_stream(spark, landing_dir, files_per_batch, file_format)
    writer = (events.writeStream.foreachBatch(FavoritesUpdate(spark, listings, output_root))
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start()


def current_favorites(spark: SparkSession, output_root: str) -> DataFrame:
    """The newest published favourites table (empty before the first batch)."""
    return state_releases(spark, output_root).read()["favorites"]


def stream_rejects(spark: SparkSession, output_root: str) -> DataFrame:
    """Every rejected request the favourites stream has seen, once each."""
    found = versioned.read_all(spark, f"{output_root.rstrip('/')}/rejects")
    if found is None:
        return spark.createDataFrame([], "seq bigint, userid string, postingid string, ts timestamp, "
                                         "reason string")
    return found
