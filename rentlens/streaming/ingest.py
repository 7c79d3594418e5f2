"""Keeping the listing store and the map's region counts current as crawler files land.

Landed files are read with Structured Streaming's file source and a declared
schema; progress (which files were taken) lives in the query's checkpoint.
Each micro-batch is merged with the batch rules of :mod:`rentlens.plans.load` and
published as a version numbered by the batch id.  Only the rows that change are
written; every version still reads as the complete store (see
:mod:`rentlens.sources.releases`), and after some batches the store is compacted.  A
batch that is replayed after a stop reads the same previous version and publishes
identical rows, so a restart loses and repeats nothing; rejected lines go to a log
with one entry per batch, read back once per batch.

Next to the 13 listing columns, a second table keeps the file and line each row came
from (see :func:`rentlens.operators.upsert.winning_records`), so the store ends up the
same whatever the batch boundaries and the order in which files arrive.

Region counts are kept incrementally: each batch adds one for every posting
it brings in under its new region and subtracts one for the region of every
row it replaces, so the store is never rescanned.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentlens.operators import normalize as N
from rentlens.operators.reports import posts_from_counts, region_counts
from rentlens.operators.upsert import region_changes, winning_records
from rentlens.schema import LANDED_SCHEMA, LINE_SCHEMA, LISTING_COLUMNS, LISTING_SCHEMA
from rentlens.sources import versioned
from rentlens.sources.releases import Releases

COUNTS_SCHEMA = T.StructType([T.StructField("region", T.StringType()), T.StructField("posts", T.LongType())])
# Batches after which a store is compacted.
COMPACT_EVERY = 16


def store_releases(spark: SparkSession, output_root: str, initial_store: DataFrame) -> Releases:
    """The versions of the listing store that the stream keeps under ``output_root``."""
    return Releases(spark, f"{output_root.rstrip('/')}/store", "postingid",
                    {"listings": LISTING_SCHEMA, "landed": LANDED_SCHEMA}, {"listings": initial_store})


class ListingIngest:
    """The ``foreachBatch`` function of the listing stream.

    ``output_root`` receives ``store`` (store versions), ``rejects`` (a log)
    and ``region_counts`` (count versions).  ``initial_store`` is the store
    before the first batch; it is read, never written.
    """

    def __init__(self, spark: SparkSession, initial_store: DataFrame, output_root: str,
                 keep_counts: bool = True, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.store = store_releases(spark, output_root, initial_store)
        self.keep_counts, self.compact_every = keep_counts, compact_every
        root = output_root.rstrip("/")
        self.rejects_root = f"{root}/rejects"
        self.counts_root = f"{root}/region_counts"

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if "line_no" not in lines.columns:
            lines = number_lines(lines)
        # The parsed lines feed the rejects and the merge; parse them once.
        classified = N.classify_lines(lines.select(*LINE_SCHEMA.fieldNames())).persist(StorageLevel.MEMORY_AND_DISK)
        valid = N.valid_rows(classified)
        current = self.store.read(before=version, keys=valid.select("postingid").distinct())
        wins = winning_records(current["listings"], current["landed"], valid).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            versioned.publish(N.reject_rows(classified).select("file_name", "line_no", "reason", "line"), self.rejects_root, version)
            if self.keep_counts:
                self._publish_counts(wins, version)
            self.store.publish_change(version, {"listings": wins, "landed": wins})
        finally:
            wins.unpersist()
            classified.unpersist()
        if self.store.changes() >= self.compact_every:
            self.store.compact()

    def _publish_counts(self, wins: DataFrame, version: int) -> None:
        counts = versioned.read_latest(self.spark, self.counts_root, COUNTS_SCHEMA, before=version)
        if counts is None:
            counts = region_counts(self.store.read(before=version)["listings"].select("region"))
        new_counts = (counts.select("region", F.col("posts").alias("delta")).unionByName(region_changes(wins))
                      .groupBy("region").agg(F.sum("delta").cast("bigint").alias("posts")).where(F.col("posts") != 0))
        versioned.publish(new_counts, self.counts_root, version)


def number_lines(text_rows: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` from the text rows ``(file_name, line)`` of one micro-batch.

    A micro-batch always holds whole files, and a file the size crawler output
    is rotated at is one split, so the scan position orders its lines.
    """
    positioned = text_rows.withColumn("_pos", F.monotonically_increasing_id())
    order = Window.partitionBy("file_name").orderBy("_pos")
    return positioned.select("file_name", F.row_number().over(order).cast("bigint").alias("line_no"), "line")


def start_listing_stream(spark: SparkSession, landing_dir: str, initial_store: DataFrame,
                         output_root: str, checkpoint_dir: str, files_per_batch: int | None = None,
                         available_now: bool = True, file_format: str = "parquet",
                         keep_counts: bool = True, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the stream that merges landed line files into the listing store.

    With ``file_format="text"`` the files under ``landing_dir`` are the
    crawler's JSON-lines files themselves; otherwise they hold rows
    ``file_name, line_no, line`` in that format.  With ``available_now`` the
    query takes every file present and stops; otherwise it keeps running and
    takes new files as they land.  ``keep_counts`` also keeps the map's region
    counts current; ``compact_every`` is the number of batches between compactions.
    """
    if file_format == "text":
        reader = spark.readStream.format("text")
    else:
        reader = spark.readStream.schema(LINE_SCHEMA).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(landing_dir)
    if file_format == "text":
        stream = stream.select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    writer = (stream.writeStream.foreachBatch(ListingIngest(spark, initial_store, output_root, keep_counts, compact_every))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_store(spark: SparkSession, output_root: str, initial_store: DataFrame) -> DataFrame:
    """The newest published store (13 listing columns), or the initial store."""
    return store_releases(spark, output_root, initial_store).read()["listings"].select(*LISTING_COLUMNS)


def compact_store(spark: SparkSession, output_root: str, initial_store: DataFrame, keep: int = 1) -> DataFrame:
    """Rewrite the stream's store versions into one plain table and read it back.

    Run it while the stream is stopped; the stream goes on from the new table.  ``keep``
    is the number of such tables that stay readable (see :meth:`Releases.compact`).
    """
    return store_releases(spark, output_root, initial_store).compact(keep)["listings"]


def current_region_posts(spark: SparkSession, output_root: str, initial_store: DataFrame,
                         domain: DataFrame) -> DataFrame:
    """The map's posts per region after the newest batch."""
    counts = versioned.read_latest(spark, f"{output_root.rstrip('/')}/region_counts", COUNTS_SCHEMA)
    if counts is None:
        counts = region_counts(initial_store.select("region"))
    return posts_from_counts(counts, domain)


def rejected_lines(spark: SparkSession, output_root: str) -> DataFrame | None:
    """Every rejected line so far, once each."""
    return versioned.read_all(spark, f"{output_root.rstrip('/')}/rejects")
