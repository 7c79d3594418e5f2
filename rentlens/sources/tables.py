"""Readers for the stored tables a deployment keeps in one folder.

Each table is a Parquet dataset ``<folder>/<name>.parquet``.  Readers return
lazy DataFrames, so projections and filters of later steps reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def listing_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current typed listing table, one row per postingid."""
    return read_table(spark, base_dir, "listing_store")


def posting_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed crawler lines: (file_name, line_no, line)."""
    return read_table(spark, base_dir, "posting_lines")


def crawl_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored HTTP responses: (page_id, url, fetched_at, html)."""
    return read_table(spark, base_dir, "crawl_pages")


def saved_favorites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved (userid, postingid) pairs."""
    return read_table(spark, base_dir, "saved_favorites")


def toggle_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Favourite toggle requests as delivered, copies included."""
    return read_table(spark, base_dir, "toggle_events")


def region_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report domains: map and weekday positions and region aliases."""
    return read_table(spark, base_dir, "region_domain")


def map_domain(domain: DataFrame) -> DataFrame:
    """Regions shown on the map, with their position."""
    return domain.where(F.col("map_pos").isNotNull()).select("region", "map_pos")


def weekday_domain(domain: DataFrame) -> DataFrame:
    """Regions shown on the weekday chart, with their position."""
    return domain.where(F.col("weekday_pos").isNotNull()).select("region", "weekday_pos")


def region_aliases(domain: DataFrame) -> DataFrame:
    """(region, alias_of) pairs: a region reported under another code."""
    return domain.where(F.col("alias_of").isNotNull()).select("region", "alias_of")


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and read it back, cutting its lineage.

    Used between the rounds of iterative jobs; ``folder`` must not exist yet.
    """
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def number_rows(df: DataFrame, folder: str) -> DataFrame:
    """``df`` with a unique ``row_number``, for rows whose own ids may be null or repeated.

    Written to the new ``folder``, so that every later read sees the same numbers.
    """
    return materialize(df.withColumn("row_number", F.monotonically_increasing_id()), folder)


def spread(df: DataFrame) -> DataFrame:
    """``df`` split over at least as many partitions as the cluster has cores.

    CPU-heavy per-row steps (JSON and HTML parsing) run one task per input
    partition.  A large input already has many; a few big files (or one
    micro-batch of them) may have fewer partitions than cores, and then the
    rows are spread round-robin first.  A stream's batches are left as they come.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
