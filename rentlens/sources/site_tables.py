"""Runs of several steps that go on after a failure and publish their tables together.

Each step's table is written once per run, and a run started again reads the steps that
had finished.  The last write is a small table that names the folder of every table;
readers go by the newest one, so they see all tables of a run or none.  Nothing is
overwritten or deleted.  One run is active at a time.

    <root>/steps/<kind>-<table>/version=<run>.<attempt>
    <root>/published/version=<run>.<attempt>
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentlens.sources import versioned


def published_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Folder of every table as last published, by name."""
    found = versioned.read_latest(spark, f"{root.rstrip('/')}/published", "name string, folder string")
    return {} if found is None else {r.name: r.folder for r in found.collect()}


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every table as last published, by name."""
    return {name: spark.read.parquet(folder) for name, folder in published_folders(spark, root).items()}


class Run:
    """The run after the last published one: a new run, or the one that failed.

    ``kind`` names the job, so that a job never takes another one's steps for its own.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str):
        self.spark, self.root, self.kind = spark, root.rstrip("/"), kind
        newest = versioned.latest_version(spark, f"{self.root}/published")
        self.number = newest[0] + 1 if newest else 1
        self.folders: dict[str, str] = {}

    def step(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name`` of this run, made and written unless that was done before."""
        root = f"{self.root}/steps/{self.kind}-{name}"
        done = versioned.versions(self.spark, root).get(self.number)
        self.folders[name] = done or versioned.publish(make(), root, self.number)
        return self.spark.read.parquet(self.folders[name])

    def publish(self, names: list[str]) -> dict[str, DataFrame]:
        """Let readers see the tables ``names`` of this run; other published tables stay as they are."""
        folders = published_folders(self.spark, self.root) | {name: self.folders[name] for name in names}
        rows = self.spark.createDataFrame(sorted(folders.items()), "name string, folder string")
        versioned.publish(rows.coalesce(1), f"{self.root}/published", self.number)
        return read_published(self.spark, self.root)
