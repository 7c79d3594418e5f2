"""Tables that belong together, published together as numbered versions.

The tables share a key.  A version is either a base, which holds them whole, or a
change: all rows that some keys have from now on.  A change's first table has a row for
each key it touches; in the others a key without rows loses those it had.  A reader takes the newest base and the changes after it, so publishing a change costs
no more than the change, and every version still reads as complete tables.

A version counts once its ``_SUCCESS`` marker exists, which is written after all its
tables, so readers see all of them or none.  Nothing is overwritten or deleted.
:meth:`Releases.compact` turns the newest version into a base; versions that no reader
needs after that are listed in ``retired``, for the storage's expiry rule to remove.

    <root>/bases/version=<n>.<attempt>/<table>
    <root>/after-<n of the base>/version=<n>.<attempt>/<table>
    <root>/retired/version=<n>.<attempt>
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rentlens.sources import versioned


class Releases:
    """Versions of ``tables`` (name to schema) under ``root``, which all have the column ``key``.

    ``initial`` holds tables as they were before the first version; others begin empty.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, tables: dict[str, StructType],
                 initial: dict[str, DataFrame] | None = None):
        self.spark, self.root, self.key, self.tables = spark, root.rstrip("/"), key, tables
        self.initial = initial or {}

    def _find(self, before: int | None) -> tuple[int, str | None, dict[int, str]]:
        """Number and folder of the newest base, and the folders of the changes after it."""
        base = versioned.latest_version(self.spark, f"{self.root}/bases", before) or (0, None)
        after = versioned.versions(self.spark, f"{self.root}/after-{base[0]}")
        return *base, {n: folder for n, folder in after.items() if n > base[0] and (before is None or n < before)}

    def latest(self) -> int:
        """Number of the newest version, 0 before the first."""
        base, _, changes = self._find(None)
        return max([base, *changes])

    def changes(self) -> int:
        """How many changes a reader has to apply to the newest base."""
        return len(self._find(None)[2])

    def read(self, before: int | None = None, keys: DataFrame | None = None) -> dict[str, DataFrame]:
        """The complete tables of the newest version, optionally of the newest below ``before``.

        With ``keys``, a table of distinct keys, only the rows of these keys.
        """
        _, base, changes = self._find(before)
        # Limited to nothing, an empty table costs no step of the plan.
        whole = {name: self.spark.read.schema(schema).parquet(f"{base}/{name}") if base
                 else self.initial.get(name, self.spark.createDataFrame([], schema).limit(0)) for name, schema in self.tables.items()}
        if not changes:
            return whole if keys is None else {name: rows.join(keys, self.key, "left_semi") for name, rows in whole.items()}

        def stored(name: str, fields: list[StructField]) -> DataFrame:
            schema = StructType([*fields, StructField("_version", IntegerType())])
            return self.spark.read.schema(schema).parquet(*[f"{folder}/{name}" for folder in changes.values()])

        first, schema = next(iter(self.tables.items()))
        newest = stored(first, [schema[self.key]]).groupBy(self.key).agg(F.max("_version").alias("_newest"))
        # Rows of the base count as version 0, the newest one of a key without a change.
        current = F.coalesce("_newest", F.lit(0))
        if keys is not None:
            wanted = keys.join(newest, self.key, "left").select(self.key, current.alias("_version"))
        found = {}
        for name, schema in self.tables.items():
            rows = whole[name].select(*schema.names, F.lit(0).alias("_version")).unionByName(stored(name, schema.fields))
            rows = (rows.join(newest, self.key, "left").where(F.col("_version") == current) if keys is None
                    else rows.join(wanted, [self.key, "_version"], "left_semi"))
            found[name] = rows.select(schema.names)
        return found

    def publish_change(self, version: int, rows: dict[str, DataFrame]) -> None:
        """Replace all rows of the keys in the first table by ``rows``; repeating a version changes nothing."""
        base, _, _ = self._find(version)
        folder = f"{self.root}/after-{base}/{_name(version)}"
        for name, schema in self.tables.items():
            rows[name].select(*schema.names, F.lit(version).alias("_version")).write.mode("errorifexists").parquet(f"{folder}/{name}")
        versioned.finish(self.spark, folder)

    def compact(self, keep: int = 1) -> dict[str, DataFrame]:
        """Write the newest version as a base and read it back; does nothing if it is one.

        The base counts only after its row counts were found equal to the version's, so a
        compaction that stops halfway leaves all as it was.  The newest ``keep`` bases
        stay readable, with the changes after them; what is older is retired.  No other
        writer may publish meanwhile.
        """
        version = self.latest()
        if version and self.changes():
            folder = f"{self.root}/bases/{_name(version)}"
            for name, table in self.read().items():
                counted = Observation()  # the version's rows are counted as they are read for the base
                table.observe(counted, F.count("*").alias("rows")).write.mode("errorifexists").parquet(f"{folder}/{name}")
                written = self.spark.read.schema(self.tables[name]).parquet(f"{folder}/{name}").count()
                expected = counted.get["rows"]
                if written != expected:
                    raise ValueError(f"base {version} has {written} rows of {name}, its version has {expected}")
            if self.latest() != version:
                raise ValueError(f"a version was published while {version} was compacted")
            versioned.finish(self.spark, folder)
            self._retire(version, keep)
        return self.read()

    def _retire(self, version: int, keep: int) -> None:
        bases = versioned.versions(self.spark, f"{self.root}/bases")
        kept = sorted(bases)[-max(keep, 1):]
        old = [folder for n, folder in bases.items() if n < kept[0]]
        old += [f"{self.root}/after-{n}" for n in [0, *bases] if n < kept[0]]
        versioned.publish(self.spark.createDataFrame([(f,) for f in old], "folder string"), f"{self.root}/retired", version)

    def retired(self) -> list[str]:
        """Folders that no reader needs any more."""
        found = versioned.read_latest(self.spark, f"{self.root}/retired")
        return [] if found is None else sorted(r.folder for r in found.collect())


def _name(version: int) -> str:
    return f"version={version:012d}.{uuid.uuid4().hex[:12]}"
