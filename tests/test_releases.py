"""Versions of tables: complete for readers, written as changes, compacted without loss."""

from __future__ import annotations

import pytest

from rentlens.plans.load import upsert_listings_job
from rentlens.schema import LISTING_COLUMNS
from rentlens.sources import releases
from rentlens.sources.releases import Releases
from rentlens.sources.tables import listing_store, posting_lines
from rentlens.streaming import ingest
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.fixture()
def tables(spark, scratch):
    one = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, x int")
    two = spark.createDataFrame([("c", "old")], "k string, y string")
    keys = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    return Releases(spark, scratch, "k", {"keys": keys.schema, "one": one.schema, "two": two.schema}, {"keys": keys, "one": one, "two": two})


def _change(spark, tables: Releases, version: int, keys: str, one: list, two: list) -> None:
    tables.publish_change(version, {
        "keys": spark.createDataFrame([(k,) for k in keys], "k string"), "one": spark.createDataFrame(one, tables.tables["one"]), "two": spark.createDataFrame(two, tables.tables["two"])})


def _rows(found) -> tuple[list, list]:
    return sorted(map(tuple, found["one"].collect())), sorted(map(tuple, found["two"].collect()))


def test_changes_replace_the_rows_of_their_keys(spark, tables):
    assert _rows(tables.read()) == ([("a", 1), ("a", 2), ("b", 3)], [("c", "old")])
    _change(spark, tables, 1, "ad", [("a", 9)], [("d", "new")])
    _change(spark, tables, 2, "bd", [("d", 5)], [])
    assert _rows(tables.read()) == ([("a", 9), ("d", 5)], [("c", "old")])
    assert _rows(tables.read(before=2)) == ([("a", 9), ("b", 3)], [("c", "old"), ("d", "new")])
    _change(spark, tables, 2, "bd", [("d", 5)], [])  # a repeated batch
    assert _rows(tables.read()) == ([("a", 9), ("d", 5)], [("c", "old")])


def test_reading_some_keys_gives_all_their_rows_and_no_others(spark, tables):
    some = spark.createDataFrame([("a",), ("c",), ("d",), (None,)], "k string")
    assert _rows(tables.read(keys=some)) == ([("a", 1), ("a", 2)], [("c", "old")])
    _change(spark, tables, 1, "abd", [("a", 9), ("a", 9), ("b", 4)], [("d", "new")])
    _change(spark, tables, 2, "d", [("d", 5)], [])
    assert _rows(tables.read(keys=some)) == ([("a", 9), ("a", 9), ("d", 5)], [("c", "old")])
    assert _rows(tables.read(before=2, keys=some)) == ([("a", 9), ("a", 9)], [("c", "old"), ("d", "new")])
    tables.compact()
    assert _rows(tables.read(keys=some)) == ([("a", 9), ("a", 9), ("d", 5)], [("c", "old")])


def test_rows_without_a_key_stay_in_the_base_and_are_dropped_from_changes(spark, scratch):
    initial = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    tables = Releases(spark, scratch, "k", {"one": initial.schema}, {"one": initial})
    tables.publish_change(1, {"one": spark.createDataFrame([(None, 3), ("a", 4)], initial.schema)})
    assert sorted(r.x for r in tables.read()["one"].collect()) == [1, 4]


def test_compaction_keeps_every_row_and_retires_what_is_older(spark, tables):
    for version in (1, 2, 3):
        _change(spark, tables, version, "a", [("a", version)], [])
        assert _rows(tables.compact()) == ([("a", version), ("b", 3)], [("c", "old")])
        assert _rows(tables.compact()) == _rows(tables.read()) and tables.changes() == 0 and tables.latest() == version
    retired = [f[f.index(tables.root) + len(tables.root):].split(".")[0] for f in tables.retired()]
    assert retired == ["/after-0", "/after-1", "/after-2", "/bases/version=000000000001", "/bases/version=000000000002"]
    _change(spark, tables, 3, "a", [("a", 3)], [])  # the batch just compacted, replayed
    _change(spark, tables, 4, "b", [], [("b", "last")])
    assert _rows(tables.read()) == ([("a", 3)], [("b", "last"), ("c", "old")])


def test_a_compaction_that_stops_halfway_changes_nothing(spark, tables, monkeypatch):
    _change(spark, tables, 1, "a", [("a", 7)], [])
    before = _rows(tables.read())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(releases.versioned, "finish", stop)
        with pytest.raises(RuntimeError):
            tables.compact()
    assert _rows(tables.read()) == before and tables.changes() == 1 and tables.retired() == []
    _change(spark, tables, 2, "b", [("b", 8)], [])
    assert _rows(tables.compact()) == ([("a", 7), ("b", 8)], [("c", "old")])


def test_a_compaction_reads_the_version_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([("a", 1), ("b", 2), ("b", 2), ("c", 3)], 2).map(counted)
    initial = spark.createDataFrame(rows, "k string, x int")
    tables = Releases(spark, scratch, "k", {"one": initial.schema, "none": initial.schema}, {"one": initial})
    tables.publish_change(1, {"one": spark.createDataFrame([("a", 9)], initial.schema), "none": spark.createDataFrame([], initial.schema)})
    found = tables.compact()
    assert sorted(map(tuple, found["one"].collect())) == [("a", 9), ("b", 2), ("b", 2), ("c", 3)]
    assert found["none"].count() == 0 and read.value == 4


def test_a_base_that_lacks_rows_is_not_published(spark, tables, monkeypatch):
    _change(spark, tables, 1, "a", [("a", 7)], [])
    before = _rows(tables.read())
    with monkeypatch.context() as patched:
        patched.setattr(type(tables.initial["one"]), "count", lambda _: 1)
        with pytest.raises(ValueError, match="base 1 has 1 rows of keys, its version has 3"):
            tables.compact()
    assert _rows(tables.read()) == before and tables.changes() == 1


def test_the_listing_stream_goes_on_from_a_compacted_store(spark, scratch):
    store, lines = listing_store(spark, data_dir("odd")), posting_lines(spark, data_dir("odd")).orderBy("file_name", "line_no")
    rows = lines.collect()
    # Later files first, so that the compacted store must still know where its rows came from.
    parts = [rows[2 * len(rows) // 3:], rows[:len(rows) // 3], rows[len(rows) // 3:]]
    step = ingest.ListingIngest(spark, store, scratch, compact_every=99)
    for batch_id, part in enumerate(parts):
        step(spark.createDataFrame(part, lines.schema), batch_id)
        base = ingest.compact_store(spark, scratch, store)
        assert base.columns == LISTING_COLUMNS
    expected = upsert_listings_job(spark, store, posting_lines(spark, data_dir("odd")), f"{scratch}/batch", 1)
    assert_same_rows(base.collect(), expected.collect(), rel=0, abs_=0)
