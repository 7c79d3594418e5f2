"""The nightly refresh and the removal of deleted postings: results, restarts, publication."""

from __future__ import annotations

import datetime as dt

import pytest
from rentlens.plans import upkeep
from rentlens.schema import FAVORITE_SCHEMA, LISTING_SCHEMA
from rentlens.sources import versioned
from rentlens.sources.site_tables import Run, read_published
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_a_failed_refresh_goes_on_and_shows_nothing_before_its_end(spark, scratch, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(upkeep.kmeans, "fit", stop)
        with pytest.raises(RuntimeError):
            upkeep.nightly_refresh(spark, data_dir("odd"), scratch)
    assert read_published(spark, scratch) == {}
    with monkeypatch.context() as patched:
        patched.setattr(upkeep.fav, "replay_favorites", stop)  # finished before the failure
        upkeep.nightly_refresh(spark, data_dir("odd"), scratch)
    assert set(versioned.versions(spark, f"{scratch}/steps/refresh-listings")) == {1}
    assert read_published(spark, scratch)["favorites"].count() > 0


def _time(hour: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1, hour)


def test_only_deleted_postings_are_retired(spark, scratch):
    # Made-up pages and postings.
    gone, live, error = "<p>This posting has been deleted by its author.</p>", "<span class='price'>$5</span>", "<h1>502</h1>"
    pages = [("u1", 5, live), ("u1", 6, gone), ("u2", 6, gone), ("u2", 7, live + gone), ("u3", 6, gone), ("u3", 7, error),
             ("u4", 3, gone), ("u5", 5, gone.lower()), ("u6", 4, gone), ("U8", 5, gone), ("other", 5, gone)]
    pages = spark.createDataFrame([(f"g{i}", u, _time(h), html) for i, (u, h, html) in enumerate(pages)],
                                  "page_id string, url string, fetched_at timestamp, html string")
    urls = {"p1": "u1", "p2": "u2", "p3": "u3", "p4": "u4", "p5": "u5", "p6": "u6", "p7": None, "p8": "u8", "p9": "u1"}
    store = spark.createDataFrame([tuple({"postingid": p, "url": u, "posted": _time(4)}.get(f.name) for f in LISTING_SCHEMA)
                                   for p, u in urls.items()], LISTING_SCHEMA)
    pairs = [("a", "p1"), ("b", "p1"), ("a", "p2"), ("a", "nowhere"), ("b", "p6")]
    found = upkeep.retire_deleted_job(store, spark.createDataFrame(pairs, FAVORITE_SCHEMA), pages, scratch)
    assert sorted((r.postingid, r.status, r.checked_at and r.checked_at.hour, r.favorites) for r in found.collect()) == [
        ("p1", "deleted", 6, 2), ("p2", "live", 7, 1), ("p3", "unknown", 7, 0), ("p4", "unknown", None, 0), ("p5", "unknown", 5, 0),
        ("p6", "deleted", 4, 1), ("p7", "unknown", None, 0), ("p8", "unknown", None, 0), ("p9", "deleted", 6, 0)]
    tables = read_published(spark, scratch)
    assert_same_rows(tables["listings"].collect(), store.where("postingid NOT IN ('p1', 'p6', 'p9')").collect())
    assert sorted(map(tuple, tables["favorites"].collect())) == [("a", "nowhere"), ("a", "p2")]
    again = upkeep.retire_deleted_job(store, spark.createDataFrame(pairs, FAVORITE_SCHEMA), pages, scratch)
    assert again.count() == 6 and again.where("status = 'deleted'").count() == 0


def test_publishing_keeps_the_tables_of_other_jobs(spark, scratch):
    for kind, names in (("one", ["x", "y"]), ("two", ["y"])):
        run = Run(spark, scratch, kind)
        for name in names:
            run.step(name, lambda: spark.createDataFrame([(kind,)], "made_by string"))
        run.publish(names)
    assert {name: table.first()[0] for name, table in read_published(spark, scratch).items()} == {"x": "one", "y": "two"}
