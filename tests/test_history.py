"""The listing history and the versions that held at a time."""

from __future__ import annotations

import datetime as dt

import pytest

from rentlens.operators.history import STATE_COLUMNS, listing_history, with_held_versions
from rentlens.plans import history as plan
from rentlens.plans.load import upsert_listings
from rentlens.schema import LISTING_SCHEMA
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("job, sql", [(plan.listing_history, plan.LISTING_HISTORY_SQL), (plan.rent_since_saved, plan.RENT_SINCE_SAVED_SQL)],
                         ids=["listing_history", "rent_since_saved"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), data_dir(scale), sql)


def test_current_versions_are_the_merged_store(spark):
    current = plan.listing_history(spark, data_dir("sf0.01")).where("valid_to IS NULL").select("postingid", *STATE_COLUMNS)
    merged = upsert_listings(spark, data_dir("sf0.01")).select("postingid", *STATE_COLUMNS)
    assert_same_rows(current.collect(), merged.collect())


def _day(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


def test_versions_and_what_held_when(spark):
    def row(postingid, day, price, labels=("a",)):
        values = {"postingid": postingid, "posted": _day(day), "price": price, "labels": list(labels)}
        return tuple(values.get(f.name) for f in LISTING_SCHEMA)

    nan = float("nan")  # made up, as are all rows here
    store = spark.createDataFrame([row("p", 1, nan), row("q", 9, 5.0)], LISTING_SCHEMA)
    landed = [("f1", 1, row("p", 2, nan)), ("f1", 2, row("p", 3, 70.0)), ("f2", 1, row("p", 3, 80.0)), ("f1", 3, row("p", 4, 80.0)),
              ("f3", 1, row("p", 5, 80.0, ("a", "b"))), ("f3", 1, row("p", 5, 80.0, ("a", "b"))), ("f3", 2, row("p", 6, nan, "a"))]
    valid = spark.createDataFrame([(f, n, *r) for f, n, r in landed], "file_name string, line_no long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in LISTING_SCHEMA))
    found = listing_history(store, valid)
    rows = sorted((r.postingid, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.records, str(r.price)) for r in found.collect())
    assert rows == [("p", 1, 1, 3, 2, "nan"), ("p", 2, 3, 5, 2, "80.0"), ("p", 3, 5, 6, 1, "80.0"), ("p", 4, 6, None, 1, "nan"),
                    ("q", 1, 9, None, 1, "5.0")]
    events = spark.createDataFrame([("p", _day(d)) for d in (1, 2, 3, 30)] + [("q", _day(8)), ("none", _day(1))], "postingid string, at timestamp")
    held = with_held_versions(events, found, "at", ["version"]).collect()
    assert sorted((r.postingid, r.at.day, r.held and r.held.version, r.newest and r.newest.version) for r in held) == [
        ("none", 1, None, None), ("p", 1, 1, 4), ("p", 2, 1, 4), ("p", 3, 2, 4), ("p", 30, 4, 4), ("q", 8, None, 1)]
