"""Favourites, toggles, paging and browsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.operators import favorites as fav
from rentlens.operators import paging
from rentlens.plans import favorites as plan
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import data_dir

CASES = [
    (plan.dedupe_toggles, plan.DEDUPE_TOGGLES_SQL),
    (plan.toggle_rejects, plan.TOGGLE_REJECTS_SQL),
    (plan.late_toggles, plan.LATE_TOGGLES_SQL),
    (plan.replay_favorites, plan.REPLAY_FAVORITES_SQL),
    (plan.favorites_add, plan.FAVORITES_ADD_SQL),
    (plan.favorites_remove, plan.FAVORITES_REMOVE_SQL),
    (plan.favorites_reset, plan.FAVORITES_RESET_SQL),
    (plan.favorite_posting_city, plan.FAVORITE_POSTING_CITY_SQL),
    (plan.favorite_listings, plan.FAVORITE_LISTINGS_SQL),
    (plan.favorite_flag, plan.FAVORITE_FLAG_SQL),
    (plan.favorite_city, plan.FAVORITE_CITY_SQL),
    (plan.page_first, plan.PAGE_FIRST_SQL),
    (plan.page_next, plan.PAGE_NEXT_SQL),
    (plan.page_prev, plan.PAGE_PREV_SQL),
    (plan.browse_listings, plan.BROWSE_LISTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_favorites_match_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql, label=job.__name__)


def sequential_replay(toggles, city_of):
    """Brute-force model: apply each user's valid toggles one by one in (ts, seq) order."""
    sets, cities = {}, {}
    for seq, user, pid, ts in sorted(toggles, key=lambda t: (t[3], t[0])):
        if pid not in city_of:
            continue
        cur = sets.setdefault(user, set())
        if not cur:
            cur.add(pid)
            cities[user] = city_of[pid]
        elif city_of[pid] == cities[user]:
            cur.symmetric_difference_update({pid})
        else:
            sets[user] = {pid}
            cities[user] = city_of[pid]
    return sorted((u, p) for u, s in sets.items() for p in s)


def _frames(spark, toggles, city_of):
    t0 = dt.datetime(2026, 1, 1)
    events = spark.createDataFrame(
        [(seq, u, p, t0 + dt.timedelta(seconds=ts), t0 + dt.timedelta(seconds=seq)) for seq, u, p, ts in toggles],
        "seq bigint, userid string, postingid string, ts timestamp, ingested_at timestamp")
    listings = spark.createDataFrame(list(city_of.items()), "postingid string, city string")
    return events, listings


def test_toggle_sequence_example(spark):
    # A and B share a city, C is elsewhere, Z is unknown.
    city_of = {"A": "x", "B": "x", "C": "y"}
    toggles = [(1, "u", "A", 1), (2, "u", "B", 2), (3, "u", "A", 3), (4, "u", "Z", 4),
               (5, "u", "C", 5), (6, "u", "C", 6), (7, "u", "B", 7)]
    events, listings = _frames(spark, toggles, city_of)
    got = [tuple(r) for r in fav.replay_favorites(events, listings).collect()]
    assert got == [("u", "B")]
    assert [r.seq for r in fav.toggle_rejects(events, listings).collect()] == [4]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["A", "B", "C", "D", "Z", None]),
                          st.integers(0, 6)), max_size=25))
def test_replay_equals_sequential_model(spark, raw):
    city_of = {"A": "x", "B": "x", "C": "y", "D": "z"}
    toggles = [(i, u, p, ts) for i, (u, p, ts) in enumerate(raw)]
    events, listings = _frames(spark, toggles, city_of)
    got = [tuple(r) for r in fav.replay_favorites(events, listings).collect()]
    assert sorted(got) == sequential_replay(toggles, city_of)


def test_replay_ignores_redelivery(spark):
    city_of = {"A": "x"}
    toggles = [(1, "u", "A", 1), (1, "u", "A", 1), (2, "u", "A", 2), (3, "u", "A", 3)]
    events, listings = _frames(spark, toggles, city_of)
    assert [tuple(r) for r in fav.replay_favorites(events, listings).collect()] == [("u", "A")]


def test_replay_matches_model_on_odd_tables(spark):
    base = data_dir("odd")
    events = plan.toggle_events(spark, base)
    listings = plan.listing_store(spark, base)
    city_of = {r.postingid: r.city for r in listings.select("postingid", "city").collect()}
    reqs = fav.dedupe_toggles(events).collect()
    toggles = [(r.seq, r.userid, r.postingid, r.ts) for r in reqs]
    got = [tuple(r) for r in fav.replay_favorites(events, listings).collect()]
    assert sorted(got) == sequential_replay(toggles, city_of)


def test_late_toggles_small_slices_agree(spark):
    events = plan.toggle_events(spark, data_dir("odd"))
    wide = fav.late_toggles(events).collect()
    narrow = fav.late_toggles(events, slice_width=7).collect()
    assert_same_rows(narrow, wide)


def test_pages_cover_each_row_once(spark):
    listings = plan.listing_store(spark, data_dir("sf0.01"))
    city = "toronto"
    seen, cursor = [], None
    while True:
        page = (paging.page_first(listings, city) if cursor is None
                else paging.page_next(listings, cursor, city)).collect()
        if not page:
            break
        seen.extend(r.postingid for r in page)
        cursor = page[-1].postingid
    expected = sorted(r.postingid for r in listings.where("city = 'toronto'").select("postingid").collect())
    assert seen == expected


def test_prev_page_of_45_rows(spark):
    rows = [(f"{i:03d}", "c") for i in range(1, 46)]
    listings = spark.createDataFrame(rows, "postingid string, city string")
    for c in ["posted", "region", "image", "url", "labels", "beds", "baths", "latitude",
              "longitude", "title", "price"]:
        listings = listings.withColumn(c, F.lit(None))
    first = paging.page_first(listings, "c").collect()
    second = paging.page_next(listings, first[-1].postingid, "c").collect()
    third = paging.page_next(listings, second[-1].postingid, "c").collect()
    assert [len(first), len(second), len(third)] == [20, 20, 5]
    back = paging.page_prev(listings, third[0].postingid, "c").collect()
    assert [r.postingid for r in back] == [f"{i:03d}" for i in range(21, 41)]
    assert [r.rank for r in back] == list(range(1, 21))
    assert paging.page(listings, None, "c").count() == 20
    with pytest.raises(ValueError):
        paging.page(listings, "last", "c")


def test_results_survive_repartitioning(spark):
    base = data_dir("odd")
    events = plan.toggle_events(spark, base)
    listings = plan.listing_store(spark, base)
    for job in (fav.replay_favorites, fav.toggle_rejects):
        once = sorted(tuple(r) for r in job(events, listings).collect())
        again = sorted(tuple(r) for r in job(events.repartition(7, "ts"), listings.repartition(3)).collect())
        assert once == again
    assert sorted(map(tuple, fav.late_toggles(events).collect())) == \
        sorted(map(tuple, fav.late_toggles(events.repartition(5)).collect()))
