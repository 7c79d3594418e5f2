"""Weekly rents and run sizes on small cases and against the favourites they belong to."""

from __future__ import annotations

import datetime
import math

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from rentlens.operators import favorites, reports
from rentlens.sources.tables import listing_store, toggle_events


def test_rent_trend_compares_adjacent_weeks(spark):
    rows = [("ca-yk", "2024-01-07 23:59:59", 1000.0), ("ca-yt", "2024-01-08 00:00:00", 1100.0), ("ca-yt", "2024-01-09 00:00:00", 1500.0),
            ("ca-yt", "2024-01-22 00:00:00", 900.0), ("ca-yt", "2024-01-22 00:00:00", 0.0), ("ca-yt", "2024-01-22 00:00:00", None)]
    listings = spark.createDataFrame(rows, "region string, posted string, price double").withColumn("posted", F.col("posted").cast("timestamp"))
    found = [(r.region, r.week, r.n, r.median_price, r.change_pct and round(r.change_pct, 6))
             for r in reports.rent_trend(listings).orderBy("week").collect()]
    assert found == [("ca-yt", datetime.date(2024, 1, 1), 1, 1000.0, None), ("ca-yt", datetime.date(2024, 1, 8), 2, 1100.0, 10.0),
                     ("ca-yt", datetime.date(2024, 1, 22), 1, 900.0, None)]


def test_run_sizes_agree_with_the_replay(spark):
    folder = data_dir("odd")
    events, listings = toggle_events(spark, folder), listing_store(spark, folder)
    sizes = {r.userid: r for r in favorites.run_sizes(events, listings).collect()}
    replayed = {r.userid: r["count"] for r in favorites.replay_favorites(events, listings).groupBy("userid").count().collect()}
    assert {u: r.favorites for u, r in sizes.items() if r.favorites} == replayed
    assert all(r.favorites <= r.postings <= r.run_length for r in sizes.values())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_neighborhood_rent_matches_all_pairs(spark, scale):
    listings = listing_store(spark, data_dir(scale))
    placed = [(r.postingid, r.beds, r.price, math.floor(r.latitude * 100), math.floor(r.longitude * 100))
              for r in listings.where("price > 0 AND price <= 5000 AND beds = beds AND NOT isnan(beds) AND abs(latitude) <= 90 "
                                      "AND abs(longitude) <= 180").collect()]
    expected = []
    for postingid, beds, price, row, column in placed:
        near = sorted(p for _, b, p, y, x in placed if b == beds and abs(y - row) <= 1 and abs(x - column) <= 1)
        median = near[(len(near) - 1) // 2]
        expected.append((postingid, len(near), median, price / median))
    assert sorted(map(tuple, reports.neighborhood_rent(listings).collect())) == sorted(expected)
    assert any(n > 1 for _, n, _, _ in expected)
