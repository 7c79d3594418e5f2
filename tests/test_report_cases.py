"""Report rules on small hand-built listings."""

from __future__ import annotations

import datetime as dt

import pytest

from rentlens.operators import filters, reports

COLUMNS = ("postingid string, posted timestamp, region string, image string, url string, "
           "labels array<string>, beds double, baths double, city string, latitude double, "
           "longitude double, title string, price double")


def _listings(spark, rows):
    """Rows of (postingid, region, city, beds, price, labels, posted); other columns fixed."""
    full = [(pid, posted or dt.datetime(2026, 1, 4, 12), region, None, None, labels, beds, 1.0, city,
             49.0, -123.0, "t", price)
            for pid, region, city, beds, price, labels, posted in rows]
    return spark.createDataFrame(full, COLUMNS)


def _domain(spark):
    rows = [("ca-yt", 1, None, None), ("ca-bc", 2, 1, None), ("ca-nt", 3, 2, None), ("ca-yk", None, 3, "ca-yt")]
    return spark.createDataFrame(rows, "region string, map_pos int, weekday_pos int, alias_of string")


def test_price_band_keeps_only_lo_exclusive_hi_inclusive(spark):
    rows = [(str(i), "ca-bc", "c", 1.0, p, [], None) for i, p in enumerate([None, 0.0, 1.0, 5000.0, 5001.0])]
    got = sorted(r.price for r in filters.filter_price_band(_listings(spark, rows)).collect())
    assert got == [1.0, 5000.0]


def test_alias_is_applied_before_the_mean(spark):
    rows = [("1", "ca-yk", "whitehorse", 1.0, 1000.0, [], None), ("2", "ca-yt", "dawson", 1.0, 2000.0, [], None)]
    got = {r.region: r.avg_price for r in reports.avg_price_by_region(_listings(spark, rows), _domain(spark)).collect()}
    assert got == {"ca-yt": 1500.0, "ca-bc": 0.0, "ca-nt": 0.0}


def test_posts_by_region_zero_fills_and_keeps_outside_regions(spark):
    rows = [("1", "ca-yk", "w", 1.0, 1.0, [], None), ("2", "us-wa", "b", 1.0, 1.0, [], None)]
    got = {r.region: r.posts for r in reports.posts_by_region(_listings(spark, rows), _domain(spark)).collect()}
    assert got == {"ca-yt": 1, "ca-bc": 0, "ca-nt": 0, "us-wa": 1}


def test_missing_bedroom_group_leaves_its_own_cell_null(spark):
    rows = [("1", "ca-ab", "calgary", 1.0, 900.0, [], None), ("2", "ca-ab", "calgary", 2.0, 1200.0, [], None),
            ("3", "ca-ab", "edmonton", 3.0, 1500.0, [], None)]
    got = {r.city: (r.rent1, r.rent2, r.rent3) for r in reports.median_rent_pivot(_listings(spark, rows)).collect()}
    assert got["calgary"] == (900.0, 1200.0, None)
    assert got["edmonton"] == (None, None, 1500.0)
    assert got["toronto"] == (None, None, None)
    assert len(got) == 7


def test_share_rounds_half_up(spark):
    rows = [(str(i), "ca-bc", "c", 1.0, 1.0, ["wheelchair accessible"] if i == 0 else None, None)
            for i in range(32)]
    got = {r.category: (r.n, r.pct) for r in reports.wheelchair_share(_listings(spark, rows)).collect()}
    assert got == {"wheelchair": (1, 3.13), "none": (31, 96.88)}


def test_shares_are_null_on_an_empty_table(spark):
    empty = _listings(spark, [("1", "ca-bc", "c", 1.0, 1.0, [], None)]).limit(0)
    assert {r.pct for r in reports.pet_share(empty).collect()} == {None}
    assert sum(r.n for r in reports.pet_share(empty).collect()) == 0


def test_pet_categories_sum_to_total(spark):
    labels = [["cats are ok - purrr"], ["dogs are ok - wooof"], ["cats are ok - purrr", "dogs are ok - wooof"],
              [], None, ["Cats are OK - purrr"]]
    rows = [(str(i), "ca-bc", "c", 1.0, 1.0, lab, None) for i, lab in enumerate(labels)]
    got = {r.category: r.n for r in reports.pet_share(_listings(spark, rows)).collect()}
    assert got == {"cats": 1, "dogs": 1, "both": 1, "none": 3}


@pytest.mark.parametrize("approx", [False, True])
def test_box_plot_of_one_to_four(spark, approx):
    rows = [(str(i), "ca-bc", "c", 1.0, float(i), [], None) for i in range(1, 5)]
    fn = reports.price_boxplot_approx if approx else reports.price_boxplot
    r = fn(_listings(spark, rows)).collect()[0]
    assert (r.min_price, r.q1, r.median_price, r.q3, r.max_price) == (1.0, 1.0, 2.0, 3.0, 4.0)


def test_median_ignores_nan_and_keeps_null_beds_group(spark):
    rows = [("1", "ca-ab", "calgary", None, float("nan"), [], None),
            ("2", "ca-ab", "calgary", None, 800.0, [], None),
            ("3", "ca-ab", "calgary", 1.0, None, [], None)]
    got = {r.beds: (r.n, r.median_price) for r in reports.median_rent(_listings(spark, rows)).collect()}
    assert got == {None: (2, 800.0), 1.0: (1, None)}


def test_weekday_uses_the_zone(spark):
    # Saturday 2019-11-30 18:30 in Vancouver is Sunday 02:30 UTC.
    posted = dt.datetime(2019, 12, 1, 2, 30)
    rows = [("1", "ca-bc", "c", 1.0, 1.0, [], posted)]
    listings = _listings(spark, rows)
    assert reports.posts_by_weekday(listings).first().day == 1
    assert reports.posts_by_weekday(listings, "America/Vancouver").first().day == 7
    grid = {r.region: r for r in reports.weekday_matrix(listings, _domain(spark)).collect()}
    assert grid["ca-bc"].sun == 1 and grid["ca-yk"].sun == 0 and set(grid) == {"ca-bc", "ca-nt", "ca-yk"}


def test_city_argument_rules(spark):
    rows = [("1", "ca-bc", "surrey", 2.0, 1.0, [], None), ("2", "ca-qc", "montréal", 2.0, 1.0, [], None),
            ("3", "ca-qc", "montreal ", 2.0, 1.0, [], None)]
    listings = _listings(spark, rows)
    assert [r.postingid for r in filters.filter_city(listings, None).collect()] == ["1"]
    assert filters.filter_city(listings, "").count() == 0
    assert [r.postingid for r in filters.filter_city(listings, "MONTRÉAL").collect()] == ["2"]
    assert filters.filter_city(listings, "montreal").count() == 0
    assert filters.filter_city_beds(listings, "surrey", 2).count() == 1
    assert filters.filter_city_beds(listings, "surrey", 3).count() == 0


def test_share_tie_rounds_up_even_when_inexact_in_binary(spark):
    # 201 of 20000 is exactly 1.005 percent; a double would round it down.
    from pyspark.sql import functions as F
    listings = spark.range(20000).select(
        F.when(F.col("id") < 201, F.array(F.lit("wheelchair accessible"))).alias("labels"))
    got = {r.category: r.pct for r in reports.wheelchair_share(listings).collect()}
    assert got == {"wheelchair": 1.01, "none": 99.0}


def test_approximate_quartiles_are_exact_for_small_groups(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for g in range(60):
        m = rnd.randint(1, 100)
        rows += [(str(len(rows) + i), f"r{g}", "c", 1.0, float(rnd.randint(1, 50) * 10), [], None)
                 for i in range(m)]
    listings = _listings(spark, rows)
    exact = sorted(tuple(r) for r in reports.price_boxplot(listings).collect())
    approx = sorted(tuple(r) for r in reports.price_boxplot_approx(listings).collect())
    assert approx == exact


def test_approximate_quartiles_stay_within_rank_error(spark):
    from pyspark.sql import functions as F
    m = 50_000
    listings = spark.range(m).select(F.lit("r").alias("region"),
                                     ((F.col("id") * 7919) % m + 1).cast("double").alias("price"))
    r = reports.price_boxplot_approx(listings, band=(0.0, 1e9)).collect()[0]
    ranked = sorted(float(p) for p in range(1, m + 1))
    for f, v in ((0.25, r.q1), (0.5, r.median_price), (0.75, r.q3)):
        rank = ranked.index(v) + 1
        assert abs(rank - -(-f * m // 1)) <= 0.01 * m
