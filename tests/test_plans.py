"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from rentlens.plans import favorites, market
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_band_filter_reaches_the_scan(spark):
    plan = _plan(market.filter_price_band(spark, data_dir("sf0.01")))
    assert "GreaterThan(price,0.0)" in plan and "LessThanOrEqual(price,5000.0)" in plan


def test_city_filter_reaches_the_scan(spark):
    plan = _plan(market.filter_city(spark, data_dir("sf0.01")))
    assert "EqualTo(city,surrey)" in plan


def test_reports_read_only_the_columns_they_use(spark):
    plan = _plan(market.avg_price_by_region(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<region:string,price:double>" in plan
    plan = _plan(market.pet_share(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<labels:array<string>>" in plan


def test_pages_are_top_k_without_a_full_sort(spark):
    plan = _plan(favorites.page_first(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [market.posts_by_region, market.median_rent_pivot, market.weekday_matrix,
                                 favorites.favorite_city, favorites.toggle_rejects, favorites.browse_listings])
def test_no_cross_joins(spark, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
