"""Market reports and listing filters against their SQL statements."""

from __future__ import annotations

import pytest

from rentlens.plans import load, market
from tests.compare import assert_matches_sql

CASES = [
    (market.listing_count, market.LISTING_COUNT_SQL),
    (market.alias_region_report, market.ALIAS_REGION_SQL),
    (market.posts_by_region, market.POSTS_BY_REGION_SQL),
    (market.avg_price_by_region, market.AVG_PRICE_BY_REGION_SQL),
    (market.median_rent, market.MEDIAN_RENT_SQL),
    (market.median_rent_pivot, market.MEDIAN_RENT_PIVOT_SQL),
    (market.pet_share, market.PET_SHARE_SQL),
    (market.wheelchair_share, market.WHEELCHAIR_SHARE_SQL),
    (market.price_boxplot, market.PRICE_BOXPLOT_SQL),
    (market.posts_by_weekday, market.POSTS_BY_WEEKDAY_SQL),
    (market.weekday_matrix, market.WEEKDAY_MATRIX_SQL),
    (market.filter_city, market.FILTER_CITY_SQL),
    (market.filter_city_beds, market.FILTER_CITY_BEDS_SQL),
    (market.filter_price_band, market.FILTER_PRICE_BAND_SQL),
    (market.filter_cities, market.FILTER_CITIES_SQL),
    (market.filter_labels, market.FILTER_LABELS_SQL),
    (market.filter_known_beds, market.FILTER_KNOWN_BEDS_SQL),
    (market.price_histogram, market.PRICE_HISTOGRAM_SQL),
    (market.price_changes, load.PRICE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_dir
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql, label=job.__name__)
