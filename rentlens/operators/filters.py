"""Row filters on the listing table.

All are plain predicates, so Catalyst pushes them into the Parquet scan
(equality and range filters show up as ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.schema import CATS_LABEL, DEFAULT_CITY, DOGS_LABEL, MEDIAN_CITIES, PRICE_BAND


def city_argument(city: str | None) -> str:
    """The browse page's city argument: null means the default, text is lower-cased.

    It is not trimmed, and empty text stays empty (and so matches nothing).
    """
    return DEFAULT_CITY if city is None else city.lower()


def city_beds_predicate(city: str | None, beds: float | None = None) -> Column:
    cond = F.col("city") == F.lit(city_argument(city))
    if beds is not None:
        cond = cond & (F.col("beds") == F.lit(float(beds)))
    return cond


def filter_city(listings: DataFrame, city: str | None = None) -> DataFrame:
    """Listings whose city equals the (lower-cased) argument exactly."""
    return listings.where(city_beds_predicate(city))


def filter_city_beds(listings: DataFrame, city: str | None = None,
                     beds: float | None = None) -> DataFrame:
    """Listings of a city with, when given, exactly that bedroom count."""
    return listings.where(city_beds_predicate(city, beds))


def filter_price_band(listings: DataFrame, lo: float = PRICE_BAND[0],
                      hi: float = PRICE_BAND[1]) -> DataFrame:
    """Listings with ``lo < price <= hi``; a null price drops."""
    return listings.where((F.col("price") > F.lit(float(lo))) & (F.col("price") <= F.lit(float(hi))))


def filter_cities(listings: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Listings whose city is one of ``cities``, matched exactly."""
    return listings.where(F.col("city").isin(list(cities if cities is not None else MEDIAN_CITIES)))


def filter_labels(listings: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Listings whose labels contain every given label as an exact element.

    A null labels array matches nothing; an empty label list matches every row.
    """
    labels = [CATS_LABEL, DOGS_LABEL] if labels is None else list(labels)
    cond = F.lit(True)
    for label in labels:
        cond = cond & F.coalesce(F.array_contains(F.col("labels"), F.lit(label)), F.lit(False))
    return listings.where(cond)


def filter_known_beds(listings: DataFrame) -> DataFrame:
    """Listings whose bedroom count is known (0 and 0.5 included)."""
    return listings.where(F.col("beds").isNotNull())
