"""Keyset paging of browse results by posting id.

A page is a filter on the key followed by ``orderBy(key).limit(size)``, which
Spark plans as a top-k per partition (``TakeOrderedAndProject``): no full
sort and no offset, whatever the table size.  Only the page itself, at most
``size`` rows, is numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.filters import filter_city_beds
from rentlens.schema import LISTING_COLUMNS, PAGE_SIZE


def _ranked(page: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.orderBy("postingid")).cast("int")
    return page.select(rank.alias("rank"), *LISTING_COLUMNS)


def page_first(listings: DataFrame, city: str | None = None, beds: float | None = None,
               size: int = PAGE_SIZE) -> DataFrame:
    """The ``size`` matching rows with the smallest posting ids, ranked from 1."""
    rows = filter_city_beds(listings, city, beds)
    return _ranked(rows.orderBy("postingid").limit(size))


def page_next(listings: DataFrame, cursor: str, city: str | None = None,
              beds: float | None = None, size: int = PAGE_SIZE) -> DataFrame:
    """The ``size`` matching rows right after ``cursor`` (which need not exist)."""
    rows = filter_city_beds(listings, city, beds).where(F.col("postingid") > F.lit(cursor))
    return _ranked(rows.orderBy("postingid").limit(size))


def page_prev(listings: DataFrame, cursor: str, city: str | None = None,
              beds: float | None = None, size: int = PAGE_SIZE) -> DataFrame:
    """The ``size`` matching rows right before ``cursor``, ranked in ascending order."""
    rows = filter_city_beds(listings, city, beds).where(F.col("postingid") < F.lit(cursor))
    return _ranked(rows.orderBy(F.col("postingid").desc()).limit(size))


def page(listings: DataFrame, cursor: str | None, city: str | None = None,
         beds: float | None = None, size: int = PAGE_SIZE) -> DataFrame:
    """The page a browse cursor names: ``first``, ``next_<id>`` or ``prev_<id>``.

    A null cursor means the first page.
    """
    if cursor is None or cursor == "first":
        return page_first(listings, city, beds, size)
    if cursor.startswith("next_"):
        return page_next(listings, cursor[len("next_"):], city, beds, size)
    if cursor.startswith("prev_"):
        return page_prev(listings, cursor[len("prev_"):], city, beds, size)
    raise ValueError(f"unknown cursor {cursor!r}: expected first, next_<id> or prev_<id>")
