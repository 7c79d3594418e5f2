"""Favourite and browse jobs over a folder of stored tables.

Parameters a user would pass (user id, city, cursor) have the defaults of
the browse page: the first page of the default city for the heaviest user.
The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import favorites as fav
from rentlens.operators import paging
from rentlens.operators.filters import filter_city_beds
from rentlens.schema import LISTING_COLUMNS, PAGE_SIZE
from rentlens.session import new_work_dir
from rentlens.sources import versioned
from rentlens.sources.tables import listing_store, saved_favorites, toggle_events

DEFAULT_USER = "u0000000"


def dedupe_toggles(spark: SparkSession, base_dir: str) -> DataFrame:
    return fav.dedupe_toggles(toggle_events(spark, base_dir))


def toggle_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return fav.toggle_rejects(toggle_events(spark, base_dir), listing_store(spark, base_dir))


def late_toggles_job(spark: SparkSession, events: DataFrame, output_root: str) -> DataFrame:
    """Find late requests, publish them under ``output_root`` and return them.

    The requests are deduplicated once for both levels of the running maximum.
    """
    reqs = fav.requests(events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        target = versioned.publish(fav.late_toggles(events, requests=reqs), output_root, 1)
    finally:
        reqs.unpersist()
    return spark.read.parquet(target)


def late_toggles(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_toggles_job(spark, toggle_events(spark, base_dir), new_work_dir(spark, "late_toggles"))


def replay_favorites_job(spark: SparkSession, events: DataFrame, listings: DataFrame,
                         output_root: str, version: int = 1) -> DataFrame:
    """Rebuild every favourite set, publish it and its rejected toggles, return the sets.

    The requests are deduplicated once; the rejects and both passes of the
    closed form read that.
    """
    reqs = fav.requests(events).persist(StorageLevel.MEMORY_AND_DISK)
    valid = fav.valid_toggles(events, listings, reqs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sets = fav.replay_favorites(events, listings, valid)
        root = output_root.rstrip("/")
        versioned.publish(fav.toggle_rejects(events, listings, reqs), f"{root}/toggle_rejects", version)
        target = versioned.publish(sets, f"{root}/favorites", version)
    finally:
        valid.unpersist()
        reqs.unpersist()
    return spark.read.parquet(target)


def favorites_run_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of every user's current single-city run, which the favourites stream keeps."""
    return fav.run_sizes(toggle_events(spark, base_dir), listing_store(spark, base_dir))


def replay_favorites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Favourite sets replayed from the folder's toggle requests, written to a fresh table."""
    return replay_favorites_job(spark, toggle_events(spark, base_dir), listing_store(spark, base_dir),
                                new_work_dir(spark, "replay_favorites"))


def favorites_add(spark: SparkSession, base_dir: str) -> DataFrame:
    return fav.favorites_add(saved_favorites(spark, base_dir),
                             fav.request_pairs(toggle_events(spark, base_dir)))


def favorites_remove(spark: SparkSession, base_dir: str) -> DataFrame:
    return fav.favorites_remove(saved_favorites(spark, base_dir),
                                fav.request_pairs(toggle_events(spark, base_dir)))


def favorites_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    return fav.favorites_reset(saved_favorites(spark, base_dir), toggle_events(spark, base_dir))


def favorite_posting_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return fav.favorite_posting_city(saved_favorites(spark, base_dir), listing_store(spark, base_dir))


def favorite_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return fav.favorite_listings(saved_favorites(spark, base_dir), listing_store(spark, base_dir))


def favorite_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    flagged = fav.favorite_flag(listing_store(spark, base_dir), saved_favorites(spark, base_dir),
                                DEFAULT_USER)
    return flagged.select("postingid", "city", "is_favorite")


def favorite_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return fav.favorite_city(saved_favorites(spark, base_dir), listing_store(spark, base_dir))


def page_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return paging.page_first(listing_store(spark, base_dir))


def _id_at_rank(listings: DataFrame, rank: int) -> str:
    """Posting id at 1-based ``rank`` among the default city's listings, or past the end."""
    ids = filter_city_beds(listings).select("postingid").orderBy("postingid").limit(rank)
    row = ids.agg(F.max("postingid").alias("m"), F.count(F.lit(1)).alias("n")).first()
    return row.m if row.m is not None and row.n == rank else (row.m or "") + "~"


def page_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page after the first page of the default city."""
    listings = listing_store(spark, base_dir)
    return paging.page_next(listings, _id_at_rank(listings, PAGE_SIZE))


def page_prev(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page before the third page of the default city: rows 21 to 40."""
    listings = listing_store(spark, base_dir)
    return paging.page_prev(listings, _id_at_rank(listings, 2 * PAGE_SIZE + 1))


def browse(listings: DataFrame, saved: DataFrame, userid: str, city: str | None = None,
           beds: float | None = None, cursor: str | None = None, size: int = PAGE_SIZE) -> DataFrame:
    """One browse page with the user's favourites marked."""
    rows = paging.page(listings, cursor, city, beds, size).drop("rank")
    return fav.favorite_flag(rows, saved, userid).select(*LISTING_COLUMNS, "is_favorite")


def browse_listings(spark: SparkSession, base_dir: str, userid: str = DEFAULT_USER, city: str | None = None,
                    beds: float | None = None, cursor: str | None = None) -> DataFrame:
    """One browse page of the stored listings; ``cursor`` is ``first``, ``next_<id>`` or ``prev_<id>``."""
    return browse(listing_store(spark, base_dir), saved_favorites(spark, base_dir), userid, city, beds, cursor)


# Plain-SQL statements over toggle_events, saved_favorites and listing_store.

_REQUESTS = """
d AS (
  SELECT seq, max(userid) AS userid, max(postingid) AS postingid, max(ts) AS ts,
         max(ingested_at) AS ingested_at, count(*) AS copies
  FROM toggle_events GROUP BY seq)
"""

DEDUPE_TOGGLES_SQL = "WITH " + _REQUESTS + "SELECT seq, userid, postingid, ts, ingested_at, copies FROM d"

TOGGLE_REJECTS_SQL = "WITH " + _REQUESTS + """
SELECT seq, userid, postingid, ts,
       CASE WHEN postingid IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM d
WHERE postingid IS NULL OR postingid NOT IN (SELECT postingid FROM listing_store)
"""

LATE_TOGGLES_SQL = "WITH " + _REQUESTS + """,
w AS (
  SELECT seq, userid, ts, ingested_at,
         max(ts) OVER (PARTITION BY userid ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead_ts
  FROM d)
SELECT seq, userid, ts, ingested_at, ahead_ts FROM w WHERE ahead_ts > ts
"""

REPLAY_FAVORITES_SQL = "WITH " + _REQUESTS + """,
v AS (SELECT d.seq, d.userid, d.postingid, d.ts, l.city
      FROM d JOIN listing_store l ON l.postingid = d.postingid),
r AS (
  SELECT *, CASE WHEN city IS DISTINCT FROM lag(city) OVER (PARTITION BY userid ORDER BY ts, seq)
                 THEN 1 ELSE 0 END AS brk
  FROM v),
g AS (
  SELECT *, sum(brk) OVER (PARTITION BY userid ORDER BY ts, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM r),
last AS (SELECT userid, max(run_id) AS last_run FROM g GROUP BY userid)
SELECT g.userid, g.postingid
FROM g JOIN last ON g.userid = last.userid AND g.run_id = last.last_run
GROUP BY g.userid, g.postingid
HAVING count(*) % 2 = 1
"""

FAVORITES_ADD_SQL = """
SELECT DISTINCT userid, postingid FROM (
  SELECT userid, postingid FROM saved_favorites
  UNION ALL
  SELECT userid, postingid FROM toggle_events WHERE postingid IS NOT NULL)
"""

FAVORITES_REMOVE_SQL = """
SELECT s.userid, s.postingid FROM saved_favorites s
WHERE NOT EXISTS (SELECT 1 FROM toggle_events t
                  WHERE t.userid = s.userid AND t.postingid = s.postingid)
"""

FAVORITES_RESET_SQL = "WITH " + _REQUESTS + """,
n AS (SELECT userid, arg_max(postingid, (ts, seq)) AS postingid
      FROM d WHERE postingid IS NOT NULL GROUP BY userid)
SELECT userid, postingid FROM n
UNION ALL
SELECT userid, postingid FROM saved_favorites WHERE userid NOT IN (SELECT userid FROM n)
"""

FAVORITE_POSTING_CITY_SQL = """
SELECT s.userid, s.postingid, l.city, l.postingid IS NOT NULL AS known
FROM saved_favorites s LEFT JOIN listing_store l ON l.postingid = s.postingid
"""

FAVORITE_LISTINGS_SQL = """
SELECT s.userid, l.* FROM saved_favorites s JOIN listing_store l ON l.postingid = s.postingid
"""

FAVORITE_FLAG_SQL = """
SELECT l.postingid, l.city,
       EXISTS (SELECT 1 FROM saved_favorites s
               WHERE s.userid = 'u0000000' AND s.postingid = l.postingid) AS is_favorite
FROM listing_store l
"""

FAVORITE_CITY_SQL = """
SELECT s.userid, min(s.postingid) AS postingid, arg_min(l.city, s.postingid) AS city
FROM saved_favorites s JOIN listing_store l ON l.postingid = s.postingid
GROUP BY s.userid
"""

_CITY_ROWS = """
f AS (SELECT *, row_number() OVER (ORDER BY postingid) AS pos
      FROM listing_store WHERE city = 'surrey')
"""

PAGE_FIRST_SQL = "WITH " + _CITY_ROWS + """
SELECT CAST(pos AS INTEGER) AS rank, postingid, posted, region, image, url, labels, beds, baths,
       city, latitude, longitude, title, price
FROM f WHERE pos <= 20
"""

PAGE_NEXT_SQL = "WITH " + _CITY_ROWS + """
SELECT CAST(pos - 20 AS INTEGER) AS rank, postingid, posted, region, image, url, labels, beds, baths,
       city, latitude, longitude, title, price
FROM f WHERE pos > 20 AND pos <= 40
"""

PAGE_PREV_SQL = "WITH " + _CITY_ROWS + """,
c AS (SELECT count(*) AS n FROM f),
b AS (SELECT f.* FROM f, c WHERE f.pos < least(41, n + 1)),
t AS (SELECT b.*, row_number() OVER (ORDER BY postingid DESC) AS back FROM b)
SELECT CAST(row_number() OVER (ORDER BY postingid) AS INTEGER) AS rank, postingid, posted, region,
       image, url, labels, beds, baths, city, latitude, longitude, title, price
FROM t WHERE back <= 20
"""

BROWSE_LISTINGS_SQL = "WITH " + _CITY_ROWS + """
SELECT postingid, posted, region, image, url, labels, beds, baths, city, latitude, longitude, title,
       price,
       EXISTS (SELECT 1 FROM saved_favorites s
               WHERE s.userid = 'u0000000' AND s.postingid = f.postingid) AS is_favorite
FROM f WHERE pos <= 20
"""
