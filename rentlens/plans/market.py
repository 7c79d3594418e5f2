"""Market reports of the analytics page, run against a folder of stored tables.

Each function takes a session and the folder holding ``listing_store`` and
``region_domain`` and returns the report as a lazy DataFrame.  The ``*_SQL``
constants state the same reports in plain SQL over those two tables; the test
suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import filters, reports
from rentlens.operators.normalize import alias_region, normalize_listings, parse_json_lines
from rentlens.sources.tables import listing_store, posting_lines, region_aliases, region_domain


def listing_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.listing_count(listing_store(spark, base_dir))


def alias_region_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """postingid and region, with the old Yukon code reported as the current one."""
    listings = listing_store(spark, base_dir).select("postingid", "region")
    return alias_region(listings, region_aliases(region_domain(spark, base_dir)))


def posts_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.posts_by_region(listing_store(spark, base_dir), region_domain(spark, base_dir))


def avg_price_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.avg_price_by_region(listing_store(spark, base_dir),
                                       region_domain(spark, base_dir))


def median_rent(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.median_rent(listing_store(spark, base_dir))


def median_rent_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.median_rent_approx(listing_store(spark, base_dir))


def median_rent_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.median_rent_pivot(listing_store(spark, base_dir))


def pet_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.pet_share(listing_store(spark, base_dir))


def wheelchair_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.wheelchair_share(listing_store(spark, base_dir))


def price_boxplot(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.price_boxplot(listing_store(spark, base_dir))


def price_boxplot_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.price_boxplot_approx(listing_store(spark, base_dir))


def rent_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly median rent per region and its change, to see whether rents rise or fall."""
    return reports.rent_trend(listing_store(spark, base_dir))


def neighborhood_rent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's rent against like listings nearby, to spot bargains and fake offers."""
    return reports.neighborhood_rent(listing_store(spark, base_dir))


def posts_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.posts_by_weekday(listing_store(spark, base_dir))


def weekday_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weekday_matrix(listing_store(spark, base_dir), region_domain(spark, base_dir))


def price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.price_histogram(listing_store(spark, base_dir))


def price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-crawled postings in the landed lines and how their rent moved."""
    return reports.price_changes(normalize_listings(parse_json_lines(posting_lines(spark, base_dir))))


def filter_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings of the default browse city."""
    return filters.filter_city(listing_store(spark, base_dir), None)


def filter_city_beds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings of the default browse city, any bedroom count (no count given)."""
    return filters.filter_city_beds(listing_store(spark, base_dir), None, None)


def filter_price_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.filter_price_band(listing_store(spark, base_dir)).select("postingid", "price")


def filter_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return (filters.filter_cities(listing_store(spark, base_dir))
            .select("postingid", "city", "beds", "price"))


def filter_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.filter_labels(listing_store(spark, base_dir)).select("postingid", "labels")


def filter_known_beds(spark: SparkSession, base_dir: str) -> DataFrame:
    return filters.filter_known_beds(listing_store(spark, base_dir)).select("postingid", "city", "beds")


# Plain-SQL statements of the reports over tables listing_store and region_domain.

ALIAS_REGION_SQL = """
SELECT l.postingid, coalesce(d.alias_of, l.region) AS region
FROM listing_store l
LEFT JOIN region_domain d ON d.region = l.region AND d.alias_of IS NOT NULL
"""

LISTING_COUNT_SQL = "SELECT count(*) AS n FROM listing_store"

POSTS_BY_REGION_SQL = """
WITH a AS (
  SELECT coalesce(d.alias_of, l.region) AS region
  FROM listing_store l
  LEFT JOIN region_domain d ON d.region = l.region AND d.alias_of IS NOT NULL),
c AS (SELECT region, count(*) AS posts FROM a GROUP BY region),
m AS (SELECT region FROM region_domain WHERE map_pos IS NOT NULL)
SELECT coalesce(c.region, m.region) AS region, coalesce(c.posts, 0) AS posts
FROM c FULL OUTER JOIN m ON c.region = m.region
"""

AVG_PRICE_BY_REGION_SQL = """
WITH a AS (
  SELECT coalesce(d.alias_of, l.region) AS region, l.price
  FROM listing_store l
  LEFT JOIN region_domain d ON d.region = l.region AND d.alias_of IS NOT NULL
  WHERE l.price > 0 AND l.price <= 5000),
c AS (SELECT region, floor(avg(price) * 100 + 0.5) / 100 AS avg_price FROM a GROUP BY region),
m AS (SELECT region FROM region_domain WHERE map_pos IS NOT NULL)
SELECT coalesce(c.region, m.region) AS region, coalesce(c.avg_price, 0) AS avg_price
FROM c FULL OUTER JOIN m ON c.region = m.region
"""

_MEDIAN_GROUPS = """
g AS (
  SELECT city, beds, CASE WHEN NOT isnan(price) THEN price END AS p
  FROM listing_store
  WHERE city IN ('calgary', 'edmonton', 'montreal', 'ottawa', 'toronto', 'vancouver', 'waterloo')),
r AS (
  SELECT city, beds, p,
         count(p) OVER (PARTITION BY city, beds ORDER BY p
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(p) OVER (PARTITION BY city, beds) AS m
  FROM g),
med AS (
  SELECT city, beds, count(*) AS n, min(p) FILTER (WHERE p IS NOT NULL AND cum >= 0.5 * m) AS median_price
  FROM r GROUP BY city, beds)
"""

MEDIAN_RENT_SQL = "WITH " + _MEDIAN_GROUPS + "SELECT city, beds, n, median_price FROM med"

MEDIAN_RENT_PIVOT_SQL = "WITH " + _MEDIAN_GROUPS + """,
cities AS (
  SELECT unnest(['calgary', 'edmonton', 'montreal', 'ottawa', 'toronto', 'vancouver', 'waterloo']) AS city)
SELECT c.city,
       max(median_price) FILTER (WHERE beds = 1) AS rent1,
       max(median_price) FILTER (WHERE beds = 2) AS rent2,
       max(median_price) FILTER (WHERE beds = 3) AS rent3
FROM cities c LEFT JOIN med ON med.city = c.city
GROUP BY c.city
"""

PET_SHARE_SQL = """
WITH f AS (
  SELECT coalesce(list_contains(labels, 'cats are ok - purrr'), false) AS cats,
         coalesce(list_contains(labels, 'dogs are ok - wooof'), false) AS dogs
  FROM listing_store),
c AS (
  SELECT 'cats' AS category, count(*) FILTER (WHERE cats AND NOT dogs) AS n FROM f
  UNION ALL SELECT 'dogs', count(*) FILTER (WHERE dogs AND NOT cats) FROM f
  UNION ALL SELECT 'both', count(*) FILTER (WHERE cats AND dogs) FROM f
  UNION ALL SELECT 'none', count(*) FILTER (WHERE NOT cats AND NOT dogs) FROM f),
t AS (SELECT count(*) AS total FROM listing_store)
SELECT category, n,
       CASE WHEN total > 0 THEN ((20000 * n + total) // (2 * total)) / 100.0 END AS pct
FROM c, t
"""

WHEELCHAIR_SHARE_SQL = """
WITH f AS (
  SELECT coalesce(list_contains(labels, 'wheelchair accessible'), false) AS w FROM listing_store),
c AS (
  SELECT 'wheelchair' AS category, count(*) FILTER (WHERE w) AS n FROM f
  UNION ALL SELECT 'none', count(*) FILTER (WHERE NOT w) FROM f),
t AS (SELECT count(*) AS total FROM listing_store)
SELECT category, n,
       CASE WHEN total > 0 THEN ((20000 * n + total) // (2 * total)) / 100.0 END AS pct
FROM c, t
"""

PRICE_BOXPLOT_SQL = """
WITH b AS (SELECT region, price FROM listing_store WHERE price > 0 AND price <= 5000),
r AS (
  SELECT region, price,
         count(*) OVER (PARTITION BY region ORDER BY price
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY region) AS m
  FROM b)
SELECT region,
       min(price) AS min_price,
       min(price) FILTER (WHERE cum >= 0.25 * m) AS q1,
       min(price) FILTER (WHERE cum >= 0.5 * m) AS median_price,
       min(price) FILTER (WHERE cum >= 0.75 * m) AS q3,
       max(price) AS max_price
FROM r GROUP BY region
"""

POSTS_BY_WEEKDAY_SQL = """
SELECT region, CAST(dayofweek(timezone('UTC', posted)) + 1 AS INTEGER) AS day, count(*) AS posts
FROM listing_store GROUP BY ALL
"""

WEEKDAY_MATRIX_SQL = """
WITH c AS (
  SELECT region, dayofweek(timezone('UTC', posted)) + 1 AS day, count(*) AS posts
  FROM listing_store GROUP BY ALL)
SELECT d.region, d.weekday_pos AS pos,
       coalesce(sum(posts) FILTER (WHERE day = 1), 0) AS sun,
       coalesce(sum(posts) FILTER (WHERE day = 2), 0) AS mon,
       coalesce(sum(posts) FILTER (WHERE day = 3), 0) AS tue,
       coalesce(sum(posts) FILTER (WHERE day = 4), 0) AS wed,
       coalesce(sum(posts) FILTER (WHERE day = 5), 0) AS thu,
       coalesce(sum(posts) FILTER (WHERE day = 6), 0) AS fri,
       coalesce(sum(posts) FILTER (WHERE day = 7), 0) AS sat
FROM region_domain d LEFT JOIN c ON c.region = d.region
WHERE d.weekday_pos IS NOT NULL
GROUP BY d.region, d.weekday_pos
"""

FILTER_CITY_SQL = "SELECT * FROM listing_store WHERE city = 'surrey'"

FILTER_CITY_BEDS_SQL = "SELECT * FROM listing_store WHERE city = 'surrey'"

FILTER_PRICE_BAND_SQL = "SELECT postingid, price FROM listing_store WHERE price > 0 AND price <= 5000"

FILTER_CITIES_SQL = """
SELECT postingid, city, beds, price FROM listing_store
WHERE city IN ('calgary', 'edmonton', 'montreal', 'ottawa', 'toronto', 'vancouver', 'waterloo')
"""

FILTER_LABELS_SQL = """
SELECT postingid, labels FROM listing_store
WHERE coalesce(list_contains(labels, 'cats are ok - purrr'), false)
  AND coalesce(list_contains(labels, 'dogs are ok - wooof'), false)
"""

FILTER_KNOWN_BEDS_SQL = "SELECT postingid, city, beds FROM listing_store WHERE beds IS NOT NULL"

PRICE_HISTOGRAM_SQL = """
SELECT region, CAST((ceil(price / 250.0) - 1) * 250 AS DOUBLE) AS lo,
       CAST(ceil(price / 250.0) * 250 AS DOUBLE) AS hi, count(*) AS n
FROM listing_store WHERE price > 0 AND price <= 5000
GROUP BY ALL
"""
