"""The listing history as a table, and favourites' rents then and now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import normalize as N
from rentlens.operators.favorites import saved_at
from rentlens.operators.history import listing_history as history_of
from rentlens.operators.history import with_held_versions
from rentlens.plans.load import NORMALIZED_COLUMNS_SQL, PARSED_LINES_SQL
from rentlens.plans.favorites import REPLAY_FAVORITES_SQL
from rentlens.session import new_work_dir
from rentlens.sources.tables import listing_store, materialize, posting_lines, toggle_events


def listing_history_job(store: DataFrame, lines: DataFrame, output: str) -> DataFrame:
    """Write the history of ``store`` and landed ``lines`` to the new folder ``output`` and read it back."""
    return materialize(history_of(store, N.normalize_listings(N.parse_json_lines(lines))), output)


def listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state each posting has been in, with the time it held."""
    return listing_history_job(listing_store(spark, base_dir), posting_lines(spark, base_dir),
                               new_work_dir(spark, "listing_history"))


def rent_since_saved(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every favourite, the posting's rent when the user saved it and its rent now."""
    saved = saved_at(toggle_events(spark, base_dir), listing_store(spark, base_dir))
    found = with_held_versions(saved, listing_history(spark, base_dir), "saved_at", ["version", "price"])
    return found.select("userid", "postingid", "saved_at", F.col("held.version").alias("version"),
                        F.col("held.price").alias("price_then"), F.col("newest.price").alias("price_now"))


_HISTORY_SQL = PARSED_LINES_SQL + """,
v AS (
  SELECT file_name, line_no, """ + NORMALIZED_COLUMNS_SQL + """ FROM c WHERE reason IS NULL
  UNION ALL BY NAME SELECT NULL AS file_name, NULL AS line_no, * FROM listing_store),
u AS (
  SELECT DISTINCT ON (postingid, posted) * FROM v
  ORDER BY postingid, posted, file_name DESC NULLS LAST, line_no DESC NULLS LAST),
s AS (
  SELECT *, {'region': region, 'image': image, 'url': url, 'labels': labels, 'beds': beds, 'baths': baths, 'city': city,
             'latitude': latitude, 'longitude': longitude, 'title': title, 'price': price} AS state
  FROM u),
d AS (
  SELECT *, CASE WHEN lag(state) OVER w IS NOT DISTINCT FROM state THEN 0 ELSE 1 END AS changed
  FROM s WINDOW w AS (PARTITION BY postingid ORDER BY posted)),
numbered AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY postingid ORDER BY posted) AS INTEGER) AS version FROM d),
g AS (
  SELECT postingid, version, min(posted) AS valid_from, count(*) AS records, arg_min(state, posted) AS state
  FROM numbered GROUP BY postingid, version),
h AS (
  SELECT postingid, version, valid_from, lead(valid_from) OVER (PARTITION BY postingid ORDER BY version) AS valid_to,
         records, unnest(state)
  FROM g)
"""

LISTING_HISTORY_SQL = _HISTORY_SQL + "SELECT * FROM h"

# Every version of a favourite's posting is looked at.
RENT_SINCE_SAVED_SQL = _HISTORY_SQL + ", f AS (" + REPLAY_FAVORITES_SQL + """),
request AS (
  SELECT userid, postingid, arg_max(ts, (ts, seq)) AS saved_at FROM toggle_events GROUP BY userid, postingid)
SELECT f.userid, f.postingid, r.saved_at, h.version, h.price AS price_then, e.price AS price_now
FROM f JOIN request r USING (userid, postingid)
LEFT JOIN h ON h.postingid = f.postingid AND h.valid_from <= r.saved_at AND (h.valid_to > r.saved_at OR h.valid_to IS NULL)
LEFT JOIN h e ON e.postingid = f.postingid AND e.valid_to IS NULL
"""
