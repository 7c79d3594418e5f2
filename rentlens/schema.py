"""Schemas and default parameters of the listing data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve keys of a raw listing record, in the order the crawler writes them.
RAW_FIELDS = ["postingid", "region", "city", "position", "url", "title", "image",
              "posted", "price", "beds", "baths", "labels"]

RAW_SCHEMA = T.StructType([
    T.StructField("postingid", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("posted", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("beds", T.DoubleType()),
    T.StructField("baths", T.DoubleType()),
    T.StructField("labels", T.MapType(T.StringType(), T.IntegerType())),
])

# The typed listing table, keyed by postingid: the key first, then the other
# columns alphabetically, which is the column order of the listing store.
LISTING_COLUMNS = ["postingid", "posted", "region", "image", "url", "labels", "beds",
                   "baths", "city", "latitude", "longitude", "title", "price"]

LISTING_SCHEMA = T.StructType([
    T.StructField("postingid", T.StringType()),
    T.StructField("posted", T.TimestampType()),
    T.StructField("region", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("beds", T.DoubleType()),
    T.StructField("baths", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

LISTING_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LISTING_SCHEMA.fields)

# Landed crawler output: one row per line of a landed JSON-lines file.
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TOGGLE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("userid", T.StringType()),
    T.StructField("postingid", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

FAVORITE_SCHEMA = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("postingid", T.StringType()),
])

# City used by the browse page when none is given.
DEFAULT_CITY = "surrey"
# Rows per browse page.
PAGE_SIZE = 20
# Price band of the average-price and box-plot reports: lo < price <= hi.
PRICE_BAND = (0.0, 5000.0)
# Cities compared in the median-rent report.
MEDIAN_CITIES = ["calgary", "edmonton", "montreal", "ottawa", "toronto", "vancouver", "waterloo"]
# Bedroom counts shown in the median-rent report.
MEDIAN_BEDS = [1.0, 2.0, 3.0]
# Amenity labels, matched exactly.
CATS_LABEL = "cats are ok - purrr"
DOGS_LABEL = "dogs are ok - wooof"
WHEELCHAIR_LABEL = "wheelchair accessible"
# Clustering: features, number of clusters and Lloyd rounds.
FEATURE_COLUMNS = ["beds", "baths", "price"]
KMEANS_K = 15
KMEANS_ROUNDS = 10
KMEANS_SEED = 1
# Seed of the crawl: the page listing every regional site.
CRAWL_SEED = "https://www.example.org/about/sites"
# Id of the HTML table that lists proxies.
PROXY_TABLE_ID = "proxylisttable"

# A store that lines are merged into also keeps the file and line each row came from.
PROVENANCE = ["_file_name", "_line_no"]
STORE_COLUMNS = LISTING_COLUMNS + PROVENANCE
STORE_SCHEMA = T.StructType(LISTING_SCHEMA.fields + [T.StructField("_file_name", T.StringType()),
                                                     T.StructField("_line_no", T.LongType())])
# The same as a table of its own, for rows that came from a line.
LANDED_SCHEMA = T.StructType([STORE_SCHEMA["postingid"], *[STORE_SCHEMA[c] for c in PROVENANCE]])
