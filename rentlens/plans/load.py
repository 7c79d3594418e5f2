"""Loading landed crawler lines into the typed listing table.

The load is one projection (parse, check, type), one aggregate per posting
id and, for a merge, one join against the current store.  Rejected lines are
kept with their file, line number and reason in a quarantine table.  Outputs
are written as new table versions (see :mod:`rentlens.sources.versioned`), so a
rerun never overwrites what it reads and loading the same lines twice changes
nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import normalize as N
from rentlens.operators.upsert import merge_records
from rentlens.schema import LINE_SCHEMA, LISTING_DDL, LISTING_SCHEMA, STORE_SCHEMA
from rentlens.session import new_work_dir
from rentlens.sources import versioned
from rentlens.sources.jsonl import append_jsonl, read_jsonl
from rentlens.sources.tables import listing_store, posting_lines


def load_listings_job(spark: SparkSession, lines_path: str, output_root: str) -> DataFrame:
    """Load a table of landed lines into the listing table under ``output_root``.

    Reads ``lines_path`` (a Parquet table of ``file_name, line_no, line``),
    quarantines rejected lines to ``<output_root>/rejects`` and merges the
    listings into ``<output_root>/listings`` as a new version.  Loading lines
    again, all or some of them, changes no listing.  Returns the new version.
    """
    store_root = f"{output_root.rstrip('/')}/listings"
    current = versioned.latest_version(spark, store_root)
    if current is None:
        version, store = 1, spark.createDataFrame([], STORE_SCHEMA)
    else:
        version, store = current[0] + 1, spark.read.schema(STORE_SCHEMA).parquet(current[1])
    return upsert_listings_job(spark, store, spark.read.schema(LINE_SCHEMA).parquet(lines_path), output_root, version)


def upsert_listings_job(spark: SparkSession, store: DataFrame, lines: DataFrame,
                        output_root: str, version: int) -> DataFrame:
    """Merge a batch of landed lines into ``store`` and publish the result.

    ``store`` is read, never written; the merged table becomes version
    ``version`` under ``<output_root>/listings``, with the file and line each row
    came from, and the batch's rejects go to ``<output_root>/rejects``.
    """
    root = output_root.rstrip("/")
    # Both outputs read the classified lines; parse each line once for both.
    classified = N.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    merged, decided = merge_records(store, N.valid_rows(classified))
    try:
        versioned.publish(N.reject_rows(classified), f"{root}/rejects", version)
        target = versioned.publish(merged, f"{root}/listings", version)
    finally:
        decided.unpersist()
        classified.unpersist()
    return spark.read.schema(LISTING_SCHEMA).parquet(target)


def write_table_roundtrip(df: DataFrame, table: str, location: str, fmt: str = "parquet",
                          options: dict[str, str] | None = None) -> DataFrame:
    """Write listings to the new typed table ``table`` and read it back by name.

    The table is declared with the 13-column listing schema at ``location``, with
    the format's ``options``.  A name already taken is an error, so no call touches
    another's rows.
    """
    spark = df.sparkSession
    given = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    spark.sql(f"CREATE TABLE {table} ({LISTING_DDL}) USING {fmt} {f'OPTIONS ({given})' if given else ''} "
              f"LOCATION '{location}'")
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields])
    typed.write.insertInto(table, overwrite=True)
    return spark.read.table(table)


# Jobs over a folder of stored tables.

def parse_json_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.parse_json_lines(posting_lines(spark, base_dir))


def normalize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.normalize_labels(parse_json_lines(spark, base_dir))


def split_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.split_position_columns(parse_json_lines(spark, base_dir))


def parse_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.parse_price_column(parse_json_lines(spark, base_dir))


def normalize_place(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.normalize_place(parse_json_lines(spark, base_dir))


def parse_posted(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.parse_posted_column(parse_json_lines(spark, base_dir))


def normalize_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.normalize_listings(parse_json_lines(spark, base_dir))


def listing_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.listing_rejects(posting_lines(spark, base_dir))


def load_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the folder's landed lines into a fresh listing table and read it back."""
    return load_listings_job(spark, f"{base_dir.rstrip('/')}/posting_lines.parquet",
                             new_work_dir(spark, "load_listings"))


def upsert_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the folder's landed lines into its listing store, as a new store version."""
    return upsert_listings_job(spark, listing_store(spark, base_dir), posting_lines(spark, base_dir),
                               new_work_dir(spark, "upsert_listings"), version=1)


def export_raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the landed records as JSON lines to a fresh folder and read them back."""
    parsed = N.records(parse_json_lines(spark, base_dir))
    target = new_work_dir(spark, "export_raw_records")
    append_jsonl(parsed, target)
    return read_jsonl(spark, target)


def table_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the listing store to a typed table and read it back under a name."""
    location = new_work_dir(spark, "table_roundtrip")
    name = f"listings_{location.rpartition('-')[2]}"
    return write_table_roundtrip(listing_store(spark, base_dir), name, location)


# Plain-SQL statements over table posting_lines.

PARSED_LINES_SQL = """
WITH t AS (
  SELECT file_name, line_no, line,
         CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j0
  FROM posting_lines),
o AS (
  SELECT file_name, line_no, line,
         CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j
  FROM t),
p AS (
  SELECT file_name, line_no, line, j, j IS NULL AS corrupt,
         CASE WHEN json_type(j, '$.postingid') = 'VARCHAR' THEN j ->> '$.postingid' END AS postingid,
         CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN j ->> '$.region' END AS region,
         CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN j ->> '$.city' END AS city,
         CASE WHEN json_type(j, '$.position') = 'VARCHAR' THEN j ->> '$.position' END AS position,
         CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN j ->> '$.url' END AS url,
         CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j ->> '$.title' END AS title,
         CASE WHEN json_type(j, '$.image') = 'VARCHAR' THEN j ->> '$.image' END AS image,
         CASE WHEN json_type(j, '$.posted') = 'VARCHAR' THEN j ->> '$.posted' END AS posted,
         CASE WHEN json_type(j, '$.price') = 'VARCHAR' THEN j ->> '$.price' END AS price,
         CASE WHEN json_type(j, '$.beds') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(j ->> '$.beds' AS DOUBLE) END AS beds,
         CASE WHEN json_type(j, '$.baths') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(j ->> '$.baths' AS DOUBLE) END AS baths,
         CASE WHEN json_type(j, '$.labels') = 'OBJECT' THEN json_keys(j, '$.labels') END AS label_keys
  FROM o),
q AS (
  SELECT *,
         string_split(position, ';') AS pos_parts,
         regexp_replace(regexp_replace(price, '^\\$', ''), ',', '', 'g') AS price_digits,
         CASE WHEN regexp_full_match(posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})')
              THEN TRY_CAST(regexp_replace(posted, '([+-][0-9]{2})([0-9]{2})$', '\\1:\\2') AS TIMESTAMPTZ) END AS posted_ts
  FROM p),
n AS (
  SELECT *,
         CASE WHEN regexp_full_match(pos_parts[1], '[+-]?[0-9]+(\\.[0-9]+)?')
               AND regexp_full_match(pos_parts[2], '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(pos_parts[1] AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(pos_parts[1], '[+-]?[0-9]+(\\.[0-9]+)?')
               AND regexp_full_match(pos_parts[2], '[+-]?[0-9]+(\\.[0-9]+)?')
              THEN CAST(pos_parts[2] AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(price_digits, '[0-9]+(\\.[0-9]+)?') THEN CAST(price_digits AS DOUBLE) END AS price_num,
         price IS NULL OR regexp_full_match(price_digits, '[0-9]+(\\.[0-9]+)?') AS price_valid
  FROM q),
c AS (
  SELECT *,
         CASE WHEN corrupt THEN 'malformed'
              WHEN postingid IS NULL OR postingid = '' THEN 'no_id'
              WHEN latitude IS NULL THEN 'bad_position'
              WHEN city IS NULL THEN 'no_city'
              WHEN region IS NULL THEN 'no_region'
              WHEN posted_ts IS NULL THEN 'bad_posted'
              WHEN label_keys IS NULL THEN 'no_labels'
              WHEN NOT price_valid THEN 'bad_price' END AS reason
  FROM n)
"""

_RAW_COLUMNS = """
postingid, region, city, position, url, title, image, posted, price, beds, baths,
CASE WHEN label_keys IS NOT NULL THEN CAST(j -> '$.labels' AS MAP(VARCHAR, INTEGER)) END AS labels
"""

PARSE_JSON_LINES_SQL = PARSED_LINES_SQL + "SELECT file_name, line_no, corrupt, " + _RAW_COLUMNS + " FROM c"

EXPORT_RAW_RECORDS_SQL = PARSED_LINES_SQL + "SELECT " + _RAW_COLUMNS + " FROM c WHERE NOT corrupt"

NORMALIZE_LABELS_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, list_transform(label_keys, lambda k: lower(k)) AS labels
FROM c WHERE NOT corrupt
"""

SPLIT_POSITION_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, latitude, longitude FROM c WHERE NOT corrupt
"""

PARSE_PRICE_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, price_num AS price, price_valid AS valid FROM c WHERE NOT corrupt
"""

NORMALIZE_PLACE_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, lower(city) AS city, lower(region) AS region FROM c WHERE NOT corrupt
"""

PARSE_POSTED_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, posted_ts AS posted FROM c WHERE NOT corrupt
"""

NORMALIZED_COLUMNS_SQL = """
postingid, posted_ts AS posted, lower(region) AS region, image, url,
list_transform(label_keys, lambda k: lower(k)) AS labels, beds, baths, lower(city) AS city,
latitude, longitude, title, price_num AS price
"""

NORMALIZE_LISTINGS_SQL = PARSED_LINES_SQL + (
    "SELECT file_name, line_no, " + NORMALIZED_COLUMNS_SQL + " FROM c WHERE reason IS NULL")

LISTING_REJECTS_SQL = PARSED_LINES_SQL + """
SELECT file_name, line_no, reason, line FROM c WHERE reason IS NOT NULL
"""

LOAD_LISTINGS_SQL = PARSED_LINES_SQL + """,
v AS (
  SELECT file_name, line_no, """ + NORMALIZED_COLUMNS_SQL + """ FROM c WHERE reason IS NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY postingid
                               ORDER BY posted DESC, file_name DESC, line_no DESC) AS rn
  FROM v)
SELECT postingid, posted, region, image, url, labels, beds, baths, city, latitude, longitude, title, price
FROM r WHERE rn = 1
"""

UPSERT_LISTINGS_SQL = PARSED_LINES_SQL + """,
v AS (
  SELECT file_name, line_no, """ + NORMALIZED_COLUMNS_SQL + """ FROM c WHERE reason IS NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY postingid
                               ORDER BY posted DESC, file_name DESC, line_no DESC) AS rn
  FROM v),
b AS (
  SELECT postingid, posted, region, image, url, labels, beds, baths, city, latitude, longitude, title, price
  FROM r WHERE rn = 1)
SELECT b.* FROM b LEFT JOIN listing_store s USING (postingid)
WHERE s.postingid IS NULL OR b.posted >= s.posted
UNION ALL
SELECT s.* FROM listing_store s LEFT JOIN b USING (postingid)
WHERE b.postingid IS NULL OR b.posted < s.posted
"""

TABLE_ROUNDTRIP_SQL = "SELECT * FROM listing_store"

PRICE_CHANGES_SQL = PARSED_LINES_SQL + """,
v AS (
  SELECT file_name, line_no, postingid, posted_ts AS posted, price_num AS price FROM c WHERE reason IS NULL),
g AS (
  SELECT postingid, count(*) AS records, count(DISTINCT price) AS prices,
         arg_min({'posted': posted, 'price': price}, (posted, file_name, line_no)) AS f,
         arg_max({'posted': posted, 'price': price}, (posted, file_name, line_no)) AS l
  FROM v GROUP BY postingid)
SELECT postingid, records, prices, f.posted AS first_posted, f.price AS first_price,
       l.posted AS last_posted, l.price AS last_price, l.price - f.price AS change
FROM g WHERE records > 1
"""
