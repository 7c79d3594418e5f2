"""From landed JSON lines to typed listing rows.

A line is parsed once with the declared raw-record schema; each later step is
a column expression over the parsed struct, so the whole normalization is one
projection with no shuffle.  Lines that cannot become listings are not
dropped: they carry the first reason that applies and go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions import (
    lower_keys,
    parse_posted,
    parse_price,
    price_is_valid,
    split_position,
)
from rentlens.schema import LISTING_COLUMNS, RAW_SCHEMA
from rentlens.sources.tables import spread

# Reasons a landed record is rejected, in the order they are checked.
REJECT_REASONS = ["malformed", "no_id", "bad_position", "no_city", "no_region",
                  "bad_posted", "no_labels", "bad_price"]


# Scalars are read as they are and checked after; labels keep their order only as a map.
_TYPED_LATER = T.StructType([
    f if isinstance(f.dataType, T.MapType) else T.StructField(f.name, T.VariantType()) for f in RAW_SCHEMA]
    + [T.StructField("_end", T.StringType())])


def _of_type(value: Column, kind: T.DataType) -> Column:
    """``value`` if its JSON type is that of ``kind``, else null."""
    if isinstance(kind, T.MapType):
        return value
    found = F.schema_of_variant(value)
    fits = found == "STRING" if isinstance(kind, T.StringType) else found.rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return F.when(fits, F.try_variant_get(value, "$", kind.simpleString()))


def parse_json_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse each line with the raw record schema and flag lines that are not records.

    ``corrupt`` is true for blank, truncated or non-object lines; their fields
    are all null.  A field holding the wrong JSON type is null on its own while
    the rest of the record is kept.  Other input columns are carried along.
    """
    line = F.col(line_col)
    keep = [c for c in lines.columns if c != line_col]
    # Read as the first of two array elements, the second a mark of this very line: with
    # anything else after its object, the line is malformed or the mark is not found in place.
    mark = F.xxhash64(line).cast("string")
    whole = F.from_json(F.concat(F.lit("["), line, F.lit(',{"_end":"'), mark, F.lit('"}]')),
                        T.ArrayType(_TYPED_LATER), {"allowSingleQuotes": "false"})
    alone = lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1))["_end"] == mark), F.get(found, F.lit(0)))
    # Bound once as an array's only element, so that each line is parsed once.
    parsed = spread(lines).select(*keep, F.get(F.transform(F.array(whole), alone), F.lit(0)).alias("_record"))
    rec = F.col("_record")
    fields = F.struct(rec.isNull().alias("corrupt"), *[_of_type(rec[f.name], f.dataType).alias(f.name) for f in RAW_SCHEMA])
    # The fields come out of a generator, so later filters on them stay above
    # it instead of being pushed into the scan, which would parse each line
    # once per field they mention.
    return parsed.select(*keep, F.inline(F.array(fields)))


def records(parsed: DataFrame) -> DataFrame:
    """The non-corrupt rows of :func:`parse_json_lines`."""
    return parsed.where(~F.col("corrupt"))


def normalize_labels(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Lower-cased label keys of each record as an ordered list."""
    keys = keys if keys is not None else ["file_name", "line_no"]
    return records(parsed).select(*keys, lower_keys("labels").alias("labels"))


def split_position_columns(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Latitude and longitude of each record's position text."""
    keys = keys if keys is not None else ["file_name", "line_no"]
    lat, lon = split_position("position")
    return records(parsed).select(*keys, lat.alias("latitude"), lon.alias("longitude"))


def parse_price_column(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each record's price as a number and whether the text was a valid price."""
    keys = keys if keys is not None else ["file_name", "line_no"]
    return records(parsed).select(*keys, parse_price("price").alias("price"),
                                  price_is_valid("price").alias("valid"))


def normalize_place(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """City and region lower-cased, nothing else changed."""
    keys = keys if keys is not None else ["file_name", "line_no"]
    return records(parsed).select(*keys, F.lower("city").alias("city"),
                                  F.lower("region").alias("region"))


def parse_posted_column(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each record's posting time as an instant."""
    keys = keys if keys is not None else ["file_name", "line_no"]
    return records(parsed).select(*keys, parse_posted("posted").alias("posted"))


def _typed(parsed: DataFrame) -> DataFrame:
    """Parsed records with the typed values every later step shares, computed once."""
    lat, lon = split_position("position")
    return parsed.select("*", lat.alias("_latitude"), lon.alias("_longitude"),
                         parse_posted("posted").alias("_posted"), parse_price("price").alias("_price"),
                         price_is_valid("price").alias("_price_ok"))


def reject_reason() -> Column:
    """The first reason a typed record (see :func:`classify`) cannot become a listing, or null."""
    checks = [
        (F.col("corrupt"), "malformed"),
        (F.col("postingid").isNull() | (F.col("postingid") == ""), "no_id"),
        (F.col("_latitude").isNull(), "bad_position"),
        (F.col("city").isNull(), "no_city"),
        (F.col("region").isNull(), "no_region"),
        (F.col("_posted").isNull(), "bad_posted"),
        (F.col("labels").isNull(), "no_labels"),
        (~F.col("_price_ok"), "bad_price"),
    ]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def listing_columns() -> list[Column]:
    """The 13 typed listing columns of a typed record (see :func:`classify`)."""
    exprs = {
        "postingid": F.col("postingid"),
        "posted": F.col("_posted"),
        "region": F.lower("region"),
        "image": F.col("image"),
        "url": F.col("url"),
        "labels": lower_keys("labels"),
        "beds": F.col("beds"),
        "baths": F.col("baths"),
        "city": F.lower("city"),
        "latitude": F.col("_latitude"),
        "longitude": F.col("_longitude"),
        "title": F.col("title"),
        "price": F.col("_price"),
    }
    return [exprs[c].alias(c) for c in LISTING_COLUMNS]


def classify(parsed: DataFrame) -> DataFrame:
    """Parsed rows with their typed values and ``reason``, null for rows that are valid."""
    return _typed(parsed).withColumn("reason", reject_reason())


def normalize_listings(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Valid records as typed listing rows; repeats are kept.

    ``keys`` are the input columns that locate a record (by default its file
    and line number) and are carried in front of the listing columns.
    """
    keys = keys if keys is not None else ["file_name", "line_no"]
    return (classify(parsed).where(F.col("reason").isNull())
            .select(*keys, *listing_columns()))


def listing_rejects(lines: DataFrame, line_col: str = "line",
                    keys: list[str] | None = None) -> DataFrame:
    """Landed lines that cannot become listings, with the line text and reason."""
    keys = keys if keys is not None else ["file_name", "line_no"]
    parsed = parse_json_lines(lines.withColumn("_line", F.col(line_col)), line_col=line_col)
    return (classify(parsed).where(F.col("reason").isNotNull())
            .select(*keys, "reason", F.col("_line").alias(line_col)))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Landed lines parsed, typed and classified, with the line text kept as ``_line``."""
    return classify(parse_json_lines(lines.withColumn("_line", F.col(line_col)), line_col=line_col))


def valid_rows(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Typed listing rows of the valid classified records."""
    keys = keys if keys is not None else ["file_name", "line_no"]
    return classified.where(F.col("reason").isNull()).select(*keys, *listing_columns())


def reject_rows(classified: DataFrame, keys: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """Rejected classified lines: keys, reason and the line text."""
    keys = keys if keys is not None else ["file_name", "line_no"]
    return (classified.where(F.col("reason").isNotNull())
            .select(*keys, "reason", F.col("_line").alias(line_col)))


def split_valid_rejects(lines: DataFrame, line_col: str = "line",
                        keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(valid listing rows, rejected lines) of one batch of landed lines."""
    classified = classify_lines(lines, line_col)
    return valid_rows(classified, keys), reject_rows(classified, keys, line_col)


def alias_region(df: DataFrame, aliases: DataFrame | dict[str, str] | None = None,
                 region_col: str = "region") -> DataFrame:
    """Report a region under the code it is an alias of (``ca-yk`` as ``ca-yt``).

    ``aliases`` is either a small DataFrame of ``(region, alias_of)`` pairs,
    joined in (Spark broadcasts it when its measured size allows), or a dict.
    Regions without an alias are unchanged; matching is exact.
    """
    if aliases is None:
        aliases = {"ca-yk": "ca-yt"}
    if isinstance(aliases, dict):
        mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        return df.withColumn(region_col, F.coalesce(F.try_element_at(mapping, F.col(region_col)),
                                                    F.col(region_col)))
    pairs = aliases.select(F.col("region").alias("_alias_from"), F.col("alias_of").alias("_alias_to"))
    joined = df.join(pairs, df[region_col] == pairs["_alias_from"], "left")
    return (joined.withColumn(region_col, F.coalesce("_alias_to", region_col))
            .drop("_alias_from", "_alias_to"))
