"""Market reports over the listing table.

Each report is one lazy aggregate.  Counts and sums are combined map-side
before the shuffle, so a region or city holding a third of the rows costs no
more than any other.  Exact percentiles hold one count per distinct price per
group; the ``*_approx`` variants use a bounded-memory quantile sketch instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions import round_half_up, weekday
from rentlens.operators.filters import filter_cities, filter_price_band
from rentlens.operators.normalize import alias_region
from rentlens.schema import (
    CATS_LABEL,
    DOGS_LABEL,
    MEDIAN_BEDS,
    MEDIAN_CITIES,
    PRICE_BAND,
    WHEELCHAIR_LABEL,
)
from rentlens.sources.tables import map_domain, region_aliases, weekday_domain

WEEKDAY_NAMES = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]
# Rank error of the approximate percentiles: 1 / accuracy of the sketch.
APPROX_ACCURACY = 10000


def zero_fill(agg: DataFrame, domain_keys: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Every domain key appears: a zero row is added per key and values summed.

    ``agg`` holds at most one row per key, so the sum is the aggregate itself
    for keys with data and zero for the rest; keys outside the domain stay.
    """
    zeros = domain_keys.select(F.col(key), *[F.lit(0).cast(agg.schema[c].dataType).alias(c)
                                             for c in value_cols])
    both = agg.select(key, *value_cols).unionByName(zeros)
    return both.groupBy(key).agg(*[F.sum(c).alias(c) for c in value_cols])


def listing_count(listings: DataFrame) -> DataFrame:
    """One row: the number of listings."""
    return listings.agg(F.count(F.lit(1)).alias("n"))


def region_counts(listings: DataFrame) -> DataFrame:
    """Listings per region as stored: (region, posts)."""
    return listings.groupBy("region").agg(F.count(F.lit(1)).alias("posts"))


def posts_from_counts(counts: DataFrame, domain: DataFrame) -> DataFrame:
    """The map's posts per region from per-region counts as stored.

    Regions are aliased first (``ca-yk`` counts as ``ca-yt``), every map region
    appears, with zero when empty, and regions outside the domain are kept.
    """
    aliased = alias_region(counts.select("region", "posts"), region_aliases(domain))
    summed = aliased.groupBy("region").agg(F.sum("posts").cast("bigint").alias("posts"))
    return zero_fill(summed, map_domain(domain), "region", ["posts"])


def posts_by_region(listings: DataFrame, domain: DataFrame) -> DataFrame:
    """Listings per region, aliased first; every map region shown, zero when empty."""
    return posts_from_counts(region_counts(listings.select("region")), domain)


def avg_price_by_region(listings: DataFrame, domain: DataFrame,
                        band: tuple[float, float] = PRICE_BAND) -> DataFrame:
    """Mean in-band price per region to 2 places (half up); map regions zero-filled."""
    in_band = filter_price_band(listings.select("region", "price"), *band)
    aliased = alias_region(in_band, region_aliases(domain))
    means = aliased.groupBy("region").agg(round_half_up(F.avg("price")).alias("avg_price"))
    return zero_fill(means, map_domain(domain), "region", ["avg_price"])


def _valid_price(price: str = "price") -> Column:
    """The price, or null when it is NaN, so percentiles see real prices only."""
    return F.when(~F.isnan(F.col(price)), F.col(price))


def _percentile_disc(column: str, fraction: float) -> Column:
    """Smallest value p such that at least ``fraction`` of the group's values are <= p."""
    return F.expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY `{column}`)")


def median_rent(listings: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Count and exact discrete median price per (city, beds) of the compared cities.

    No price band applies; null beds form a group of their own.
    """
    chosen = filter_cities(listings.select("city", "beds", "price"), MEDIAN_CITIES if cities is None else cities)
    return (chosen.withColumn("_p", _valid_price())
            .groupBy("city", "beds")
            .agg(F.count(F.lit(1)).alias("n"),
                 _percentile_disc("_p", 0.5).alias("median_price")))


def median_rent_approx(listings: DataFrame, cities: list[str] | None = None,
                       accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`median_rent`, from a quantile sketch of bounded size per group.

    The rank error is at most ``1 / accuracy`` of the group size, and the
    result is exact for groups smaller than the sketch.
    """
    chosen = filter_cities(listings.select("city", "beds", "price"), MEDIAN_CITIES if cities is None else cities)
    return (chosen.withColumn("_p", _valid_price())
            .groupBy("city", "beds")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("_p", 0.5, accuracy).alias("median_price")))


def median_rent_pivot(listings: DataFrame, cities: list[str] | None = None,
                      beds: list[float] | None = None) -> DataFrame:
    """One row per compared city with the median rent of each bedroom count.

    Cells are keyed by city, so a missing group gives null in its own cell and
    never shifts another city's values.
    """
    cities = MEDIAN_CITIES if cities is None else cities
    beds = beds or MEDIAN_BEDS
    spark = listings.sparkSession
    medians = median_rent(listings, cities).where(F.col("beds").isin(beds))
    wide = (medians.groupBy("city")
            .pivot("beds", [float(b) for b in beds])
            .agg(F.first("median_price")))
    names = [f"rent{int(b) if float(b).is_integer() else b}" for b in beds]
    wide = wide.select("city", *[F.col(f"`{c}`").alias(n) for c, n in zip(wide.columns[1:], names)])
    city_list = spark.createDataFrame([(c,) for c in cities], "city string")
    return city_list.join(wide, "city", "left").select("city", *names)


def share_pct(n: Column, total: Column) -> Column:
    """``100 n / total`` rounded half up to 2 places, computed exactly in decimals.

    The quotient is rounded from its exact decimal value (1/32 gives 3.13), so
    a share that ends in 5 at the third place always rounds up.
    """
    exact = (n.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")) / total.cast("decimal(20,0)")
    return F.when(total > 0, F.round(exact, 2).cast("double"))


def _share_rows(counts: DataFrame, categories: list[str]) -> DataFrame:
    """Unpivot one row of category counts into (category, n, pct)."""
    long = counts.unpivot("total", categories, "category", "n")
    pct = share_pct(F.col("n"), F.col("total"))
    return long.select("category", F.col("n").cast("bigint").alias("n"), pct.alias("pct"))


def _has(label: str) -> Column:
    return F.coalesce(F.array_contains(F.col("labels"), label), F.lit(False))


def label_counts(listings: DataFrame, cats_label: str = CATS_LABEL, dogs_label: str = DOGS_LABEL,
                 wheelchair_label: str = WHEELCHAIR_LABEL) -> DataFrame:
    """One row of conditional counts behind the pet and wheelchair shares.

    A single pass over the labels; null or empty labels count as neither pet
    and as not wheelchair accessible.
    """
    cats, dogs, wheel = _has(cats_label), _has(dogs_label), _has(wheelchair_label)
    return listings.select("labels").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(cats & ~dogs).alias("cats"),
        F.count_if(dogs & ~cats).alias("dogs"),
        F.count_if(cats & dogs).alias("both"),
        F.count_if(~cats & ~dogs).alias("none"),
        F.count_if(wheel).alias("wheelchair"),
        F.count_if(~wheel).alias("not_wheelchair"),
    )


def pet_share_from_counts(counts: DataFrame) -> DataFrame:
    """(category, n, pct) of the four pet categories from :func:`label_counts`."""
    return _share_rows(counts.select("total", "cats", "dogs", "both", "none"),
                       ["cats", "dogs", "both", "none"])


def wheelchair_share_from_counts(counts: DataFrame) -> DataFrame:
    """(category, n, pct) of ``wheelchair`` and ``none`` from :func:`label_counts`."""
    return _share_rows(counts.select("total", "wheelchair", F.col("not_wheelchair").alias("none")),
                       ["wheelchair", "none"])


def pet_share(listings: DataFrame, cats_label: str = CATS_LABEL,
              dogs_label: str = DOGS_LABEL) -> DataFrame:
    """Percent of listings allowing cats only, dogs only, both or neither."""
    return pet_share_from_counts(label_counts(listings, cats_label, dogs_label))


def wheelchair_share(listings: DataFrame, label: str = WHEELCHAIR_LABEL) -> DataFrame:
    """Percent of listings marked wheelchair accessible, and of the rest."""
    return wheelchair_share_from_counts(label_counts(listings, wheelchair_label=label))


def price_boxplot(listings: DataFrame, band: tuple[float, float] = PRICE_BAND) -> DataFrame:
    """Min, exact discrete quartiles and max of in-band prices per region as stored."""
    in_band = filter_price_band(listings.select("region", "price"), *band)
    return in_band.groupBy("region").agg(
        F.min("price").alias("min_price"),
        _percentile_disc("price", 0.25).alias("q1"),
        _percentile_disc("price", 0.5).alias("median_price"),
        _percentile_disc("price", 0.75).alias("q3"),
        F.max("price").alias("max_price"),
    )


def price_boxplot_approx(listings: DataFrame, band: tuple[float, float] = PRICE_BAND,
                         accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`price_boxplot`, with the three quartiles from one quantile sketch."""
    in_band = filter_price_band(listings.select("region", "price"), *band)
    grouped = in_band.groupBy("region").agg(
        F.min("price").alias("min_price"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.max("price").alias("max_price"),
    )
    return grouped.select("region", "min_price", F.col("_q")[0].alias("q1"),
                          F.col("_q")[1].alias("median_price"), F.col("_q")[2].alias("q3"),
                          "max_price")


def posts_by_weekday(listings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Listings per region as stored and weekday of posting in ``zone`` (1 is Sunday)."""
    session_zone = listings.sparkSession.conf.get("spark.sql.session.timeZone")
    day = weekday("posted", zone, session_zone)
    return (listings.select("region", day.alias("day"))
            .groupBy("region", "day").agg(F.count(F.lit(1)).alias("posts")))


def weekday_matrix(listings: DataFrame, domain: DataFrame, zone: str = "UTC") -> DataFrame:
    """Dense grid of posts per weekday for each weekday-chart region, zeros included.

    Regions outside the chart's domain are left out; regions are not aliased.
    """
    counts = posts_by_weekday(listings, zone)
    wide = counts.groupBy("region").pivot("day", list(range(1, 8))).agg(F.first("posts"))
    wide = wide.select("region", *[F.col(f"`{d}`").alias(WEEKDAY_NAMES[d - 1]) for d in range(1, 8)])
    rows = weekday_domain(domain).withColumnRenamed("weekday_pos", "pos").join(wide, "region", "left")
    return rows.select("region", F.col("pos").cast("int").alias("pos"),
                       *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                         for n in WEEKDAY_NAMES])


# Width, in dollars, of the rent histogram's buckets.
HISTOGRAM_WIDTH = 250.0


def price_histogram(listings: DataFrame, width: float = HISTOGRAM_WIDTH,
                    band: tuple[float, float] = PRICE_BAND) -> DataFrame:
    """In-band rents per region as stored, counted in buckets ``(lo, lo + width]``.

    Buckets are closed on the right like the band itself, so a rent of exactly
    5000 falls in the last bucket below the band's top.  Empty buckets are not
    listed.
    """
    in_band = filter_price_band(listings.select("region", "price"), *band)
    bucket = (F.ceil(F.col("price") / F.lit(width)) - 1).cast("bigint")
    counts = in_band.groupBy("region", bucket.alias("_b")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("region", (F.col("_b") * F.lit(width)).alias("lo"),
                         ((F.col("_b") + 1) * F.lit(width)).alias("hi"), "n")


def price_changes(records: DataFrame) -> DataFrame:
    """Postings landed more than once: how often, and their first and last rent.

    ``records`` are valid normalized records with ``file_name`` and
    ``line_no``; they are ordered by ``(posted, file_name, line_no)``.  One row
    per posting id with at least two records: ``records``, ``prices`` (distinct
    non-null prices), the first and last posting time and rent, and
    ``change``, the last rent minus the first.
    """
    order = F.struct("posted", "file_name", "line_no")
    per_post = records.groupBy("postingid").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("price").alias("prices"),
        F.min_by(F.struct("posted", "price"), order).alias("_first"),
        F.max_by(F.struct("posted", "price"), order).alias("_last"))
    return (per_post.where(F.col("records") > 1)
            .select("postingid", "records", "prices",
                    F.col("_first.posted").alias("first_posted"), F.col("_first.price").alias("first_price"),
                    F.col("_last.posted").alias("last_posted"), F.col("_last.price").alias("last_price"),
                    (F.col("_last.price") - F.col("_first.price")).alias("change")))


def rent_trend(listings: DataFrame, band: tuple[float, float] = PRICE_BAND) -> DataFrame:
    """In-band listings per region and week of posting: count, median price and its change in percent.

    Regions are reported under their current code; weeks start on Monday in UTC.  The
    change is from the calendar week before, null when that has no listing.
    """
    day = F.floor(F.unix_seconds("posted") / 86_400).cast("int")
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))
    weekly = (alias_region(filter_price_band(listings.select("region", "posted", "price"), *band))
              .groupBy("region", monday.alias("week"))
              .agg(F.count("*").alias("n"), _percentile_disc("price", 0.5).alias("median_price")))
    by_week = Window.partitionBy("region").orderBy("week")
    before = F.when(F.lag("week").over(by_week) == F.date_sub("week", 7), F.lag("median_price").over(by_week))
    return weekly.withColumn("change_pct", 100 * (F.col("median_price") / before - 1))


def neighborhood_rent(listings: DataFrame, band: tuple[float, float] = PRICE_BAND) -> DataFrame:
    """Each in-band listing's price against the median of listings of its size nearby.

    Nearby are the listing's own cell of a hundredth of a degree and the eight around
    it; cells don't wrap around at 180 degrees.  Each listing is sent to the nine cells
    it counts in, where prices are combined before the shuffle, so no listings are
    paired.  Listings without bedrooms or a position on the globe are left out.
    """
    placed = (filter_price_band(listings.select("postingid", "beds", "latitude", "longitude", "price"), *band)
              .where(F.col("beds").isNotNull() & ~F.isnan("beds") & F.col("latitude").between(-90, 90)
                     & F.col("longitude").between(-180, 180))
              .select("postingid", "beds", "price", F.floor(F.col("latitude") * 100).alias("row"),
                      F.floor(F.col("longitude") * 100).alias("column")))
    around = (placed.select("beds", "price", "column", F.explode(F.sequence(F.col("row") - 1, F.col("row") + 1)).alias("row"))
              .select("beds", "price", "row", F.explode(F.sequence(F.col("column") - 1, F.col("column") + 1)).alias("column")))
    medians = around.groupBy("beds", "row", "column").agg(
        F.count("*").alias("comparables"), _percentile_disc("price", 0.5).alias("median_price"))
    return placed.join(medians, ["beds", "row", "column"]).select(
        "postingid", "comparables", "median_price", (F.col("price") / F.col("median_price")).alias("ratio"))
