"""All seven market reports of the analytics page, as one long table or one JSON document.

Each report is unpivoted into ``(report, key, metric, value)`` rows and the
seven are unioned, so one action runs every report; the JSON document is
built from that table with aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import reports
from rentlens.plans import market
from rentlens.sources.tables import listing_store, region_domain

# Box-plot metrics and the report columns they come from.
BOXPLOT_METRICS = [("min", "min_price"), ("q1", "q1"), ("median", "median_price"), ("q3", "q3"),
                   ("max", "max_price")]
# Order of the reports in the JSON document.
REPORTS = ["heatmap_posts", "medianrent", "petanimals", "wheelchair", "heatmap_price", "boxplot",
           "spline"]


def _long(report: str, df: DataFrame, key: str, metrics: list[tuple[str, str]]) -> DataFrame:
    cols = [F.col(c).cast("double").alias(m) for m, c in metrics]
    wide = df.select(F.col(key).alias("key"), *cols)
    return wide.unpivot("key", [m for m, _ in metrics], "metric", "value").select(
        F.lit(report).alias("report"), "key", "metric", "value")


def market_dashboard_table(listings: DataFrame, domain: DataFrame) -> DataFrame:
    """(report, key, metric, value) rows of all seven reports.

    The pet and wheelchair shares come from one shared aggregate of the labels.
    """
    labels = reports.label_counts(listings)
    parts = [
        _long("heatmap_posts", reports.posts_by_region(listings, domain), "region", [("posts", "posts")]),
        _long("heatmap_price", reports.avg_price_by_region(listings, domain), "region",
              [("avg_price", "avg_price")]),
        _long("medianrent", reports.median_rent_pivot(listings), "city",
              [("rent1", "rent1"), ("rent2", "rent2"), ("rent3", "rent3")]),
        _long("petanimals", reports.pet_share_from_counts(labels), "category", [("pct", "pct")]),
        _long("wheelchair", reports.wheelchair_share_from_counts(labels), "category", [("pct", "pct")]),
        _long("boxplot", reports.price_boxplot(listings), "region", BOXPLOT_METRICS),
        _long("spline", reports.weekday_matrix(listings, domain), "region",
              [(d, d) for d in reports.WEEKDAY_NAMES]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_document(table: DataFrame) -> DataFrame:
    """One row, one column ``json``: reports by name, each a list of key/metric/value entries."""
    per_report = table.groupBy("report").agg(
        F.sort_array(F.collect_list(F.struct("key", "metric", "value"))).alias("entries"))
    doc = per_report.agg(F.map_from_entries(F.collect_list(F.struct("report", "entries"))).alias("reports"))
    return doc.select(F.to_json("reports").alias("json"))


def market_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    listings = listing_store(spark, base_dir)
    return market_dashboard_table(listings, region_domain(spark, base_dir))


def dashboard_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard_document(market_dashboard(spark, base_dir))


def _unpivot_sql(report: str, sql: str, key: str, metrics: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{report}' AS report, {key} AS key, '{m}' AS metric, CAST({c} AS DOUBLE) AS value "
        f"FROM ({sql}) AS t" for m, c in metrics)


MARKET_DASHBOARD_SQL = "\nUNION ALL\n".join([
    _unpivot_sql("heatmap_posts", market.POSTS_BY_REGION_SQL, "region", [("posts", "posts")]),
    _unpivot_sql("heatmap_price", market.AVG_PRICE_BY_REGION_SQL, "region", [("avg_price", "avg_price")]),
    _unpivot_sql("medianrent", market.MEDIAN_RENT_PIVOT_SQL, "city",
                 [("rent1", "rent1"), ("rent2", "rent2"), ("rent3", "rent3")]),
    _unpivot_sql("petanimals", market.PET_SHARE_SQL, "category", [("pct", "pct")]),
    _unpivot_sql("wheelchair", market.WHEELCHAIR_SHARE_SQL, "category", [("pct", "pct")]),
    _unpivot_sql("boxplot", market.PRICE_BOXPLOT_SQL, "region", BOXPLOT_METRICS),
    _unpivot_sql("spline", market.WEEKDAY_MATRIX_SQL, "region", [(d, d) for d in reports.WEEKDAY_NAMES]),
])
