"""The site's regular upkeep: the nightly refresh and the removal of deleted postings.

Both publish their tables under one root folder (see :mod:`rentlens.sources.site_tables`):
``listings`` and ``favorites``, and from the refresh also ``rejects``, ``toggle_rejects``,
``centroids``, ``clusters`` and ``recommendations``.  A job that failed is simply started
again; it goes on after its last finished step, with what that step had read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import favorites as fav
from rentlens.operators import kmeans
from rentlens.operators import normalize as N
from rentlens.operators.deleted import DELETED_NOTICE, posting_status
from rentlens.operators.recommend import recommendation_counts
from rentlens.operators.upsert import merge_records
from rentlens.plans.favorites import REPLAY_FAVORITES_SQL
from rentlens.plans.load import UPSERT_LISTINGS_SQL
from rentlens.plans.recommend import FAVORITE_CITY_SQL, KMEANS_SQL
from rentlens.session import new_work_dir
from rentlens.sources.site_tables import Run, read_published
from rentlens.sources.tables import crawl_pages, listing_store, posting_lines, saved_favorites, toggle_events


def refresh_job(store: DataFrame, lines: DataFrame, events: DataFrame, output_root: str) -> DataFrame:
    """Merge landed ``lines``, replay all toggle ``events``, recluster, and count each user's recommendations.

    ``store`` serves the first run under ``output_root``; later ones merge into the
    listings published there.
    """
    spark = store.sparkSession
    store = read_published(spark, output_root).get("listings", store)
    run = Run(spark, output_root, "refresh")
    records = run.step("records", lambda: N.classify_lines(lines))
    run.step("rejects", lambda: N.reject_rows(records))
    merged, decided = merge_records(store, N.valid_rows(records))
    try:
        listings = run.step("listings", lambda: merged)
    finally:
        decided.unpersist()
    requests = run.step("requests", lambda: fav.requests(events))
    run.step("toggle_rejects", lambda: fav.toggle_rejects(events, listings, requests))
    toggles = run.step("toggles", lambda: fav.valid_toggles(events, listings, requests))
    saved = run.step("favorites", lambda: fav.replay_favorites(events, listings, toggles))
    centroids = run.step("centroids", lambda: kmeans.fit(listings))
    clusters = run.step("clusters", lambda: kmeans.assign(listings, centroids).select("postingid", "city", "cluster"))
    run.step("recommendations", lambda: recommendation_counts(saved, listings, clusters))
    return run.publish(["rejects", "listings", "toggle_rejects", "favorites", "centroids", "clusters",
                        "recommendations"])["recommendations"]


def retire_deleted_job(store: DataFrame, saved: DataFrame, pages: DataFrame, output_root: str,
                       notice: str = DELETED_NOTICE) -> DataFrame:
    """Take deleted postings out of the listings and the favourites at once; return every listing's status.

    ``store`` and ``saved`` serve until tables are published under ``output_root``.  Lines
    of a deleted posting that are merged again later bring it back.
    """
    spark = store.sparkSession
    current = read_published(spark, output_root)
    store, saved = current.get("listings", store), current.get("favorites", saved)
    run = Run(spark, output_root, "retire")
    status = run.step("posting_status", lambda: posting_status(store, pages, saved, notice))
    deleted = status.where("status = 'deleted'").select("postingid")
    run.step("listings", lambda: store.join(deleted, "postingid", "left_anti").select(store.columns))
    run.step("favorites", lambda: saved.join(deleted, "postingid", "left_anti").select(saved.columns))
    return run.publish(["posting_status", "listings", "favorites"])["posting_status"]


def nightly_refresh(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """The whole nightly run over the folder's tables: per user, their favourites and recommendations in numbers."""
    return refresh_job(listing_store(spark, base_dir), posting_lines(spark, base_dir), toggle_events(spark, base_dir),
                       output_root or new_work_dir(spark, "nightly_refresh"))


def retire_deleted_listings(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Remove postings that their authors deleted; the status of every listing."""
    return retire_deleted_job(listing_store(spark, base_dir), saved_favorites(spark, base_dir), crawl_pages(spark, base_dir),
                              output_root or new_work_dir(spark, "retire_deleted_listings"))


# The statements of the single steps, over the merged store and the replayed favourites.
NIGHTLY_REFRESH_SQL = f"WITH merged AS ({UPSERT_LISTINGS_SQL}),\nreplayed AS (" + (
    REPLAY_FAVORITES_SQL + "),\n" + KMEANS_SQL.removeprefix("WITH ") + FAVORITE_CITY_SQL
).replace("listing_store", "merged").replace("saved_favorites", "replayed") + """
SELECT fc.userid, fc.city, (SELECT count(*) FROM replayed r WHERE r.userid = fc.userid) AS favorites,
       (SELECT count(*) FROM fcl WHERE fcl.userid = fc.userid) AS clusters,
       (SELECT count(*) FROM mem m LEFT JOIN replayed r ON r.userid = m.userid AND r.postingid = m.postingid
        WHERE m.userid = fc.userid AND r.postingid IS NULL) AS similar
FROM fc
"""
