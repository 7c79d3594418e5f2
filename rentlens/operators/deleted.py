"""Postings that their authors deleted, judged by the newest stored page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators import extract as X

DELETED_NOTICE = "This posting has been deleted"


def posting_status(listings: DataFrame, pages: DataFrame, saved: DataFrame, notice: str = DELETED_NOTICE) -> DataFrame:
    """Per listing: postingid, ``status``, ``checked_at`` and the number of ``favorites`` naming it.

    A listing's page is the newest fetch of its url, if that is not older than the
    posting.  A page that still yields a listing field means ``live``; one that yields
    none and holds ``notice`` means ``deleted``.  All else, such as an error page or no
    page, is ``unknown``.

    Only the pages of listings are parsed.  Listings without a url or page take no part in
    the joins on them, so they never gather in one task.
    """
    newest = X.latest_page_per_url(pages.select("url", "fetched_at", "page_id")).select("url", "fetched_at", "page_id")
    own = (listings.select("postingid", "posted", "url").join(newest, "url").where(F.col("fetched_at") >= F.col("posted"))
           .select("postingid", "page_id", F.col("fetched_at").alias("checked_at")))
    noted = pages.join(own.select("page_id"), "page_id", "left_semi").select(
        "page_id", "html", F.contains("html", F.lit(notice)).alias("noted"))
    selected = X.select_pages(noted, keep=("page_id", "noted"))
    fields = [*X.meta_columns(), *X.posting_info_columns()]
    live = reduce(lambda a, b: a | b, [field.isNotNull() for field in fields])
    status = F.when(live, "live").when(F.col("noted"), "deleted").otherwise("unknown")
    checked = own.join(selected.select("page_id", status.alias("status")), "page_id").drop("page_id")
    counts = saved.groupBy("postingid").agg(F.count("*").alias("favorites"))
    return (listings.select("postingid").join(checked, "postingid", "left").join(counts, "postingid", "left")
            .select("postingid", F.coalesce("status", F.lit("unknown")).alias("status"), "checked_at",
                    F.coalesce("favorites", F.lit(0)).alias("favorites")))
