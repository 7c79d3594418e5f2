"""Favourites: toggle requests, saved sets and their lookups.

A user's set is rebuilt from toggle requests with a closed form instead of a
sequential replay: ordered by ``(ts, seq)``, only the last run of toggles in
one city matters, and within it a posting is a favourite when it was toggled
an odd number of times.  Every step is an aggregate (combined map-side) or an
equi-join, so a user who sends a third of all requests is not funnelled
through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.schema import LISTING_COLUMNS

# Width, in sequence numbers, of the slices a per-user running maximum is
# split into, so that no single task scans all of a heavy user's requests.
SEQ_SLICE = 1 << 16


def _order_key() -> Column:
    """Event-time order of requests: timestamp, then arrival sequence."""
    return F.struct(F.col("ts"), F.col("seq"))


def dedupe_toggles(events: DataFrame) -> DataFrame:
    """One row per request (seq) with the number of times it was delivered."""
    return events.groupBy("seq").agg(
        F.max("userid").alias("userid"),
        F.max("postingid").alias("postingid"),
        F.max("ts").alias("ts"),
        F.max("ingested_at").alias("ingested_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def _requests(events: DataFrame) -> DataFrame:
    return dedupe_toggles(events).drop("copies")


def locate_requests(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Requests with ``_known``, the posting they name, and its ``city``; both null if it is not stored."""
    known = listings.select(F.col("postingid").alias("_known"), "city")
    return requests.join(known, requests["postingid"] == known["_known"], "left")


def toggle_rejects(events: DataFrame, listings: DataFrame, requests: DataFrame | None = None,
                   located: DataFrame | None = None) -> DataFrame:
    """Requests naming no posting (reason ``missing``) or an unknown one (``unknown``).

    ``requests`` may pass the deduplicated requests when already computed, ``located`` the
    result of :func:`locate_requests`.
    """
    if located is None:
        located = locate_requests(requests if requests is not None else _requests(events), listings)
    reason = (F.when(F.col("postingid").isNull(), F.lit("missing"))
              .when(F.col("_known").isNull(), F.lit("unknown")))
    return (located.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("seq", "userid", "postingid", "ts", "reason"))


def valid_toggles(events: DataFrame, listings: DataFrame, requests: DataFrame | None = None,
                  located: DataFrame | None = None) -> DataFrame:
    """Requests naming a stored posting, one per seq, with the posting's city.

    ``requests`` and ``located`` are those of :func:`toggle_rejects`.
    """
    if located is not None:
        return located.where(F.col("_known").isNotNull()).drop("_known")
    reqs = (requests if requests is not None else _requests(events)).where(F.col("postingid").isNotNull())
    return reqs.join(listings.select("postingid", "city"), "postingid", "inner")


def requests(events: DataFrame) -> DataFrame:
    """One row per request (seq): userid, postingid, ts and ingested_at."""
    return _requests(events)


def late_toggles(events: DataFrame, slice_width: int = SEQ_SLICE,
                 requests: DataFrame | None = None) -> DataFrame:
    """Requests that arrived after a later-timed request of the same user.

    ``ahead_ts`` is the greatest ``ts`` among the user's earlier-arriving
    requests.  The running maximum is computed in two levels: within slices of
    ``slice_width`` sequence numbers per user, and across the per-slice maxima,
    so a heavy user's requests spread over many tasks.  ``requests`` may pass
    the deduplicated requests when already computed (both levels read them).
    """
    reqs = (requests if requests is not None else _requests(events)).withColumn(
        "_slice", F.floor(F.col("seq") / F.lit(slice_width)))
    per_slice = reqs.groupBy("userid", "_slice").agg(F.max("ts").alias("_slice_max"))
    before_slice = Window.partitionBy("userid").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_slice.select("userid", "_slice",
                               F.max("_slice_max").over(before_slice).alias("_carry"))
    within = Window.partitionBy("userid", "_slice").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, -1)
    local = reqs.withColumn("_local", F.max("ts").over(within))
    joined = local.join(carried, ["userid", "_slice"], "left")
    ahead = F.greatest(F.col("_local"), F.col("_carry"))
    return (joined.withColumn("ahead_ts", ahead)
            .where(F.col("ahead_ts") > F.col("ts"))
            .select("seq", "userid", "ts", "ingested_at", "ahead_ts"))


def advance_runs(candidates: DataFrame, prior: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Each user's current run of toggles and its boundary.

    ``candidates`` are valid toggles ``(seq, userid, postingid, ts, city)``:
    all of a user's toggles, or those after the user's previous boundary, which
    every row then has in the column ``prior`` (null if there is none).  The
    user's last city is the city of their newest toggle; the boundary is the
    newest toggle in any other city (or the prior boundary, when no candidate
    is in another city); the run is the candidates after the boundary.
    Returns (run rows with ``_k``, bounds ``(userid, _last_city, _boundary)``);
    toggles at or before a boundary can never change a set again.  The run is
    made from the bounds: a caller that uses both can persist the bounds first.
    """
    keyed = candidates.withColumn("_k", _order_key())
    priors = [F.max(prior).alias("_prior")] if prior else []
    per_city = keyed.groupBy("userid", "city").agg(F.max("_k").alias("_city_last"), *priors)
    per_user = per_city.groupBy("userid").agg(
        F.max_by("city", "_city_last").alias("_last_city"),
        F.sort_array(F.collect_list("_city_last"), asc=False).alias("_lasts"),
        *[F.max("_prior").alias("_prior") for _ in priors])
    boundary = F.get(F.col("_lasts"), 1)
    bounds = per_user.select("userid", "_last_city",
                             (F.coalesce(boundary, "_prior") if prior else boundary).alias("_boundary"))
    run = (keyed.join(bounds, "userid")
           .where((F.col("city") == F.col("_last_city"))
                  & (F.col("_boundary").isNull() | (F.col("_k") > F.col("_boundary"))))
           .drop("_last_city", "_boundary"))
    return run, bounds


def odd_toggles(run: DataFrame) -> DataFrame:
    """(userid, postingid) toggled an odd number of times in the run."""
    counts = run.groupBy("userid", "postingid").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") % 2 == 1).select("userid", "postingid")


def saved_at(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Each user's favourites with the time of the request that put them into the set.

    The newest toggle of a favourite is the one that added it.
    """
    run, _ = advance_runs(valid_toggles(events, listings))
    counts = run.groupBy("userid", "postingid").agg(F.count("*").alias("_n"), F.max("_k")["ts"].alias("saved_at"))
    return counts.where(F.col("_n") % 2 == 1).drop("_n")


def replay_favorites(events: DataFrame, listings: DataFrame, valid: DataFrame | None = None) -> DataFrame:
    """Each user's favourite set after replaying their valid toggles in (ts, seq) order.

    Empty set: the posting is added; same city as the set: membership flips;
    other city: the set becomes that posting alone.  Computed as: the user's
    last city is the city of their newest toggle; the run starts after the
    newest toggle in any other city; postings toggled an odd number of times
    in the run are the set.  ``valid`` may pass :func:`valid_toggles` already
    computed (for example persisted), since the closed form reads it twice.
    """
    run, _ = advance_runs(valid if valid is not None else valid_toggles(events, listings))
    return odd_toggles(run)


def request_pairs(events: DataFrame) -> DataFrame:
    """(userid, postingid) of requests that name a posting."""
    return events.where(F.col("postingid").isNotNull()).select("userid", "postingid")


def favorites_add(saved: DataFrame, pairs: DataFrame) -> DataFrame:
    """Saved pairs plus a batch of pairs, each once; adding again changes nothing."""
    return saved.select("userid", "postingid").unionByName(pairs.select("userid", "postingid")).distinct()


def favorites_remove(saved: DataFrame, pairs: DataFrame) -> DataFrame:
    """Saved pairs not in the batch; batch pairs that are not saved are ignored."""
    return saved.select("userid", "postingid").join(
        pairs.select("userid", "postingid"), ["userid", "postingid"], "left_anti")


def favorites_reset(saved: DataFrame, events: DataFrame) -> DataFrame:
    """A user with requests keeps only the posting of their newest request.

    Requests are taken once per seq and only when they name a posting; users
    without such requests keep their saved pairs unchanged.
    """
    reqs = _requests(events).where(F.col("postingid").isNotNull())
    newest = reqs.groupBy("userid").agg(F.max_by("postingid", _order_key()).alias("postingid"))
    kept = saved.select("userid", "postingid").join(newest.select("userid"), "userid", "left_anti")
    return kept.unionByName(newest)


def favorite_posting_city(saved: DataFrame, listings: DataFrame) -> DataFrame:
    """Every saved pair with its posting's city, null (and known false) when unknown."""
    cities = listings.select("postingid", F.col("city").alias("_city"), F.lit(True).alias("_hit"))
    joined = saved.select("userid", "postingid").join(cities, "postingid", "left")
    return joined.select("userid", "postingid", F.col("_city").alias("city"),
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("known"))


def favorite_listings(saved: DataFrame, listings: DataFrame) -> DataFrame:
    """Full listing rows of every saved pair whose posting is stored."""
    return saved.select("userid", "postingid").join(listings.select(*LISTING_COLUMNS), "postingid") \
        .select("userid", *LISTING_COLUMNS)


def favorite_flag(listings: DataFrame, saved: DataFrame, userid: str) -> DataFrame:
    """Every listing with ``is_favorite``: whether ``userid`` saved it."""
    mine = (saved.where(F.col("userid") == F.lit(userid))
            .select(F.col("postingid").alias("_fav")).distinct())
    joined = listings.join(mine, listings["postingid"] == mine["_fav"], "left")
    return joined.withColumn("is_favorite", F.col("_fav").isNotNull()).drop("_fav")


def favorite_city(saved: DataFrame, listings: DataFrame) -> DataFrame:
    """Per user with a stored favourite: the lowest such postingid and its city."""
    found = saved.select("userid", "postingid").join(listings.select("postingid", "city"), "postingid")
    return found.groupBy("userid").agg(
        F.min("postingid").alias("postingid"),
        F.min_by("city", "postingid").alias("city"))


def run_sizes(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Per user, the size of the current single-city run of valid toggles.

    ``run_length`` counts its requests, ``postings`` the distinct postings among them
    and ``favorites`` those toggled an odd number of times, the user's favourite set.
    """
    run, _ = advance_runs(valid_toggles(events, listings))
    per_posting = run.groupBy("userid", "city", "postingid").agg(F.count("*").alias("_n"))
    return per_posting.groupBy("userid", "city").agg(
        F.sum("_n").alias("run_length"), F.count("*").alias("postings"), F.count_if(F.col("_n") % 2 == 1).alias("favorites"))
