"""Streams equal their batch forms across batch boundaries, stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentlens.operators import favorites as fav
from rentlens.operators import reports
from rentlens.plans import load
from rentlens.sources.tables import listing_store, posting_lines, region_domain, toggle_events
from rentlens.streaming import ingest, toggles
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _land(table: pa.Table, folder: str, groups: list[pa.Table], first: int = 0) -> list[str]:
    """Write each group as its own Parquet file, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    start = time.time() - 10_000
    for i, g in enumerate(groups, start=first):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(g.cast(table.schema), path)
        os.utime(path, (start + i, start + i))
        paths.append(path)
    return paths


def _line_files(base: str) -> tuple[pa.Table, list[pa.Table]]:
    table = pq.read_table(os.path.join(base, "posting_lines.parquet"))
    names = sorted(set(table.column("file_name").to_pylist()))
    groups = [table.filter(pa.compute.equal(table.column("file_name"), n)) for n in names]
    return table, groups


def _toggle_files(base: str, n: int) -> tuple[pa.Table, list[pa.Table]]:
    table = pq.read_table(os.path.join(base, "toggle_events.parquet")).sort_by("ingested_at")
    size = max(1, -(-table.num_rows // n))
    return table, [table.slice(i, size) for i in range(0, table.num_rows, size)]


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_listing_stream_equals_batch_upsert_across_restart(spark, scratch, files_per_batch):
    base = data_dir("odd")
    table, groups = _line_files(base)
    half = len(groups) // 2
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    store = listing_store(spark, base)
    _land(table, landing, groups[:half])
    ingest.start_listing_stream(spark, landing, store, out, ckpt, files_per_batch).awaitTermination()
    first = ingest.current_store(spark, out, store).count()
    assert first > 0
    _land(table, landing, groups[half:], first=half)
    ingest.start_listing_stream(spark, landing, store, out, ckpt, files_per_batch).awaitTermination()
    got = ingest.current_store(spark, out, store)
    expected = load.upsert_listings_job(spark, store, posting_lines(spark, base), f"{scratch}/batch", 1)
    assert_same_rows(got.collect(), expected.collect(), rel=0, abs_=0)
    counts = ingest.current_region_posts(spark, out, store, region_domain(spark, base))
    assert_same_rows(counts.collect(), reports.posts_by_region(expected, region_domain(spark, base)).collect())
    rejects = ingest.rejected_lines(spark, out)
    batch_rejects = load.N.listing_rejects(posting_lines(spark, base))
    assert_same_rows(rejects.collect(), batch_rejects.collect())


def test_replayed_batch_publishes_the_same_version(spark, scratch):
    base = data_dir("sf0.001")
    store = listing_store(spark, base)
    lines = posting_lines(spark, base)
    step = ingest.ListingIngest(spark, store, scratch)
    step(lines, 0)
    once = ingest.current_store(spark, scratch, store).collect()
    step(lines, 0)
    assert_same_rows(ingest.current_store(spark, scratch, store).collect(), once, rel=0, abs_=0)
    assert ingest.rejected_lines(spark, scratch).count() == load.N.listing_rejects(lines).count()


def test_listing_stream_keeps_the_repeats_of_a_store(spark, scratch):
    base = data_dir("sf0.001")
    store, lines = listing_store(spark, base), posting_lines(spark, base)
    merged = load.upsert_listings_job(spark, store, lines, f"{scratch}/batch", 1)
    twice = store.unionByName(store)
    ingest.ListingIngest(spark, twice, f"{scratch}/out")(lines, 0)
    # Each posting that the store had twice is there twice, changed or not.
    expected = merged.unionByName(merged.join(store.select("postingid"), "postingid", "left_semi"))
    assert_same_rows(ingest.current_store(spark, f"{scratch}/out", twice).collect(), expected.collect(), rel=0, abs_=0)


def test_favorites_stream_equals_replay(spark, scratch):
    base = data_dir("odd")
    table, groups = _toggle_files(base, 6)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    listings = listing_store(spark, base)
    _land(table, landing, groups[:3])
    toggles.start_favorites_stream(spark, landing, listings, out, ckpt, files_per_batch=2).awaitTermination()
    # The same files delivered again, as a redelivery would.
    _land(table, landing, groups[2:3] + groups[3:], first=len(groups))
    toggles.start_favorites_stream(spark, landing, listings, out, ckpt, files_per_batch=2).awaitTermination()
    events = toggle_events(spark, base)
    expected = fav.replay_favorites(events, listings)
    assert_same_rows(toggles.current_favorites(spark, out).collect(), expected.collect())
    assert_same_rows(toggles.stream_rejects(spark, out).collect(),
                     fav.toggle_rejects(events, listings).collect())


def test_reject_stream_reports_each_request_once(spark, scratch):
    base = data_dir("odd")
    table, groups = _toggle_files(base, 5)
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    listings = listing_store(spark, base)
    _land(table, landing, groups[:2])
    toggles.start_reject_stream(spark, landing, listings, out, ckpt, files_per_batch=1).awaitTermination()
    _land(table, landing, groups[2:], first=2)
    toggles.start_reject_stream(spark, landing, listings, out, ckpt, files_per_batch=2).awaitTermination()
    got = spark.read.parquet(out)
    expected = fav.toggle_rejects(toggle_events(spark, base), listings)
    assert_same_rows(got.collect(), expected.collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_favorites_update_handles_late_and_repeated_requests(spark, scratch, seed):
    import random
    from tests.test_favorites import sequential_replay
    rnd = random.Random(seed)
    city_of = {"A": "x", "B": "x", "C": "y", "D": "y"}
    listings = spark.createDataFrame(list(city_of.items()), "postingid string, city string")
    t0 = dt.datetime(2026, 1, 1)
    requests = [(seq, rnd.choice(["u1", "u2"]), rnd.choice(["A", "B", "C", "D", "Z"]), rnd.randrange(30))
               for seq in range(40)]
    # Arrival order differs from event time; some requests arrive twice.
    arrivals = requests + rnd.sample(requests, 8)
    rnd.shuffle(arrivals)
    step = toggles.FavoritesUpdate(spark, listings, scratch)
    cuts = sorted(rnd.sample(range(1, len(arrivals)), 5))
    for batch_id, (lo, hi) in enumerate(zip([0] + cuts, cuts + [len(arrivals)])):
        rows = [(s, u, p, t0 + dt.timedelta(seconds=ts), t0) for s, u, p, ts in arrivals[lo:hi]]
        batch = spark.createDataFrame(rows, "seq bigint, userid string, postingid string, ts timestamp, "
                                            "ingested_at timestamp")
        step(batch, batch_id)
        if batch_id == 2:
            step(batch, batch_id)  # a replayed micro-batch
    got = sorted(tuple(r) for r in toggles.current_favorites(spark, scratch).collect())
    with_time = [(s, u, p, t0 + dt.timedelta(seconds=ts)) for s, u, p, ts in requests]
    assert got == sequential_replay(with_time, city_of)
    rejected = sorted(r.seq for r in toggles.stream_rejects(spark, scratch).collect())
    assert rejected == sorted(s for s, _, p, _ in requests if p == "Z")


TOGGLE_COLUMNS = "seq bigint, userid string, postingid string, ts timestamp, ingested_at timestamp"


def _toggles(spark, *rows):
    """Made-up requests (seq, userid, postingid), one second apart."""
    at = [dt.datetime(2026, 1, 1, 0, 0, seq) for seq, _, _ in rows]
    return spark.createDataFrame([(*row, t, t) for row, t in zip(rows, at)], TOGGLE_COLUMNS)


def test_a_batch_of_toggles_reads_the_listings_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([(p, "x") for p in "ABCD"], 2).map(counted)
    step = toggles.FavoritesUpdate(spark, spark.createDataFrame(rows, "postingid string, city string"), scratch)
    for batch_id, posting in enumerate("AB"):
        step(_toggles(spark, (batch_id, "u", posting), (batch_id + 10, "u", "unknown")), batch_id)
        assert read.value == 4 * (batch_id + 1)
    assert {r.postingid for r in toggles.current_favorites(spark, scratch).collect()} == {"A", "B"}
    assert toggles.stream_rejects(spark, scratch).count() == 2


def test_favorites_stream_with_repeated_listings_and_missing_values(spark, scratch):
    listings = spark.createDataFrame([("A", "x"), ("A", "x"), ("B", "x"), ("C", None)], "postingid string, city string")
    step = toggles.FavoritesUpdate(spark, listings, scratch)
    step(_toggles(spark, (1, "u", "B"), (2, "u", "A"), (3, "v", "C"), (4, None, "B"), (5, "w", "B"), (6, "w", None)), 0)
    # A posting listed twice counts twice; one without a city is in no run.
    expected = {("u", "B"), ("w", "B")}
    assert {tuple(r) for r in toggles.current_favorites(spark, scratch).collect()} == expected
    # Copies alone change nothing, whoever sent them.
    step(_toggles(spark, (1, "u", "B"), (2, "u", "A"), (3, "v", "C"), (4, None, "B"), (6, "w", None)), 1)
    assert {tuple(r) for r in toggles.current_favorites(spark, scratch).collect()} == expected
    assert [(r.seq, r.reason) for r in toggles.stream_rejects(spark, scratch).collect()] == [(6, "missing")]
    step(_toggles(spark, (7, "w", "B"), (8, "v", "B")), 2)
    assert {tuple(r) for r in toggles.current_favorites(spark, scratch).collect()} == {("u", "B"), ("v", "B")}
