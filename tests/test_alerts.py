"""Price-drop alerts are the same however the landed lines are cut into files and batches."""

from __future__ import annotations

import datetime
import json
import random

import pytest

from rentlens.schema import LINE_SCHEMA, LISTING_SCHEMA
from rentlens.sources.tables import posting_lines
from rentlens.streaming.alerts import current_alerts, price_drops, start_alert_stream
from tests.conftest import data_dir


def test_drops_of_one_posting():
    # Made up: posting times and rents of one posting's records, in landing order.
    records = [["f", 1, 5, 900.0], ["f", 2, 4, 100.0], ["f", 3, 5, 899.996], ["f", 4, 6, None], ["f", 5, 7, 500.0], ["g", 1, 7, 499.0]]
    assert price_drops((5, 1000.0), records) == [("f", 1, 5, 1000.0, 900.0), ("g", 1, 7, 500.0, 499.0)]
    assert price_drops(None, records[:2]) == [] and price_drops((9, 1.0), records) == []


def _line(postingid: str, day: int, price: str | None) -> str:
    """A made-up landed record."""
    return json.dumps({"postingid": postingid, "region": "CA-BC", "city": "Surrey", "position": "49;-122", "url": "u", "title": "t",
                       "image": None, "posted": f"2026-01-{day:02d}T00:00:00Z", "price": price, "beds": 1, "baths": 1, "labels": {}})


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_do_not_depend_on_batches_or_order(spark, scratch, seed):
    chance = random.Random(seed)
    rows = [(f"f{i // 6:02d}", i % 6 + 1, _line(chance.choice("abc"), 1 + i // 5 + chance.randrange(3), chance.choice(["$90", "$80", "$70", None])))
            for i in range(60)] + [("f03", 9, "no record")]
    values = {"postingid": "a", "posted": datetime.datetime(2026, 1, 1), "price": 95.0}
    store = spark.createDataFrame([tuple(values.get(f.name) for f in LISTING_SCHEMA)], LISTING_SCHEMA)
    saved = spark.createDataFrame([("u", "a"), ("v", "a"), ("u", "b"), ("u", "b"), ("v", "unknown")], "userid string, postingid string")
    found = []
    for run, (cuts, order) in enumerate([((61,), "in order"), ((9, 20, 33, 61), "in order"), ((15, 40, 61), "shuffled")]):
        dealt = chance.sample(rows, len(rows)) if order == "shuffled" else rows
        folder, start = f"{scratch}/{run}", 0
        for end in cuts:  # each cut lands as one file, then the stream stops
            spark.createDataFrame(dealt[start:end] + dealt[start:start + 1], LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
            start_alert_stream(spark, f"{folder}/in", store, saved, f"{folder}/out", f"{folder}/checkpoint", 1).awaitTermination()
            start = end
        found.append(sorted(map(tuple, current_alerts(spark, f"{folder}/out").collect())))
        log = spark.read.parquet(f"{folder}/out")
        assert order == "shuffled" or log.where("change < 0").count() == 0
    assert found[0] and found[0] == found[1] == found[2]


def test_no_saved_postings_give_no_alerts(spark, scratch):
    lines = posting_lines(spark, data_dir("odd"))
    lines.write.parquet(f"{scratch}/in")
    none = spark.createDataFrame([], "userid string, postingid string")
    start_alert_stream(spark, f"{scratch}/in", spark.createDataFrame([], LISTING_SCHEMA), none, f"{scratch}/out", f"{scratch}/c").awaitTermination()
    assert current_alerts(spark, f"{scratch}/out").collect() == []
