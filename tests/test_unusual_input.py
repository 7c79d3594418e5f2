"""Input that is rare but must not be lost or misread; all of it is made up for these tests."""

from __future__ import annotations

import datetime

import pytest
from rentlens.operators.normalize import parse_json_lines
from rentlens.plans.load import write_table_roundtrip
from rentlens.schema import LISTING_SCHEMA, TOGGLE_SCHEMA
from rentlens.streaming.toggles import start_reject_stream


@pytest.mark.parametrize("line, corrupt, fields", [
    ('{"postingid": 7100, "price": 1450, "city": ["a"], "beds": "NaN", "region": "CA-ON"}', False,
     {"postingid": None, "price": None, "city": None, "beds": None, "region": "CA-ON"}),
    ('{"postingid": "7", "beds": 2, "baths": 1.5, "labels": {"b": 1, "a": 1}}', False,
     {"postingid": "7", "beds": 2.0, "baths": 1.5, "labels": {"b": 1, "a": 1}}),
    ('{"postingid": "7"}]', True, {"postingid": None}),
    ('{"postingid": "7", "city": "x"}] junk', True, {"postingid": None}),
    ('{"postingid": "7"},{"_end":"1"}]', True, {"postingid": None}),
    ('{"postingid": "7"} junk', True, {"postingid": None}),
    ('{"postingid": "7"} {"postingid": "8"}', True, {"postingid": None}),
    ('{"postingid": "7"}, {"postingid": "8"}', True, {"postingid": None}),
    ("{'postingid': '9'}", True, {"postingid": None}),
    ('{"postingid": "7', True, {"postingid": None}),
    ("", True, {}), (None, True, {}), ("null", True, {}), ("5", True, {}), ("[]", True, {}), ("{}", False, {"postingid": None}),
])
def test_json_values_keep_their_type(spark, line, corrupt, fields):
    row = parse_json_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert row.corrupt == corrupt and {k: row[k] for k in fields} == fields


def test_table_names_are_not_reused(spark, scratch):
    empty = spark.createDataFrame([], LISTING_SCHEMA)
    one = spark.createDataFrame([tuple("7" if f.name == "postingid" else None for f in LISTING_SCHEMA)], LISTING_SCHEMA)
    kept = write_table_roundtrip(one, "kept_listings", f"{scratch}/one", options={"compression": "gzip"})
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        write_table_roundtrip(empty, "kept_listings", f"{scratch}/two")
    assert kept.count() == 1


def test_late_files_keep_their_rejects(spark, scratch):
    for i, day in enumerate((10, 1, 11, 1)):  # the last file is a copy of the second
        when = datetime.datetime(2024, 1, day)
        spark.createDataFrame([(day, "u", None, when, when)], TOGGLE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        query = start_reject_stream(spark, f"{scratch}/in/*", spark.createDataFrame([("7",)], "postingid string"),
                                    f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 10, 11]
