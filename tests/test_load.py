"""Loading landed lines: parsing, normalization, rejects, dedupe and merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentlens.operators import normalize as N
from rentlens.plans import load
from tests.compare import assert_matches_sql, assert_same_rows
from tests.conftest import data_dir

CASES = [
    (load.parse_json_lines, load.PARSE_JSON_LINES_SQL),
    (load.export_raw_records, load.EXPORT_RAW_RECORDS_SQL),
    (load.normalize_labels, load.NORMALIZE_LABELS_SQL),
    (load.split_position, load.SPLIT_POSITION_SQL),
    (load.parse_price, load.PARSE_PRICE_SQL),
    (load.normalize_place, load.NORMALIZE_PLACE_SQL),
    (load.parse_posted, load.PARSE_POSTED_SQL),
    (load.normalize_listings, load.NORMALIZE_LISTINGS_SQL),
    (load.listing_rejects, load.LISTING_REJECTS_SQL),
    (load.load_listings, load.LOAD_LISTINGS_SQL),
    (load.upsert_listings, load.UPSERT_LISTINGS_SQL),
    (load.table_roundtrip, load.TABLE_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_matches_sql(job(spark, base), base, sql, label=job.__name__)


def _lines(spark, texts):
    rows = [("f.jsonl", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


# A made-up record in the crawler's format, used as the base of the cases below.
RECORD = ('{"postingid": "7000000001", "region": "CA-BC", "city": "Surrey", '
          '"position": "49.25;-122.75", "url": "https://site1.example.ca/apa/7000000001.html", '
          '"title": "Bright & quiet", "image": null, "posted": "2019-11-30T18:30:00-0800", '
          '"price": "$1450", "beds": 2.0, "baths": 1.5, '
          '"labels": {"cats are OK - purrr": 1, "apartment": 1}}')


def test_one_record_normalizes(spark):
    parsed = N.parse_json_lines(_lines(spark, [RECORD]))
    row = N.normalize_listings(parsed).collect()[0]
    assert row.region == "ca-bc" and row.city == "surrey"
    assert (row.latitude, row.longitude, row.price) == (49.25, -122.75, 1450.0)
    assert row.labels == ["cats are ok - purrr", "apartment"]
    assert str(row.posted) == "2019-12-01 02:30:00"


@pytest.mark.parametrize("change,expected", [
    (('"price": "$1450"', '"price": null'), None),
    (('"price": "$1450"', '"price": "$1,200"'), None),
    (('"price": "$1450"', '"price": "1200"'), None),
    (('"price": "$1450"', '"price": "$NaN"'), "bad_price"),
    (('"price": "$1450"', '"price": "call"'), "bad_price"),
    (('"price": "$1450"', '"price": "$1450/mo"'), "bad_price"),
    (('"position": "49.25;-122.75"', '"position": null'), "bad_position"),
    (('"position": "49.25;-122.75"', '"position": "49.25"'), "bad_position"),
    (('-0800"', '"'), "bad_posted"),
    (('"city": "Surrey"', '"city": null'), "no_city"),
    (('"region": "CA-BC"', '"region": null'), "no_region"),
    (('"labels": {"cats are OK - purrr": 1, "apartment": 1}', '"labels": null'), "no_labels"),
    (('"postingid": "7000000001"', '"postingid": ""'), "no_id"),
    (('"beds": 2.0', '"beds": "2"'), None),
])
def test_reject_reasons(spark, change, expected):
    # Each case is the made-up record with one field altered.
    line = RECORD.replace(*change)
    assert line != RECORD
    lines = _lines(spark, [line])
    valid, rejects = N.split_valid_rejects(lines)
    got = [r.reason for r in rejects.collect()]
    assert got == ([] if expected is None else [expected])
    assert valid.count() == (1 if expected is None else 0)


def test_malformed_lines(spark):
    # Made-up broken lines: blank, truncated, an error page and a JSON array.
    lines = _lines(spark, ["", RECORD[:60], "<html>502 Bad Gateway</html>", "[1, 2]"])
    parsed = N.parse_json_lines(lines)
    assert [r.corrupt for r in parsed.orderBy("line_no").collect()] == [True] * 4
    assert {r.reason for r in N.listing_rejects(lines).collect()} == {"malformed"}


def test_wrong_type_nulls_one_field(spark):
    row = N.parse_json_lines(_lines(spark, [RECORD.replace('"beds": 2.0', '"beds": "2"')])).collect()[0]
    assert row.corrupt is False and row.beds is None and row.baths == 1.5


def test_label_case_variants_are_kept(spark):
    line = RECORD.replace('{"cats are OK - purrr": 1, "apartment": 1}', '{"Loft": 1, "loft": 1}')
    row = N.normalize_listings(N.parse_json_lines(_lines(spark, [line]))).collect()[0]
    assert row.labels == ["loft", "loft"]
    empty = RECORD.replace('{"cats are OK - purrr": 1, "apartment": 1}', '{}')
    row = N.normalize_listings(N.parse_json_lines(_lines(spark, [empty]))).collect()[0]
    assert row.labels == []


def test_valid_and_rejected_partition_the_input(spark):
    lines = load.posting_lines(spark, data_dir("odd"))
    valid, rejects = N.split_valid_rejects(lines)
    keys = valid.select("file_name", "line_no").unionByName(rejects.select("file_name", "line_no"))
    assert keys.count() == lines.count() == keys.distinct().count()


def test_load_is_idempotent(spark, scratch):
    path = f"{data_dir('sf0.001')}/posting_lines.parquet"
    first = load.load_listings_job(spark, path, scratch)
    rows = first.collect()
    second = load.load_listings_job(spark, path, scratch)
    assert_same_rows(second.collect(), rows)


def test_loading_an_earlier_file_again_changes_nothing(spark, scratch):
    # Two made-up records of one posting and time; the later file's price counts.
    for name, price in (("a.jl", "$100"), ("b.jl", "$200")):
        spark.createDataFrame([(name, 1, RECORD.replace("$1450", price))], "file_name string, line_no bigint, line string"
                              ).write.parquet(f"{scratch}/{name}")
    prices = [load.load_listings_job(spark, f"{scratch}/{name}", f"{scratch}/out").first().price
              for name in ("a.jl", "b.jl", "a.jl")]
    assert prices == [100.0, 200.0, 200.0]


def test_upsert_twice_equals_once(spark, scratch):
    base = data_dir("sf0.001")
    store = load.listing_store(spark, base)
    lines = load.posting_lines(spark, base)
    once = load.upsert_listings_job(spark, store, lines, scratch, version=1)
    twice = load.upsert_listings_job(spark, once, lines, scratch, version=2)
    assert_same_rows(twice.collect(), once.collect())
    assert once.select("postingid").distinct().count() == once.count()


def test_roundtrip_keeps_values(spark, scratch):
    src = load.listing_store(spark, data_dir("odd"))
    back = load.write_table_roundtrip(src, "roundtrip_test", scratch)
    assert_same_rows(back.collect(), src.collect(), rel=0, abs_=0)
    assert spark.catalog.tableExists("roundtrip_test")
    assert back.filter(F.col("labels").isNull()).count() == src.filter(F.col("labels").isNull()).count()


def test_command_line_runs_a_job(spark, scratch):
    from rentlens.__main__ import main
    main(["market.pet_share", data_dir("sf0.001"), f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == 4
