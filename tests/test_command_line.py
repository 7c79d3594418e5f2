"""Jobs run by name, with their parameters."""

from __future__ import annotations

import pytest

from rentlens.__main__ import main
from rentlens.plans import favorites
from tests.conftest import data_dir


def test_a_page_of_one_city(spark, scratch):
    main(["favorites.browse_listings", data_dir("sf0.01"), f"{scratch}/page", "--set", "city=toronto", "beds=2", "cursor=first"])
    rows = spark.read.parquet(f"{scratch}/page").collect()
    assert rows and {(r.city, r.beds) for r in rows} == {("toronto", 2.0)}
