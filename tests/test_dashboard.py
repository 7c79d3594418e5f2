"""The dashboard table and its JSON document."""

from __future__ import annotations

import json

import pytest

from rentlens.plans import dashboard
from tests.compare import assert_matches_sql
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dashboard_matches_sql(spark, scale):
    base = data_dir(scale)
    assert_matches_sql(dashboard.market_dashboard(spark, base), base, dashboard.MARKET_DASHBOARD_SQL)


def test_json_document_holds_every_cell(spark):
    base = data_dir("sf0.001")
    table = dashboard.market_dashboard(spark, base)
    doc = json.loads(dashboard.dashboard_document(table).first().json)
    assert set(doc) == set(dashboard.REPORTS)
    cells = {(r.report, r.key, r.metric): r.value for r in table.collect()}
    got = {(rep, e.get("key"), e["metric"]): e.get("value") for rep, es in doc.items() for e in es}
    assert got == cells
