"""Compare a Spark result with rows from DuckDB or from a brute-force model."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = ["crawl_pages", "posting_lines", "listing_store", "saved_favorites",
                  "toggle_events", "region_domain"]


def canon(value):
    """A sortable, engine-neutral form of one value."""
    if value is None:
        return (0,)
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, (int, float)):
        if isinstance(value, float) and math.isnan(value):
            return (2, "nan")
        return (3, float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, value.isoformat())
    if isinstance(value, dt.date):
        return (4, value.isoformat())
    if isinstance(value, str):
        return (5, value)
    if isinstance(value, dict):
        return (6, tuple(sorted((canon(k), canon(v)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return (7, tuple(canon(v) for v in value))
    if hasattr(value, "tolist"):
        return canon(value.tolist())
    return (8, str(value))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 3:
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] in (6, 7):
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def _row_close(r1, r2, rel, abs_):
    if len(r1) != len(r2):
        return False
    for x, y in zip(r1, r2):
        if isinstance(x, tuple) and x and x[0] == 6:
            if not (isinstance(y, tuple) and y[0] == 6 and len(x[1]) == len(y[1])
                    and all(_close(p[0], q[0], rel, abs_) and _close(p[1], q[1], rel, abs_)
                            for p, q in zip(x[1], y[1]))):
                return False
        elif not _close(x, y, rel, abs_):
            return False
    return True


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_: float = 1e-9, label: str = ""):
    """Rows equal as multisets, floats within tolerance."""
    a = sorted(tuple(canon(v) for v in row) for row in actual)
    e = sorted(tuple(canon(v) for v in row) for row in expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _row_close(x, y, rel, abs_), f"{label}: row {i} differs:\n {x}\n {y}"


def duck_rows(base_dir: str, sql: str, extra: dict | None = None):
    """Run ``sql`` on DuckDB with every project table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, df in (extra or {}).items():
        con.register(name, df)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_matches_sql(df, base_dir: str, sql: str, rel: float = 1e-9, label: str = ""):
    """The Spark result equals the SQL result, with the same column names."""
    cols, rows = spark_rows(df)
    dcols, drows = duck_rows(base_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], f"{label}: {cols} vs {dcols}"
    assert_same_rows(rows, drows, rel=rel, label=label)
