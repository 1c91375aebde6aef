"""Comparison of a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb

MOVIE_TABLES = ("titles", "directing", "writing", "mt_ratings", "ml_links", "ml_ratings")
REL_TOL = 1e-9
ABS_TOL = 1e-7


def duck(folder: str):
    con = duckdb.connect()
    for name in MOVIE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _split(v, exact, floats):
    """Separate a value into exactly compared parts and float parts."""
    if v is None:
        exact.append(("null",))
    elif isinstance(v, bool):
        exact.append(("b", v))
    elif isinstance(v, float):
        if math.isnan(v):
            exact.append(("nan",))
        else:
            exact.append(("f",))
            floats.append(v)
    elif isinstance(v, int):
        exact.append(("i", v))
    elif isinstance(v, (list, tuple)):
        exact.append(("l", len(v)))
        for x in v:
            _split(x, exact, floats)
    elif hasattr(v, "tolist"):
        _split(v.tolist(), exact, floats)
    else:
        exact.append(("s", str(v)))


def _normalised(rows):
    groups = defaultdict(list)
    for row in rows:
        exact, floats = [], []
        for v in row:
            _split(v, exact, floats)
        groups[tuple(exact)].append(tuple(floats))
    return {k: sorted(v) for k, v in groups.items()}


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL) for x, y in zip(a, b))


def assert_same_rows(df, con, sql):
    columns = df.columns
    got_rows = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    want_rows = [tuple(row[i] for i in idx) for row in rel.fetchall()]
    assert len(got_rows) == len(want_rows), f"{len(got_rows)} rows, expected {len(want_rows)}"
    got, want = _normalised(got_rows), _normalised(want_rows)
    missing = [k for k in want if k not in got]
    extra = [k for k in got if k not in want]
    assert not missing and not extra, f"missing {missing[:3]} extra {extra[:3]}"
    for key, values in want.items():
        assert len(got[key]) == len(values), (key, len(got[key]), len(values))
        for a, b in zip(got[key], values):
            assert _close(a, b), (key, a, b)
