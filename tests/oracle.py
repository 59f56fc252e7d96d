"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("customer_profiles", "scoring_requests", "model_scores", "model_runs", "model_terms")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6, ordered: bool = False):
    cols, expected = duck(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of(spark_df)
    g = [tuple(_norm(v, digits) for v in r) for r in got]
    e = [tuple(_norm(v, digits) for v in r) for r in expected]
    assert len(g) == len(e), (len(g), len(e))
    raw_g = [r for _, r in sorted(zip(g, got), key=lambda x: _key(x[0]))] if not ordered else got
    raw_e = [r for _, r in sorted(zip(e, expected), key=lambda x: _key(x[0]))] if not ordered else expected
    bad = [(a, b) for a, b in zip(raw_g, raw_e) if not _close(a, b)]
    assert not bad, bad[:5]


def _close(a, b, tol=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if math.isnan(x) or math.isnan(y):
                if not (math.isnan(x) and math.isnan(y)):
                    return False
                continue
            if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
        elif isinstance(x, (list, tuple)) or isinstance(y, (list, tuple)):
            if x is None or y is None or not _close(tuple(x), tuple(y), tol):
                return False
        elif x != y:
            return False
    return True
