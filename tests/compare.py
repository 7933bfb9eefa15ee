"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("reading_lines", "sink_readings", "vendor_lines", "location_manifest", "archive_records")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol + 1e-9 * max(abs(a), abs(b))
    return a == b


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(r))
    return df.columns, out


def compare(df, data_dir: str, sql: str, rounded=(), ordered: bool = False, tol: float = 1e-9):
    """Asserts that ``df`` and ``sql`` return the same bag of rows (same column order)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck(data_dir, sql)
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    tols = [0.01 if c in rounded else tol for c in s_cols]
    s_n = [tuple(_norm(v) for v in r) for r in s_rows]
    d_n = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        def key(r):
            return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in r)

        s_n.sort(key=key)
        d_n.sort(key=key)
    bad = []
    for a, b in zip(s_n, d_n):
        if not all(_close(x, y, t) for x, y, t in zip(a, b, tols)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(s_rows)
