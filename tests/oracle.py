"""Compare a Spark result with a SQL statement of it run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb

SHOP_TABLES = ["brand_info", "brand_changes", "amount_events", "raw_lines", "behavior_topic", "session_log", "user_topic", "live_hits"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else ("f", v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return repr(tuple(("f", round(x[1], 3)) if isinstance(x, tuple) and len(x) == 2 and x[0] == "f" else x for x in row))


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and len(b) == 2 and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return [d[0] for d in con.description], rows


def assert_same(df, base_dir: str, sql: str) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    got = [tuple(_norm(x) for x in tuple(r)) for r in df.collect()]
    cols, rows = duck_rows(base_dir, sql)
    want = [tuple(_norm(x) for x in r) for r in rows]
    assert df.columns == cols
    assert len(got) == len(want)
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
