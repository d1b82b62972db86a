"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal

import duckdb

TABLES = ["zone_map", "calendar_category", "calendar_event", "calendar_event_calendar_category",
          "directory_pages", "mailbox_settings", "event_pages", "deletion_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):
        # Structs compare by field name on both sides.
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql):
    res = con.sql(sql)
    return res.columns, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def assert_same(df, con, sql, ordered: bool = False):
    got = rows_of_spark(df)
    cols, want = rows_of_sql(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
