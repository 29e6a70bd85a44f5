"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("feed_actions", "message_actions", "dimension_loads", "alert_outbox", "profile_snapshot")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), places)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, data_dir: str, sql: str, places: int = 6) -> None:
    cols, expected = duck_rows(data_dir, sql)
    got = spark_df.select(*cols).collect() if set(cols) <= set(spark_df.columns) else None
    assert got is not None, f"columns differ: spark {spark_df.columns} vs sql {cols}"
    a = normalise([tuple(r) for r in got], places)
    b = normalise(expected, places)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
