"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["plays", "play_payloads", "player_observations", "location_fixes", "weather_responses", "weather_codes"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6) + 0.0)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if v is None:
        return ("null",)
    return ("s", str(v))


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str, label: str = "") -> int:
    names, expected = duckdb_rows(folder, sql)
    got_names = spark_df.columns
    assert list(got_names) == list(names), f"{label}: columns {got_names} != {names}"
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(got), normalized(expected)
    if a != b:
        missing = [r for r in b if r not in a][:3]
        extra = [r for r in a if r not in b][:3]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(b)} expected; extra {extra}; missing {missing}")
    return len(a)
