"""Row normalization and multiset comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "drawings", "shapes", "shape_stats", "link_lines", "teams", "players", "matches",
    "match_events", "prior_chemistry", "requests",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x, places)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df, places: int = 6) -> list[tuple]:
    return [tuple(norm(x, places) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, places: int = 6) -> list[tuple]:
    return [tuple(norm(x, places) for x in r) for r in con.execute(sql).fetchall()]


def diff(a: list[tuple], b: list[tuple]) -> tuple[Counter, Counter]:
    ca, cb = Counter(a), Counter(b)
    return ca - cb, cb - ca
