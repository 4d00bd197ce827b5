"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def canonical(v):
    """A hashable, tolerance-friendly form of one value."""
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int,)):
        return ("n", float(v))
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", float(f"{f:.9g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("t", round(v.timestamp() * 1_000_000))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(canonical(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, canonical(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return canonical(v.asDict())
    return ("s", v)


def spark_rows(df) -> Counter:
    return Counter(tuple(canonical(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(canonical(x) for x in r) for r in con.sql(sql).fetchall())


def duck_connection(data_dir: str, tables=("vehicle_reports", "snapshot_files", "feed_payloads", "poller_log")):
    import duckdb

    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def assert_same_rows(df, con, sql: str, name: str = ""):
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(f"{name}: {sum(got.values())} rows vs {sum(want.values())} expected\n"
                             f"  unexpected: {extra}\n  missing: {missing}")
