"""Compare a Spark result with DuckDB SQL over the same tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["satellite_metrics", "satellite_pass_predictions", "dx_metrics", "livespots",
          "ontheair", "captures", "world_city_raw", "na_city_raw", "sat_exclusions"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def multiset(rows, cols=None):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str, ignore=()):
    cols, expected = duck_rows(folder, sql)
    got_cols = spark_df.columns
    assert [c for c in got_cols] == cols, (got_cols, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = multiset([[r[i] for i in keep] for r in spark_df.collect()])
    exp = multiset([[r[i] for i in keep] for r in expected])
    missing, extra = exp - got, got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
