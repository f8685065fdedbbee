"""Result comparison between a Spark DataFrame and a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, con, sql, check_names=True, ordered=False):
    names, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if check_names:
        assert list(df.columns) == names, (list(df.columns), names)
    if ordered:
        assert got == expected
        return
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        extra = list((cg - ce).elements())[:5]
        missing = list((ce - cg).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in Spark: {extra}; only in DuckDB: {missing}")
