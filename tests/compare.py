"""Comparing a Spark result with the rows of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm_value(v, float_places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_places)
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def norm_rows(rows, float_places: int = 6):
    return [tuple(norm_value(v, float_places) for v in r) for r in rows]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, con, sql: str, ordered_keys: list[str] | None = None, float_places: int = 6):
    """The Spark result and the statement agree on columns and on rows as a multiset.

    With ``ordered_keys``, the Spark rows must also be in the statement's order
    of those columns.
    """
    got_rows = spark_rows(df)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert df.columns == want_cols, (df.columns, want_cols)
    got = norm_rows(got_rows, float_places)
    want = norm_rows(want_rows, float_places)
    if Counter(got) != Counter(want):
        missing = list((Counter(want) - Counter(got)).elements())[:5]
        extra = list((Counter(got) - Counter(want)).elements())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}")
    if ordered_keys:
        idx = [want_cols.index(k) for k in ordered_keys]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want]
