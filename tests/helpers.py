"""Shared test helpers: building clean events and comparing result rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from clickpath.schema import CLEAN_EVENT


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def clean_frame(spark, rows):
    """Clean events from ``(id, customer_id, timestamp text, event_type[, user_agent, referrer, page])``."""
    full = []
    for r in rows:
        r = list(r) + [None] * (7 - len(r))
        i, c, t, e, ua, ref, page = r
        full.append((i, e, ts(t), str(c), ua, None, None, page, ref))
    return spark.createDataFrame(full, CLEAN_EVENT)


def norm(v):
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (tuple, list)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(got, expected, rel=1e-9):
    a = sorted([tuple(norm(x) for x in r) for r in got], key=_key)
    b = sorted([tuple(norm(x) for x in r) for r in expected], key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"{x} vs {y}"
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                assert abs(p - q) <= rel * max(1.0, abs(p), abs(q)) + 1e-6, f"{x} vs {y}"
            else:
                assert p == q, f"{x} vs {y}"


def col_values(df, col):
    return [r[0] for r in df.select(F.col(col)).collect()]
