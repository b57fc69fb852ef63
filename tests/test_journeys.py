"""Exit pages, page moves and how searches are counted, on small hand-built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clickpath.operators import sessions as S
from clickpath.plans.journeys import page_transitions, search_text

from tests.helpers import clean_frame


def _exits(spark, rows):
    m = S.exit_measure("page")
    s = S.sessions(clean_frame(spark, rows), 8, [m])
    return {(r[0], r[1]): r[2] for r in s.select("customer_id", "session_id", F.col(m.name)["v"]).collect()}


def test_exit_page_is_the_last_event_then_the_largest_id(spark):
    rows = [
        (1, "a", "2022-04-20T10:00:00", "page_view", None, None, "/home"),
        (3, "a", "2022-04-20T10:05:00", "page_view", None, None, "/cart"),
        (2, "a", "2022-04-20T10:05:00", "page_view", None, None, "/shoes"),
        # 15 minutes idle: a second session that ends on a null page.
        (4, "a", "2022-04-20T10:20:00", "page_view", None, None, "/home"),
        (5, "a", "2022-04-20T10:21:00", "search", None, None, None),
    ]
    assert _exits(spark, rows) == {("a", 1): "/cart", ("a", 2): None}


def test_a_repeated_last_event_exits_on_its_known_page(spark):
    rows = [
        (7, "b", "2022-04-20T23:59:00", "page_view", None, None, "/a"),
        (9, "b", "2022-04-21T00:02:00", "page_view", None, None, None),
        (9, "b", "2022-04-21T00:02:00", "page_view", None, None, "/z"),
    ]
    assert _exits(spark, rows) == {("b", 1): "/z"}


def test_searches_are_counted_without_case_or_outer_spaces(spark):
    df = spark.createDataFrame([("  Kettle ",), ("KETTLE",), ("   ",), ("",), (None,)], "query STRING")
    got = [r[0] for r in df.select(search_text(F.col("query"))).collect()]
    assert got == ["kettle", "kettle", None, None, None]


def test_page_moves_skip_reloads_pageless_events_and_session_breaks(spark):
    rows = [
        (1, "a", "2022-04-20T10:00:00", "page_view", None, None, "/home"),
        (2, "a", "2022-04-20T10:01:00", "page_view", None, None, "/home"),
        (3, "a", "2022-04-20T10:02:00", "search", None, None, None),
        (4, "a", "2022-04-20T10:03:00", "page_view", None, None, "/shoes"),
        (5, "a", "2022-04-20T10:04:00", "page_view", None, None, "/home"),
        # 20 minutes idle: the next page starts a new session, so no move into it.
        (6, "a", "2022-04-20T10:24:00", "page_view", None, None, "/cart"),
        (7, "b", "2022-04-20T10:00:30", "page_view", None, None, "/home"),
        (8, "b", "2022-04-20T10:00:30", "page_view", None, None, "/shoes"),
    ]
    got = {(r[0], r[1]): (r[2], r[3]) for r in page_transitions(clean_frame(spark, rows), 8).collect()}
    assert got == {("/home", "/shoes"): (2, 1.0), ("/shoes", "/home"): (1, 1.0)}


def _moves_by_hand(rows, timeout_s):
    """Page moves computed row by row: split by idle time, then pair consecutive pages."""
    out = {}
    by_customer = {}
    for i, c, t, _, _, _, page in rows:
        by_customer.setdefault(c, []).append((t, i, page))
    for evs in by_customer.values():
        evs.sort(key=lambda e: (e[0], e[1], e[2] or ""))
        sessions, last = [], None
        for t, i, page in evs:
            sec = (dt.datetime.fromisoformat(t) - dt.datetime(2000, 1, 1)).total_seconds()
            if last is None or sec - last > timeout_s:
                sessions.append([])
            sessions[-1].append((t, i, page))
            last = sec
        for s in sessions:
            pages = [p for _, _, p in sorted(s, key=lambda e: (e[0], e[1], e[2] or "")) if p is not None]
            for a, b in zip(pages, pages[1:]):
                if a != b:
                    out[(a, b)] = out.get((a, b), 0) + 1
    return out


def test_page_moves_match_a_row_by_row_count(spark):
    rng = random.Random(17)
    base = dt.datetime(2022, 4, 20, 23, 40)
    rows, t = [], {}
    for i in range(600):
        c = rng.choice(["a", "b", "c"])
        t[c] = t.get(c, 0) + rng.choice([0, 5, 30, 200, 479, 480, 481, 900])
        stamp = (base + dt.timedelta(seconds=t[c])).isoformat()
        rows.append((i, c, stamp, "page_view", None, None, rng.choice(["/a", "/b", "/c", None])))
    got = {(r[0], r[1]): r[2] for r in page_transitions(clean_frame(spark, rows), 8).collect()}
    assert got == _moves_by_hand(rows, 8 * 60)
