"""Hand-derived cases: parsing, session boundaries, purchases, bins and device policies."""

import datetime as dt

from pyspark.sql import functions as F

from clickpath.functions.bins import bin_index, histogram
from clickpath.operators import devices as D
from clickpath.operators import feed
from clickpath.operators import gaps as G
from clickpath.operators import purchases as P
from clickpath.operators import quality as Q
from clickpath.operators import sessions as S
from clickpath.plans.metrics import SWEEP
from clickpath.schema import TRACKER_EVENT

from tests.helpers import clean_frame

# Boundary fixture: timeout 8 minutes; last column is the expected session id.
BOUNDARY = [
    (1, 1, "2022-04-28 10:00:00", "page_view", 1),
    (2, 1, "2022-04-28 10:08:00", "page_view", 1),
    (3, 1, "2022-04-28 10:16:00.000001", "search", 2),
    (4, 1, "2022-04-28 12:00:00", "page_view", 3),
    (5, 1, "2022-04-28 12:03:00", "placed_order", 3),
    (6, 1, "2022-04-28 12:06:00", "page_view", 3),
    (7, 1, "2022-04-28 15:00:00", "placed_order", 4),
    (8, 2, "2022-04-28 09:00:00", "placed_order", 1),
    (9, 2, "2022-04-28 09:02:00", "page_view", 1),
    (10, 3, "2022-04-28 23:55:00", "page_view", 1),
    (11, 3, "2022-04-29 00:02:00", "page_view", 1),
    (12, 3, "2022-04-29 00:09:00", "page_view", 1),
    (13, 4, "2022-04-28 08:00:00", "page_view", 1),
    (14, 4, "2022-04-28 08:04:00", "page_view", 1),
    (15, 4, "2022-04-28 09:00:00", "page_view", 2),
    (16, 4, "2022-04-28 09:00:00", "placed_order", 2),
]


def boundary_events(spark):
    return clean_frame(spark, [r[:4] for r in BOUNDARY])


def test_session_boundaries(spark):
    got = {r["id"]: r["session_id"] for r in S.sessionize(boundary_events(spark)).collect()}
    assert got == {r[0]: r[4] for r in BOUNDARY}


def test_two_customers_two_sessions_each(spark):
    rows = [
        (1, 1234, "2022-04-28 10:00:00", "page_view"),
        (2, 1234, "2022-04-28 10:05:00", "add_to_cart"),
        (3, 1234, "2022-04-28 10:15:00", "page_view"),
        (4, 5678, "2022-04-28 09:00:00", "page_view"),
        (5, 5678, "2022-04-28 09:05:00", "add_to_cart"),
        (6, 5678, "2022-04-28 09:20:00", "checkout"),
    ]
    ev = clean_frame(spark, rows)
    got = {r["id"]: r["session_id"] for r in S.sessionize(ev).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, 6: 2}
    m = P.order_metrics(ev).collect()
    assert len(m) == 1 and m[0][0] is None and m[0][1] is None


def test_purchase_metrics(spark):
    buyers = P.buyer_sessions(boundary_events(spark))
    visits = {r["customer_id"]: r["session_count"] for r in P.sessions_before_purchase(buyers).collect()}
    assert visits == {"1": 3, "4": 1}
    durations = sorted(r["duration_minutes"] for r in P.durations_before_purchase(buyers).collect())
    assert durations == [0.0, 4.0, 6.0, 8.0]
    m = P.order_metrics_from_sessions(buyers).first()
    assert (m[0], m[1]) == (2.0, 5.0)
    strict = P.strict_order_metrics(buyers).first()
    assert (strict[0], strict[1]) == (1.0, 4.0)
    shop = {r["customer_id"]: r["minutes_before_purchase"] for r in P.purchase_journey(buyers).collect()}
    assert shop == {"1": 11.0, "2": 0.0, "4": 4.0}


def test_gap_and_duration_bins(spark):
    ev = boundary_events(spark)
    gaps = {r["bin"]: r["frequency"] for r in G.gap_histogram(ev).collect() if r["frequency"]}
    assert gaps == {0: 1, 6: 1, 9: 2, 12: 1, 21: 2, 24: 2}
    per_event = histogram(G.event_gaps(ev), "gap_micros")
    assert {r["bin"]: r["frequency"] for r in per_event.collect() if r["frequency"]} == gaps
    durations = {r["bin"]: r["frequency"] for r in histogram(S.sessions(ev), "duration_micros").collect() if r["frequency"]}
    assert durations == {0: 3, 6: 1, 12: 1, 18: 1, 24: 1, 42: 1}


def test_sweep_session_counts(spark):
    s = S.sweep_sessions(boundary_events(spark), SWEEP)
    counts = {r[0]: r[1] for r in s.groupBy("timeout_minutes").count().collect()}
    assert counts == {5: 11, 6: 11, 7: 9, 8: 8, 9: 7, 10: 7}


def test_bin_edges(spark):
    df = spark.createDataFrame([(2_400_000_000,), (2_400_000_001,), (980_000_000,), (0,), (-1,), (19_999_999,)], "m long")
    got = [r[0] for r in df.select(bin_index(F.col("m"))).collect()]
    assert got == [119, None, 49, 0, None, 0]


def test_devices_and_referrers(spark):
    rows = [
        (1, 9, "2022-04-28 10:00:00", "page_view", "phone", None),
        (2, 9, "2022-04-28 10:01:00", "page_view", "laptop", "https://a.example"),
        (3, 9, "2022-04-28 10:04:00", "page_view", "phone", "https://b.example"),
        (4, 9, "2022-04-28 10:05:00", "page_view", "phone", None),
        (5, 9, "2022-04-28 10:07:00", "page_view", "laptop", None),
    ]
    ev = clean_frame(spark, rows)
    merge = {r["id"]: r["session_id"] for r in S.sessionize(ev).collect()}
    split = {r["id"]: r["session_id"] for r in D.sessionize_by_device(ev).collect()}
    hybrid = {r["id"]: r["session_id"] for r in D.sessionize_hybrid(ev).collect()}
    assert merge == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1}
    assert split == {1: 1, 2: 2, 3: 1, 4: 1, 5: 2}
    assert hybrid == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3}
    table = S.session_table(ev).collect()
    assert len(table) == 1 and table[0]["duration_minutes"] == 7.0 and table[0]["entry_referrer"] is None


def test_parse_two_lines_with_blank_lines(spark):
    lines = [
        "",
        '   {"id": 463469, "type": "search", "event": {"user-agent": "UA", "ip": "1.2.3.4", '
        '"customer-id": 1234, "timestamp": "2022-04-28T07:38:46.290271", "query": "q"}}',
        '   {"id": 452437, "type": "page_view", "event": {"user-agent": "UA", "ip": "5.6.7.8", '
        '"customer-id": 5678, "timestamp": "2022-04-28T07:17:46.290271", "page": "/p"}}',
        "   ",
    ]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)], "file string, line_no long, value string")
    kept = feed.kept_line_events(feed.classify_lines(df)).orderBy("line_no").collect()
    assert [r["id"] for r in kept] == [463469, 452437]
    assert str(kept[0]["timestamp"]) == "2022-04-28 07:38:46.290271"
    assert kept[0]["customer_id"] == "1234" and kept[0]["ip"] == "1.2.3.4"
    assert kept[0]["page"] is None and kept[1]["query"] is None


def test_dirty_lines(spark):
    # Made-up landed lines covering each outcome.
    ev = '"user-agent": "UA", "ip": "1.1.1.1", "timestamp": "2026-03-02T10:00:00"'
    cases = [
        ("", "blank"),
        (" \t ", "blank"),
        ('{"id": 1, "type": "x", "event": {' + ev + ', "customer-id": 7}', "malformed"),
        ("{'id': 1}", "malformed"),
        ('[{"id": 1}]', "malformed"),
        ('{"id": 1} {"id": 2}', "malformed"),
        ('{"id": 1}xyz', "malformed"),
        ('{"id": "1", "type": "x", "event": {' + ev + ', "customer-id": 7}}', "mistyped"),
        ('{"id": 1.5, "type": "x", "event": {' + ev + ', "customer-id": 7}}', "mistyped"),
        ('{"id": 1, "type": 3, "event": {' + ev + ', "customer-id": 7}}', "mistyped"),
        ('{"id": 1, "type": "x", "event": {' + ev + ', "customer-id": 7.5}}', "mistyped"),
        ('{"id": 1, "type": "x", "event": {' + ev + "}}", "anonymous"),
        ('{"id": 1, "type": "x"}', "anonymous"),
        ('{"id": 1, "type": "x", "event": {"customer-id": 7, "timestamp": "2026-03-02T10:00:00"}}', "no_ip"),
        ('{"type": "x", "event": {' + ev + ', "customer-id": 7}}', "missing_id"),
        ('{"id": 1, "type": "x", "event": {"ip": "1", "customer-id": 7, "timestamp": "2026-03-02 10:00:00"}}', "bad_timestamp"),
        ('{"id": 1, "type": "x", "event": {"ip": "1", "customer-id": 7, "timestamp": "2026-02-30T10:00:00"}}', "bad_timestamp"),
        ('{"id": 1, "type": "x", "event": {"ip": "1", "customer-id": 7, "timestamp": "2026-03-02T10:00:00Z"}}', "bad_timestamp"),
        ('{"id": 1, "type": "x", "event": {' + ev + ', "customer-id": 0}}', "kept"),
        ('{"id": 1, "type": "x", "event": {"ip": "", "customer-id": "0123", "timestamp": "2026-03-02T10:00:00"}}', "kept"),
        ('  {"id": 1, "type": "x", "extra": [1], "event": {' + ev + ', "customer-id": 7, "new": {}}}  ', "kept"),
    ]
    df = spark.createDataFrame([("f", i + 1, v) for i, (v, _) in enumerate(cases)], "file string, line_no long, value string")
    got = {r["line_no"]: (r["outcome"], r["customer_id"]) for r in feed.classify_lines(df).collect()}
    assert [got[i + 1][0] for i in range(len(cases))] == [c[1] for c in cases]
    assert got[len(cases) - 1][1] == "0123"
    assert got[len(cases) - 2][1] == "0"


def test_repeated_ids_shuffle_no_payload(spark):
    event = ("UA", "1.1.1.1", 1, None, None, "/", None, None, None)
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    later = at + dt.timedelta(microseconds=1)
    moved = ("UA", "1.1.1.1", 1, None, None, None, "/", None, None)  # the same text in another field
    empty = (None,) * 9
    rows = [(1, "x", event, at)] * 2 + [(2, "x", event, at), (2, "x", moved, at), (2, "x", event, later)]
    rows += [(3, "x", None, at), (3, "x", empty, at), (4, "x", event, at), (None, "x", event, at), (None, "x", event, at)]
    found = Q.repeated_ids(spark.createDataFrame(rows, TRACKER_EVENT))
    got = {r["id"]: (r["rows"], r["versions"], r["conflicting"]) for r in found.collect()}
    assert got == {1: (2, 1, False), 2: (3, 3, True), 3: (2, 2, True)}
    keys = [x for x in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]
    assert keys and not any("event" in x for x in keys)
