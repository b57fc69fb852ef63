"""Streams over landed files give the batch answer, across a restart from the checkpoint."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from clickpath.config import shared_dir
from clickpath.operators import gaps as G
from clickpath.operators import purchases as P
from clickpath.operators import sessions as S
from clickpath.operators.clean import clean_events
from clickpath.schema import FEED_FILE, FEED_LINE, TRACKER_EVENT
from clickpath.sources import store
from clickpath.streaming.feed_stream import FeedStream
from clickpath.streaming.tracker_stream import TrackerStream

from tests.helpers import assert_same_rows

UTC = dt.timezone.utc


def _event(i, cid, t, received, kind="page_view"):
    payload = ("UA", "1.1.1.1", cid, t.strftime("%Y-%m-%dT%H:%M:%S.%f"), None, None, None, None, None)
    return (i, kind, payload, received)


def r(x):
    """Arrival time: five seconds after the event time, as a UTC instant."""
    return x.replace(tzinfo=UTC) + dt.timedelta(seconds=5)


def _batches():
    """Three arrival batches; event 6 arrives two hours late and joins no session, 8 and 9 lie far in the future."""
    t = dt.datetime(2026, 3, 2, 10, 0)
    b1 = [_event(1, 1, t, r(t)), _event(2, 1, t + dt.timedelta(minutes=8), r(t + dt.timedelta(minutes=8)))]
    t2 = t + dt.timedelta(hours=3)
    b2 = [
        _event(3, 1, t2, r(t2)),
        _event(4, 2, t2, r(t2), "placed_order"),
        _event(5, 1, t2 + dt.timedelta(minutes=2), r(t2 + dt.timedelta(minutes=2)), "placed_order"),
    ]
    t3 = t2 + dt.timedelta(hours=4)
    b3 = [_event(6, 1, t + dt.timedelta(minutes=12), r(t3)), _event(7, 2, t3, r(t3))]
    b3 += [_event(8, 2, dt.datetime(2300, 1, 1), r(t3)), _event(9, 3, dt.datetime(9999, 12, 31, 23, 59), r(t3))]
    return [b1, b2, b3]


def test_tracker_stream_equals_batch(spark):
    root = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}"
    source = f"{root}/landing"
    ts = TrackerStream(spark, f"{root}/stream")
    batches = _batches()
    for i, b in enumerate(batches):
        spark.createDataFrame(b, TRACKER_EVENT).repartition(1).write.mode("append").parquet(source)
        if i == 1:
            continue
        ts.run(source)
        # The result is right after every run, whether or not more events follow.
        so_far = [e for b in batches[: i + 1] for e in b if e[0] != 6]
        on_time = clean_events(spark.createDataFrame(so_far, TRACKER_EVENT))
        assert_same_rows(ts.sessions().collect(), S.session_summary(on_time).collect())
        assert_same_rows(ts.metrics().collect(), P.order_metrics(on_time).collect())
        assert_same_rows(ts.gap_histogram().collect(), G.gap_histogram(on_time).collect())
    assert [r["id"] for r in ts.late_events().collect()] == [6]


def _streamed(spark, batches, *outputs):
    """A stream that has read the batches of ``(customer, minutes[, type])`` one after the other."""
    root, start = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}", dt.datetime(2026, 3, 2, 10, 0)
    for number, batch in enumerate(batches):
        rows = [(c, start + dt.timedelta(minutes=m), *kind) for c, m, *kind in batch]
        rows = [_event(1000 * number + i, c, t, r(t), *kind) for i, (c, t, *kind) in enumerate(rows)]
        spark.createDataFrame(rows, TRACKER_EVENT).repartition(1).write.mode("append").parquet(f"{root}/landing")
        # A new stream each time: everything it knows comes from the folder.
        ts = TrackerStream(spark, f"{root}/stream", outputs=outputs)
        ts.run(f"{root}/landing")
    for name in outputs:  # no batch calls Python for each customer's state
        assert store.read_if_written(spark, f"{root}/stream/checkpoints/{name}/state", "x INT") is None
    return ts


def test_gaps_reach_over_batches(spark):
    batches = [[(1, 0), (2, 0), (1, 100)], [(1, 139.9), (1, 139.95), (2, 141)], [(1, 300), (1, 339), (2, 300)]]
    got = {r["bin"]: r["frequency"] for r in _streamed(spark, batches, "gaps").gap_histogram().collect()}
    assert len(got) == 120 and {b: n for b, n in got.items() if n} == {0: 1, 119: 1, 117: 1}


def test_nothing_read_yet(spark):
    ts = TrackerStream(spark, f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}")
    assert ts.sessions().count() == 0 and sum(r["frequency"] for r in ts.gap_histogram().collect()) == 0
    assert [tuple(r) for r in ts.metrics().collect()] == [(None, None)]


def test_feed_stream_keeps_each_id_once(spark):
    root = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}"
    source = f"{root}/landing"
    line = '{"id": %d, "type": "x", "event": {"ip": "1", "customer-id": 7, "timestamp": "2026-03-02T10:0%d:00"}}'
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    files = spark.createDataFrame(
        [("a", t0, 3, 0, None), ("a-retry", t0 + dt.timedelta(hours=2), 3, 0, None)], FEED_FILE
    )
    a = [("a", 1, line % (1, 1)), ("a", 2, line % (2, 2)), ("a", 3, "{'bad': 1}")]
    retry = [("a-retry", 1, line % (1, 1)), ("a-retry", 2, line % (2, 2)), ("a-retry", 3, line % (3, 3))]
    fs = FeedStream(spark, f"{root}/stream", files)
    for part in (a, retry):
        spark.createDataFrame(part, FEED_LINE).repartition(1).write.mode("append").parquet(source)
        fs.start(source).awaitTermination()
    got = sorted((r["id"], r["file"]) for r in fs.events().collect())
    assert got == [(1, "a"), (2, "a"), (3, "a-retry")]
    assert [r["reason"] for r in fs.quarantine().collect()] == ["malformed"]
    assert fs.events().where(F.col("id") == 3).count() == 1


def test_feed_stream_replays_a_batch(spark):
    """A batch that was processed but not committed before a stop runs again and keeps nothing twice."""
    root = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}"
    line = '{"id": %d, "type": "x", "event": {"ip": "1", "customer-id": 7, "timestamp": "2026-03-02T10:00:00"}}'
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    files = spark.createDataFrame([("b", t0, 2, 0, None), ("a", t0 + dt.timedelta(hours=1), 2, 0, None)], FEED_FILE)
    batch = spark.createDataFrame([(f, n, line % i) for f in "ab" for n, i in ((1, 1), (2, 2), (3, 1))], FEED_LINE)
    later = spark.createDataFrame([("a", 9, line % 2), ("a", 10, line % 5)], FEED_LINE)
    fs = FeedStream(spark, f"{root}/stream", files)
    for number, lines in enumerate([batch, batch, later]):
        fs.process(lines, max(0, number - 1))
    got = sorted((r["id"], r["file"], r["line_no"]) for r in fs.events().collect())
    assert got == [(1, "b", 1), (2, "b", 2), (5, "a", 10)]


def test_only_the_first_purchase_counts(spark):
    buy = "placed_order"
    batches = [[(1, 0), (1, 5), (2, 0, buy)], [(1, 200), (1, 204, buy), (2, 200)], [(1, 500), (1, 501, buy), (2, 500, buy)], [(3, 900)]]
    # Customer 1 buys in the second visit, after visits of 5 and 4 minutes; customer 2 buys at once.
    assert [tuple(x) for x in _streamed(spark, batches, "sessions", "metrics").metrics().collect()] == [(2.0, 4.5)]


def test_sessions_grow_and_are_numbered_over_batches(spark):
    batches = [[(1, 0), (1, 90), (2, 92)], [(1, 97), (1, 104), (2, 101)], [(1, 300)]]
    got = _streamed(spark, batches, "sessions").sessions().orderBy("customer_id", "session_id").collect()
    assert [(x["customer_id"], x["session_id"], x["duration_minutes"], x["event_count"]) for x in got] == [
        ("1", 1, 0.0, 1), ("1", 2, 14.0, 3), ("1", 3, 0.0, 1), ("2", 1, 0.0, 1), ("2", 2, 0.0, 1),
    ]


def test_batches_hold_only_the_columns_they_use(spark, monkeypatch):
    seen = {}
    monkeypatch.setattr(TrackerStream, "_write_sessions", lambda self, df, batch_id: seen.update(sessions=set(df.columns)))
    monkeypatch.setattr(TrackerStream, "_write_gaps", lambda self, df, batch_id: seen.update(gaps=set(df.columns)))
    _streamed(spark, [[(1, 0)]], "sessions", "gaps")
    used = {"customer_id", "timestamp", "received_at"}
    assert seen == {"sessions": used | {"event_type"}, "gaps": used}
