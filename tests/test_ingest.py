"""The feed store against a brute-force, file-by-file loader, and its restart behaviour."""

import datetime as dt
import os
import threading
import random
import uuid
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from clickpath.config import shared_dir
from clickpath.operators import loading
from clickpath.plans import ingest, ingest_sql
from clickpath.plans.ingest import FeedStore
from clickpath.schema import FEED_FILE, FEED_LINE

from tests.helpers import assert_same_rows

TIMEOUT_MICROS = 8 * 60_000_000


def brute_force_load(kept_rows, manifest):
    """Load files one at a time in landed order; return (stored rows, violations)."""
    landed = {f: t for f, t in manifest}
    by_file = defaultdict(list)
    for r in kept_rows:
        by_file[r["file"]].append(r)
    listed = sorted((f for f in by_file if landed.get(f) is not None), key=lambda f: (landed[f], f))
    order = listed + sorted(f for f in by_file if landed.get(f) is None)
    stored, ids, violations = [], set(), []
    for f in order:
        rows = by_file[f]
        counts = Counter(r["id"] for r in rows)
        kinds = {
            "repeated_id": sum(1 for r in rows if counts[r["id"]] > 1),
            "known_id": sum(1 for r in rows if r["id"] in ids),
            "long_event_type": sum(1 for r in rows if r["event_type"] is not None and len(r["event_type"]) > 50),
            "long_ip": sum(1 for r in rows if r["ip"] is not None and len(r["ip"]) > 50),
            "long_customer_id": sum(1 for r in rows if r["customer_id"] is not None and len(r["customer_id"]) > 255),
        }
        if any(kinds.values()):
            violations += [(f, k, n) for k, n in kinds.items() if n]
            continue
        stored += rows
        ids |= {r["id"] for r in rows}
    return sessionized(stored), violations


def sessionized(rows):
    by_customer = defaultdict(list)
    for r in rows:
        by_customer[r["customer_id"]].append(r)
    out = []
    for events in by_customer.values():
        events.sort(key=lambda r: r["timestamp"])
        sid, prev = 1, None
        for r in events:
            if prev is not None and (r["timestamp"] - prev) / dt.timedelta(microseconds=1) > TIMEOUT_MICROS:
                sid += 1
            prev = r["timestamp"]
            out.append(
                (r["id"], r["event_type"], r["timestamp"], r["customer_id"], r["user_agent"], r["ip"],
                 r["query"], r["page"], r["referrer"], sid)
            )
    return out


def _kept_and_manifest(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["feed_lines", "feed_files"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(ingest_sql.CLEAN_LINE_EVENTS_SQL)
    names = [d[0] for d in cur.description]
    kept = [dict(zip(names, r)) for r in cur.fetchall()]
    manifest = con.execute("SELECT file, landed_at FROM feed_files").fetchall()
    return kept, manifest


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip("folder absent")
    return path


def test_store_matches_file_by_file_load(spark, folder):
    kept, manifest = _kept_and_manifest(folder)
    expected_rows, expected_violations = brute_force_load(kept, manifest)
    assert_same_rows(ingest.ingest_events(spark, folder).collect(), expected_rows)
    assert_same_rows(ingest.load_violations(spark, folder).collect(), expected_violations)


def _store(spark):
    return FeedStore(spark, f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}")


def test_resume_matches_full_load_and_rerun_changes_nothing(spark, folder):
    lines = spark.read.parquet(f"{folder}/feed_lines.parquet")
    files = spark.read.schema(FEED_FILE).parquet(f"{folder}/feed_files.parquet")
    full = _store(spark)
    full_rows = full.load(lines, files).collect()
    loaded = files.where(F.col("loaded_at").isNotNull())
    resumed = _store(spark)
    resumed.load(lines.join(loaded.select("file"), "file", "left_semi"), loaded)
    rows = resumed.load(lines, files).collect()
    assert_same_rows(rows, full_rows)
    version = resumed.current_version()
    resumed.load(lines, files)
    assert resumed.current_version() == version


def _line(i, cid, ts):
    return (
        f'{{"id": {i}, "type": "page_view", "event": {{"user-agent": "UA", "ip": "1.1.1.1", '
        f'"customer-id": {cid}, "timestamp": "{ts}"}}}}'
    )


def test_late_file_keeps_its_landed_place(spark):
    """A file landed first but loaded last still wins the id it shares with a later file,
    and the later file's events leave the table."""
    t0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
    a = [("a.jsonl", 1, _line(1, 7, "2026-03-02T10:00:00")), ("a.jsonl", 2, _line(2, 7, "2026-03-02T10:05:00"))]
    b = [("b.jsonl", 1, _line(2, 7, "2026-03-02T10:20:00")), ("b.jsonl", 2, _line(3, 8, "2026-03-02T11:00:00"))]
    manifest = [("a.jsonl", t0, 2, 0, None), ("b.jsonl", t0 + dt.timedelta(hours=1), 2, 0, None)]
    lines_b = spark.createDataFrame(b, FEED_LINE)
    lines_ab = spark.createDataFrame(a + b, FEED_LINE)
    files_b = spark.createDataFrame(manifest[1:], FEED_FILE)
    files_ab = spark.createDataFrame(manifest, FEED_FILE)
    store = _store(spark)
    assert sorted(r["id"] for r in store.load(lines_b, files_b).collect()) == [2, 3]
    after = store.load(lines_ab, files_ab).collect()
    assert sorted((r["id"], r["session_id"]) for r in after) == [(1, 1), (2, 1)]
    assert [(r["file"], r["violation"], r["rows"]) for r in store.violations().collect()] == [("b.jsonl", "known_id", 1)]


def _one_line_files(spark, names, shared=()):
    """Made-up files of one event each, plus the ids in ``shared`` that a file also holds."""
    rows = [(f, 1, _line(i, 7, "2026-03-02T10:00:00")) for i, f in enumerate(names)]
    rows += [(f, 2 + k, _line(i, 7, "2026-03-02T10:00:00")) for k, (f, i) in enumerate(shared)]
    return spark.createDataFrame(rows, FEED_LINE)


def _manifest(spark, names):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(f, t0 + dt.timedelta(hours=i), 1, 0, None) for i, f in enumerate(names)], FEED_FILE)


def test_a_listed_file_is_loaded_once_its_lines_land(spark):
    store, files = _store(spark), _manifest(spark, ["a", "b"])
    lines = _one_line_files(spark, ["a", "b"])
    assert [r["id"] for r in store.load(lines.where("file = 'a'"), files).collect()] == [0]
    first = {r["file"]: r["loaded_at"] for r in store.file_log().collect()}
    assert sorted(r["id"] for r in store.load(lines, files).collect()) == [0, 1]
    assert {r["file"]: r["loaded_at"] for r in store.file_log().collect()}["a"] == first["a"]


def _settled(spark, holders):
    """``settle_files`` for made-up files, given the files that hold each id."""
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    names = sorted({f for files in holders for f in files})
    files = spark.createDataFrame([(f, True, t0 + dt.timedelta(hours=i)) for i, f in enumerate(names)], "file STRING, sound BOOLEAN, landed_at TIMESTAMP")
    events = spark.createDataFrame([(i, f) for i, fs in enumerate(holders) for f in fs], "id BIGINT, file STRING")
    return {r.file: r.accepted for r in loading.settle_files(files, loading.shared_ids(events)).collect()}


def test_a_long_chain_of_overlapping_files_settles(spark):
    """Each file shares an id with the next, so every second one is refused."""
    names = [f"f{i:04d}" for i in range(1000)]
    started = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
    assert _settled(spark, list(zip(names, names[1:]))) == {f: i % 2 == 0 for i, f in enumerate(names)}
    assert max(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - started < 30


def test_files_settle_as_if_loaded_one_by_one(spark):
    rnd = random.Random(3)
    holders = [{f"f{rnd.randrange(40):02d}" for _ in range(rnd.choice([1, 1, 2, 2, 3, 9]))} for _ in range(120)]
    taken, expected = set(), {}
    for f in sorted({f for files in holders for f in files}):
        own = {i for i, files in enumerate(holders) if f in files}
        expected[f] = taken.isdisjoint(own)
        taken |= own if expected[f] else set()
    assert _settled(spark, holders) == expected and len(set(expected.values())) == 2


def test_files_landing_in_any_order_give_the_table_of_a_full_load(spark):
    """Made-up files overlap in ids and in time, and each load brings some of them."""
    rnd = random.Random(4)
    names, rows = [f"f{i:02d}" for i in range(12)], []
    for k, f in enumerate(names):
        for n in range(rnd.randint(1, 6)):
            time = f"2026-03-02T{rnd.randrange(10, 13)}:{rnd.randrange(10, 60)}:00"
            rows.append((f, n, _line(rnd.randrange(60), rnd.randrange(5), time)))
    lines, files = spark.createDataFrame(rows, FEED_LINE), _manifest(spark, names)
    whole, grown = _store(spark), _store(spark)
    whole.load(lines, files)
    left = rnd.sample(names, len(names))
    for batch in (left[:5], left[5:6], left[6:]):
        grown.load(lines.where(F.col("file").isin(batch)), files)
    assert_same_rows(grown.events().collect(), whole.events().collect())
    assert_same_rows(grown.violations().collect(), whole.violations().collect())
    assert not whole.events().isEmpty() and not whole.violations().isEmpty()


def test_a_load_writes_only_the_parts_of_its_customers(spark):
    t = "2026-03-02T10:00:00"
    first = spark.createDataFrame([("a", i, _line(i, i, t)) for i in range(200)], FEED_LINE)
    second = spark.createDataFrame([("b", 1, _line(900, 7, "2026-03-02T10:05:00"))], FEED_LINE)
    store, files = _store(spark), _manifest(spark, ["a", "b"])
    parts = lambda: {os.path.relpath(d, store.root.removeprefix("file:")) for d, _, fs in os.walk(f"{store.root.removeprefix('file:')}/events") if any(f.endswith(".parquet") for f in fs)}
    store.load(first, files)
    before = parts()
    store.load(second, files)
    assert len(before) == store.parts and len(parts() - before) == 1
    assert sorted((r["id"], r["session_id"]) for r in store.events("7").collect()) == [(7, 1), (900, 1)]
    assert store.events().count() == 201


def test_a_named_table_shows_the_latest_load(spark):
    name = f"events_{uuid.uuid4().hex}"
    store = FeedStore(spark, f"{shared_dir(spark)}/clickpath-tests/{name}", name=name)
    lines, files = _one_line_files(spark, ["a", "b"]), _manifest(spark, ["a", "b"])
    store.load(lines.limit(0), files)
    assert spark.table(name).count() == 0 and spark.table(name).schema == store.events().schema
    for batch, ids in (("file = 'a'", [0]), ("file = 'b'", [0, 1])):
        store.load(lines.where(batch), files)
        assert sorted(r["id"] for r in spark.table(name).collect()) == ids
    spark.sql(f"DROP VIEW {name}")


def test_daily_metrics_are_those_of_each_day(spark, folder):
    kept, manifest = _kept_and_manifest(folder)
    got = ingest.daily_load_metrics(spark, folder, f"daily_{uuid.uuid4().hex}").collect()
    assert {r.load_date for r in got} >= {t.date() for _, t in manifest if t} and len(got) == len({r.load_date for r in got})
    for r in got:
        landed = [(f, t) for f, t in manifest if r.load_date is None or (t and t.date() <= r.load_date)]
        names = {f for f, _ in landed}
        stored, violations = brute_force_load([k for k in kept if r.load_date is None or k["file"] in names], landed)
        today = {f for f, t in landed if t and t.date() == r.load_date}
        assert r.events == len(stored)
        assert r.load_date is None or (r.files, r.refused_files) == (len(today), len(today & {f for f, _, _ in violations}))
    last = max(got, key=lambda r: (r.load_date is None, r.load_date))
    assert_same_rows([tuple(last)[-2:]], ingest.end_to_end_order_metrics(spark, folder).collect())


def test_an_empty_feed_gives_an_empty_table_and_null_metrics(spark):
    folder = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}"
    spark.createDataFrame([], FEED_LINE).write.parquet(f"{folder}/feed_lines.parquet")
    spark.createDataFrame([], FEED_FILE).write.parquet(f"{folder}/feed_files.parquet")
    assert ingest.ingest_events(spark, folder).count() == ingest.load_violations(spark, folder).count() == 0
    assert [tuple(r) for r in ingest.end_to_end_order_metrics(spark, folder).collect()] == [(None, None)]
    assert ingest.daily_load_metrics(spark, folder).count() == 0


def test_a_day_is_measured_while_the_next_one_loads(spark, monkeypatch):
    folder, days = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}", [dt.datetime(2026, 3, d, 12, tzinfo=dt.timezone.utc) for d in (2, 3)]
    line = '{"id": %d, "type": "x", "event": {"ip": "1", "customer-id": 7, "timestamp": "2026-03-02T10:00:00"}}'
    spark.createDataFrame([(f"f{n}", 1, line % n) for n in (0, 1)], FEED_LINE).write.parquet(f"{folder}/feed_lines.parquet")
    spark.createDataFrame([(f"f{n}", t, 1, 0, None) for n, t in enumerate(days)], FEED_FILE).write.parquet(f"{folder}/feed_files.parquet")
    loads, second, waited = [], threading.Event(), []
    load, measure = ingest.FeedStore.load, ingest.metrics_of_events

    def loading(*args):
        loads.append(1)
        if len(loads) == 2:
            second.set()
        return load(*args)

    monkeypatch.setattr(ingest.FeedStore, "load", loading)
    monkeypatch.setattr(ingest, "metrics_of_events", lambda events: waited.append(second.wait(60)) or measure(events))
    got = ingest.daily_load_metrics(spark, folder, f"daily_{uuid.uuid4().hex}").orderBy("load_date").collect()
    assert waited == [True, True] and [r.events for r in got] == [1, 2]


def test_an_unchanged_rerun_writes_nothing(spark):
    store, files, lines = _store(spark), _manifest(spark, ["a"]), _one_line_files(spark, ["a"])
    store.load(lines, files)
    written = lambda: sorted(os.path.join(d, f) for d, _, fs in os.walk(store.root.removeprefix("file:")) for f in fs)
    before = written()
    store.load(lines, files)
    assert before and written() == before
