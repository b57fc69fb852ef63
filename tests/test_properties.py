"""Properties of sessionizing and of the exact median on generated inputs."""

import datetime as dt
import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickpath.functions.quantiles import exact_median, median_columns
from clickpath.operators import gaps as G
from clickpath.operators import sessions as S
from clickpath.schema import CLEAN_EVENT

BASE = dt.datetime(2026, 3, 7, 23, 50)


def _events(spark, offsets):
    """Clean events from ``(customer, seconds after BASE)`` pairs; ids are positions."""
    rows = [
        (i, "page_view", BASE + dt.timedelta(seconds=s), str(c), None, None, None, None, None)
        for i, (c, s) in enumerate(offsets)
    ]
    return spark.createDataFrame(rows, CLEAN_EVENT)


offsets = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 6 * 3600).map(lambda s: s - s % 60 if s % 3 else s)),
    min_size=1,
    max_size=60,
)


def _brute_sessions(offs, timeout_s):
    by = {}
    for c, s in offs:
        by.setdefault(c, []).append(s)
    total = 0
    for times in by.values():
        times.sort()
        total += 1 + sum(1 for a, b in zip(times, times[1:]) if b - a > timeout_s)
    return total


@settings(max_examples=12, deadline=None)
@given(offsets)
def test_sessionize_properties(spark, offs):
    ev = _events(spark, offs)
    out = S.sessionize(ev).collect()
    assert len(out) == len(offs)
    by = {}
    for r in out:
        by.setdefault(r["customer_id"], set()).add(r["session_id"])
    for ids in by.values():
        assert ids == set(range(1, len(ids) + 1))
    counts = {t: c for t, c in S.sweep_sessions(ev, [5, 6, 7, 8]).groupBy("timeout_minutes").count().collect()}
    assert [counts[t] for t in (5, 6, 7, 8)] == [_brute_sessions(offs, 60 * t) for t in (5, 6, 7, 8)]
    assert counts[5] >= counts[6] >= counts[7] >= counts[8]
    hist = G.gap_histogram(ev).agg(F.sum("frequency")).first()[0]
    gaps = [g for g in (r["gap_micros"] for r in G.event_gaps(ev).collect()) if g is not None]
    assert hist == sum(1 for g in gaps if 0 <= g <= 2_400_000_000)


def test_sessionize_ignores_partitioning(spark):
    rng = random.Random(3)
    offs = [(rng.randrange(5), rng.randrange(0, 20000)) for _ in range(400)]
    ev = _events(spark, offs)
    a = sorted(tuple(r) for r in S.sessionize(ev).collect())
    b = sorted(tuple(r) for r in S.sessionize(ev.repartition(7).orderBy(F.rand(1))).collect())
    assert a == b


def test_exact_median_matches_statistics(spark):
    rng = random.Random(11)
    rows = []
    for g in range(6):
        n = [1, 2, 3, 4, 57, 2000][g]
        rows += [(g, float(rng.choice([rng.randrange(50), rng.random() * 1000]))) for _ in range(n)]
    rows += [(6, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "v", by=["g"]).collect()}
    for g in range(6):
        expect = statistics.median([v for k, v in rows if k == g])
        assert abs(got[g] - expect) < 1e-9
    assert 6 not in got
    overall = exact_median(df, "v").collect()
    assert len(overall) == 1
    assert abs(overall[0][0] - statistics.median([v for _, v in rows if v is not None])) < 1e-9
    empty = exact_median(df.where("v > 1e9"), "v").collect()
    assert len(empty) == 1 and empty[0][0] is None


def test_median_columns_take_each_column_over_its_own_values(spark):
    rng = random.Random(5)
    rows = [(float(rng.randrange(40)), None if i % 3 == 0 else rng.random()) for i in range(3001)]
    rows += [(None, None)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = median_columns(df, {"ma": "a", "mb": "b", "mc": "b"}).where(F.lit(True)).collect()
    assert len(got) == 1
    a = statistics.median([r[0] for r in rows if r[0] is not None])
    b = statistics.median([r[1] for r in rows if r[1] is not None])
    assert abs(got[0]["ma"] - a) < 1e-9
    assert abs(got[0]["mb"] - b) < 1e-9 and abs(got[0]["mc"] - b) < 1e-9
    none = median_columns(df.where("a > 1e9"), {"ma": "a"}).collect()
    assert len(none) == 1 and none[0]["ma"] is None


def test_exact_median_on_much_repeated_values(spark):
    rng = random.Random(3)
    rows = [(0, 0.0)] * 1500 + [(0, rng.random() * 5) for _ in range(1000)]
    # Even count whose two middle values straddle the end of a long run of repeats.
    rows += [(1, 2.0)] * 700 + [(1, 9.0)] * 700
    rows += [(2, 7.0)] * 999
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "v", by=["g"]).collect()}
    for g in range(3):
        assert got[g] == statistics.median([v for k, v in rows if k == g])
