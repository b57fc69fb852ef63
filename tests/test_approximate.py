"""Approximate reports stay within their stated error of the exact values."""

import pytest
from pyspark.sql import functions as F

from clickpath.operators import gaps, purchases, sessions
from clickpath.plans import exports, metrics, quality, tables


@pytest.fixture(scope="module")
def clean(spark, small):
    return tables.clean(spark, small).cache()


def assert_rank(values, found, share, error=0.01):
    """At most ``share`` of the values, give or take ``error``, lie below ``found``, and the rest above."""
    n = len(values)
    assert n > 0
    assert sum(v < found - 1e-9 for v in values) <= (share + error) * n
    assert sum(v > found + 1e-9 for v in values) <= (1 - share + error) * n


def test_daily_customers(spark, small, clean):
    exact = clean.groupBy(F.to_date("timestamp").alias("d")).agg(F.count("*"), F.countDistinct("customer_id"))
    exact = {d: (events, customers) for d, events, customers in exact.collect()}
    found = {r[0]: tuple(r)[1:] for r in quality.approx_daily_active_customers(spark, small).collect()}
    assert found.keys() == exact.keys()
    for day, (events, customers) in found.items():
        assert events == exact[day][0] and abs(customers - exact[day][1]) <= 0.05 * exact[day][1]


def test_order_metrics(spark, small, clean):
    before = purchases.qualifying(purchases.buyer_sessions(clean)).select("customer_id", "duration_minutes").collect()
    visits = {}
    for r in before:
        visits[r.customer_id] = visits.get(r.customer_id, 0) + 1
    found = quality.approx_order_metrics(spark, small).first()
    assert_rank(list(visits.values()), found[0], 0.5)
    assert_rank([r.duration_minutes for r in before], found[1], 0.5)


def test_gap_and_duration_quantiles(spark, small, clean):
    exact = [r[0] for r in gaps.event_gaps(clean).where("gap_minutes is not null").select("gap_minutes").collect()]
    found = quality.approx_gap_quantiles(spark, small).first()
    assert found.gaps == len(exact)
    reports = [(found, exact)]
    for row in quality.approx_duration_quantiles(spark, small).collect():
        lengths = sessions.session_summary(clean, row.timeout_minutes).select("duration_minutes").collect()
        assert row.sessions == len(lengths)
        reports.append((row, [r[0] for r in lengths]))
    assert len(reports) == 7
    for row, values in reports:
        for share, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert_rank(values, row[name], share)


def test_sql_over_the_stored_table_counts_sessions(spark, small, clean):
    assert exports.scalar_sql_query(spark, small).first()["value"] == sessions.session_summary(clean).count()


def test_writing_by_date_again_replaces_the_folder(spark, small, clean, tmp_path):
    for _ in range(2):
        exports.write_by_date(sessions.sessionize(clean), str(tmp_path / "by_date"))
    stored = spark.read.parquet(str(tmp_path / "by_date"))
    assert stored.count() == clean.count()
    assert stored.where(F.col("event_date") != F.to_date("timestamp")).isEmpty()
    assert metrics.clean_events(spark, small).count() == stored.count()
