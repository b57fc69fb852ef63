"""CSV round trips, line strictness, fixed-size reports and the mixture fit on cases that once went wrong."""

import uuid

import numpy as np
import pytest

from clickpath.config import shared_dir
from clickpath.operators import feed
from clickpath.operators.mixture import fit_two_normals
from clickpath.plans import exports, metrics, quality, study
from clickpath.schema import FEED_LINE, SESSIONIZED_EVENT, TRACKER_EVENT
from clickpath.sources import store


def test_csv_keeps_line_breaks_and_nul_characters(spark):
    values = ["a\rb", "c\r\nd", "\x00", "\x00\x00", "", None, 'q"\\', "\n"]
    schema = spark.createDataFrame([], "n INT, v STRING").schema
    rows = list(enumerate(values))
    path = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}"
    exports.write_csv(spark.createDataFrame(rows, schema).coalesce(1), path)
    assert sorted(map(tuple, exports.read_csv(spark, path, schema).collect())) == rows


@pytest.mark.parametrize("tail, outcome", [("", "kept"), (",0]", "malformed"), (",0] trailing", "malformed"), ("]", "malformed")])
def test_a_line_is_exactly_one_object(spark, tail, outcome):
    line = (
        '{"id": 1, "type": "x]", "event": {"user-agent": "U", "ip": "1.1.1.1", "customer-id": 7, '
        '"timestamp": "2026-03-02T10:00:00"}}'
    )
    lines = spark.createDataFrame([("f", 1, line + tail)], FEED_LINE)
    assert [r["outcome"] for r in feed.classify_lines(lines).collect()] == [outcome]


def test_reports_with_fixed_rows_keep_them_without_events(spark):
    folder = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}"
    spark.createDataFrame([], TRACKER_EVENT).write.parquet(f"{folder}/shop_events.parquet")
    for report, rows in [(study.timeout_comparison, 6), (metrics.device_policy_comparison, 3), (quality.approx_duration_quantiles, 6)]:
        assert [r["sessions"] for r in report(spark, folder).collect()] == [0] * rows


def test_mixture_finds_a_narrow_part():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(1.0, 0.8, 4000), np.full(600, np.log10(60.0))])
    x, n = np.unique(np.round(x, 3), return_counts=True)
    w1, m1, s1, w2, m2, s2 = fit_two_normals(x, n.astype(float))
    assert min(s1, s2) < 0.02 and min(abs(m1 - np.log10(60)), abs(m2 - np.log10(60))) < 0.01


def test_tables_are_created_once_appended_to_and_dropped(spark):
    location = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}"
    event = spark.createDataFrame([(1, "page_view", None, "7", None, None, None, None, None, 1)], SESSIONIZED_EVENT)
    for _ in range(2):
        store.create_table(spark, "created_events", location)
        store.append_to_table(event, "created_events")
    assert spark.table("created_events").count() == 2
    store.drop_table(spark, "created_events")
    assert not spark.catalog.tableExists("created_events")
