"""Merging batches of event versions gives each id's latest version and stores only what changes."""

import datetime as dt
import uuid

from clickpath.config import shared_dir
from clickpath.operators.quality import merge_batch, merge_versions
from clickpath.schema import TRACKER_EVENT

from tests.helpers import assert_same_rows

NOON = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def _version(i, minute=0, kind="page_view", ip="1.1.1.1", page=None, referrer=None):
    event = None if ip is None else ("UA", ip, 7, "2026-03-02T12:00:00", None, page, referrer, None, None)
    return (i, kind, event, NOON + dt.timedelta(minutes=minute))


def _merged(spark, root, batches):
    current = spark.createDataFrame([], TRACKER_EVENT)
    for step, rows in enumerate(batches):
        current = merge_batch(current, spark.createDataFrame(rows, TRACKER_EVENT), f"{root}/{step}")
    return current


def test_batches_in_any_order_keep_the_latest_versions(spark):
    batches = [
        [_version(1), _version(2, 5), _version(3, page="a"), _version(3, page="a"), _version(None), _version(6)],
        [_version(1, 1), _version(2), _version(3, referrer="a"), _version(4, kind=None), _version(5, ip=None)],
        [_version(1, 1, "visit"), _version(4), _version(5), _version(5, 0, "a"), _version(7), _version(6)],
    ]
    every = spark.createDataFrame([row for rows in batches for row in rows], TRACKER_EVENT)
    expected = merge_versions(spark.createDataFrame([], TRACKER_EVENT), every).collect()
    assert [row["id"] for row in sorted(expected)] == [1, 2, 3, 4, 5, 6, 7]
    for order in ([0, 1, 2, 0], [2, 1, 0, 0, 1]):
        root = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}"
        assert_same_rows(_merged(spark, root, [batches[b] for b in order]).collect(), expected)


def test_a_merge_stores_only_what_changes(spark):
    root = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}"
    first = [_version(i) for i in range(50)]
    got = _merged(spark, root, [first, [_version(3, 1), _version(4), _version(50)], first[5:]])
    assert got.count() == 51
    assert [spark.read.parquet(f"{root}/{step}/rows").count() for step in (0, 1)] == [50, 2]
    stored = spark.read.option("recursiveFileLookup", "true").schema("id BIGINT, type STRING").parquet(root)
    assert stored.where("type is not null").count() == 52
