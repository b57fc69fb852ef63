"""Reading JSON Lines files, and what becomes of unusual lines."""

import os
import random
import uuid

import pytest

from clickpath.config import shared_dir
from clickpath.operators import feed
from clickpath.plans import ingest
from clickpath.schema import FEED_LINE
from clickpath.sources.tracker import read_jsonl_files


@pytest.fixture
def folder(spark):
    path = f"{shared_dir(spark)}/clickpath-tests/{uuid.uuid4().hex}".removeprefix("file:")
    os.makedirs(path)
    return path


def write(folder, name, lines):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.writelines(f"{line}\n" for line in lines)


def test_lines_of_split_files_are_numbered(spark, folder):
    rnd = random.Random(1)
    names = {"a.jsonl": "a.jsonl", "b +%41": "b +%41", "days/c d": "days/c d", "file=2026-03-02%3Ax+y/part": "2026-03-02:x+y"}
    expected = []
    for path, name in names.items():
        lines = ["x" * rnd.randint(0, 40) + str(i) + "\r" * (i % 7 == 0) for i in range(3000)]
        write(folder, path, lines)
        expected += [(name, i, line) for i, line in enumerate(lines, 1)]
    write(folder, "empty", [])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        got = read_jsonl_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, got)) == sorted(expected)


def test_an_empty_folder_has_no_lines(spark, folder):
    assert read_jsonl_files(spark, folder).count() == 0
    table = ingest.rebuild_raw_event_table(spark, folder, f"raw_{uuid.uuid4().hex}")
    assert table.count() == 0


def test_raw_event_table_and_quarantine(spark, folder):
    write(folder, "a", ['{"id": 1, "type": "view"}', "", "{'id': 2}", '{"id": 3, "event": {"page": "/x"}}'])
    name = f"raw_{uuid.uuid4().hex}"
    table = ingest.rebuild_raw_event_table(spark, folder, name)
    assert sorted((r.file, r.id, r.type, r.page) for r in table.collect()) == [("a", 1, "view", None), ("a", 3, None, "/x")]
    place = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    rejected = spark.read.parquet(place.removesuffix("/events") + "/quarantine")
    assert [(r.file, r.line_no, r.value, r.reason) for r in rejected.collect()] == [("a", 3, "{'id': 2}", "malformed")]


def test_unusual_lines(spark):
    event = '{"id": 1, "event": {"ip": "i", "timestamp": "2026-03-02T10:00:00", "customer-id": %s}}'
    cases = [
        ("\f", "blank", None),
        ("\v \u2003\u00a0", "blank", None),
        ('{"id": 1, "id": 2}', "malformed", None),
        ('{"other": 1, "other": 1}', "malformed", None),
        ('{"a": ' * 1200 + "1" + "}" * 1200, "malformed", None),
        ('{"a": ' * 400 + "1" + "}" * 400, "anonymous", None),
        (event % 9223372036854775807, "kept", "9223372036854775807"),
        (event % 9223372036854775808, "kept", "9223372036854775808"),
        (event % -10000000000000000000, "kept", "-10000000000000000000"),
        (event % ("9" * 38), "kept", "9" * 38),
        (event % "1.5", "mistyped", None),
        (event % '"007"', "kept", "007"),
        (event % "null", "anonymous", None),
    ]
    lines = spark.createDataFrame([("f", i, line) for i, (line, _, _) in enumerate(cases)], FEED_LINE)
    got = feed.classify_lines(lines).orderBy("line_no").collect()
    assert [(r.outcome, r.customer_id) for r in got] == [(outcome, customer) for _, outcome, customer in cases]
