"""Medians from stored counts equal medians of the values themselves, however they arrived."""

import random
import statistics
from functools import reduce

import pytest

from clickpath.functions.counted_medians import cell_counts, counted_medians, value_counts


@pytest.mark.parametrize("sizes", [[0], [1], [2, 0], [5, 40, 8]])
def test_medians_of_counts(spark, sizes):
    rnd = random.Random(sum(sizes))
    value = lambda: rnd.choice([None, 0.0, 0.5, 0.5001, 3.0, 3.001, rnd.uniform(0, 20), 9e5])
    batches = [[(rnd.randint(0, 1), value()) for _ in range(n)] for n in sizes]
    counts = [value_counts(spark.createDataFrame(b, "metric INT, value DOUBLE")) for b in batches]
    joined = lambda parts: reduce(lambda a, b: a.unionByName(b), parts)
    got = counted_medians(joined([cell_counts(c) for c in counts]), joined(counts), {0: "a", 1: "b"}).collect()
    values = [[v for b in batches for m, v in b if m == metric and v is not None] for metric in (0, 1)]
    expected = [pytest.approx(statistics.median(v)) if v else None for v in values]
    assert [list(r) for r in got] == [expected]
