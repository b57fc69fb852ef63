"""Exact medians over values that keep arriving, without reading the earlier ones again.

Values are stored as counts of each distinct value, and once more as counts of each *cell*, a narrow
range of values on a fixed grid.  The cell counts are few however many values there are, and
tell which cells hold the middle ranks.  Only the values of those cells are then read and sorted.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS_PER_DOUBLING = 1_024
CELLS = "metric INT, cell BIGINT, n BIGINT"
COUNTS = "metric INT, cell BIGINT, value DOUBLE, n BIGINT"


def value_counts(values: DataFrame) -> DataFrame:
    """``values (metric, value)`` as counts (see ``COUNTS``), sorted so that a reader can skip other cells.

    Values must not be negative; nulls are left out.
    """
    value = F.col("value").cast("double")
    cell = F.floor(F.log2(1 + value) * CELLS_PER_DOUBLING)
    counts = values.where("value is not null").groupBy("metric", cell.alias("cell"), value.alias("value"))
    return counts.agg(F.count(F.lit(1)).alias("n")).sortWithinPartitions("metric", "cell")


def cell_counts(counts: DataFrame) -> DataFrame:
    """The sum of ``n`` for each cell, of value counts or of cell counts."""
    return counts.groupBy("metric", "cell").agg(F.sum("n").alias("n"))


def counted_medians(cells: DataFrame, counts: DataFrame, names: dict[int, str]) -> DataFrame:
    """One row with the interpolated median of each metric in ``names``, null where it has no value.

    ``cells`` must hold the cell counts of exactly the values in ``counts``; both may hold several
    rows for one cell or value.
    """
    whole = Window.partitionBy("metric")
    upto = whole.orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = cell_counts(cells).select(
        "metric",
        "cell",
        "n",
        (F.sum("n").over(upto) - F.col("n")).alias("below"),
        F.floor((F.sum("n").over(whole) - 1) / 2).alias("low"),
        F.floor(F.sum("n").over(whole) / 2).alias("high"),
    )
    middle = ranked.where("below <= high and below + n > low").drop("n")
    # At most two cells a metric. Their numbers go into the scan's filter, which skips the other cells.
    picked = [tuple(r) for r in middle.collect()]
    here = reduce(or_, [(F.col("metric") == m) & (F.col("cell") == c) for m, c, *_ in picked], F.lit(False))
    places = cells.sparkSession.createDataFrame(picked, "metric INT, cell BIGINT, below BIGINT, low BIGINT, high BIGINT")
    found = counts.where(here).groupBy("metric", "cell", "value").agg(F.sum("n").alias("n"))
    found = found.join(F.broadcast(places), ["metric", "cell"])
    within = Window.partitionBy("metric", "cell").orderBy("value")
    last = F.col("below") + F.sum("n").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = found.withColumn("to", last).withColumn("from", F.col("to") - F.col("n"))

    def at(metric: int, rank: str):
        holds = (F.col("metric") == metric) & (F.col("from") <= F.col(rank)) & (F.col(rank) < F.col("to"))
        return F.max(F.when(holds, F.col("value")))

    return found.agg(*((at(m, "low") + (at(m, "high") - at(m, "low")) * 0.5).alias(name) for m, name in names.items()))
