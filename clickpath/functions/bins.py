"""Fixed histogram bins for gaps and durations: 120 bins of 20 seconds over 0 to 40 minutes.

Bins are ``[lo, hi)`` except the last, which also holds exactly 40 minutes; values below
0 or above 40 minutes are left out.  Edges are exact integer arithmetic on microseconds,
so no value lands in a neighbouring bin through rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.config import HISTOGRAM_BIN_MICROS, HISTOGRAM_BINS

_SPAN = HISTOGRAM_BINS * HISTOGRAM_BIN_MICROS


def bin_index(micros: Column) -> Column:
    """Bin of a value in exact microseconds (INT), or null when out of range."""
    w = F.lit(HISTOGRAM_BIN_MICROS)
    idx = ((micros - F.pmod(micros, w)) / w).cast("int")
    return F.when((micros >= 0) & (micros <= _SPAN), F.least(idx, F.lit(HISTOGRAM_BINS - 1)))


def bin_grid(groups: DataFrame) -> DataFrame:
    """Every bin for every row of ``groups``: its columns plus ``bin, lower_minutes, upper_minutes``."""
    grid = groups.select(*groups.columns, F.explode(F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1))).alias("bin"))
    return grid.select(
        *groups.columns,
        F.col("bin").cast("int").alias("bin"),
        (F.col("bin") / F.lit(3.0)).alias("lower_minutes"),
        ((F.col("bin") + 1) / F.lit(3.0)).alias("upper_minutes"),
    )


def histogram(
    values: DataFrame,
    micros_col: str,
    weight: Column | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Bin counts of ``micros_col`` with every bin present, empty ones at 0.

    ``weight`` counts a row several times (default 1).  ``groups`` is a small DataFrame of
    group keys that ``values`` also carries; every group gets all bins.  The bin grid is a
    fixed 120 rows per group, sized by parameters and not by data.
    """
    spark = values.sparkSession
    keys: Sequence[str] = groups.columns if groups is not None else []
    wt = weight if weight is not None else F.lit(1)
    counts = (
        values.select(*keys, bin_index(F.col(micros_col)).alias("bin"), wt.cast("long").alias("_w"))
        .where(F.col("bin").isNotNull())
        .groupBy(*keys, "bin")
        .agg(F.sum("_w").alias("frequency"))
    )
    if groups is None:
        groups = spark.range(1).select(F.lit(0).alias("_one"))
        grid = bin_grid(groups).drop("_one")
    else:
        grid = bin_grid(groups)
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        "lower_minutes",
        "upper_minutes",
        F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
    )
    return out
