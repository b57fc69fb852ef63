"""Exact medians that never gather a whole group's values in one task.

``F.median`` keeps a map of every distinct value of a group and merges it in a single
task, which does not hold for billions of microsecond durations.  ``exact_median``
instead

1. brackets the middle ranks of each group with ``percentile_approx`` (its rank error is
   at most ``n / accuracy``), widening a bracket to the group's minimum or maximum in the
   rare case that the approximation misses,
2. counts the values below the bracket, and
3. counts the values inside the bracket (about ``8 n / accuracy`` of them) per distinct
   value, finds the cells of an even grid over the bracket that hold the middle ranks, and
   runs a cumulative count over the distinct values of those cells alone to read the exact
   middle values.  Repeats of one value never reach a sort as rows, and the sort stays
   small when the bracket grows with the data.

The median interpolates: an even count takes the mean of the two middle values.  All
three steps are aggregations or joins.  Joins on the group columns also carry a salt, so a
group that holds a third of all values is spread over the cluster; a global median joins
back a one-row aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
# Parts that each group's values are dealt into for joins with the group's bracket.
SALTS = 64
# Cells of the grid over a bracket.
CELLS = 1_024


def exact_median(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    alias: str = "median",
    accuracy: int = DEFAULT_ACCURACY,
    fixed_groups: int | None = None,
) -> DataFrame:
    """Interpolated median of ``value`` per group of ``by`` columns (nulls ignored).

    Returns one row per group with at least one non-null value (one row in all when
    ``by`` is empty, with a null median when there is no value): the ``by`` columns and
    ``alias`` as DOUBLE.

    ``fixed_groups`` is a bound on the number of groups known from the call itself (such
    as the number of stacked metrics).  The per-group bracket tables then have at most
    that many rows, so they are broadcast and the values are never shuffled by group key.
    Without a bound the join strategy is left to Spark (AQE broadcasts small sides).
    """
    by = list(by)
    if not by:
        fixed_groups = 1
    keys = by if by else ["_all"]
    base = df.select(*[F.col(c) for c in by], F.col(value).cast("double").alias("_v"))
    if not by:
        base = base.withColumn("_all", F.lit(0))
    # The values are read three times (bracket, check, slice).  Materializing them once,
    # narrow, keeps the upstream plan from running once per read, and cuts its lineage.
    base = base.where(F.col("_v").isNotNull())
    base = base.withColumn("_salt", F.monotonically_increasing_id() % SALTS).checkpoint()

    def with_group(groups: DataFrame) -> DataFrame:
        """The values, each with its group's row of ``groups``."""
        if fixed_groups is not None:
            return base.join(F.broadcast(groups), keys)
        dealt = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        return base.join(dealt, [*keys, "_salt"])

    margin = 4.0 / accuracy
    lo_p, hi_p = max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)
    stats = base.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", [lo_p, hi_p], accuracy).alias("_q"),
    )
    stats = stats.select(
        *keys,
        "_min",
        "_max",
        F.col("_q")[0].alias("_lo"),
        F.col("_q")[1].alias("_hi"),
        F.floor((F.col("_n") - 1) / 2).cast("long").alias("_k1"),
        F.floor(F.col("_n") / 2).cast("long").alias("_k2"),
    ).checkpoint()

    marked = with_group(stats)
    # Verify the bracket: it must hold ranks k1 and k2 (0-based).  Otherwise widen it.
    checks = marked.groupBy(*keys).agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below_lo"),
        F.count_if(F.col("_v") <= F.col("_hi")).alias("_upto_hi"),
    )
    fixed = stats.join(checks, keys).select(
        *keys,
        "_k1",
        "_k2",
        F.when(F.col("_below_lo") <= F.col("_k1"), F.col("_lo")).otherwise(F.col("_min")).alias("_blo"),
        F.when(F.col("_below_lo") <= F.col("_k1"), F.col("_below_lo")).otherwise(F.lit(0)).alias("_skip"),
        F.when(F.col("_upto_hi") > F.col("_k2"), F.col("_hi")).otherwise(F.col("_max")).alias("_bhi"),
    ).checkpoint()
    inside = with_group(fixed).where(
        (F.col("_v") >= F.col("_blo")) & (F.col("_v") <= F.col("_bhi"))
    )
    # Rank distinct values, not rows: rows are first counted per (group, value), which
    # Spark combines map-side, so a median on a much repeated value (zero-length sessions,
    # small visit counts) never sorts those repeats in one task.
    place = (F.col("_v") - F.col("_blo")) / F.nullif(F.col("_bhi") - F.col("_blo"), F.lit(0.0))
    ranks = [F.max(c).alias(c) for c in ("_skip", "_k1", "_k2")]
    counted = (
        inside.withColumn("_cell", F.floor(F.coalesce(place, F.lit(0.0)) * CELLS))
        .groupBy(*keys, "_cell", "_v")
        .agg(F.count("*").alias("_c"), *ranks)
    )

    def from_to(df: DataFrame, count: str, start: str, order: str, *within: str) -> DataFrame:
        """Add the 0-based ranks ``[_from, _to)`` that each row holds, counted on from ``start``."""
        w = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn("_to", F.col(start) + F.sum(count).over(w)).withColumn("_from", F.col("_to") - F.col(count))

    def holds(k: str):
        return (F.col("_from") <= F.col(k)) & (F.col(k) < F.col("_to"))

    cells = from_to(counted.groupBy(*keys, "_cell").agg(F.sum("_c").alias("_n"), *ranks), "_n", "_skip", "_cell", *keys)
    middle = cells.where(holds("_k1") | holds("_k2")).select(*keys, "_cell", F.col("_from").alias("_start"))
    middle = middle if fixed_groups is None else F.broadcast(middle)  # two cells per group at most
    ranked = from_to(counted.join(middle, [*keys, "_cell"]), "_c", "_start", "_v", *keys, "_cell")
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(holds("_k1"), F.col("_v"))).alias("_a"),
        F.max(F.when(holds("_k2"), F.col("_v"))).alias("_b"),
    )
    result = picked.select(*keys, (F.col("_a") + (F.col("_b") - F.col("_a")) * F.lit(0.5)).alias(alias))
    if by:
        return result
    # A global median always gives one row.
    total = base.groupBy().agg(F.count("*").alias("_cnt")).withColumn("_all", F.lit(0))
    return total.join(result, "_all", "left").select(alias)


def median_columns(
    df: DataFrame,
    columns: dict[str, str],
    by: Sequence[str] = (),
    groups: int | None = None,
) -> DataFrame:
    """Medians of several columns of one DataFrame, each over its own non-null values.

    The columns are stacked into ``(metric, value)`` rows in a single pass, one grouped
    median is taken, and the metrics are folded back into one column each.  With ``by``
    empty the result is always one row, with null where a column has no value.
    ``groups`` is a bound on the number of ``by`` groups when the caller knows one (for
    example a fixed list of timeouts); see ``exact_median``'s ``fixed_groups``.
    """
    by = list(by)
    names = list(columns)
    stacked = df.select(
        *by,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("m"), F.col(columns[n]).cast("double").alias("x"))
                    for i, n in enumerate(names)
                ]
            )
        ).alias("_s"),
    ).select(*by, F.col("_s.m").alias("_metric"), F.col("_s.x").alias("_x"))
    bound = len(names) if not by else (len(names) * groups if groups is not None else None)
    med = exact_median(stacked, "_x", by=by + ["_metric"], alias="_m", fixed_groups=bound)
    return med.groupBy(*by).agg(
        *[F.max(F.when(F.col("_metric") == i, F.col("_m"))).alias(n) for i, n in enumerate(names)]
    )
