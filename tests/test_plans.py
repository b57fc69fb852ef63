"""Plan shape: no Python evaluation, pruned scans, and the shuffles the design relies on."""

from pyspark.sql import functions as F

from clickpath.functions.quantiles import exact_median, median_columns
from clickpath.operators.purchases import visits_by_timeout
from clickpath.plans import metrics, study, tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_runs_in_the_jvm_with_pruned_scans(spark, small):
    plan = _plan(metrics.session_summary(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(event.`customer-id`), IsNotNull(event.ip), IsNotNull(id)]" in plan
    assert "query" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_sweep_sorts_the_events_once(spark, small):
    plan = _plan(study.timeout_sweep(spark, small))
    assert plan.count("Window [lag(") == 1


def test_a_global_median_broadcasts_its_brackets_and_ranks_distinct_values(spark):
    df = spark.range(5000).select((F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 3).cast("double").alias("b"))
    plan = _plan(median_columns(df, {"ma": "a", "mb": "b"}))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "row_number" not in plan


def test_a_hot_group_is_dealt_out_for_its_median(spark):
    """Without a bound on the groups, no join with a group's bracket is keyed by the group alone."""
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, 'hot', string(id % 50)) AS g", "double(id * id % 7919) AS v")
    got = exact_median(rows, "v", by=["g"])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan or "_cell" in plan
    assert {r["g"]: r["median"] for r in got.collect()} == {
        r["g"]: r["m"] for r in rows.groupBy("g").agg(F.median("v").alias("m")).collect()
    }


def test_event_times_are_parsed_once(spark, small):
    """A later filter on the time does not parse it again."""
    events = metrics.clean_events(spark, small)
    plan = _plan(events.where(F.hour("timestamp") > 3).groupBy("customer_id").agg(F.max("timestamp")))
    assert plan.count("RLIKE") == 1


def test_sessions_are_not_sorted_again_for_each_timeout(spark, small):
    """Purchases are found before the rows are copied for each timeout, so no window holds the copies."""
    plan = _plan(visits_by_timeout(tables.clean(spark, small), [5, 6, 7]))
    after_copying = plan.split("Generate inline")[0]
    assert "Window" in plan and "Window" not in after_copying and "Sort [" not in after_copying
