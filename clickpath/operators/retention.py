"""Which customers come back, and which are about to order."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.config import CART_ADD_EVENT, DEFAULT_TIMEOUT_MINUTES, PURCHASE_EVENT
from clickpath.functions.timecols import micros_between
from clickpath.operators import sessions as S

# How far ahead orders are predicted.
HORIZON = dt.timedelta(days=7)
# Weight of the squared coefficients beside the mean log loss.
PENALTY = 0.005
FEATURES = ("sessions", "orders", "carts", "idle_days")
MICROS_PER_DAY = 86_400_000_000


def weekly_retention(events: DataFrame) -> DataFrame:
    """Customers by the week of their first event, and how many of them are active in each later week.

    Weeks start on Monday.
    """
    week = F.trunc(F.to_date("timestamp"), "week")
    active = events.select("customer_id", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("customer_id"))
    counts = (
        active.withColumn("cohort_week", cohort)
        .withColumn("week_number", F.expr("int(datediff(week, cohort_week) / 7)"))
        .groupBy("cohort_week", "week_number")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Everyone is active in their own first week, so week 0 holds the cohort's size.
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("customers", size).select(
        "cohort_week",
        "week_number",
        "customers",
        "active_customers",
        (F.col("active_customers") / F.col("customers")).alias("retention"),
    )


def time_to_first_purchase(events: DataFrame) -> DataFrame:
    """What share of customers has bought within so many days of their first event, one row per day with a first purchase.

    Customers who have not bought yet count as long as they could be watched: until the latest event
    of all.  This is the Kaplan-Meier estimate.
    """
    time = F.col("timestamp")
    customers = events.groupBy("customer_id").agg(
        F.min(time).alias("since"), F.min(F.when(F.col("event_type") == PURCHASE_EVENT, time)).alias("bought")
    )
    until = F.coalesce("bought", events.agg(F.max(time)).scalar())
    day = F.floor(micros_between(F.col("since"), until) / MICROS_PER_DAY).cast("int")
    days = customers.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("customers"), F.count("bought").alias("purchases"))
    # There is one row per day from here on.
    days = days.withColumn("at_risk", F.sum("customers").over(Window.orderBy(F.desc("day")))).where("purchases > 0")
    waiting = F.product(1 - F.col("purchases") / F.col("at_risk")).over(Window.orderBy("day"))
    return days.select("day", "at_risk", "purchases", (1 - waiting).alias("purchased_share"))


def _behaviour(events: DataFrame, moments: dict[str, Column], timeout_minutes: float) -> DataFrame:
    """Per customer, the ``FEATURES`` at each moment as an array column, and the number of orders by then.

    The time since the latest event, and so the array, is null before the customer's first event.
    """
    kind, time = F.col("event_type"), F.col("timestamp")
    visits, actions, columns = [], [], []
    for name, moment in moments.items():
        visits.append(F.count_if(F.col("session_start") <= moment).alias(f"{name}_sessions"))
        actions += [
            F.count_if((time <= moment) & (kind == PURCHASE_EVENT)).alias(f"{name}_orders"),
            F.count_if((time <= moment) & (kind == CART_ADD_EVENT)).alias(f"{name}_carts"),
            F.max(F.when(time <= moment, time)).alias(f"{name}_latest"),
        ]
        counts = [F.log1p(f"{name}_{count}") for count in ("sessions", "orders", "carts")]
        idle_days = micros_between(F.col(f"{name}_latest"), moment) / MICROS_PER_DAY
        columns += [F.when(idle_days.isNotNull(), F.array(*counts, idle_days)).alias(name), f"{name}_orders"]
    sessions = S.sessions(events, timeout_minutes).groupBy("customer_id").agg(*visits)
    return events.groupBy("customer_id").agg(*actions).join(sessions, "customer_id").select("customer_id", *columns)


def purchase_propensity(
    events: DataFrame, folder: str, timeout_minutes: float = DEFAULT_TIMEOUT_MINUTES, horizon: dt.timedelta = HORIZON
) -> DataFrame:
    """How likely each customer is to order within ``horizon`` after the last event of the table.

    A logistic regression learns from the state one ``horizon`` earlier who ordered since.  The
    probability is null for all if nobody or everybody did.  The customers' features are stored
    in ``folder``, since training reads them several times.
    """
    end = events.agg(F.max("timestamp")).first()[0] or dt.datetime.max
    moments = {"before": F.lit(str(end - horizon)), "now": F.lit(str(end))}
    moments = {name: text.cast("timestamp_ntz") for name, text in moments.items()}
    _behaviour(events, moments, timeout_minutes).write.parquet(folder)
    customers = events.sparkSession.read.parquet(folder)

    ordered = (F.col("now_orders") > F.col("before_orders")).cast("double")
    known = customers.where(F.col("before").isNotNull()).withColumn("ordered", ordered)
    values = [F.col("before")[i] for i in range(len(FEATURES))]
    rate, *scales = known.agg(
        F.avg("ordered"), *[F.struct(F.min(v), F.max(v), F.avg(v), F.stddev_pop(v)) for v in values]
    ).first()
    if rate in (None, 0.0, 1.0):
        return customers.select("customer_id", F.lit(None).cast("double").alias("purchase_probability"))

    def scaled(features: str) -> list[Column]:
        return [
            (F.col(features)[i] - mean) / deviation if low < high else F.lit(0.0)
            for i, (low, high, mean, deviation) in enumerate(scales)
        ]

    training = known.select(array_to_vector(F.array(*scaled("before"))).alias("features"), "ordered")
    model = LogisticRegression(
        labelCol="ordered", regParam=2 * PENALTY, standardization=False, tol=1e-14, maxIter=500
    ).fit(training)
    log_odds = F.lit(float(model.intercept))
    for weight, value in zip(model.coefficients, scaled("now")):
        log_odds += float(weight) * value
    return customers.select("customer_id", (1 / (1 + F.exp(-log_odds))).alias("purchase_probability"))
