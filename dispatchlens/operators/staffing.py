"""Next week's staffing: a forecast of the calls per hour and the call-takers they need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.erlang import erlang_c_search
from dispatchlens.functions.numeric import safe_div
from dispatchlens.operators.cleaning import with_pickup_buckets

HOURS_A_WEEK = 168


def weekly_staffing_plan(
    clean: DataFrame, as_of: dt.date, weeks: int = 3, answer_seconds: float = 20.0, target: float = 0.8
) -> DataFrame:
    """One row for each hour of the seven days from ``as_of``.

    ``expected_calls`` is the mean count of the same weekday and hour over the ``weeks`` before
    ``as_of``; ``expected_handle_seconds`` the mean handle time at that hour of day in them (NULL
    if none); ``agents_required`` the fewest call-takers that answer the share ``target`` within
    ``answer_seconds``. Calls from ``as_of`` on are not read.
    """
    start = F.lit(as_of - dt.timedelta(weeks=weeks))
    past = with_pickup_buckets(clean).where((F.col("pickup_date") >= start) & (F.col("pickup_date") < F.lit(as_of)))
    hourly = past.groupBy((F.datediff("pickup_date", start) % 7).alias("day"), F.col("pickup_hour").alias("plan_hour")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("call_duration_seconds").alias("handled"),
        F.count("call_duration_seconds").alias("timed"),
    )
    by_hour = hourly.groupBy("plan_hour").agg(safe_div(F.sum("handled"), F.sum("timed")).alias("expected_handle_seconds"))
    plan = clean.sparkSession.range(HOURS_A_WEEK).select(
        F.floor(F.col("id") / 24).cast("int").alias("day"), (F.col("id") % 24).cast("int").alias("plan_hour")
    )
    return (
        plan.join(hourly.select("day", "plan_hour", "calls"), ["day", "plan_hour"], "left")
        .join(by_hour, "plan_hour", "left")
        .withColumn("expected_calls", F.coalesce("calls", F.lit(0)) / F.lit(float(weeks)))
        .withColumn("staff", erlang_c_search(
            F.col("expected_calls") * F.col("expected_handle_seconds") / 3600.0, F.col("expected_handle_seconds"),
            F.lit(answer_seconds), F.lit(target),
        ))
        .select(
            F.date_add(F.lit(as_of), F.col("day")).alias("plan_date"), "plan_hour", "expected_calls",
            "expected_handle_seconds", F.col("staff.agents_required").cast("bigint").alias("agents_required"),
        )
    )
