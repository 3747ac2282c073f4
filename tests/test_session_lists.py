"""Lists of sessions are sent to every executor only if they are small."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dispatchlens.operators import intervals
from dispatchlens.operators.storage import stored


@pytest.fixture
def small_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "500k")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_sessions_listed_for_many_hours_are_not_broadcast(spark, small_broadcasts):
    # A small table of sessions, each of which is listed for 160 hours.
    start = F.expr("timestampadd(SECOND, cast(pmod(xxhash64(id), 864000) AS int), TIMESTAMP_NTZ'2024-06-03 00:00:00')")
    sessions = spark.range(0, 3000, 1, 1).select(
        F.sha2(F.col("id").cast("string"), 256).alias("agent_id"), F.concat(F.lit("S"), F.col("id") % 20).alias("station_id"),
        start.alias("login_time"), F.timestamp_add("HOUR", F.lit(160), start).alias("logout_time"),
    )
    pickup = F.timestamp_add("HOUR", F.col("id"), F.expr("TIMESTAMP_NTZ'2024-06-08 12:00:00'"))
    calls = spark.range(60).select(
        "id", F.concat(F.lit("S"), F.col("id") % 30).alias("call_taker_station_id"), pickup.alias("pickup_timestamp")
    )
    found = intervals.with_covering_sessions(calls, stored(sessions, "sessions")).select("id", F.size("covering").alias("n"))
    covered = (F.col("call_taker_station_id") == F.col("station_id")) & intervals.covers(
        F.col("pickup_timestamp"), F.col("login_time"), F.col("logout_time")
    )
    expected = calls.join(sessions, covered, "left").groupBy("id").agg(F.count("agent_id").alias("n"))
    assert sorted(found.collect()) == sorted(expected.collect())
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    joins = [line for line in plan.splitlines() if "Join" in line and "__hour" in line]
    assert joins and not any("Broadcast" in line for line in joins)
