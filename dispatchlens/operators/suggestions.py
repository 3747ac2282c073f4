"""Who most likely answered a call that no session covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.operators.storage import stored


def _most_calls() -> Column:
    """The call-taker with the most calls of a group; the smallest id, if several have them."""
    return F.min_by("agent_id", F.struct(-F.col("calls"), F.col("agent_id")))


def usual_call_takers(attributed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Who took the most calls at each station: per hour of day, and at any hour."""
    calls = (
        attributed.where(F.col("agent_id").isNotNull())
        .groupBy("call_taker_station_id", F.hour("pickup_timestamp").alias("pickup_hour"), "agent_id")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    by_hour = calls.groupBy("call_taker_station_id", "pickup_hour").agg(_most_calls().alias("usual_then"))
    at_all = (
        calls.groupBy("call_taker_station_id", "agent_id").agg(F.sum("calls").alias("calls"))
        .groupBy("call_taker_station_id").agg(_most_calls().alias("usual_there"))
    )
    return by_hour, at_all


def suggested_call_takers(attributed: DataFrame, outside: DataFrame) -> DataFrame:
    """Each row of ``outside``, calls without a session, with ``suggested_agent_id``.

    Shifts follow a rota by the hour, so the suggestion is whoever took the most of the
    ``attributed`` calls at the station in that hour of day; where nobody did, whoever took the
    most there at any hour. It is NULL for a station without attributed calls.
    """
    by_hour, at_all = (stored(table, "usual-call-takers") for table in usual_call_takers(attributed))
    return (
        outside.withColumn("pickup_hour", F.hour("pickup_timestamp"))
        .join(by_hour, ["call_taker_station_id", "pickup_hour"], "left")
        .join(at_all, "call_taker_station_id", "left")
        .select(
            "call_id",
            "call_taker_station_id",
            "pickup_timestamp",
            F.coalesce("usual_then", "usual_there").alias("suggested_agent_id"),
        )
    )
