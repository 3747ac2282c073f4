"""Station validation and the account of calls that no session explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import epoch_to_wall_clock
from dispatchlens.operators.cleaning import incomplete_call
from dispatchlens.operators.intervals import with_covering_sessions
from dispatchlens.operators.storage import stored


def _known_stations(activity: DataFrame) -> DataFrame:
    return (
        activity.select(F.col("call_taker_station_id").alias("__known"))
        .where(F.col("__known").isNotNull())
        .distinct()
    )


def flag_known_station(calls: DataFrame, activity: DataFrame, out: str = "__station_known") -> DataFrame:
    """Calls with ``out`` true when their station appears (exactly) anywhere in the log.

    The log's distinct stations are written as a small table first, so Spark knows their size
    before it plans the join and doesn't shuffle the calls by station for them.
    """
    known = stored(_known_stations(activity), "known-stations")
    joined = calls.join(known, calls["call_taker_station_id"] == known["__known"], "left")
    return joined.withColumn(out, F.col("__known").isNotNull()).drop("__known")


def validate_stations(calls: DataFrame, activity: DataFrame) -> DataFrame:
    """Keep calls whose station is NULL or appears in the activity log."""
    f = flag_known_station(calls, activity)
    return f.where(F.col("call_taker_station_id").isNull() | F.col("__station_known")).drop("__station_known")


def unknown_station_calls(calls: DataFrame, activity: DataFrame) -> DataFrame:
    """Calls at a non-NULL station that the activity log never mentions."""
    f = flag_known_station(calls, activity)
    return f.where(F.col("call_taker_station_id").isNotNull() & ~F.col("__station_known")).drop("__station_known")


def unassigned_calls(enriched: DataFrame) -> DataFrame:
    """Enriched rows without an agent, with ``reason`` 'null_station' or 'no_agent'."""
    return enriched.where(F.col("agent_id").isNull()).select(
        "call_id",
        "ring_timestamp_unix",
        "pick_up_timestamp_unix",
        "call_end_timestamp",
        "call_taker_station_id",
        "agent_id",
        F.when(F.col("call_taker_station_id").isNull(), "null_station").otherwise("no_agent").alias("reason"),
    )


def _session_stations(sessions: DataFrame) -> DataFrame:
    return sessions.select(F.col("station_id").alias("__st")).where(F.col("__st").isNotNull()).distinct()


def calls_outside_sessions(enriched: DataFrame, sessions: DataFrame) -> DataFrame:
    """Unassigned enriched rows at stations that have sessions: calls that fell between
    sessions. A semi-join, so a station with many sessions still yields each call once."""
    un = enriched.where(F.col("agent_id").isNull())
    st = _session_stations(sessions)
    return un.join(st, un["call_taker_station_id"] == st["__st"], "left_semi").select(
        "call_id", "ring_timestamp", "pickup_timestamp", "call_end_timestamp", "call_taker_station_id", "agent_id"
    )


def assignment_summary(enriched: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row: total, assigned, unassigned, NULL-station, station-without-agent and
    outside-session rows, from a single aggregate after a station-flag join."""
    st = _session_stations(sessions)
    flagged = enriched.join(st, enriched["call_taker_station_id"] == st["__st"], "left")
    no_agent = F.col("agent_id").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(~no_agent).alias("assigned_calls"),
        F.count_if(no_agent).alias("unassigned_calls"),
        F.count_if(F.col("call_taker_station_id").isNull()).alias("null_station_calls"),
        F.count_if(no_agent & F.col("call_taker_station_id").isNotNull()).alias("station_no_agent_calls"),
        F.count_if(no_agent & F.col("__st").isNotNull()).alias("outside_session_calls"),
    ).select(*[F.col(c).cast("bigint").alias(c) for c in [
        "total_calls", "assigned_calls", "unassigned_calls", "null_station_calls",
        "station_no_agent_calls", "outside_session_calls",
    ]])


def call_drop_reasons(calls: DataFrame, activity: DataFrame) -> DataFrame:
    """Raw calls per ring date and the first reason they are lost before attribution:
    'no_pickup', 'no_end', 'no_station', 'unknown_station', else 'kept'."""
    f = flag_known_station(calls, activity)
    reason = (
        F.when(F.col("pick_up_timestamp_unix").isNull(), "no_pickup")
        .when(F.col("call_end_timestamp").isNull(), "no_end")
        .when(F.col("call_taker_station_id").isNull(), "no_station")
        .when(~F.col("__station_known"), "unknown_station")
        .otherwise("kept")
    )
    return (
        f.select(F.to_date(epoch_to_wall_clock("ring_timestamp_unix")).alias("ring_date"), reason.alias("reason"))
        .groupBy("ring_date", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def stage_row_counts(calls: DataFrame, activity: DataFrame, sessions: DataFrame, enriched: DataFrame | None = None) -> DataFrame:
    """``stage`` and ``row_count`` of every stage of the enrichment, from raw ``calls`` on.

    One pass over the calls counts all their stages: each call is flagged, not filtered. Enriched
    rows are counted in ``enriched`` if it is there, otherwise by the sessions that cover each call.
    """
    stages = flag_known_station(calls, activity).withColumn("__clean", ~incomplete_call())
    if enriched is None:
        pickup = epoch_to_wall_clock("pick_up_timestamp_unix").alias("pickup_timestamp")
        stages = with_covering_sessions(stages.select("call_taker_station_id", pickup, "__clean", "__station_known"), sessions, "__covering")
        rows = F.greatest(F.size("__covering"), F.lit(1)).cast("long")
    else:
        rows = F.lit(0).cast("long")
    valid = F.col("__clean") & F.col("__station_known")
    one = stages.agg(
        F.count(F.lit(1)).alias("loaded_calls"), F.count_if("__clean").alias("clean_calls"),
        F.count_if(valid).alias("validated_calls"), F.coalesce(F.sum(F.when(valid, rows)), F.lit(0)).alias("enriched_rows"),
    )
    if enriched is not None:
        one = one.drop("enriched_rows").crossJoin(enriched.agg(F.count(F.lit(1)).alias("enriched_rows")))
    one = one.crossJoin(activity.agg(F.count(F.lit(1)).alias("activity_rows"))).crossJoin(sessions.agg(F.count(F.lit(1)).alias("sessions")))
    names = ["loaded_calls", "clean_calls", "activity_rows", "sessions", "validated_calls", "enriched_rows"]
    return one.unpivot([], names, "stage", "row_count")
