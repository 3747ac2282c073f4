"""Shared inputs of the query plans, and SQL fragments that state the same rules.

The SQL fragments are written in the plainest form -- a range join, a window per
(agent, station), every row compared -- and run on DuckDB over the same tables in the
tests, so they check the distributed plans independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.operators import cleaning, intervals, quality, sessions
from dispatchlens.operators.storage import cut_lineage
from dispatchlens.sources.tables import read_agent_activity, read_call_records


def raw_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_call_records(spark, tables_dir)


def raw_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_agent_activity(spark, tables_dir)


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_calls(raw_calls(spark, tables_dir))


def agent_sessions_of(spark: SparkSession, tables_dir: str, tie_order: str = "login_first") -> DataFrame:
    """Sessions of the log, checkpointed to the shared folder: several branches of every
    enrichment plan read them, and the checkpoint keeps them from being rebuilt (or lost
    with an executor) in each."""
    return cut_lineage(sessions.sessionize(raw_activity(spark, tables_dir), tie_order))


def validated_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_stations(clean(spark, tables_dir), raw_activity(spark, tables_dir))


def enriched(
    spark: SparkSession, tables_dir: str, on_overlap: str = "all", built: DataFrame | None = None
) -> DataFrame:
    """The enriched calls; ``built`` may hold the sessions if the caller needs them too."""
    if built is None:
        built = agent_sessions_of(spark, tables_dir)
    return intervals.enrich_calls(validated_calls(spark, tables_dir), built, on_overlap=on_overlap)


# ---------------------------------------------------------------------------------------
# SQL statements of the same rules (DuckDB dialect; tables registered as views).
# ---------------------------------------------------------------------------------------

TIME_PATTERN_SQL = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'"


def strict_time_sql(expr: str) -> str:
    """Text to timestamp only when exactly yyyy-MM-dd HH:mm:ss."""
    return (
        f"(CASE WHEN regexp_matches({expr}, {TIME_PATTERN_SQL}) "
        f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END)"
    )


def seconds_sql(expr: str) -> str:
    """Epoch seconds or milliseconds to seconds."""
    return f"(CASE WHEN {expr} > 1e10 THEN {expr} / 1000.0 ELSE {expr} END)"


def wall_clock_sql(expr: str) -> str:
    """Epoch to wall-clock timestamp, truncated to seconds, 5 hours back."""
    s = seconds_sql(f"CAST({expr} AS DOUBLE)")
    return (
        f"(CASE WHEN abs({s}) < 2.5e11 THEN TIMESTAMP '1970-01-01 00:00:00' "
        f"+ to_seconds(CAST(trunc({s}) AS BIGINT) - 18000) END)"
    )


def diff_seconds_sql(start: str, end: str) -> str:
    return f"CAST(epoch({end}) - epoch({start}) AS BIGINT)"


CLEAN_CALLS_CTE = f"""
clean_calls AS (
  SELECT call_id, ring_timestamp_unix, pick_up_timestamp_unix, call_end_timestamp,
         latitude, longitude, call_taker_station_id,
         {wall_clock_sql('ring_timestamp_unix')} AS ring_timestamp,
         {wall_clock_sql('pick_up_timestamp_unix')} AS pickup_timestamp,
         {diff_seconds_sql(wall_clock_sql('pick_up_timestamp_unix'), strict_time_sql('call_end_timestamp'))}
           AS call_duration_seconds
  FROM call_records
  WHERE pick_up_timestamp_unix IS NOT NULL AND call_end_timestamp IS NOT NULL
    AND call_taker_station_id IS NOT NULL
)"""


def action_rank_sql(first: str = "login", second: str = "logout") -> str:
    return f"(CASE WHEN action_type = '{first}' THEN 0 WHEN action_type = '{second}' THEN 1 ELSE 2 END)"


def events_cte(tie_first: str = "login", tie_second: str = "logout") -> str:
    """Distinct timed log events with the next event of the same agent and station."""
    return f"""
log_events AS (
  SELECT DISTINCT call_taker_id, call_taker_station_id,
         {strict_time_sql('"timestamp"')} AS ts, action_type
  FROM agent_activity
),
log_next AS (
  SELECT *, lead(action_type) OVER w AS next_action, lead(ts) OVER w AS next_ts
  FROM log_events WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY call_taker_id, call_taker_station_id
               ORDER BY ts, {action_rank_sql(tie_first, tie_second)}, action_type IS NULL,
                        action_type NULLS FIRST)
)"""


SESSIONS_SELECT = """
  SELECT call_taker_id AS agent_id, call_taker_station_id AS station_id, ts AS login_time,
         CASE WHEN next_action = 'logout' THEN next_ts
              WHEN next_action = 'login' THEN next_ts - INTERVAL 1 SECOND END AS logout_time,
         CASE WHEN next_action = 'logout' THEN 'logout'
              WHEN next_action = 'login' THEN 'next_login' ELSE 'open' END AS end_reason
  FROM log_next WHERE action_type = 'login'
"""

SESSIONS_CTE = (
    events_cte()
    + f""",
sessions_all AS ({SESSIONS_SELECT}),
agent_sessions AS (
  SELECT * FROM sessions_all WHERE logout_time IS NULL OR logout_time > login_time
)"""
)

VALIDATED_CALLS_CTE = """
validated_calls AS (
  SELECT * FROM clean_calls c
  WHERE c.call_taker_station_id IS NULL
     OR c.call_taker_station_id IN (SELECT call_taker_station_id FROM agent_activity
                                    WHERE call_taker_station_id IS NOT NULL)
)"""

# Headcount per call row, by comparing the call with every session (the plain range join).
ENRICHED_CTE = f"""
{CLEAN_CALLS_CTE},
{SESSIONS_CTE},
{VALIDATED_CALLS_CTE},
numbered_calls AS (SELECT *, row_number() OVER () AS rid FROM validated_calls),
headcount AS (
  SELECT c.rid, count(s.agent_id) AS total_number_of_agents
  FROM numbered_calls c LEFT JOIN agent_sessions s
    ON s.login_time <= c.pickup_timestamp
   AND (s.logout_time IS NULL OR c.pickup_timestamp < s.logout_time)
  GROUP BY c.rid
),
attributed AS (
  SELECT c.*, s.agent_id, s.login_time
  FROM numbered_calls c LEFT JOIN agent_sessions s
    ON c.call_taker_station_id = s.station_id
   AND s.login_time <= c.pickup_timestamp
   AND (s.logout_time IS NULL OR c.pickup_timestamp < s.logout_time)
),
enriched AS (
  SELECT a.call_id, a.ring_timestamp_unix, a.pick_up_timestamp_unix, a.call_end_timestamp,
         a.latitude, a.longitude, a.call_taker_station_id, a.agent_id, a.ring_timestamp,
         a.pickup_timestamp, a.call_duration_seconds,
         CAST(h.total_number_of_agents AS BIGINT) AS total_number_of_agents, a.rid, a.login_time
  FROM attributed a JOIN headcount h USING (rid)
)"""

ENRICHED_COLUMNS_SQL = (
    "call_id, ring_timestamp_unix, pick_up_timestamp_unix, call_end_timestamp, latitude, longitude, "
    "call_taker_station_id, agent_id, ring_timestamp, pickup_timestamp, call_duration_seconds, "
    "total_number_of_agents"
)
