"""Queries that attribute calls to sessions, and the account of calls left over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.operators import intervals, quality, suggestions
from dispatchlens.operators.storage import run_dir, stored, written
from dispatchlens.plans.common import (
    CLEAN_CALLS_CTE,
    ENRICHED_COLUMNS_SQL,
    ENRICHED_CTE,
    VALIDATED_CALLS_CTE,
    agent_sessions_of,
    clean,
    enriched,
    raw_activity,
    raw_calls,
    validated_calls,
    wall_clock_sql,
)


def validate_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean calls whose station is NULL or known to the activity log."""
    return validated_calls(spark, tables_dir)


VALIDATE_STATIONS_SQL = f"WITH {CLEAN_CALLS_CTE}, {VALIDATED_CALLS_CTE} SELECT * FROM validated_calls"


def unknown_station_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean calls dropped because the log never mentions their station."""
    u = quality.unknown_station_calls(clean(spark, tables_dir), raw_activity(spark, tables_dir))
    return u.select("call_id", "call_taker_station_id", "pickup_timestamp")


UNKNOWN_STATION_CALLS_SQL = f"""
WITH {CLEAN_CALLS_CTE}
SELECT call_id, call_taker_station_id, pickup_timestamp FROM clean_calls
WHERE call_taker_station_id NOT IN (SELECT call_taker_station_id FROM agent_activity
                                    WHERE call_taker_station_id IS NOT NULL)"""


def call_drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw calls per ring date by the reason they are lost before attribution."""
    return quality.call_drop_reasons(raw_calls(spark, tables_dir), raw_activity(spark, tables_dir))


CALL_DROP_REASONS_SQL = f"""
WITH known AS (SELECT DISTINCT call_taker_station_id AS s FROM agent_activity WHERE call_taker_station_id IS NOT NULL),
r AS (
  SELECT CAST({wall_clock_sql('ring_timestamp_unix')} AS DATE) AS ring_date,
         CASE WHEN pick_up_timestamp_unix IS NULL THEN 'no_pickup'
              WHEN call_end_timestamp IS NULL THEN 'no_end'
              WHEN call_taker_station_id IS NULL THEN 'no_station'
              WHEN call_taker_station_id NOT IN (SELECT s FROM known) THEN 'unknown_station'
              ELSE 'kept' END AS reason
  FROM call_records
)
SELECT ring_date, reason, count(*) AS rows FROM r GROUP BY 1, 2"""


def attribute_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each validated call with every session at its station covering the pickup."""
    a = intervals.attribute_calls(validated_calls(spark, tables_dir), agent_sessions_of(spark, tables_dir))
    return a.select("call_id", "call_taker_station_id", "pickup_timestamp", "agent_id", "login_time")


ATTRIBUTE_CALLS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT call_id, call_taker_station_id, pickup_timestamp, agent_id, login_time FROM attributed"""


def agents_on_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each validated call, the sessions open anywhere at its pickup."""
    c = intervals.with_open_sessions(validated_calls(spark, tables_dir), agent_sessions_of(spark, tables_dir))
    return c.select("call_id", "pickup_timestamp", "total_number_of_agents")


AGENTS_ON_SHIFT_SQL = f"""
WITH {ENRICHED_CTE}
SELECT c.call_id, c.pickup_timestamp, h.total_number_of_agents
FROM numbered_calls c JOIN headcount h USING (rid)"""


def distinct_agents_on_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each validated call, the distinct agents on shift at its pickup."""
    c = intervals.with_open_sessions(
        validated_calls(spark, tables_dir), agent_sessions_of(spark, tables_dir), distinct_agents=True
    )
    return c.select("call_id", "pickup_timestamp", "total_number_of_agents")


DISTINCT_AGENTS_ON_SHIFT_SQL = f"""
WITH {ENRICHED_CTE},
d AS (
  SELECT c.rid, count(DISTINCT s.agent_id) AS n
  FROM numbered_calls c LEFT JOIN agent_sessions s
    ON s.login_time <= c.pickup_timestamp AND (s.logout_time IS NULL OR c.pickup_timestamp < s.logout_time)
  GROUP BY c.rid
)
SELECT c.call_id, c.pickup_timestamp, d.n AS total_number_of_agents
FROM numbered_calls c JOIN d USING (rid)"""


def enrich_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched call table: clean, validated calls with their agent and headcount."""
    return enriched(spark, tables_dir)


ENRICH_CALLS_SQL = f"WITH {ENRICHED_CTE} SELECT {ENRICHED_COLUMNS_SQL} FROM enriched"


def attribute_latest_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched calls with one agent per call: the latest covering login wins."""
    return enriched(spark, tables_dir, on_overlap="latest")


ATTRIBUTE_LATEST_SESSION_SQL = f"""
WITH {ENRICHED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY login_time DESC NULLS LAST,
                                                        agent_id DESC NULLS LAST) AS n
  FROM enriched
)
SELECT {ENRICHED_COLUMNS_SQL} FROM ranked WHERE n = 1"""


def unassigned_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows without an agent, with the reason."""
    return quality.unassigned_calls(enriched(spark, tables_dir))


UNASSIGNED_CALLS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT call_id, ring_timestamp_unix, pick_up_timestamp_unix, call_end_timestamp, call_taker_station_id,
       agent_id, CASE WHEN call_taker_station_id IS NULL THEN 'null_station' ELSE 'no_agent' END AS reason
FROM enriched WHERE agent_id IS NULL"""


def calls_outside_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unassigned rows at stations that do have sessions."""
    built = agent_sessions_of(spark, tables_dir)
    return quality.calls_outside_sessions(enriched(spark, tables_dir, built=built), built)


CALLS_OUTSIDE_SESSIONS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT call_id, ring_timestamp, pickup_timestamp, call_end_timestamp, call_taker_station_id, agent_id
FROM enriched WHERE agent_id IS NULL
  AND call_taker_station_id IN (SELECT station_id FROM agent_sessions WHERE station_id IS NOT NULL)"""


def assignment_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One-row account of the enriched rows, written as a table at ``out`` (by default a new
    folder under the shared one)."""
    built = agent_sessions_of(spark, tables_dir)
    summary = quality.assignment_summary(enriched(spark, tables_dir, built=built), built)
    return written(summary, out or run_dir(spark, "assignment_summary"))


ASSIGNMENT_SUMMARY_SQL = f"""
WITH {ENRICHED_CTE},
st AS (SELECT DISTINCT station_id FROM agent_sessions WHERE station_id IS NOT NULL)
SELECT count(*) AS total_calls, count(agent_id) AS assigned_calls, count(*) - count(agent_id) AS unassigned_calls,
       count(*) FILTER (WHERE call_taker_station_id IS NULL) AS null_station_calls,
       count(*) FILTER (WHERE agent_id IS NULL AND call_taker_station_id IS NOT NULL) AS station_no_agent_calls,
       count(*) FILTER (WHERE agent_id IS NULL AND call_taker_station_id IN (SELECT station_id FROM st))
         AS outside_session_calls
FROM enriched"""


def stage_row_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Row counts of each stage of the enrichment job, written as one table at ``out`` (by
    default a new folder under the shared one)."""
    calls, activity = raw_calls(spark, tables_dir), raw_activity(spark, tables_dir)
    counts = quality.stage_row_counts(calls, activity, agent_sessions_of(spark, tables_dir))
    return written(counts, out or run_dir(spark, "stage_row_counts"))


STAGE_ROW_COUNTS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT 'loaded_calls' AS stage, (SELECT count(*) FROM call_records) AS row_count
UNION ALL SELECT 'clean_calls', (SELECT count(*) FROM clean_calls)
UNION ALL SELECT 'activity_rows', (SELECT count(*) FROM agent_activity)
UNION ALL SELECT 'sessions', (SELECT count(*) FROM agent_sessions)
UNION ALL SELECT 'validated_calls', (SELECT count(*) FROM validated_calls)
UNION ALL SELECT 'enriched_rows', (SELECT count(*) FROM enriched)"""


def suggested_call_takers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls that fell between sessions, with the call-taker who most likely answered."""
    built = agent_sessions_of(spark, tables_dir)
    attributed = stored(
        intervals.attribute_calls(validated_calls(spark, tables_dir), built).select(
            "call_id", "ring_timestamp", "pickup_timestamp", "call_end_timestamp", "call_taker_station_id", "agent_id"
        ),
        "attributed-calls",
    )
    return suggestions.suggested_call_takers(attributed, quality.calls_outside_sessions(attributed, built))


SUGGESTED_CALL_TAKERS_SQL = f"""
WITH {ENRICHED_CTE},
known AS (
  SELECT call_taker_station_id AS st, hour(pickup_timestamp) AS h, agent_id AS a, count(*) AS n
  FROM attributed WHERE agent_id IS NOT NULL GROUP BY ALL
),
then_there AS (SELECT st, h, a FROM known QUALIFY row_number() OVER (PARTITION BY st, h ORDER BY n DESC, a) = 1),
there AS (
  SELECT st, a FROM (SELECT st, a, sum(n) AS n FROM known GROUP BY st, a)
  QUALIFY row_number() OVER (PARTITION BY st ORDER BY n DESC, a) = 1
)
SELECT c.call_id, c.call_taker_station_id, c.pickup_timestamp, coalesce(t.a, s.a) AS suggested_agent_id
FROM attributed c
LEFT JOIN then_there t ON t.st = c.call_taker_station_id AND t.h = hour(c.pickup_timestamp)
LEFT JOIN there s ON s.st = c.call_taker_station_id
WHERE c.agent_id IS NULL AND c.call_taker_station_id IN (SELECT station_id FROM agent_sessions)"""
