"""Queries over the enriched call table: traffic load, staffing and agent scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.operators import concurrency, intervals, load, scores
from dispatchlens.plans.common import ENRICHED_CTE, agent_sessions_of, enriched, validated_calls


def hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per pickup date and hour with Erlangs per on-shift session."""
    return load.hourly_load(enriched(spark, tables_dir))


def _load_sql(keys: str, seconds: int) -> str:
    return f"""
WITH {ENRICHED_CTE},
g AS (
  SELECT {keys}, count(call_id) AS call_count,
         sum(call_duration_seconds) / count(call_duration_seconds) AS avg_handle_time,
         sum(total_number_of_agents) / count(*) AS avg_agents
  FROM (SELECT *, CAST(pickup_timestamp AS DATE) AS pickup_date,
               CAST(hour(pickup_timestamp) AS INTEGER) AS pickup_hour FROM enriched) e
  GROUP BY {keys}
)
SELECT *, (call_count / {seconds}.0) * avg_handle_time / nullif(avg_agents, 0) AS erlangs FROM g"""


HOURLY_LOAD_SQL = _load_sql("pickup_date, pickup_hour", 3600)


def daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per pickup date with Erlangs per on-shift session over the day."""
    return load.daily_load(enriched(spark, tables_dir))


DAILY_LOAD_SQL = _load_sql("pickup_date", 86400)


def hourly_load_series(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The first ``k`` hours of load as a chronological series."""
    return load.load_series(load.hourly_load(enriched(spark, tables_dir)), k)


HOURLY_LOAD_SERIES_SQL = f"""
SELECT CAST(pickup_date AS TIMESTAMP) + to_hours(pickup_hour) AS bucket_start,
       call_count, avg_handle_time, avg_agents, erlangs
FROM ({HOURLY_LOAD_SQL}) ORDER BY bucket_start LIMIT 50"""


def daily_load_series(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The first ``k`` days of load as a chronological series."""
    return load.load_series(load.daily_load(enriched(spark, tables_dir)), k)


DAILY_LOAD_SERIES_SQL = f"""
SELECT CAST(pickup_date AS TIMESTAMP) AS bucket_start, call_count, avg_handle_time, avg_agents, erlangs
FROM ({DAILY_LOAD_SQL}) ORDER BY bucket_start LIMIT 20"""


def erlang_c_staffing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the fewest call-takers for 80% of calls answered within 20 seconds."""
    return load.erlang_c_staffing(load.hourly_load(enriched(spark, tables_dir)))


def approx_distinct_agents_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct call-takers who answered calls in each pickup hour."""
    return load.distinct_agents_hourly(enriched(spark, tables_dir))


APPROX_DISTINCT_AGENTS_HOURLY_SQL = f"""
WITH {ENRICHED_CTE}
SELECT CAST(pickup_timestamp AS DATE) AS pickup_date, CAST(hour(pickup_timestamp) AS INTEGER) AS pickup_hour,
       count(*) AS calls, count(DISTINCT agent_id) AS distinct_agents
FROM enriched WHERE agent_id IS NOT NULL GROUP BY 1, 2"""


_STATS_SQL = """
  SELECT agent_id, count(call_id) AS total_calls, CAST(sum(call_duration_seconds) AS BIGINT) AS total_handle_time,
         sum(call_duration_seconds) / count(call_duration_seconds) AS avg_handle_time,
         sum(CAST(epoch(pickup_timestamp) - epoch(ring_timestamp) AS BIGINT))
           / count(CAST(epoch(pickup_timestamp) - epoch(ring_timestamp) AS BIGINT)) AS avg_wait_time
  FROM enriched WHERE agent_id IS NOT NULL GROUP BY agent_id"""

SCORED_CTE = f"""
{ENRICHED_CTE},
stats AS ({_STATS_SQL}),
s1 AS (
  SELECT *, (total_calls / nullif(total_handle_time, 0)) / (1 + avg_wait_time) AS productivity_index,
         total_handle_time / 3600.0 AS total_handle_time_hr, avg_wait_time / 3600.0 AS avg_wait_time_hr
  FROM stats
),
s2 AS (
  SELECT *, (total_calls / nullif(total_handle_time_hr, 0)) / (1 + avg_wait_time_hr) AS absolute_productivity,
         total_calls / nullif(total_handle_time_hr, 0) AS calls_per_hour,
         1 / nullif(total_handle_time_hr, 0) AS inv_handle_time,
         1 / nullif(1 + avg_wait_time_hr, 0) AS inv_wait_time,
         min(productivity_index) OVER () AS lo, max(productivity_index) OVER () AS hi
  FROM s1
),
scored AS (
  SELECT *, 0.5 * calls_per_hour + 0.3 * inv_handle_time + 0.2 * inv_wait_time AS composite_score,
         CASE WHEN hi <> lo THEN (productivity_index - lo) / (hi - lo) END AS productivity_index_norm
  FROM s2
),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY productivity_index_norm DESC NULLS LAST) AS INTEGER) AS rank_nrpi,
         CAST(rank() OVER (ORDER BY absolute_productivity DESC NULLS LAST) AS INTEGER) AS rank_aps,
         CAST(rank() OVER (ORDER BY composite_score DESC NULLS LAST) AS INTEGER) AS rank_composite
  FROM scored
)"""


def agent_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per call-taker: calls, total and mean handle time, mean wait."""
    return scores.agent_stats(enriched(spark, tables_dir))


AGENT_STATS_SQL = f"WITH {ENRICHED_CTE} {_STATS_SQL}"


def agent_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per call-taker and pickup date: calls, handle time and wait."""
    return scores.agent_daily_stats(enriched(spark, tables_dir))


AGENT_DAILY_STATS_SQL = f"""
WITH {ENRICHED_CTE}
SELECT agent_id, CAST(pickup_timestamp AS DATE) AS pickup_date, count(call_id) AS total_calls,
       CAST(sum(call_duration_seconds) AS BIGINT) AS total_handle_time,
       sum(call_duration_seconds) / count(call_duration_seconds) AS avg_handle_time,
       sum(CAST(epoch(pickup_timestamp) - epoch(ring_timestamp) AS BIGINT))
         / count(CAST(epoch(pickup_timestamp) - epoch(ring_timestamp) AS BIGINT)) AS avg_wait_time
FROM enriched WHERE agent_id IS NOT NULL GROUP BY 1, 2"""


def productivity_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scaled productivity index per call-taker, ranked."""
    return scores.productivity_normalized(scores.agent_stats(enriched(spark, tables_dir)))


PRODUCTIVITY_NORMALIZED_SQL = f"""
WITH {SCORED_CTE}
SELECT agent_id, total_calls, total_handle_time, avg_wait_time, productivity_index,
       productivity_index_norm, rank_nrpi FROM ranked"""


def absolute_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per handle hour discounted by wait, per call-taker, ranked."""
    return scores.absolute_productivity(scores.agent_stats(enriched(spark, tables_dir)))


ABSOLUTE_PRODUCTIVITY_SQL = f"""
WITH {SCORED_CTE}
SELECT agent_id, total_calls, total_handle_time_hr, avg_wait_time_hr, absolute_productivity, rank_aps
FROM ranked"""


def composite_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted composite score per call-taker, ranked."""
    return scores.composite_score(scores.agent_stats(enriched(spark, tables_dir)))


COMPOSITE_SCORE_SQL = f"""
WITH {SCORED_CTE}
SELECT agent_id, calls_per_hour, inv_handle_time, inv_wait_time, composite_score, rank_composite FROM ranked"""


def agent_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base statistics and all three scores and ranks per call-taker."""
    return scores.agent_scorecard(scores.agent_stats(enriched(spark, tables_dir)))


AGENT_SCORECARD_SQL = f"""
WITH {SCORED_CTE}
SELECT agent_id, total_calls, total_handle_time, avg_handle_time, avg_wait_time, productivity_index_norm,
       rank_nrpi, absolute_productivity, rank_aps, composite_score, rank_composite FROM ranked"""


def agent_leaderboard(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Best ``k`` call-takers for each score."""
    return scores.agent_leaderboard(scores.agent_scorecard(scores.agent_stats(enriched(spark, tables_dir))), k)


AGENT_LEADERBOARD_SQL = f"""
WITH {SCORED_CTE},
lb AS (
  SELECT 'productivity_index_norm' AS score_name, agent_id, productivity_index_norm AS score_value,
         rank_nrpi AS score_rank FROM ranked
  UNION ALL SELECT 'absolute_productivity', agent_id, absolute_productivity, rank_aps FROM ranked
  UNION ALL SELECT 'composite_score', agent_id, composite_score, rank_composite FROM ranked
),
pos AS (
  SELECT score_name,
         CAST(row_number() OVER (PARTITION BY score_name ORDER BY score_rank, agent_id) AS INTEGER) AS position,
         agent_id, score_value, score_rank FROM lb
)
SELECT * FROM pos WHERE position <= 50"""


def agent_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per call-taker and day: logged-in time, handle time and their ratio."""
    built = agent_sessions_of(spark, tables_dir)
    calls = validated_calls(spark, tables_dir)
    return concurrency.agent_utilization(
        built, intervals.enrich_calls(calls, built), intervals.max_time(calls, "pickup_timestamp")
    )


def station_load_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and pickup hour: calls, handle time, the station's own open sessions
    and Erlangs per session."""
    return load.station_load_hourly(validated_calls(spark, tables_dir), agent_sessions_of(spark, tables_dir))


STATION_LOAD_HOURLY_SQL = f"""
WITH {ENRICHED_CTE},
per_call AS (
  SELECT c.rid, c.call_id, c.call_taker_station_id, c.pickup_timestamp, c.call_duration_seconds,
         count(s.agent_id) AS open_here
  FROM numbered_calls c LEFT JOIN agent_sessions s
    ON s.station_id = c.call_taker_station_id AND s.login_time <= c.pickup_timestamp
   AND (s.logout_time IS NULL OR c.pickup_timestamp < s.logout_time)
  WHERE c.call_taker_station_id IS NOT NULL
  GROUP BY c.rid, c.call_id, c.call_taker_station_id, c.pickup_timestamp, c.call_duration_seconds
),
g AS (
  SELECT call_taker_station_id, CAST(pickup_timestamp AS DATE) AS pickup_date,
         CAST(hour(pickup_timestamp) AS INTEGER) AS pickup_hour, count(call_id) AS call_count,
         sum(call_duration_seconds) / count(call_duration_seconds) AS avg_handle_time,
         sum(open_here) / count(*) AS avg_station_sessions
  FROM per_call GROUP BY 1, 2, 3
)
SELECT *, (call_count / 3600.0) * avg_handle_time / nullif(avg_station_sessions, 0) AS erlangs FROM g"""
