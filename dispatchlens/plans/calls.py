"""Queries over the call rows alone: cleaning steps and call-level statistics.

Each function takes the session and the folder holding the tables and returns a lazy
DataFrame. ``*_SQL`` constants state the same result in SQL over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.operators import cleaning, load, sampling, staffing
from dispatchlens.plans.common import (
    CLEAN_CALLS_CTE,
    clean,
    diff_seconds_sql,
    raw_calls,
    seconds_sql,
    wall_clock_sql,
)


def clean_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean raw calls: narrowed epochs, wall-clock ring/pickup, handle time, complete rows."""
    return clean(spark, tables_dir)


CLEAN_CALLS_SQL = f"WITH {CLEAN_CALLS_CTE} SELECT * FROM clean_calls"


def narrow_integral_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw calls with each epoch column as bigint when it holds no fraction."""
    return cleaning.narrow_integral_columns(raw_calls(spark, tables_dir), cleaning.EPOCH_COLUMNS)


NARROW_INTEGRAL_COLUMNS_SQL = "SELECT * FROM call_records"


def normalize_epoch_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ring and pickup epochs repaired to seconds, fractions kept."""
    return cleaning.normalize_epoch_units(raw_calls(spark, tables_dir))


NORMALIZE_EPOCH_UNITS_SQL = f"""
SELECT call_id, {seconds_sql('ring_timestamp_unix')} AS ring_seconds,
       {seconds_sql('pick_up_timestamp_unix')} AS pickup_seconds
FROM call_records"""


def epoch_to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall-clock ring and pickup times of every raw call."""
    return cleaning.epoch_to_local_time(raw_calls(spark, tables_dir))


EPOCH_TO_LOCAL_TIME_SQL = f"""
SELECT call_id, {wall_clock_sql('ring_timestamp_unix')} AS ring_timestamp,
       {wall_clock_sql('pick_up_timestamp_unix')} AS pickup_timestamp
FROM call_records"""


def drop_incomplete_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw calls that have a pickup epoch, an end text and a station."""
    return cleaning.drop_incomplete_calls(raw_calls(spark, tables_dir))


DROP_INCOMPLETE_CALLS_SQL = """
SELECT * FROM call_records
WHERE pick_up_timestamp_unix IS NOT NULL AND call_end_timestamp IS NOT NULL
  AND call_taker_station_id IS NOT NULL"""


def call_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handle and wait seconds of every clean call."""
    return cleaning.call_durations(clean(spark, tables_dir))


CALL_DURATIONS_SQL = f"""
WITH {CLEAN_CALLS_CTE}
SELECT call_id, call_taker_station_id, pickup_timestamp, call_duration_seconds,
       {diff_seconds_sql('ring_timestamp', 'pickup_timestamp')} AS wait_time_seconds
FROM clean_calls"""


def pickup_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup date and hour of every clean call."""
    return cleaning.pickup_buckets(clean(spark, tables_dir))


PICKUP_BUCKETS_SQL = f"""
WITH {CLEAN_CALLS_CTE}
SELECT call_id, pickup_timestamp, CAST(pickup_timestamp AS DATE) AS pickup_date,
       CAST(hour(pickup_timestamp) AS INTEGER) AS pickup_hour
FROM clean_calls"""


def duplicate_call_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call ids on more than one raw row, with row and version counts."""
    return cleaning.duplicate_call_ids(raw_calls(spark, tables_dir))


DUPLICATE_CALL_IDS_SQL = """
WITH v AS (
  SELECT call_id, count(*) AS n FROM call_records WHERE call_id IS NOT NULL
  GROUP BY call_id, ring_timestamp_unix, pick_up_timestamp_unix, call_end_timestamp,
           latitude, longitude, call_taker_station_id
)
SELECT call_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS version_count,
       count(*) = 1 AS exact_repeats_only
FROM v GROUP BY call_id HAVING sum(n) >= 2"""


def station_hourly_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per station and pickup hour with mean wait and handle time."""
    return load.station_hourly_calls(clean(spark, tables_dir))


STATION_HOURLY_CALLS_SQL = f"""
WITH {CLEAN_CALLS_CTE}
SELECT call_taker_station_id, CAST(pickup_timestamp AS DATE) AS pickup_date,
       CAST(hour(pickup_timestamp) AS INTEGER) AS pickup_hour, count(*) AS calls,
       sum({diff_seconds_sql('ring_timestamp', 'pickup_timestamp')})
         / count({diff_seconds_sql('ring_timestamp', 'pickup_timestamp')}) AS avg_wait_seconds,
       sum(call_duration_seconds) / count(call_duration_seconds) AS avg_handle_seconds
FROM clean_calls GROUP BY 1, 2, 3"""


def wait_time_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of day: calls, exact mean, lower median and maximum wait."""
    return load.wait_time_by_hour(clean(spark, tables_dir))


WAIT_TIME_BY_HOUR_SQL = f"""
WITH {CLEAN_CALLS_CTE},
w AS (
  SELECT CAST(hour(pickup_timestamp) AS INTEGER) AS pickup_hour,
         {diff_seconds_sql('ring_timestamp', 'pickup_timestamp')} AS wait
  FROM clean_calls WHERE ring_timestamp IS NOT NULL AND pickup_timestamp IS NOT NULL
)
SELECT pickup_hour, count(*) AS calls, sum(wait) / count(wait) AS avg_wait,
       CAST(quantile_disc(wait, 0.5) AS BIGINT) AS median_wait, max(wait) AS max_wait
FROM w GROUP BY pickup_hour"""


def approx_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile wait per pickup date."""
    return load.approx_wait_quantiles(clean(spark, tables_dir))


def approx_handle_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile handle time per station."""
    return load.approx_handle_quantiles(clean(spark, tables_dir))


def calls_in_progress_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the most calls in progress at once, and the calls started in it."""
    return load.calls_in_progress_peak(clean(spark, tables_dir))


def sampled_call_audit(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 20240601) -> DataFrame:
    """A repeatable random sample of up to ``k`` clean calls per station and pickup date."""
    return sampling.sample_per_group(clean(spark, tables_dir), k=k, seed=seed)


def weekly_staffing_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 6, 24)) -> DataFrame:
    """Expected calls and the call-takers needed for each hour of the week from ``as_of``."""
    return staffing.weekly_staffing_plan(clean(spark, tables_dir), as_of)


def answer_time_report(spark: SparkSession, tables_dir: str, within_seconds: int = 20) -> DataFrame:
    """Per hour, the calls answered in time, late or never, abandoned ones included."""
    return load.answer_times(raw_calls(spark, tables_dir), within_seconds)


ANSWER_TIME_REPORT_SQL = f"""
WITH numbered AS (
  SELECT call_id, {wall_clock_sql('ring_timestamp_unix')} AS ring, {wall_clock_sql('pick_up_timestamp_unix')} AS pickup,
         pick_up_timestamp_unix IS NULL AND call_end_timestamp IS NULL AND call_taker_station_id IS NULL AS lost,
         CASE WHEN call_id IS NULL THEN row_number() OVER () END AS own
  FROM call_records
),
merged AS (
  SELECT min(ring) AS ring, min(pickup) AS pickup, bool_and(lost) AS lost FROM numbered GROUP BY call_id, own
),
waits AS (SELECT *, {diff_seconds_sql('ring', 'pickup')} AS waited FROM merged WHERE ring IS NOT NULL)
SELECT CAST(ring AS DATE) AS ring_date, CAST(hour(ring) AS INTEGER) AS ring_hour, count(*) AS offered_calls,
       count(*) FILTER (WHERE lost) AS abandoned_calls, count(*) FILTER (WHERE waited <= 20) AS answered_in_time,
       count(*) FILTER (WHERE waited <= 20) / count(*) AS service_level, avg(waited) AS avg_answer_seconds
FROM waits GROUP BY 1, 2"""

CALLS_IN_PROGRESS_PEAK_SQL = f"""
WITH {CLEAN_CALLS_CTE},
c AS (
  SELECT pickup_timestamp AS s, pickup_timestamp + to_seconds(call_duration_seconds) AS e
  FROM clean_calls WHERE call_duration_seconds > 0 AND pickup_timestamp IS NOT NULL
),
hours AS (
  SELECT DISTINCT h AS b FROM c,
    LATERAL (SELECT unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 SECOND),
                                           INTERVAL 1 HOUR)) AS h)
),
instants AS (SELECT b, b AS t FROM hours UNION SELECT date_trunc('hour', s), s FROM c),
levels AS (
  SELECT i.b, count(c.s) AS n FROM instants i LEFT JOIN c ON c.s <= i.t AND i.t < c.e GROUP BY i.b, i.t
),
started AS (SELECT date_trunc('hour', s) AS b, count(*) AS k FROM c GROUP BY 1)
SELECT l.b AS bucket_start, max(l.n) AS peak_calls, coalesce(max(st.k), 0) AS calls_started
FROM levels l LEFT JOIN started st ON st.b = l.b GROUP BY l.b HAVING max(l.n) > 0"""
