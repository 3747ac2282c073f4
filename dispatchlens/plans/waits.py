"""Queries over the waits of callers at each station, and the profile of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.operators import formats, waits
from dispatchlens.operators.storage import replace_output
from dispatchlens.plans.common import CLEAN_CALLS_CTE, clean, diff_seconds_sql, raw_activity, raw_calls
from dispatchlens.plans.jobs import output_dir


def write_wait_summaries(clean_calls: DataFrame, out: str) -> DataFrame:
    """Store one wait summary per station and date under ``out``, replacing those of the earlier
    run; returns them as stored. ``operators.waits`` answers any period from them."""
    spark = clean_calls.sparkSession
    summaries = waits.daily_wait_summaries(clean_calls)
    return spark.read.parquet(replace_output(spark, out, lambda path: summaries.write.mode("overwrite").parquet(path)))


def rolling_wait_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and date, median and 90th percentile wait of the last seven days."""
    stored = write_wait_summaries(clean(spark, tables_dir), output_dir(spark, "wait_summaries", tables_dir))
    return waits.rolling_wait_percentiles(stored)


def wait_change_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the date from which callers wait longer or shorter than before."""
    return waits.wait_change_dates(clean(spark, tables_dir))


WAIT_CHANGE_DATES_SQL = f"""
WITH {CLEAN_CALLS_CTE},
w AS (
  SELECT call_taker_station_id AS st, CAST(pickup_timestamp AS DATE) AS d,
         {diff_seconds_sql('ring_timestamp', 'pickup_timestamp')} AS wait
  FROM clean_calls
),
x AS (SELECT st, d, quantile_disc(wait, 0.5) AS x FROM w WHERE wait IS NOT NULL GROUP BY st, d),
u AS (
  SELECT t.st, t.d, abs(sum(sign(j.x - i.x))) AS k
  FROM x t JOIN x i ON i.st = t.st AND i.d <= t.d JOIN x j ON j.st = t.st AND j.d > t.d GROUP BY t.st, t.d
),
best AS (SELECT st, max(k) AS k, arg_min(d, (-k, d)) AS d FROM u GROUP BY st),
parts AS (
  SELECT st, k, count(*) AS n, min(x.d) FILTER (WHERE x.d > best.d) AS change_date,
         avg(x) FILTER (WHERE x.d <= best.d) AS wait_before, avg(x) FILTER (WHERE x.d > best.d) AS wait_after
  FROM best JOIN x USING (st) GROUP BY st, k
),
tested AS (SELECT *, least(1, 2 * exp(-6.0 * k * k / (n * n * n + n * n))) AS p FROM parts)
SELECT st AS call_taker_station_id, n AS days, change_date, wait_before, wait_after, p AS p_value, p < 0.01 AS changed
FROM tested"""


def input_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formats of the values in every column of the call rows and of the login/logout log."""
    return formats.format_profile(raw_calls(spark, tables_dir), "call_records").unionByName(
        formats.format_profile(raw_activity(spark, tables_dir), "agent_activity")
    )
