"""Queries over the places that calls come from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.operators import places
from dispatchlens.plans.common import raw_calls, wall_clock_sql

LOCATED_CTE = f"""
placed AS (
  SELECT call_id, {wall_clock_sql('ring_timestamp_unix')} AS ring, latitude AS lat, longitude AS lon
  FROM call_records
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
),
ordered AS (SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY ring, lat, lon) AS k FROM placed WHERE ring IS NOT NULL),
located AS (SELECT call_id, ring, lat, lon FROM ordered WHERE k = 1 OR call_id IS NULL)"""


def call_hot_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells from whose surroundings significantly more calls come than from elsewhere."""
    return places.call_hot_spots(places.located_calls(raw_calls(spark, tables_dir)))


CALL_HOT_SPOTS_SQL = f"""
WITH {LOCATED_CTE},
cells AS (SELECT floor(lat * 128) AS r, floor(lon * 128) AS c, count(*) AS x FROM located GROUP BY 1, 2),
overall AS (SELECT count(*) AS n, avg(x) AS m, sqrt(avg(x * x) - avg(x) * avg(x)) AS s FROM cells),
around AS (
  SELECT a.r, a.c, a.x, count(*) AS w, sum(b.x) AS y
  FROM cells a JOIN cells b ON abs(a.r - b.r) <= 1 AND abs(a.c - b.c) <= 1 GROUP BY ALL
),
scored AS (
  SELECT *, (y - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z FROM around, overall
)
SELECT r / 128 AS south, c / 128 AS west, x AS calls, z AS z_score, coalesce(z >= 2.576, false) AS is_hot FROM scored"""


def public_call_release(spark: SparkSession, tables_dir: str, min_calls: int = 10) -> DataFrame:
    """Call counts by day and place in which no row describes fewer than ``min_calls`` calls."""
    return places.public_call_release(places.located_calls(raw_calls(spark, tables_dir)), min_calls)


def _release_sql() -> str:
    steps, last = [LOCATED_CTE, "left0 AS (SELECT CAST(ring AS DATE) AS d, lat, lon FROM located WHERE call_id IS NOT NULL)"], 10
    for k in range(last + 1):
        side = 2.0 ** (k - last)
        cell = f"floor(lat / {side}) * {side}, floor(lon / {side}) * {side}"
        steps.append(f"sized{k} AS (SELECT *, count(*) OVER (PARTITION BY d, {cell}) AS n FROM left{k})")
        steps.append(f"out{k} AS (SELECT d, CAST({side} AS DOUBLE), {cell}, count(*) FROM sized{k} WHERE n >= 10 GROUP BY ALL)")
        steps.append(f"left{k + 1} AS (SELECT d, lat, lon FROM sized{k} WHERE n < 10)")
    union = " UNION ALL ".join(f"SELECT * FROM out{k}" for k in range(last + 1))
    return f"WITH {', '.join(steps)} SELECT * FROM ({union}) AS t(ring_date, side_degrees, south, west, calls)"


PUBLIC_CALL_RELEASE_SQL = _release_sql()
