"""Queries over the login/logout log: rebuilt sessions, repairs, audits and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.operators import concurrency, graph, sessions
from dispatchlens.plans.common import (
    SESSIONS_CTE,
    SESSIONS_SELECT,
    action_rank_sql,
    agent_sessions_of,
    events_cte,
    raw_activity,
    strict_time_sql,
)


def agent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half-open work sessions per agent and station, login before logout at equal times."""
    return agent_sessions_of(spark, tables_dir, "login_first")


AGENT_SESSIONS_SQL = f"WITH {SESSIONS_CTE} SELECT * FROM agent_sessions"


def agent_sessions_logout_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with logouts ordered before logins at equal times."""
    return agent_sessions_of(spark, tables_dir, "logout_first")


AGENT_SESSIONS_LOGOUT_FIRST_SQL = f"""
WITH {events_cte('logout', 'login')},
s AS ({SESSIONS_SELECT})
SELECT * FROM s WHERE logout_time IS NULL OR logout_time > login_time"""


def next_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with the next action and time of the same agent and station."""
    return sessions.next_activity(raw_activity(spark, tables_dir))


NEXT_ACTIVITY_SQL = f"""
WITH p AS (SELECT *, {strict_time_sql('"timestamp"')} AS timestamp_parsed FROM agent_activity)
SELECT call_taker_id, "timestamp", action_type, call_taker_station_id, timestamp_parsed,
       lead(action_type) OVER w AS next_action, lead(timestamp_parsed) OVER w AS next_timestamp
FROM p
WINDOW w AS (PARTITION BY call_taker_id, call_taker_station_id
             ORDER BY timestamp_parsed NULLS FIRST, {action_rank_sql()}, action_type IS NULL,
                      action_type NULLS FIRST, "timestamp" NULLS FIRST)"""


def synthetic_logouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logouts the repair adds before a following login or after a trailing login."""
    return sessions.synthetic_logouts(raw_activity(spark, tables_dir))


SYNTHETIC_LOGOUTS_SQL = f"""
WITH {events_cte()}
SELECT call_taker_id AS agent_id, call_taker_station_id AS station_id, ts AS login_time,
       CASE WHEN next_action = 'login' THEN next_ts - INTERVAL 1 SECOND END AS logout_time,
       CASE WHEN next_action = 'login' THEN 'before_next_login' ELSE 'trailing_login' END AS kind
FROM log_next
WHERE action_type = 'login' AND (next_action = 'login' OR next_ts IS NULL)"""


def repaired_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log plus flagged synthetic logouts, sorted by agent, station and time."""
    return sessions.repaired_activity(raw_activity(spark, tables_dir))


REPAIRED_ACTIVITY_SQL = f"""
WITH syn AS ({SYNTHETIC_LOGOUTS_SQL})
SELECT call_taker_id, "timestamp", action_type, call_taker_station_id,
       {strict_time_sql('"timestamp"')} AS timestamp_parsed, false AS is_synthetic
FROM agent_activity
UNION ALL
SELECT agent_id, strftime(logout_time, '%Y-%m-%d %H:%M:%S'), 'logout', station_id, logout_time, true
FROM syn
ORDER BY 1 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST"""


def invalid_session_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins directly followed by a logout at the same instant."""
    return sessions.invalid_session_pairs(raw_activity(spark, tables_dir))


INVALID_SESSION_PAIRS_SQL = f"""
WITH {events_cte()}
SELECT call_taker_id AS agent_id, call_taker_station_id AS station_id, ts AS problem_time
FROM log_next WHERE action_type = 'login' AND next_action = 'logout' AND next_ts <= ts"""


def validated_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired log without rows at the instant of a zero-length pair."""
    return sessions.validated_activity(raw_activity(spark, tables_dir))


VALIDATED_ACTIVITY_SQL = f"""
WITH r AS ({REPAIRED_ACTIVITY_SQL}), bad AS ({INVALID_SESSION_PAIRS_SQL})
SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM bad WHERE bad.agent_id = r.call_taker_id AND bad.station_id = r.call_taker_station_id
                      AND bad.problem_time = r.timestamp_parsed)"""


def activity_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of log defects per agent and station."""
    return sessions.activity_anomalies(raw_activity(spark, tables_dir))


ACTIVITY_ANOMALIES_SQL = f"""
WITH {SESSIONS_CTE},
raw AS (
  SELECT call_taker_id AS agent_id, call_taker_station_id AS station_id, count(*) AS rows,
         count(*) FILTER (WHERE {strict_time_sql('"timestamp"')} IS NULL) AS unparsed_time_rows,
         count(*) - count(DISTINCT ("timestamp", action_type)) AS repeated_rows,
         count(*) FILTER (WHERE action_type IS NULL OR action_type NOT IN ('login', 'logout'))
           AS other_action_rows
  FROM agent_activity GROUP BY 1, 2
),
ev AS (
  SELECT call_taker_id AS agent_id, call_taker_station_id AS station_id,
         count(*) FILTER (WHERE action_type = 'login' AND next_action = 'login') AS synthetic_before_next_login,
         count(*) FILTER (WHERE action_type = 'login' AND next_ts IS NULL) AS trailing_logins,
         count(*) FILTER (WHERE action_type = 'login' AND next_action = 'logout' AND next_ts <= ts)
           AS invalid_pairs
  FROM log_next GROUP BY 1, 2
),
prev AS (
  SELECT call_taker_id AS agent_id, call_taker_station_id AS station_id, action_type,
         lag(action_type) OVER (PARTITION BY call_taker_id, call_taker_station_id
                                ORDER BY ts, {action_rank_sql()}, action_type IS NULL, action_type NULLS FIRST)
           AS prev_action
  FROM log_events WHERE ts IS NOT NULL
),
orphans AS (
  SELECT agent_id, station_id,
         count(*) FILTER (WHERE action_type = 'logout' AND (prev_action IS NULL OR prev_action <> 'login'))
           AS orphan_logouts
  FROM prev GROUP BY 1, 2
),
opens AS (
  SELECT agent_id, station_id, count(*) AS open_sessions FROM agent_sessions
  WHERE end_reason = 'open' GROUP BY 1, 2
)
SELECT r.agent_id, r.station_id, r.rows, r.unparsed_time_rows, r.repeated_rows, r.other_action_rows,
       coalesce(e.synthetic_before_next_login, 0) AS synthetic_before_next_login,
       coalesce(e.trailing_logins, 0) AS trailing_logins,
       coalesce(o.open_sessions, 0) AS open_sessions,
       coalesce(e.invalid_pairs, 0) AS invalid_pairs,
       coalesce(x.orphan_logouts, 0) AS orphan_logouts
FROM raw r
LEFT JOIN ev e ON e.agent_id IS NOT DISTINCT FROM r.agent_id AND e.station_id IS NOT DISTINCT FROM r.station_id
LEFT JOIN opens o ON o.agent_id IS NOT DISTINCT FROM r.agent_id AND o.station_id IS NOT DISTINCT FROM r.station_id
LEFT JOIN orphans x ON x.agent_id IS NOT DISTINCT FROM r.agent_id AND x.station_id IS NOT DISTINCT FROM r.station_id"""


def distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stations of the log, flagged when some session has them."""
    act = raw_activity(spark, tables_dir)
    return sessions.distinct_stations(act, sessions.sessionize(act))


DISTINCT_STATIONS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT DISTINCT call_taker_station_id AS station_id,
       call_taker_station_id IN (SELECT station_id FROM agent_sessions WHERE station_id IS NOT NULL)
         AS in_sessions
FROM agent_activity WHERE call_taker_station_id IS NOT NULL"""


def session_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: sessions, how they ended, and closed session lengths."""
    return concurrency.session_length_stats(agent_sessions_of(spark, tables_dir))


SESSION_LENGTH_STATS_SQL = f"""
WITH {SESSIONS_CTE},
l AS (SELECT *, CAST(epoch(logout_time) - epoch(login_time) AS BIGINT) AS len FROM agent_sessions)
SELECT station_id, count(*) AS sessions, count(*) FILTER (WHERE logout_time IS NULL) AS open_sessions,
       count(*) FILTER (WHERE end_reason = 'logout') AS closed_by_logout,
       count(*) FILTER (WHERE end_reason = 'next_login') AS closed_by_next_login,
       sum(len) / count(len) AS avg_closed_seconds, max(len) AS max_closed_seconds
FROM l GROUP BY station_id"""


def concurrency_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal intervals of a constant number of open sessions."""
    return concurrency.concurrency_timeline(agent_sessions_of(spark, tables_dir))


CONCURRENCY_TIMELINE_SQL = f"""
WITH {SESSIONS_CTE},
s AS (SELECT * FROM agent_sessions WHERE agent_id IS NOT NULL),
pts AS (SELECT login_time AS t FROM s UNION SELECT logout_time FROM s WHERE logout_time IS NOT NULL),
lvl AS (
  SELECT t, (SELECT count(*) FROM s WHERE s.login_time <= pts.t
                AND (s.logout_time IS NULL OR pts.t < s.logout_time)) AS open_sessions
  FROM pts
),
chg AS (
  SELECT t, open_sessions, lag(open_sessions) OVER (ORDER BY t) AS prev FROM lvl
),
kept AS (SELECT t, open_sessions FROM chg WHERE prev IS NULL OR prev <> open_sessions)
SELECT t AS valid_from, lead(t) OVER (ORDER BY t) AS valid_to, open_sessions FROM kept"""


def peak_concurrency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the highest number of open sessions and when it first occurred."""
    s = agent_sessions_of(spark, tables_dir)
    return concurrency.peak_concurrency_daily(concurrency.concurrency_timeline(s), s)


PEAK_CONCURRENCY_DAILY_SQL = f"""
WITH tl AS ({CONCURRENCY_TIMELINE_SQL}),
days AS (
  SELECT CAST(d AS DATE) AS day FROM (
    SELECT unnest(generate_series(CAST(min(valid_from) AS DATE)::TIMESTAMP,
      (SELECT max(CAST(login_time AS DATE)) FROM ({AGENT_SESSIONS_SQL}) x WHERE agent_id IS NOT NULL)::TIMESTAMP,
      INTERVAL 1 DAY)) AS d FROM tl)
),
pieces AS (
  SELECT days.day, tl.open_sessions, greatest(tl.valid_from, CAST(days.day AS TIMESTAMP)) AS at
  FROM days JOIN tl ON tl.valid_from < CAST(days.day AS TIMESTAMP) + INTERVAL 1 DAY
                   AND (tl.valid_to IS NULL OR tl.valid_to > CAST(days.day AS TIMESTAMP))
),
peaks AS (SELECT day, max(open_sessions) AS peak_open_sessions FROM pieces GROUP BY day)
SELECT p.day, p.peak_open_sessions, min(x.at) AS first_peak_at
FROM peaks p JOIN pieces x ON x.day = p.day AND x.open_sessions = p.peak_open_sessions
GROUP BY p.day, p.peak_open_sessions"""


def station_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the stretches between sessions where no one was logged in."""
    return concurrency.station_coverage_gaps(agent_sessions_of(spark, tables_dir))


STATION_COVERAGE_GAPS_SQL = f"""
WITH {SESSIONS_CTE},
s AS (SELECT * FROM agent_sessions WHERE station_id IS NOT NULL),
ends AS (
  SELECT DISTINCT station_id, logout_time AS gap_start FROM s WHERE logout_time IS NOT NULL
),
uncovered AS (
  SELECT e.station_id, e.gap_start FROM ends e
  WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.station_id = e.station_id AND s.login_time <= e.gap_start
                      AND (s.logout_time IS NULL OR e.gap_start < s.logout_time))
),
nxt AS (
  SELECT u.station_id, u.gap_start,
         (SELECT min(login_time) FROM s WHERE s.station_id = u.station_id AND s.login_time > u.gap_start)
           AS gap_end
  FROM uncovered u
)
SELECT station_id, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM nxt WHERE gap_end IS NOT NULL"""


def overlapping_station_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of sessions at one station that overlap in time."""
    return concurrency.overlapping_station_sessions(agent_sessions_of(spark, tables_dir))


OVERLAPPING_STATION_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE},
s AS (SELECT * FROM agent_sessions WHERE station_id IS NOT NULL)
SELECT a.station_id, a.agent_id AS agent_a, a.login_time AS login_a, b.agent_id AS agent_b,
       b.login_time AS login_b, b.login_time AS overlap_start,
       CASE WHEN a.logout_time IS NULL THEN b.logout_time WHEN b.logout_time IS NULL THEN a.logout_time
            ELSE least(a.logout_time, b.logout_time) END AS overlap_end
FROM s a JOIN s b ON a.station_id = b.station_id
 AND (a.login_time < b.login_time OR (a.login_time = b.login_time AND
      ((a.agent_id IS NULL AND b.agent_id IS NOT NULL) OR a.agent_id < b.agent_id)))
 AND (a.logout_time IS NULL OR b.login_time < a.logout_time)"""


def overlapping_agent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents logged in at two stations at once."""
    return concurrency.overlapping_agent_sessions(agent_sessions_of(spark, tables_dir))


OVERLAPPING_AGENT_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE},
s AS (SELECT * FROM agent_sessions WHERE station_id IS NOT NULL AND agent_id IS NOT NULL)
SELECT a.agent_id, a.station_id AS station_a, a.login_time AS login_a, b.station_id AS station_b,
       b.login_time AS login_b, greatest(a.login_time, b.login_time) AS overlap_start,
       CASE WHEN a.logout_time IS NULL THEN b.logout_time WHEN b.logout_time IS NULL THEN a.logout_time
            ELSE least(a.logout_time, b.logout_time) END AS overlap_end
FROM s a JOIN s b ON a.agent_id = b.agent_id AND a.station_id < b.station_id
 AND a.login_time < coalesce(b.logout_time, TIMESTAMP '9999-12-31')
 AND b.login_time < coalesce(a.logout_time, TIMESTAMP '9999-12-31')"""


def agent_station_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected teams of agents and stations that share sessions."""
    return graph.agent_station_groups(agent_sessions_of(spark, tables_dir))


AGENT_STATION_GROUPS_SQL = f"""
WITH RECURSIVE {SESSIONS_CTE.strip()},
edges AS (SELECT DISTINCT agent_id, station_id FROM agent_sessions
          WHERE agent_id IS NOT NULL AND station_id IS NOT NULL),
reach(agent_id, station_id) AS (
  SELECT agent_id, station_id FROM edges
  UNION
  SELECT r.agent_id, e2.station_id FROM reach r
  JOIN edges e1 ON e1.station_id = r.station_id JOIN edges e2 ON e2.agent_id = e1.agent_id
),
lab AS (SELECT agent_id, min(station_id) AS group_id FROM reach GROUP BY agent_id)
SELECT l.agent_id, l.group_id,
       (SELECT count(*) FROM lab l2 WHERE l2.group_id = l.group_id) AS group_agents,
       (SELECT count(DISTINCT station_id) FROM reach r WHERE r.agent_id = l.agent_id) AS group_stations
FROM lab l"""


def agent_handover_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the seconds between one call-taker's logout and the next one's login."""
    return concurrency.agent_handover_gaps(agent_sessions_of(spark, tables_dir))
