"""Matching calls to the sessions that cover them.

Two questions are asked of every call:

* *who answered?* -- sessions at the call's station with ``login <= pickup < logout``
  (open sessions never end). :func:`attribute_calls` looks each call up in two small lists:
  the sessions of its station and hour, and the station's long ones. A session that
  stays open, or lasts over a week, is listed once, not once for every hour until the last call.
* *how many were on shift?* -- sessions at any station open at the pickup.
  :func:`open_sessions_at` answers it with a sweep: +1 at each login, -1 at each logout,
  running-summed in time order. It is evaluated for the distinct pickup seconds only (at
  most one row per second of the covered span, however many calls there are) and joined
  back, instead of testing every call against every session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.time import epoch_seconds_of, seconds_between, time_bucket
from dispatchlens.operators.ordering import running_aggregate
from dispatchlens.operators.storage import stored
from dispatchlens.sources.tables import CALL_COLUMNS

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
#: Closed sessions longer than this are listed once for their station, like open ones.
LONG_SECONDS = 7 * DAY_SECONDS

ENRICHED_COLUMNS = [
    *CALL_COLUMNS,
    "agent_id",
    "ring_timestamp",
    "pickup_timestamp",
    "call_duration_seconds",
    "total_number_of_agents",
]


def max_time(df: DataFrame, column: str) -> F.Column | None:
    """Largest value of a wall-clock column as a literal (one scalar; None if empty).

    The value travels as text so that no time zone touches it on the way back."""
    value = df.agg(F.date_format(F.max(column), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    return None if value is None else F.lit(value).cast("timestamp_ntz")


def covers(pickup: F.Column, login: F.Column, logout: F.Column) -> F.Column:
    """Half-open coverage test; a NULL logout never ends."""
    return (login <= pickup) & (logout.isNull() | (pickup < logout))


def with_covering_sessions(
    calls: DataFrame, sessions: DataFrame, out: str = "covering", bucket_width: int = HOUR_SECONDS
) -> DataFrame:
    """Add ``out``: the sessions at the call's station that cover its pickup, an array of structs
    of ``login_time``, ``agent_id`` and ``logout_time``; empty when the station or the pickup is
    NULL. Every call stays one row, whatever it matches.

    The lists are written as tables first. Spark guesses a list's size too low before it is built,
    and would send lists of any number of sessions to every executor.
    """
    usable = sessions.where(F.col("station_id").isNotNull() & F.col("login_time").isNotNull())
    lasting = F.col("logout_time").isNull() | (seconds_between("login_time", "logout_time") > LONG_SECONDS)
    listed = F.collect_list(F.struct("login_time", "agent_id", "logout_time"))
    hours = F.sequence(time_bucket("login_time", bucket_width), time_bucket("logout_time", bucket_width))
    short = (
        usable.where(~lasting).withColumn("__hour", F.explode(hours))
        .groupBy(F.col("station_id").alias("__at"), "__hour").agg(listed.alias("__short"))
    )
    long = usable.where(lasting).groupBy(F.col("station_id").alias("__there")).agg(listed.alias("__long"))
    short, long = stored(short, "sessions-by-hour"), stored(long, "lasting-sessions")

    def covering(name: str) -> F.Column:
        found = F.filter(name, lambda s: covers(F.col("pickup_timestamp"), s["login_time"], s["logout_time"]))
        return F.coalesce(found, F.array().cast(short.schema["__short"].dataType))

    station, hour = F.col("call_taker_station_id"), time_bucket("pickup_timestamp", bucket_width)
    joined = calls.join(short, (station == F.col("__at")) & (hour == F.col("__hour")), "left").join(
        long, station == F.col("__there"), "left"
    )
    return joined.select(*[calls[c] for c in calls.columns], F.concat(covering("__short"), covering("__long")).alias(out))


def attribute_calls(
    calls: DataFrame, sessions: DataFrame, bucket_width: int = HOUR_SECONDS, on_overlap: str = "all"
) -> DataFrame:
    """Each call row with ``agent_id`` and ``login_time`` of the covering session at its
    station: one row per match when ``on_overlap='all'``, the latest login (then greatest
    agent id) when ``'latest'``; one NULL row when nothing matches. Calls keep all their
    columns; a NULL station or pickup matches nothing.
    """
    if on_overlap not in ("all", "latest"):
        raise ValueError("on_overlap must be 'all' or 'latest'")
    found = with_covering_sessions(calls, sessions, "__found", bucket_width)
    one = F.explode_outer("__found") if on_overlap == "all" else F.array_max("__found")
    return found.select(*calls.columns, one.alias("__one")).select(*calls.columns, "__one.agent_id", "__one.login_time")


def _boundaries(sessions: DataFrame, distinct_agents: bool, bucket_width: int, key: str | None = None) -> DataFrame:
    """Net change of the open count at each boundary time: ``t``, ``delta`` (and ``key``).

    Counting sessions: +1 at each login, -1 at each logout. Counting distinct agents: an
    agent's own sessions are first merged (running count per agent), and only its changes
    between zero and non-zero open sessions are kept.
    """
    keys = [key] if key else []
    s = sessions.where(F.col("agent_id").isNotNull() & F.col("login_time").isNotNull())
    if key:
        s = s.where(F.col(key).isNotNull())
    ups = s.select(*keys, "agent_id", F.col("login_time").alias("t"), F.lit(1).alias("delta"))
    downs = s.where(F.col("logout_time").isNotNull()).select(
        *keys, "agent_id", F.col("logout_time").alias("t"), F.lit(-1).alias("delta")
    )
    b = ups.unionByName(downs)
    if distinct_agents:
        per_agent = b.groupBy(*keys, "agent_id", "t").agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0)
        per_agent = per_agent.withColumn("__pos", epoch_seconds_of("t"))
        run = running_aggregate(
            per_agent, [*keys, "agent_id"], "__pos", bucket_width, ["__pos"], "delta", "__open"
        )
        before = F.col("__open") - F.col("delta")
        b = run.select(
            *keys,
            "t",
            (F.when((before == 0) & (F.col("__open") > 0), 1).when((before > 0) & (F.col("__open") == 0), -1)
             .otherwise(0)).alias("delta"),
        )
    return b.groupBy(*keys, "t").agg(F.sum("delta").alias("delta"))


def open_sessions_at(
    points: DataFrame,
    time_col: str,
    sessions: DataFrame,
    out: str = "total_number_of_agents",
    distinct_agents: bool = False,
    bucket_width: int = HOUR_SECONDS,
    key: tuple[str, str] | None = None,
) -> DataFrame:
    """For each distinct non-NULL ``time_col`` value of ``points``: how many sessions with a
    non-NULL agent are open then (``login <= t < logout``, open sessions never end), or
    how many distinct agents hold one when ``distinct_agents``. Returns ``time_col, out``.

    With ``key=(points_column, sessions_column)`` the count is per key value -- e.g. the
    sessions open at the call's own station -- and the result also has the points column.
    """
    pk, sk = key if key else (None, None)
    pkeys = [pk] if pk else []
    pts = (
        points.select(*pkeys, F.col(time_col).alias("t"))
        .where(F.col("t").isNotNull() & (F.col(pk).isNotNull() if pk else F.lit(True)))
        .distinct()
        .select(*pkeys, "t", F.lit(0).cast("bigint").alias("delta"), F.lit(1).alias("__kind"))
    )
    bnd = _boundaries(sessions, distinct_agents, bucket_width, sk)
    if sk:
        bnd = bnd.withColumnRenamed(sk, pk)
    bnd = bnd.select(*pkeys, "t", F.col("delta").cast("bigint").alias("delta"), F.lit(0).alias("__kind"))
    # At equal times boundaries come first: a login at t counts, a logout at t does not.
    both = pts.unionByName(bnd).withColumn("__pos", epoch_seconds_of("t"))
    run = running_aggregate(both, pkeys, "__pos", bucket_width, ["__pos", "__kind"], "delta", out)
    return run.where(F.col("__kind") == 1).select(
        *pkeys, F.col("t").alias(time_col), F.col(out).cast("bigint").alias(out)
    )


def with_open_sessions(
    calls: DataFrame,
    sessions: DataFrame,
    out: str = "total_number_of_agents",
    distinct_agents: bool = False,
    bucket_width: int = HOUR_SECONDS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Calls with ``out`` = sessions (or distinct agents) on shift at their pickup, 0 when
    none or when the pickup is NULL. Each row is computed on its own. ``counts`` may hold
    the output of :func:`open_sessions_at` for these calls, computed beforehand."""
    if counts is None:
        counts = open_sessions_at(calls, "pickup_timestamp", sessions, "__cnt", distinct_agents, bucket_width)
    counts = counts.toDF("__t", "__cnt")
    j = calls.join(counts, calls["pickup_timestamp"] == counts["__t"], "left")
    return j.select(*[calls[c] for c in calls.columns], F.coalesce(F.col("__cnt"), F.lit(0)).cast("bigint").alias(out))


def enrich_calls(
    validated_calls: DataFrame,
    sessions: DataFrame,
    on_overlap: str = "all",
    distinct_agents: bool = False,
    bucket_width: int = HOUR_SECONDS,
) -> DataFrame:
    """Validated clean calls to the enriched call table: one row per call and covering
    session (one NULL-agent row if none), with the on-shift count of the call's pickup.

    Columns: the seven raw call columns, ``agent_id``, ``ring_timestamp``,
    ``pickup_timestamp``, ``call_duration_seconds``, ``total_number_of_agents``.

    The on-shift counts -- one row per distinct pickup second, however many calls there
    are -- are written to the shared folder. Spark chooses by size how to join both the counts
    and the hour-bucketed sessions; pickup seconds are an evenly spread key.
    """
    counts = stored(
        open_sessions_at(validated_calls, "pickup_timestamp", sessions, "__cnt", distinct_agents, bucket_width),
        "on-shift-counts",
    )
    counted = with_open_sessions(
        validated_calls, sessions, "total_number_of_agents", distinct_agents, bucket_width, counts=counts
    )
    attributed = attribute_calls(counted, sessions, bucket_width, on_overlap)
    return attributed.select(*ENRICHED_COLUMNS)
