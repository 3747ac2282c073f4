"""Work sessions from the call-takers' login/logout log.

Log rules shared by every function here:

* the event time is the ``timestamp`` text parsed only when exactly
  ``yyyy-MM-dd HH:mm:ss``; rows without a time are ignored when building sessions;
* ``action_type`` compares exactly: ``'login'``, ``'logout'``, anything else is another
  action (``'LOGIN'``, ``'break'``, NULL ...);
* agent and station compare exactly and NULL forms its own group;
* within (agent, station) rows are ordered by time, then login before logout before other
  actions (``tie_order='logout_first'`` swaps login and logout);
* identical (agent, station, time, action) rows count once.

A login at ``t`` opens the session ``[t, end)``: ``end`` is the next row's time if that row
is a logout, one second before it if it is a login, and open (NULL) if it is another
action or there is none. Sessions that would end at or before ``t`` are dropped.

Everything is derived from one "next row" pass (:func:`log_with_next`), which is split by
(agent, station, day) so a busy station never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import add_seconds, epoch_seconds_of, format_wall_clock, strict_timestamp
from dispatchlens.operators.ordering import lead_in_order

LOGIN, LOGOUT = "login", "logout"
TIE_ORDERS = ("login_first", "logout_first")
# Default split of each (agent, station) history for order-dependent steps.
DAY_SECONDS = 86_400

SESSION_COLUMNS = ["agent_id", "station_id", "login_time", "logout_time", "end_reason"]


def _action_rank(tie_order: str) -> F.Column:
    if tie_order not in TIE_ORDERS:
        raise ValueError(f"tie_order must be one of {TIE_ORDERS}")
    first, second = (LOGIN, LOGOUT) if tie_order == "login_first" else (LOGOUT, LOGIN)
    a = F.col("action_type")
    return F.when(a == first, 0).when(a == second, 1).otherwise(2)


def with_parsed_time(activity: DataFrame) -> DataFrame:
    """Add ``timestamp_parsed`` (NULL unless the text is canonical)."""
    return activity.withColumn("timestamp_parsed", strict_timestamp("timestamp"))


def _ordered(df: DataFrame, tie_order: str) -> DataFrame:
    return df.withColumns(
        {
            "__pos": epoch_seconds_of("timestamp_parsed"),
            "__rank": _action_rank(tie_order),
            "__anull": F.col("action_type").isNull(),
        }
    )


_ORDER = ["__pos", "__rank", "__anull", "action_type"]


def log_sequence(events: DataFrame, tie_order: str = "login_first") -> DataFrame:
    """Add the columns that order the events of an agent and station, see :func:`log_order`."""
    return _ordered(events, tie_order)


def log_order() -> list[str]:
    """Names of the ordering columns, ``__pos`` (seconds) first."""
    return list(_ORDER)


def log_events(activity: DataFrame) -> DataFrame:
    """Distinct timed events: ``call_taker_id``, ``call_taker_station_id``,
    ``timestamp_parsed``, ``action_type``."""
    return (
        with_parsed_time(activity)
        .where(F.col("timestamp_parsed").isNotNull())
        .select("call_taker_id", "call_taker_station_id", "timestamp_parsed", "action_type")
        .dropDuplicates()
    )


def log_with_next(activity: DataFrame, tie_order: str = "login_first", bucket_width: int = DAY_SECONDS) -> DataFrame:
    """Distinct timed events, each with ``next_action`` and ``next_timestamp`` of the
    following event of its (agent, station); both NULL on the last event."""
    ev = _ordered(log_events(activity), tie_order)
    out = lead_in_order(
        ev,
        keys=["call_taker_id", "call_taker_station_id"],
        position="__pos",
        bucket_width=bucket_width,
        order=_ORDER,
        fields=["timestamp_parsed", "action_type"],
        prefix="next_",
    )
    return out.select(
        "call_taker_id",
        "call_taker_station_id",
        "timestamp_parsed",
        "action_type",
        F.col("next_action_type").alias("next_action"),
        F.col("next_timestamp_parsed").alias("next_timestamp"),
    )


def sessions_from_events(with_next: DataFrame) -> DataFrame:
    """Sessions from the output of :func:`log_with_next`."""
    nxt = F.col("next_action")
    end = (
        F.when(nxt == LOGOUT, F.col("next_timestamp"))
        .when(nxt == LOGIN, add_seconds("next_timestamp", -1))
    )
    reason = F.when(nxt == LOGOUT, "logout").when(nxt == LOGIN, "next_login").otherwise("open")
    s = with_next.where(F.col("action_type") == LOGIN).select(
        F.col("call_taker_id").alias("agent_id"),
        F.col("call_taker_station_id").alias("station_id"),
        F.col("timestamp_parsed").alias("login_time"),
        end.alias("logout_time"),
        reason.alias("end_reason"),
    )
    return s.where(F.col("logout_time").isNull() | (F.col("logout_time") > F.col("login_time")))


def sessionize(activity: DataFrame, tie_order: str = "login_first", bucket_width: int = DAY_SECONDS) -> DataFrame:
    """Half-open sessions ``agent_id, station_id, login_time, logout_time, end_reason``;
    sessions of one (agent, station) never overlap."""
    return sessions_from_events(log_with_next(activity, tie_order, bucket_width))


def next_activity(activity: DataFrame, bucket_width: int = DAY_SECONDS) -> DataFrame:
    """Every log row (repeats and untimed rows kept) with the next row's action and time
    for the same agent and station. Untimed rows sort first; rows equal in all four
    columns are interchangeable."""
    df = _ordered(with_parsed_time(activity), "login_first")
    out = lead_in_order(
        df,
        keys=["call_taker_id", "call_taker_station_id"],
        position="__pos",
        bucket_width=bucket_width,
        order=[*_ORDER, "timestamp"],
        fields=["timestamp_parsed", "action_type"],
        prefix="next_",
    )
    return out.select(
        "call_taker_id",
        "timestamp",
        "action_type",
        "call_taker_station_id",
        "timestamp_parsed",
        F.col("next_action_type").alias("next_action"),
        F.col("next_timestamp_parsed").alias("next_timestamp"),
    )


def synthetic_logouts_from_events(with_next: DataFrame) -> DataFrame:
    nxt = F.col("next_action")
    logins = with_next.where(
        (F.col("action_type") == LOGIN) & ((nxt == LOGIN) | F.col("next_timestamp").isNull())
    )
    return logins.select(
        F.col("call_taker_id").alias("agent_id"),
        F.col("call_taker_station_id").alias("station_id"),
        F.col("timestamp_parsed").alias("login_time"),
        F.when(nxt == LOGIN, add_seconds("next_timestamp", -1)).alias("logout_time"),
        F.when(nxt == LOGIN, "before_next_login").otherwise("trailing_login").alias("kind"),
    )


def synthetic_logouts(activity: DataFrame, bucket_width: int = DAY_SECONDS) -> DataFrame:
    """Logouts the repair adds: one second before a following login
    (``before_next_login``) or untimed after a trailing login (``trailing_login``)."""
    return synthetic_logouts_from_events(log_with_next(activity, "login_first", bucket_width))


def repaired_activity(activity: DataFrame, bucket_width: int = DAY_SECONDS, sort: bool = True) -> DataFrame:
    """The raw log (repeats kept) with ``is_synthetic`` false, plus the synthetic logouts
    flagged true; sorted by agent, station and time (NULLs first) when ``sort``."""
    raw = with_parsed_time(activity).select(
        "call_taker_id",
        "timestamp",
        "action_type",
        "call_taker_station_id",
        "timestamp_parsed",
        F.lit(False).alias("is_synthetic"),
    )
    syn = synthetic_logouts(activity, bucket_width).select(
        F.col("agent_id").alias("call_taker_id"),
        format_wall_clock("logout_time").alias("timestamp"),
        F.lit(LOGOUT).alias("action_type"),
        F.col("station_id").alias("call_taker_station_id"),
        F.col("logout_time").alias("timestamp_parsed"),
        F.lit(True).alias("is_synthetic"),
    )
    out = raw.unionByName(syn)
    if sort:
        out = out.orderBy(
            F.col("call_taker_id").asc_nulls_first(),
            F.col("call_taker_station_id").asc_nulls_first(),
            F.col("timestamp_parsed").asc_nulls_first(),
        )
    return out


def invalid_pairs_from_events(with_next: DataFrame) -> DataFrame:
    return with_next.where(
        (F.col("action_type") == LOGIN)
        & (F.col("next_action") == LOGOUT)
        & (F.col("next_timestamp") <= F.col("timestamp_parsed"))
    ).select(
        F.col("call_taker_id").alias("agent_id"),
        F.col("call_taker_station_id").alias("station_id"),
        F.col("timestamp_parsed").alias("problem_time"),
    )


def invalid_session_pairs(activity: DataFrame, bucket_width: int = DAY_SECONDS) -> DataFrame:
    """(agent, station, time) where a login is directly followed by a logout that is not
    later, i.e. a zero-length session."""
    return invalid_pairs_from_events(log_with_next(activity, "login_first", bucket_width))


def validated_activity(activity: DataFrame, bucket_width: int = DAY_SECONDS) -> DataFrame:
    """The repaired log without any row at an (agent, station, instant) of a zero-length
    pair. The anti-join uses plain equality, so rows with a NULL key are never removed."""
    repaired = repaired_activity(activity, bucket_width, sort=False)
    bad = invalid_session_pairs(activity, bucket_width)
    cond = (
        (repaired["call_taker_id"] == bad["agent_id"])
        & (repaired["call_taker_station_id"] == bad["station_id"])
        & (repaired["timestamp_parsed"] == bad["problem_time"])
    )
    return repaired.join(bad, cond, "left_anti")


def activity_anomalies(activity: DataFrame, bucket_width: int = DAY_SECONDS) -> DataFrame:
    """Per (agent, station) present in the log, counts of its defects.

    Each source contributes partial counts that are unioned and summed per key, so no
    outer joins are needed and NULL keys group naturally.
    """
    keys = ["agent_id", "station_id"]
    metrics = [
        "rows",
        "unparsed_time_rows",
        "repeated_rows",
        "other_action_rows",
        "synthetic_before_next_login",
        "trailing_logins",
        "open_sessions",
        "invalid_pairs",
        "orphan_logouts",
    ]

    def part(df: DataFrame, **vals: F.Column) -> DataFrame:
        return df.select(
            *keys, *[(vals[m] if m in vals else F.lit(0)).cast("bigint").alias(m) for m in metrics]
        )

    raw = with_parsed_time(activity).withColumnsRenamed(
        {"call_taker_id": "agent_id", "call_taker_station_id": "station_id"}
    )
    a = F.col("action_type")
    raw_counts = raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("timestamp_parsed").isNull()).alias("unparsed_time_rows"),
        F.count_if(a.isNull() | ~a.isin(LOGIN, LOGOUT)).alias("other_action_rows"),
    )
    distinct_rows = raw.select(*keys, "timestamp", "action_type").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("d")
    )
    nxt = log_with_next(activity, "login_first", bucket_width).withColumnsRenamed(
        {"call_taker_id": "agent_id", "call_taker_station_id": "station_id"}
    )
    na = F.col("next_action")
    is_login = F.col("action_type") == LOGIN
    ev_counts = nxt.groupBy(*keys).agg(
        F.count_if(is_login & (na == LOGIN)).alias("synthetic_before_next_login"),
        F.count_if(is_login & F.col("next_timestamp").isNull()).alias("trailing_logins"),
        F.count_if(
            is_login & (na == LOGOUT) & (F.col("next_timestamp") <= F.col("timestamp_parsed"))
        ).alias("invalid_pairs"),
        (F.count_if(F.col("action_type") == LOGOUT) - F.count_if(is_login & (na == LOGOUT))).alias(
            "orphan_logouts"
        ),
    )
    sess = sessions_from_events(
        nxt.withColumnsRenamed({"agent_id": "call_taker_id", "station_id": "call_taker_station_id"})
    )
    open_counts = sess.where(F.col("end_reason") == "open").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("open_sessions")
    )
    parts = [
        part(raw_counts, rows=F.col("rows"), unparsed_time_rows=F.col("unparsed_time_rows"),
             other_action_rows=F.col("other_action_rows"), repeated_rows=F.col("rows")),
        part(distinct_rows, repeated_rows=-F.col("d")),
        part(
            ev_counts,
            synthetic_before_next_login=F.col("synthetic_before_next_login"),
            trailing_logins=F.col("trailing_logins"),
            invalid_pairs=F.col("invalid_pairs"),
            orphan_logouts=F.col("orphan_logouts"),
        ),
        part(open_counts, open_sessions=F.col("open_sessions")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])


def distinct_stations(activity: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each distinct non-NULL station of the raw log, flagged if some session has it."""
    log_st = activity.select(F.col("call_taker_station_id").alias("station_id")).where(
        F.col("station_id").isNotNull()
    ).distinct()
    sess_st = sessions.select(F.col("station_id").alias("s")).where(F.col("s").isNotNull()).distinct()
    return log_st.join(sess_st, log_st["station_id"] == sess_st["s"], "left").select(
        "station_id", F.col("s").isNotNull().alias("in_sessions")
    )
