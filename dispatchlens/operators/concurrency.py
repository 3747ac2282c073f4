"""How sessions stack up over time: step functions, gaps, overlaps and utilisation.

All of these are sweeps over interval boundaries rather than comparisons of every
session with every other:

* the number of open sessions is a running sum of +1/-1 changes
  (:func:`concurrency_timeline`);
* the union of a key's intervals comes from a running maximum of the ends seen so far
  (:func:`merged_intervals`), whose breaks are the coverage gaps;
* overlapping pairs are found with an interval join on (key, time bucket), in which each
  session meets only the sessions that *start* inside it, so the work is proportional to
  the pairs reported (:func:`overlapping_sessions`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.numeric import safe_div
from dispatchlens.functions.time import (
    add_seconds,
    date_start,
    epoch_seconds_of,
    seconds_between,
    ntz_epoch,
    time_bucket,
)
from dispatchlens.operators.ordering import lead_in_order, running_aggregate

DAY_SECONDS = 86_400
# Stand-in end for open sessions when taking maxima (later than any real time).
def far_future() -> F.Column:
    return F.expr("TIMESTAMP_NTZ'9999-12-31 00:00:00'")


def concurrency_timeline(sessions: DataFrame, bucket_width: int = DAY_SECONDS) -> DataFrame:
    """Maximal intervals ``[valid_from, valid_to)`` of constant open-session count
    (sessions with an agent), from the first login on; the last ``valid_to`` is NULL."""
    s = sessions.where(F.col("agent_id").isNotNull() & F.col("login_time").isNotNull())
    changes = (
        s.select(F.col("login_time").alias("t"), F.lit(1).alias("d"))
        .unionByName(s.where(F.col("logout_time").isNotNull()).select(F.col("logout_time").alias("t"), F.lit(-1).alias("d")))
        .groupBy("t")
        .agg(F.sum("d").alias("d"))
        .where(F.col("d") != 0)
        .withColumn("__pos", epoch_seconds_of("t"))
    )
    level = running_aggregate(changes, [], "__pos", bucket_width, ["__pos"], "d", "open_sessions")
    steps = lead_in_order(level, [], "__pos", bucket_width, ["__pos"], ["t"], prefix="next_")
    return steps.select(
        F.col("t").alias("valid_from"),
        F.col("next_t").alias("valid_to"),
        F.col("open_sessions").cast("bigint").alias("open_sessions"),
    )


def _days_between(start: F.Column, end: F.Column) -> F.Column:
    return F.sequence(F.to_date(start), F.to_date(end))


def peak_concurrency_daily(timeline: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per date from the first to the last login date: the highest open-session count of
    the day (intervals cut at midnight) and the first instant it was reached."""
    s = sessions.where(F.col("agent_id").isNotNull() & F.col("login_time").isNotNull())
    last = s.agg(F.date_format(F.max(F.to_date("login_time")), "yyyy-MM-dd")).first()[0]
    if last is None:
        return timeline.sparkSession.createDataFrame(
            [], "day date, peak_open_sessions bigint, first_peak_at timestamp_ntz"
        )
    last_lit = F.lit(last).cast("date")
    # The open-ended last interval, and any interval past it, stop at the last login date.
    day_end = add_seconds(date_start(last_lit), DAY_SECONDS - 1)
    end = F.least(F.coalesce(add_seconds("valid_to", -1), day_end), day_end)
    pieces = timeline.where(F.to_date("valid_from") <= last_lit).select(
        "open_sessions", "valid_from", F.explode(_days_between(F.col("valid_from"), end)).alias("day")
    )
    pieces = pieces.withColumn("__at", F.greatest(F.col("valid_from"), date_start("day")))
    best = pieces.groupBy("day").agg(
        F.max(F.struct(F.col("open_sessions"), (-epoch_seconds_of("__at")).alias("__neg"))).alias("__b")
    )
    return best.select(
        "day",
        F.col("__b.open_sessions").cast("bigint").alias("peak_open_sessions"),
        F.timestamp_add("SECOND", -F.col("__b.__neg"), ntz_epoch()).alias(
            "first_peak_at"
        ),
    )


def merged_intervals(
    intervals: DataFrame,
    keys: list[str],
    start: str = "login_time",
    end: str = "logout_time",
    bucket_width: int = DAY_SECONDS,
) -> DataFrame:
    """Union of each key's intervals as maximal disjoint ``[start, end)`` pieces
    (``end`` NULL when open-ended). Touching intervals merge.

    In start order, a piece begins where the start lies beyond the largest end seen so
    far; that running maximum is computed per key and time bucket with a carry-in, so a
    busy key is still spread over many tasks.
    """
    d = intervals.where(F.col(start).isNotNull()).select(
        *keys, F.col(start).alias("__s"), F.coalesce(F.col(end), far_future()).alias("__e")
    )
    d = d.withColumns({"__pos": epoch_seconds_of("__s"), "__epos": epoch_seconds_of("__e")})
    prev = running_aggregate(d, keys, "__pos", bucket_width, ["__pos", "__epos"], "__epos", "__prev_end",
                             how="max", include_current=False)
    starts = prev.where(F.col("__prev_end").isNull() | (F.col("__pos") > F.col("__prev_end")))
    # Each piece ends at the running max of ends just before the next piece starts.
    nxt = lead_in_order(starts, keys, "__pos", bucket_width, ["__pos", "__epos"], ["__prev_end"], prefix="next")
    last_end = (
        d.groupBy(*keys).agg(F.max("__epos").alias("__last_end"))
        .select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__last_end")
    )
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & nxt[k].eqNullSafe(last_end[f"__k{i}"])
    j = nxt.join(last_end, cond, "left")
    piece_end = F.coalesce(F.col("next__prev_end"), F.col("__last_end"))
    end_ts = F.timestamp_add("SECOND", piece_end, ntz_epoch())
    return j.select(
        *[nxt[k] for k in keys],
        F.col("__s").alias(start),
        F.when(end_ts < far_future(), end_ts).alias(end),
    )


def station_coverage_gaps(sessions: DataFrame) -> DataFrame:
    """Per station, the maximal uncovered stretches between its first login and its
    latest session time; open sessions cover everything after their login."""
    s = sessions.where(F.col("station_id").isNotNull())
    merged = merged_intervals(s, ["station_id"])
    gaps = lead_in_order(
        merged.withColumn("__pos", epoch_seconds_of("login_time")),
        ["station_id"], "__pos", DAY_SECONDS, ["__pos"], ["login_time"], prefix="next_",
    )
    g = gaps.where(F.col("logout_time").isNotNull() & F.col("next_login_time").isNotNull())
    return g.select(
        "station_id",
        F.col("logout_time").alias("gap_start"),
        F.col("next_login_time").alias("gap_end"),
        seconds_between("logout_time", "next_login_time").alias("gap_seconds"),
    )


def session_length_stats(sessions: DataFrame) -> DataFrame:
    """Per station (NULL a group): sessions, how they ended, mean and max closed length."""
    length = seconds_between("login_time", "logout_time")
    r = F.col("end_reason")
    return sessions.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if(F.col("logout_time").isNull()).cast("bigint").alias("open_sessions"),
        F.count_if(r == "logout").cast("bigint").alias("closed_by_logout"),
        F.count_if(r == "next_login").cast("bigint").alias("closed_by_next_login"),
        safe_div(F.sum(length), F.count(length)).alias("avg_closed_seconds"),
        F.max(length).cast("bigint").alias("max_closed_seconds"),
    )


def overlapping_sessions(
    sessions: DataFrame,
    key: str,
    other: str,
    bucket_width: int = DAY_SECONDS,
) -> DataFrame:
    """Pairs of sessions with equal ``key`` whose half-open intervals intersect.

    Each session ``a`` is listed once per time bucket it covers and joined on
    (key, bucket) to the sessions ``b`` whose login falls in that bucket and inside ``a``.
    ``b`` has one login bucket, so each pair (a, b) is met once; pairs are then put in
    (login, other) order. Equal logins meet both ways and are kept once.
    Returns ``key, a_other, a_login, b_other, b_login, overlap_start, overlap_end``.
    """
    s = sessions.where(F.col(key).isNotNull() & F.col("login_time").isNotNull()).select(
        key, other, "login_time", "logout_time"
    )
    cap = s.agg(F.date_format(F.max(F.greatest("login_time", F.coalesce("logout_time", "login_time"))),
                              "yyyy-MM-dd HH:mm:ss")).first()[0]
    cap_lit = F.lit(cap).cast("timestamp_ntz") if cap else F.lit(None).cast("timestamp_ntz")
    a_end_b = F.coalesce(time_bucket("logout_time", bucket_width), time_bucket(cap_lit, bucket_width))
    a = s.select(
        F.col(key).alias("__k"),
        F.col(other).alias("a_other"),
        F.col("login_time").alias("a_login"),
        F.col("logout_time").alias("a_logout"),
        F.explode(F.sequence(time_bucket("login_time", bucket_width),
                             F.greatest(time_bucket("login_time", bucket_width), a_end_b))).alias("__b"),
    )
    b = s.select(
        F.col(key).alias("__kb"),
        F.col(other).alias("b_other"),
        F.col("login_time").alias("b_login"),
        F.col("logout_time").alias("b_logout"),
        time_bucket("login_time", bucket_width).alias("__bb"),
    )
    cond = (
        (a["__k"] == b["__kb"])
        & (a["__b"] == b["__bb"])
        & (a["a_login"] <= b["b_login"])
        & (a["a_logout"].isNull() | (b["b_login"] < a["a_logout"]))
        & ~((a["a_login"] == b["b_login"]) & a["a_other"].eqNullSafe(b["b_other"]))
    )
    p = a.join(b, cond, "inner")
    # Order each pair by (login, other) with NULL first; equal logins appear twice.
    a_first = (F.col("a_login") < F.col("b_login")) | (
        (F.col("a_login") == F.col("b_login"))
        & (F.col("a_other").isNull() | (F.col("b_other").isNotNull() & (F.col("a_other") < F.col("b_other"))))
    )
    p = p.where((F.col("a_login") < F.col("b_login")) | a_first)
    overlap_end = F.when(
        F.col("a_logout").isNull(), F.col("b_logout")
    ).when(F.col("b_logout").isNull(), F.col("a_logout")).otherwise(F.least("a_logout", "b_logout"))
    return p.select(
        F.col("__k").alias(key),
        "a_other",
        "a_login",
        "b_other",
        "b_login",
        F.col("b_login").alias("overlap_start"),
        overlap_end.alias("overlap_end"),
    )


def overlapping_station_sessions(sessions: DataFrame) -> DataFrame:
    """Pairs of sessions at the same station that overlap in time."""
    p = overlapping_sessions(sessions, "station_id", "agent_id")
    return p.select(
        "station_id",
        F.col("a_other").alias("agent_a"),
        F.col("a_login").alias("login_a"),
        F.col("b_other").alias("agent_b"),
        F.col("b_login").alias("login_b"),
        "overlap_start",
        "overlap_end",
    )


def overlapping_agent_sessions(sessions: DataFrame) -> DataFrame:
    """Agents logged in at two different stations at the same time (station_a < station_b)."""
    s = sessions.where(F.col("agent_id").isNotNull() & F.col("station_id").isNotNull())
    p = overlapping_sessions(s, "agent_id", "station_id").where(F.col("a_other") != F.col("b_other"))
    a_is_a = F.col("a_other") < F.col("b_other")
    return p.select(
        "agent_id",
        F.when(a_is_a, F.col("a_other")).otherwise(F.col("b_other")).alias("station_a"),
        F.when(a_is_a, F.col("a_login")).otherwise(F.col("b_login")).alias("login_a"),
        F.when(a_is_a, F.col("b_other")).otherwise(F.col("a_other")).alias("station_b"),
        F.when(a_is_a, F.col("b_login")).otherwise(F.col("a_login")).alias("login_b"),
        "overlap_start",
        "overlap_end",
    )


def agent_utilization(sessions: DataFrame, enriched: DataFrame, open_until: F.Column | None) -> DataFrame:
    """Per agent and wall-clock day: logged-in seconds (union of the agent's sessions cut
    at midnight; open sessions run to ``open_until``), handle seconds of the agent's
    enriched rows picked up that day, and their ratio."""
    end = F.coalesce(F.col("logout_time"), open_until) if open_until is not None else F.col("logout_time")
    # Open sessions are closed before the union, or they would swallow sessions that end later.
    closed = sessions.where(F.col("agent_id").isNotNull()).withColumn("logout_time", end)
    closed = closed.where(F.col("logout_time") > F.col("login_time"))
    m = merged_intervals(closed, ["agent_id"]).select("agent_id", "login_time", F.col("logout_time").alias("__end"))
    pieces = m.select(
        "agent_id", "login_time", "__end",
        F.explode(_days_between(F.col("login_time"), add_seconds("__end", -1))).alias("day"),
    )
    lo = F.greatest(F.col("login_time"), date_start("day"))
    hi = F.least(F.col("__end"), date_start(F.date_add("day", 1)))
    logged = pieces.groupBy("agent_id", "day").agg(F.sum(seconds_between(lo, hi)).alias("logged_in_seconds"))
    handled = (
        enriched.where(F.col("agent_id").isNotNull() & F.col("pickup_timestamp").isNotNull())
        .groupBy("agent_id", F.to_date("pickup_timestamp").alias("day"))
        .agg(F.sum("call_duration_seconds").alias("handle_seconds"), F.count(F.lit(1)).alias("__calls"))
    )
    j = logged.join(handled, ["agent_id", "day"], "full_outer")
    logged_s = F.coalesce(F.col("logged_in_seconds"), F.lit(0)).cast("bigint")
    handle_s = F.coalesce(F.col("handle_seconds"), F.lit(0)).cast("bigint")
    j = j.where((F.col("logged_in_seconds") > 0) | (F.col("__calls") > 0))
    return j.select(
        "agent_id",
        "day",
        logged_s.alias("logged_in_seconds"),
        handle_s.alias("handle_seconds"),
        F.when(logged_s > 0, safe_div(handle_s, logged_s)).alias("utilization"),
    )


def agent_handover_gaps(sessions: DataFrame) -> DataFrame:
    """Uncovered hand-overs: time without anyone at a station between one agent's logout and
    the login of another. Of several agents at the same instant the greatest id stands."""
    s = sessions.where(F.col("station_id").isNotNull() & F.col("agent_id").isNotNull())
    left = (
        s.where(F.col("end_reason") == "logout").groupBy("station_id", F.col("logout_time").alias("gap_start"))
        .agg(F.max("agent_id").alias("from_agent"))
    )
    came = s.groupBy("station_id", F.col("login_time").alias("gap_end")).agg(F.max("agent_id").alias("to_agent"))
    gaps = station_coverage_gaps(sessions).select("station_id", "gap_start", "gap_end")
    return (
        gaps.join(left, ["station_id", "gap_start"]).join(came, ["station_id", "gap_end"])
        .where(F.col("from_agent") != F.col("to_agent"))
        .select(
            "station_id", F.col("gap_start").alias("logout_time"), "from_agent",
            F.col("gap_end").alias("login_time"), "to_agent",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        )
    )
