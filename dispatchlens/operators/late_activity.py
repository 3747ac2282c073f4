"""What late-synced log files change about calls that were already attributed.

Re-running the enrichment before and after every file would take two runs a file. Here all
files are compared in one pass. Each log event carries the number of the file that brought it (0 for
the original log), and each session the range of file numbers in which it holds. A file then
changes a handful of sessions, and adds up to periods in which the agents of a station, or the
number of sessions anywhere, differ from before. Calls are only counted in those periods, from
running totals of calls over time, so no call meets a file.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from dispatchlens.functions.time import add_seconds, epoch_seconds_of
from dispatchlens.operators.concurrency import far_future, merged_intervals
from dispatchlens.operators.ordering import lead_in_order, running_aggregate
from dispatchlens.operators.sessions import DAY_SECONDS, LOGIN, LOGOUT, log_order, log_sequence
from dispatchlens.operators.storage import cut_lineage

_KEYS = ["call_taker_id", "call_taker_station_id"]
_LINK = StructType([StructField(n, IntegerType()) for n in ("event", "following", "since", "until")])


def following_events(versions: list[int]) -> list[tuple[int, int | None, int, int | None]]:
    """Which event follows which, and in which versions of a log: event, follower (None at the
    end), first version, and first version in which that is over (None if never).

    ``versions`` says when each event came in, in log order. An event is followed by the nearest
    later one that is there already; one that comes in between takes over from then on.
    """
    # For each event the nearest later one that came in before it.
    earlier: list[int | None] = [None] * len(versions)
    open_events: list[int] = []
    for k, version in enumerate(versions):
        while open_events and versions[open_events[-1]] > version:
            earlier[open_events.pop()] = k
        open_events.append(k)
    links = []
    for k, version in enumerate(versions):
        following, until = (k + 1 if k + 1 < len(versions) else None), None
        while until is None or until > version:
            since = version if following is None else max(version, versions[following])
            if until is None or since < until:
                links.append((k, following, since, until))
            if following is None:
                break
            following, until = earlier[following], since
    return links


@F.arrow_udf(ArrayType(_LINK))
def _links(logs: pa.Array) -> pa.Array:
    found = [[dict(zip(_LINK.names, link)) for link in following_events(v.as_py())] for v in logs]
    return pa.array(found, pa.list_(pa.struct([(n, pa.int32()) for n in _LINK.names])))


def number_files(lines: DataFrame) -> DataFrame:
    """``file_name`` and ``version``: 1, 2, ... by the time its first line arrived, then by name."""
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("arrived"))
    return files.select("file_name", F.row_number().over(Window.orderBy("arrived", "file_name")).alias("version"))


def session_changes(log: DataFrame) -> DataFrame:
    """Sessions that a file adds (``change`` 1) or ends (-1): ``version``, ``change``, ``agent_id``,
    ``station_id``, ``login_time``, ``logout_time``.

    ``log`` has the log's columns with ``timestamp_parsed`` and the ``version`` of each row. Only the
    stretches between two original events that have late ones in between are looked at.
    """
    events = log.where(F.col("timestamp_parsed").isNotNull()).groupBy(*_KEYS, "timestamp_parsed", "action_type").agg(
        F.min("version").alias("version")
    )
    late = events.where("version > 0").select(*[F.col(k).alias(f"__{k}") for k in _KEYS]).distinct()
    touched = events.join(late, F.col(_KEYS[0]).eqNullSafe(F.col(f"__{_KEYS[0]}")) & F.col(_KEYS[1]).eqNullSafe(F.col(f"__{_KEYS[1]}")), "left_semi")
    ordered = log_sequence(touched).withColumn("__old", (F.col("version") == 0).cast("long"))
    stretches = cut_lineage(running_aggregate(ordered, _KEYS, "__pos", DAY_SECONDS, log_order(), "__old", "stretch"))
    event = F.struct(*log_order(), F.col("timestamp_parsed").alias("at"), "version")
    # The original event that ends a stretch is the first one of the next.
    first = stretches.select(*_KEYS, "stretch", event.alias("event"), F.lit(False).alias("last"))
    last = stretches.where("version = 0").select(*_KEYS, (F.col("stretch") - 1).alias("stretch"), event.alias("event"), F.lit(True).alias("last"))
    grouped = first.unionByName(last).groupBy(*_KEYS, "stretch").agg(
        F.sort_array(F.collect_list(F.struct("event", "last"))).alias("events"), F.max("event.version").alias("newest")
    ).where("newest > 0")
    linked = grouped.select(*_KEYS, "events", F.explode(_links(F.col("events.event.version"))).alias("link")).select(
        *_KEYS, F.get("events", F.col("link.event")).alias("own"), F.get("events", F.col("link.following"))["event"].alias("next"), "link.since", "link.until"
    )
    action = F.col("next.action_type")
    end = F.when(action == LOGOUT, F.col("next.at")).when(action == LOGIN, add_seconds("next.at", -1))
    held = linked.where((F.col("own.event.action_type") == LOGIN) & ~F.col("own.last")).select(
        F.col(_KEYS[0]).alias("agent_id"), F.col(_KEYS[1]).alias("station_id"),
        F.col("own.event.at").alias("login_time"), end.alias("logout_time"), "since", "until",
    ).where("logout_time is null or logout_time > login_time")
    steps = F.array(
        F.struct(F.col("since").alias("version"), F.lit(1).alias("change")), F.struct(F.col("until").alias("version"), F.lit(-1).alias("change"))
    )
    return held.withColumn("step", F.explode(steps)).where("step.version > 0").select(
        "step.*", "agent_id", "station_id", "login_time", "logout_time"
    )


def _changed_periods(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Periods ``login_time`` to ``logout_time`` in which the number of a key's sessions changes."""
    ends = F.array(F.struct(F.col("login_time").alias("at"), F.col("change").alias("by")), F.struct(F.col("logout_time").alias("at"), (-F.col("change")).alias("by")))
    steps = changes.select(*keys, F.explode(ends).alias("end")).where("end.at is not null").groupBy(*keys, F.col("end.at").alias("login_time")).agg(
        F.sum("end.by").alias("by")
    ).where("by != 0").withColumn("second", epoch_seconds_of("login_time"))
    summed = running_aggregate(steps, keys, "second", DAY_SECONDS, ["second"], "by", "difference")
    periods = lead_in_order(summed, keys, "second", DAY_SECONDS, ["second"], ["login_time"])
    return periods.where("difference != 0").select(*keys, "login_time", F.col("next_login_time").alias("logout_time"))


def _count_calls(periods: DataFrame, calls: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Per ``version``: calls picked up in its periods, which must not overlap for one version and key."""
    ends = F.array(F.struct(F.col("login_time").alias("at"), F.lit(-1).alias("sign")), F.struct(F.coalesce("logout_time", far_future()).alias("at"), F.lit(1).alias("sign")))
    points = periods.select("version", *keys, F.explode(ends).alias("end")).select("version", *keys, "end.sign", epoch_seconds_of("end.at").alias("second"))
    # A point comes before the calls of its second, so the running total is of earlier calls.
    both = calls.select(*keys, "second", "n", F.lit(1).alias("kind")).unionByName(
        points.select(*keys, "second").distinct().withColumns({"n": F.lit(0).cast("long"), "kind": F.lit(0)})
    )
    totals = running_aggregate(both, keys, "second", DAY_SECONDS, ["second", "kind"], "n", "before").where("kind = 0")
    return points.join(totals.select(*keys, "second", "before"), [*keys, "second"]).groupBy("version").agg(
        F.sum(F.col("sign") * F.col("before")).alias(out)
    )


def late_activity_impact(calls: DataFrame, activity: DataFrame, late: DataFrame, files: DataFrame) -> DataFrame:
    """Per late file, how many ``calls`` got other agents or another on-shift count by it.

    ``late`` has the parsed log rows with their ``file_name``, ``files`` the output of
    :func:`number_files`. Returns ``file_name``, ``activity_lines``, ``agent_changed_calls``,
    ``count_changed_calls`` and ``changed_calls`` (either) for every file. Calls count with repeats; the
    agents of a call are compared as a multiset, NULL left out.
    """
    columns = [*_KEYS, "timestamp_parsed", "action_type"]
    numbered = late.join(files, "file_name").select(*columns, "version")
    log = activity.select(*columns, F.lit(0).alias("version")).unionByName(numbered)
    changes = cut_lineage(session_changes(log).where("agent_id is not null"))

    anywhere = cut_lineage(_changed_periods(changes, ["version"]))
    by_agent = _changed_periods(changes.where("station_id is not null"), ["version", "station_id", "agent_id"])
    here = cut_lineage(merged_intervals(by_agent, ["version", "station_id"]))
    # Both at once: periods of one file that overlap.
    other = anywhere.select("version", F.col("login_time").alias("from"), F.coalesce("logout_time", far_future()).alias("to"))
    start, end = F.greatest("login_time", "from"), F.least(F.coalesce("logout_time", far_future()), F.col("to"))
    both = here.join(other, "version").where(start < end).select("version", "station_id", start.alias("login_time"), end.alias("logout_time"))

    seconds = cut_lineage(
        calls.where("pickup_timestamp is not null")
        .groupBy(F.col("call_taker_station_id").alias("station_id"), epoch_seconds_of("pickup_timestamp").alias("second"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    everywhere = seconds.groupBy("second").agg(F.sum("n").alias("n"))
    found = files.join(numbered.groupBy("version").agg(F.count(F.lit(1)).alias("activity_lines")), "version", "left")
    for periods, counted, keys, name in (
        (here, seconds, ["station_id"], "agent_changed_calls"), (anywhere, everywhere, [], "count_changed_calls"), (both, seconds, ["station_id"], "both"),
    ):
        found = found.join(_count_calls(periods, counted, keys, name), "version", "left")
    found = found.fillna(0)
    either = F.col("agent_changed_calls") + F.col("count_changed_calls") - F.col("both")
    return found.select(
        "file_name", *[F.col(c).cast("long").alias(c) for c in ("activity_lines", "agent_changed_calls", "count_changed_calls")],
        either.cast("long").alias("changed_calls"),
    )
