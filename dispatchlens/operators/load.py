"""Traffic load of the centre over time.

Load counts every enriched row: repeated rows, rows of calls matched by two sessions and
unassigned calls. A call is charged wholly to its pickup bucket; empty buckets are absent.
Erlangs per session = calls per second of the bucket x mean handle time / mean sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.numeric import safe_div
from dispatchlens.functions.time import add_seconds, date_start, epoch_seconds_of, epoch_to_wall_clock, seconds_between
from dispatchlens.operators.cleaning import with_pickup_buckets
from dispatchlens.operators.ordering import lead_in_order, running_aggregate

LOAD_COLUMNS = ["call_count", "avg_handle_time", "avg_agents", "erlangs"]


def _load(enriched: DataFrame, keys: list[str], bucket_seconds: int) -> DataFrame:
    # Means as integer sums over counts, so both are exact before the single division.
    g = with_pickup_buckets(enriched).groupBy(*keys).agg(
        F.count("call_id").alias("call_count"),
        F.sum("call_duration_seconds").alias("__hsum"),
        F.count("call_duration_seconds").alias("__hn"),
        F.sum("total_number_of_agents").alias("__asum"),
        F.count(F.lit(1)).alias("__n"),
    )
    avg_handle = safe_div(F.col("__hsum"), F.col("__hn"))
    avg_agents = safe_div(F.col("__asum"), F.col("__n"))
    erlangs = safe_div(safe_div(F.col("call_count"), F.lit(bucket_seconds)) * avg_handle, avg_agents)
    return g.select(
        *keys,
        F.col("call_count").cast("bigint").alias("call_count"),
        avg_handle.alias("avg_handle_time"),
        avg_agents.alias("avg_agents"),
        erlangs.alias("erlangs"),
    )


def hourly_load(enriched: DataFrame) -> DataFrame:
    """Per (pickup_date, pickup_hour): calls, mean handle time, mean on-shift sessions,
    Erlangs per session over the hour."""
    return _load(enriched, ["pickup_date", "pickup_hour"], 3_600)


def daily_load(enriched: DataFrame) -> DataFrame:
    """Per pickup_date, from the rows themselves (not from hourly values)."""
    return _load(enriched, ["pickup_date"], 86_400)


def load_series(load: DataFrame, limit: int | None = None) -> DataFrame:
    """Load rows as a chronological series with a wall-clock ``bucket_start``; the first
    ``limit`` buckets when given (a chart window, sorted once globally)."""
    start = date_start("pickup_date")
    if "pickup_hour" in load.columns:
        start = F.timestamp_add("HOUR", F.col("pickup_hour"), start)
    out = load.select(start.alias("bucket_start"), *LOAD_COLUMNS).orderBy("bucket_start")
    return out.limit(limit) if limit is not None else out


def station_hourly_calls(clean: DataFrame) -> DataFrame:
    """Calls per (station, pickup date, hour) with mean wait and handle seconds."""
    w = seconds_between("ring_timestamp", "pickup_timestamp")
    return (
        with_pickup_buckets(clean)
        .groupBy("call_taker_station_id", "pickup_date", "pickup_hour")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("calls"),
            safe_div(F.sum(w), F.count(w)).alias("avg_wait_seconds"),
            safe_div(F.sum("call_duration_seconds"), F.count("call_duration_seconds")).alias("avg_handle_seconds"),
        )
    )


def _waits(clean: DataFrame) -> DataFrame:
    return with_pickup_buckets(clean).where(F.col("ring_timestamp").isNotNull()).withColumn(
        "wait", seconds_between("ring_timestamp", "pickup_timestamp")
    )


def wait_time_by_hour(clean: DataFrame, bucket_width: int = 60) -> DataFrame:
    """Per pickup hour of day: calls, exact mean, lower median and max wait.

    The exact median never sorts a whole hour in one task: waits are first counted per
    (hour, value) with map-side combine, then a running count over the distinct values,
    split into value buckets of ``bucket_width`` seconds, finds the smallest value whose
    cumulative count reaches half the hour's calls.
    """
    waits = _waits(clean).where(F.col("pickup_hour").isNotNull())
    stats = waits.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("calls"),
        safe_div(F.sum("wait"), F.count("wait")).alias("avg_wait"),
        F.max("wait").alias("max_wait"),
    )
    hist = waits.groupBy("pickup_hour", "wait").agg(F.count(F.lit(1)).alias("n"))
    cum = running_aggregate(hist, ["pickup_hour"], "wait", bucket_width, ["wait"], "n", "cum")
    cum = cum.join(stats.select("pickup_hour", F.col("calls").alias("__total")), "pickup_hour")
    med = cum.where(F.col("cum") * 2 >= F.col("__total")).groupBy("pickup_hour").agg(
        F.min("wait").alias("median_wait")
    )
    return stats.join(med, "pickup_hour").select(
        F.col("pickup_hour").cast("int").alias("pickup_hour"),
        F.col("calls").cast("bigint").alias("calls"),
        "avg_wait",
        F.col("median_wait").cast("bigint").alias("median_wait"),
        F.col("max_wait").cast("bigint").alias("max_wait"),
    )


def approx_wait_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup date: calls and approximate 50th/90th/99th percentile waits.

    ``percentile_approx`` is a mergeable sketch with partial aggregation, so a busy date
    costs no single task more than its sketch; rank error is at most calls / accuracy.
    """
    q = F.percentile_approx("wait", [0.5, 0.9, 0.99], accuracy)
    g = _waits(clean).groupBy("pickup_date").agg(F.count(F.lit(1)).alias("calls"), q.alias("__q"))
    return g.select(
        "pickup_date",
        F.col("calls").cast("bigint").alias("calls"),
        *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50_wait", "p90_wait", "p99_wait"])],
    )


def approx_handle_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per station: calls with a handle time and approximate median and 95th percentile."""
    d = clean.where(F.col("call_duration_seconds").isNotNull())
    q = F.percentile_approx("call_duration_seconds", [0.5, 0.95], accuracy)
    g = d.groupBy("call_taker_station_id").agg(F.count(F.lit(1)).alias("calls"), q.alias("__q"))
    return g.select(
        "call_taker_station_id",
        F.col("calls").cast("bigint").alias("calls"),
        F.col("__q")[0].cast("bigint").alias("p50_handle"),
        F.col("__q")[1].cast("bigint").alias("p95_handle"),
    )


def distinct_agents_hourly(enriched: DataFrame) -> DataFrame:
    """Per pickup hour: attributed rows and the number of distinct agents who took them.

    Counted exactly in two aggregations (per hour and agent, then per hour); the first
    collapses the rows to (hour, agent) pairs with map-side combine, so it stays cheap
    where a sketch would be needed for wider keys.
    """
    pairs = (
        with_pickup_buckets(enriched.where(F.col("agent_id").isNotNull()))
        .groupBy("pickup_date", "pickup_hour", "agent_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("pickup_date", "pickup_hour").agg(
        F.sum("n").cast("bigint").alias("calls"), F.count(F.lit(1)).cast("bigint").alias("distinct_agents")
    )


def _bucket_start_hour(ts: F.Column) -> F.Column:
    return F.timestamp_add("HOUR", F.hour(ts), date_start(F.to_date(ts)))


def calls_in_progress_peak(clean: DataFrame, bucket_width: int = 3_600) -> DataFrame:
    """Per wall-clock hour with a call in progress: the peak number of calls in progress
    at once (a call lasts ``[pickup, pickup + duration)``) and the calls picked up in it.

    Calls become +1/-1 changes summed per second (map-side combine), a running sum gives
    the step function of calls in progress, and each step is spread over the hours it
    touches. No call is compared with another.
    """
    c = clean.where(F.col("call_duration_seconds").isNotNull() & (F.col("call_duration_seconds") > 0)).where(
        F.col("pickup_timestamp").isNotNull()
    )
    ends = add_seconds("pickup_timestamp", F.col("call_duration_seconds"))
    # One scan: each call becomes a start (+1) and an end (-1), summed per second; the
    # starts per second are kept so the calls started per hour come from this small table.
    edge = F.explode(F.array(
        F.struct(F.col("pickup_timestamp").alias("t"), F.lit(1).alias("d")),
        F.struct(ends.alias("t"), F.lit(-1).alias("d")),
    ))
    per_second = (
        c.select(edge.alias("e"))
        .groupBy(F.col("e.t").alias("t"))
        .agg(F.sum("e.d").alias("d"), F.count_if(F.col("e.d") > 0).alias("starts"))
        .withColumn("__pos", epoch_seconds_of("t"))
    )
    started = (
        per_second.where(F.col("starts") > 0)
        .groupBy(_bucket_start_hour(F.col("t")).alias("bucket_start"))
        .agg(F.sum("starts").cast("bigint").alias("calls_started"))
    )
    deltas = per_second.where(F.col("d") != 0)
    steps = running_aggregate(deltas, [], "__pos", bucket_width, ["__pos"], "d", "level")
    steps = lead_in_order(steps, [], "__pos", bucket_width, ["__pos"], ["t"], prefix="next_")
    # Each step [t, next_t) at a positive level, spread over the hours it touches.
    pieces = steps.where((F.col("level") > 0) & F.col("next_t").isNotNull()).select(
        "level",
        F.explode(
            F.sequence(
                _bucket_start_hour(F.col("t")),
                _bucket_start_hour(add_seconds("next_t", -1)),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("bucket_start"),
    )
    peaks = pieces.groupBy("bucket_start").agg(F.max("level").cast("bigint").alias("peak_calls"))
    return peaks.join(started, "bucket_start", "left").select(
        "bucket_start", "peak_calls", F.coalesce("calls_started", F.lit(0)).cast("bigint").alias("calls_started")
    )


def erlang_c_staffing(
    hourly: DataFrame,
    answer_seconds: float = 20.0,
    target: float = 0.8,
) -> DataFrame:
    """Per hourly load row: offered Erlangs A = calls x mean handle / 3600, the fewest
    call-takers N > A whose Erlang C service level (answered within ``answer_seconds``)
    reaches ``target``, that service level, and the gap to the mean sessions on shift.

    The search is a small vectorised pandas helper over the (few) hourly rows; all NULL
    except the keys when the mean handle time is missing or not positive.
    """
    from dispatchlens.functions.erlang import erlang_c_search

    A = F.col("call_count") * F.col("avg_handle_time") / F.lit(3600.0)
    ok = F.col("avg_handle_time").isNotNull() & (F.col("avg_handle_time") > 0)
    base = hourly.select(
        "pickup_date",
        "pickup_hour",
        F.when(ok, A).alias("offered_erlangs"),
        F.when(ok, F.col("avg_handle_time")).alias("__aht"),
        "avg_agents",
    )
    res = erlang_c_search(F.col("offered_erlangs"), F.col("__aht"), F.lit(float(answer_seconds)), F.lit(float(target)))
    out = base.withColumn("__r", res)
    return out.select(
        "pickup_date",
        "pickup_hour",
        "offered_erlangs",
        F.col("__r.agents_required").alias("agents_required"),
        F.col("__r.service_level").alias("service_level"),
        (F.col("__r.agents_required") - F.col("avg_agents")).alias("staffing_gap"),
    )


def answer_times(calls: DataFrame, within_seconds: int = 20) -> DataFrame:
    """Per hour of the first ring: calls offered, abandoned and answered within ``within_seconds``.

    All rows of a call id are one call, with its earliest ring and pickup; a row without an id
    is a call of its own. A call is abandoned when all its rows lack pickup, end and station.
    """
    rows = calls.select(
        "call_id",
        epoch_to_wall_clock("ring_timestamp_unix").alias("ring"),
        epoch_to_wall_clock("pick_up_timestamp_unix").alias("pickup"),
        (
            F.col("pick_up_timestamp_unix").isNull()
            & F.col("call_end_timestamp").isNull()
            & F.col("call_taker_station_id").isNull()
        ).alias("abandoned"),
    )
    merged = rows.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(
        F.min("ring").alias("ring"), F.min("pickup").alias("pickup"), F.bool_and("abandoned").alias("abandoned")
    )
    each = merged.unionByName(rows.where(F.col("call_id").isNull())).where(F.col("ring").isNotNull())
    waited = seconds_between("ring", "pickup")
    answered = F.count_if(waited <= within_seconds)
    return each.groupBy(F.to_date("ring").alias("ring_date"), F.hour("ring").alias("ring_hour")).agg(
        F.count(F.lit(1)).alias("offered_calls"),
        F.count_if("abandoned").alias("abandoned_calls"),
        answered.alias("answered_in_time"),
        safe_div(answered, F.count(F.lit(1))).alias("service_level"),
        F.avg(waited).alias("avg_answer_seconds"),
    )


def station_load_hourly(validated: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per station, pickup date and hour: calls, mean handle time, mean sessions open at
    that station at the pickups, and Erlangs per such session -- which positions are
    overloaded, rather than which hours.

    The per-station on-shift count is the sessions sweep keyed by station, evaluated for
    the distinct (station, pickup second) pairs and joined back.
    """
    from dispatchlens.operators.intervals import open_sessions_at

    counts = open_sessions_at(
        validated, "pickup_timestamp", sessions, "__open", key=("call_taker_station_id", "station_id")
    ).toDF("__st", "__t", "__open")
    keyed = validated.where(F.col("call_taker_station_id").isNotNull())
    j = keyed.join(
        counts,
        (keyed["call_taker_station_id"] == counts["__st"]) & (keyed["pickup_timestamp"] == counts["__t"]),
        "left",
    ).withColumn("__open", F.coalesce("__open", F.lit(0)))
    g = with_pickup_buckets(j).groupBy("call_taker_station_id", "pickup_date", "pickup_hour").agg(
        F.count("call_id").alias("call_count"),
        F.sum("call_duration_seconds").alias("__hsum"),
        F.count("call_duration_seconds").alias("__hn"),
        F.sum("__open").alias("__osum"),
        F.count(F.lit(1)).alias("__n"),
    )
    avg_handle = safe_div(F.col("__hsum"), F.col("__hn"))
    avg_open = safe_div(F.col("__osum"), F.col("__n"))
    return g.select(
        "call_taker_station_id",
        "pickup_date",
        "pickup_hour",
        F.col("call_count").cast("bigint").alias("call_count"),
        avg_handle.alias("avg_handle_time"),
        avg_open.alias("avg_station_sessions"),
        safe_div(safe_div(F.col("call_count"), F.lit(3600)) * avg_handle, avg_open).alias("erlangs"),
    )
