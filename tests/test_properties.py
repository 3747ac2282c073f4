"""The bucketed, skew-safe plans agree with brute force on random small inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dispatchlens.operators import concurrency, intervals, scores
from dispatchlens.operators.ordering import lead_in_order, running_aggregate

BASE = dt.datetime(2024, 6, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_st = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", None]), st.integers(0, 60), st.integers(-5, 5)), min_size=1, max_size=25
)


@SETTINGS
@given(rows=rows_st, width=st.sampled_from([1, 4, 7, 100]))
def test_lead_in_order_matches_plain_lead(spark, rows, width):
    data = [(k, p, v, i) for i, (k, p, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, p bigint, v bigint, i bigint")
    got = {r.i: (r.next_v, r.next_i) for r in lead_in_order(df, ["k"], "p", width, ["p", "i"], ["v", "i"]).collect()}
    for k in {r[0] for r in data}:
        mine = sorted([r for r in data if r[0] == k], key=lambda r: (r[1], r[3]))
        for a, b in zip(mine, mine[1:] + [None]):
            assert got[a[3]] == ((b[2], b[3]) if b else (None, None))


@SETTINGS
@given(rows=rows_st, width=st.sampled_from([1, 5, 9, 100]), how=st.sampled_from(["sum", "max"]),
       include=st.booleans())
def test_running_aggregate_matches_prefix(spark, rows, width, how, include):
    data = [(k, p, v, i) for i, (k, p, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, p bigint, v bigint, i bigint")
    got = {r.i: r.out for r in running_aggregate(df, ["k"], "p", width, ["p", "i"], "v", "out", how, include).collect()}
    for k in {r[0] for r in data}:
        mine = sorted([r for r in data if r[0] == k], key=lambda r: (r[1], r[3]))
        for j, r in enumerate(mine):
            prefix = [x[2] for x in mine[: j + 1 if include else j]]
            want = sum(prefix) if how == "sum" else (max(prefix) if prefix else None)
            assert got[r[3]] == want


session_st = st.lists(
    st.tuples(st.sampled_from(["A1", "A2", "A3", None]), st.sampled_from(["S1", "S2"]), st.integers(0, 40),
              st.one_of(st.none(), st.integers(1, 30))),
    min_size=0, max_size=12,
)


def _sessions(spark, raw):
    rows = []
    for agent, station, start, length in raw:
        login = BASE + dt.timedelta(minutes=start)
        rows.append((agent, station, login, None if length is None else login + dt.timedelta(minutes=length), "x"))
    return rows, spark.createDataFrame(
        rows, "agent_id string, station_id string, login_time timestamp_ntz, logout_time timestamp_ntz, end_reason string"
    )


def _open(rows, t, station=None):
    return [r for r in rows if r[2] <= t and (r[3] is None or t < r[3]) and (station is None or r[1] == station)]


@SETTINGS
@given(raw=session_st, points=st.lists(st.integers(-2, 75), min_size=1, max_size=10),
       width=st.sampled_from([60, 600, 3600]))
def test_headcount_sweep_matches_range_join(spark, raw, points, width):
    rows, sess = _sessions(spark, raw)
    times = [BASE + dt.timedelta(minutes=p) for p in points]
    pts = spark.createDataFrame([(t,) for t in times], "pickup_timestamp timestamp_ntz")
    plain = {r.pickup_timestamp: r.n for r in intervals.open_sessions_at(pts, "pickup_timestamp", sess, "n",
                                                                          bucket_width=width).collect()}
    dist = {r.pickup_timestamp: r.n for r in intervals.open_sessions_at(pts, "pickup_timestamp", sess, "n",
                                                                         distinct_agents=True,
                                                                         bucket_width=width).collect()}
    for t in times:
        live = [r for r in _open(rows, t) if r[0] is not None]
        assert plain[t] == len(live)
        assert dist[t] == len({r[0] for r in live})


@SETTINGS
@given(raw=session_st, points=st.lists(st.integers(-2, 75), min_size=1, max_size=10),
       width=st.sampled_from([60, 900, 3600]))
def test_bucketed_attribution_matches_range_join(spark, raw, points, width):
    rows, sess = _sessions(spark, raw)
    calls = spark.createDataFrame(
        [(f"c{i}", st_, BASE + dt.timedelta(minutes=p)) for i, p in enumerate(points) for st_ in ("S1", "S2", None)],
        "call_id string, call_taker_station_id string, pickup_timestamp timestamp_ntz",
    )
    got = sorted((r.call_id, r.call_taker_station_id or "", r.agent_id or "", str(r.login_time))
                 for r in intervals.attribute_calls(calls, sess, width).collect())
    want = []
    for c in calls.collect():
        m = [r for r in _open(rows, c.pickup_timestamp, c.call_taker_station_id)] if c.call_taker_station_id else []
        want += [(c.call_id, c.call_taker_station_id or "", r[0] or "", str(r[2])) for r in m] or \
                [(c.call_id, c.call_taker_station_id or "", "", "None")]
    assert got == sorted(want)


@SETTINGS
@given(raw=session_st)
def test_merged_intervals_cover_the_same_instants(spark, raw):
    rows, sess = _sessions(spark, raw)
    merged = concurrency.merged_intervals(sess.where("agent_id is not null"), ["agent_id"]).collect()
    for agent in {r[0] for r in rows if r[0] is not None}:
        mine = [m for m in merged if m.agent_id == agent]
        ends = sorted(mine, key=lambda m: m.login_time)
        for a, b in zip(ends, ends[1:]):
            assert a.logout_time is not None and a.logout_time < b.login_time
        for minute in range(-1, 80):
            t = BASE + dt.timedelta(minutes=minute)
            covered = any(r[0] == agent and r[2] <= t and (r[3] is None or t < r[3]) for r in rows)
            in_merged = any(m.login_time <= t and (m.logout_time is None or t < m.logout_time) for m in mine)
            assert covered == in_merged


def test_ranks_over_score_ranges_equal_a_single_window(spark):
    values = [None, 1.0, 1.0, 5.0, 5.0, 5.0, -2.0, 0.0, None, 3.5] + [float(i % 7) for i in range(40)]
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(values)], "id int, score double, none double")
    got = {r["id"]: r for r in scores.with_ranks(df, {"score": "rank", "none": "none_rank"}, ranges=5).collect()}
    for i, v in enumerate(values):
        better = sum(1 for x in values if x is not None and (v is None or x > v))
        assert (got[i]["rank"], got[i]["none_rank"]) == (better + 1, 1)
    assert scores.with_ranks(df.limit(0), {"score": "rank"}).collect() == []
