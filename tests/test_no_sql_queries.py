"""Queries whose results SQL cannot state exactly: checked against their error bounds,
brute force or a second way of computing them."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from dispatchlens.functions.erlang import erlang_c_staff
from dispatchlens.plans import calls, common, insights, sessions
from tests.compare import duck


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _positions_ok(values: list[int], q: float, got: int) -> bool:
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    tol = 0.01 * n
    return any(abs((i + 1) - target) <= tol for i, v in enumerate(s) if v == got)


def test_approx_wait_quantiles_within_bounds(spark, small):
    clean = common.clean(spark, small).where("ring_timestamp is not null")
    waits = defaultdict(list)
    for r in clean.selectExpr("to_date(pickup_timestamp) d",
                              "timestampdiff(SECOND, ring_timestamp, pickup_timestamp) w").collect():
        waits[r.d].append(r.w)
    out = calls.approx_wait_quantiles(spark, small).collect()
    assert {r.pickup_date for r in out} == set(waits)
    for r in out:
        assert r.calls == len(waits[r.pickup_date])
        for q, v in ((0.5, r.p50_wait), (0.9, r.p90_wait), (0.99, r.p99_wait)):
            assert _positions_ok(waits[r.pickup_date], q, v)


def test_approx_handle_quantiles_within_bounds(spark, small):
    clean = common.clean(spark, small).where("call_duration_seconds is not null")
    values = defaultdict(list)
    for r in clean.select("call_taker_station_id", "call_duration_seconds").collect():
        values[r.call_taker_station_id].append(r.call_duration_seconds)
    for r in calls.approx_handle_quantiles(spark, small).collect():
        vs = values[r.call_taker_station_id]
        assert r.calls == len(vs)
        assert _positions_ok(vs, 0.5, r.p50_handle) and _positions_ok(vs, 0.95, r.p95_handle)


def test_sample_is_a_repeatable_subset_of_each_group(spark, small):
    clean = common.clean(spark, small).selectExpr(
        "call_taker_station_id", "to_date(pickup_timestamp) pickup_date", "call_id", "pickup_timestamp",
        "call_duration_seconds")
    sizes = defaultdict(int)
    members = defaultdict(list)
    for r in clean.collect():
        sizes[(r.call_taker_station_id, r.pickup_date)] += 1
        members[(r.call_taker_station_id, r.pickup_date)].append(tuple(r))
    a = calls.sampled_call_audit(spark, small, k=5, seed=7)
    rows_a = a.collect()
    per_group = defaultdict(list)
    for r in rows_a:
        per_group[(r.call_taker_station_id, r.pickup_date)].append(tuple(r))
    assert set(per_group) == set(sizes)
    for g, rs in per_group.items():
        assert len(rs) == min(5, sizes[g])
        pool = list(members[g])
        for row in rs:
            pool.remove(row)
    assert sorted(map(str, rows_a)) == sorted(map(str, calls.sampled_call_audit(spark, small, k=5, seed=7).collect()))
    other = calls.sampled_call_audit(spark, small, k=5, seed=8).collect()
    assert sorted(map(str, rows_a)) != sorted(map(str, other))
    assert a.schema["call_id"].metadata["sample_seed"] == 7


def _erlang_closed_form(a: float, n: int, t: float, h: float) -> float:
    top = math.exp(n * math.log(a) - math.lgamma(n + 1)) * n / (n - a) if a > 0 else 0.0
    below = sum(math.exp(k * math.log(a) - math.lgamma(k + 1)) if a > 0 else float(k == 0) for k in range(n))
    p = top / (below + top)
    return 1 - p * math.exp(-(n - a) * t / h)


@pytest.mark.parametrize("a,h", [(0.0, 120.0), (0.4, 200.0), (3.7, 180.0), (12.25, 240.0), (40.0, 300.0)])
def test_erlang_search_matches_closed_form(a, h):
    n, level = erlang_c_staff(a, h, 20.0, 0.8)
    assert n > a
    assert level == pytest.approx(_erlang_closed_form(a, n, 20.0, h), rel=1e-9, abs=1e-12)
    assert level >= 0.8
    if n - 1 > a:
        assert _erlang_closed_form(a, n - 1, 20.0, h) < 0.8


def test_erlang_staffing_rows(spark, small):
    rows = insights.erlang_c_staffing(spark, small).collect()
    load = {(r.pickup_date, r.pickup_hour): r for r in insights.hourly_load(spark, small).collect()}
    assert {(r.pickup_date, r.pickup_hour) for r in rows} == set(load)
    for r in rows:
        h = load[(r.pickup_date, r.pickup_hour)]
        if h.avg_handle_time is None or h.avg_handle_time <= 0:
            assert r.agents_required is None and r.offered_erlangs is None
            continue
        a = h.call_count * h.avg_handle_time / 3600
        assert r.offered_erlangs == pytest.approx(a)
        assert (r.agents_required, r.service_level) == erlang_c_staff(a, h.avg_handle_time, 20.0, 0.8)
        assert r.staffing_gap == pytest.approx(r.agents_required - h.avg_agents)


def test_weekly_staffing_plan_brute_force(spark, small):
    as_of = dt.date(2024, 6, 24)
    clean = common.clean(spark, small).select("pickup_timestamp", "call_duration_seconds").collect()
    counts, handled = defaultdict(int), defaultdict(list)
    for r in clean:
        day = r.pickup_timestamp and r.pickup_timestamp.date()
        if day and as_of - dt.timedelta(days=21) <= day < as_of:
            counts[day.weekday(), r.pickup_timestamp.hour] += 1
            if r.call_duration_seconds is not None:
                handled[r.pickup_timestamp.hour].append(r.call_duration_seconds)
    plan = calls.weekly_staffing_plan(spark, small, as_of).collect()
    assert {(r.plan_date, r.plan_hour) for r in plan} == {
        (as_of + dt.timedelta(days=d), h) for d in range(7) for h in range(24)
    } and len(plan) == 168
    for r in plan:
        assert r.expected_calls == pytest.approx(counts[r.plan_date.weekday(), r.plan_hour] / 3)
        times = handled[r.plan_hour]
        mean = sum(times) / len(times) if times else None
        assert r.expected_handle_seconds == (pytest.approx(mean) if times else None)
        if not times or mean <= 0:
            assert r.agents_required is None
        else:
            assert r.agents_required == erlang_c_staff(r.expected_calls * mean / 3600, mean, 20.0, 0.8)[0]


def test_agent_utilization_brute_force(spark, small):
    sess = common.agent_sessions_of(spark, small).where("agent_id is not null").collect()
    enriched = common.enriched(spark, small).collect()
    last = max(r.pickup_timestamp for r in enriched if r.pickup_timestamp)
    got = {(r.agent_id, r.day): r for r in insights.agent_utilization(spark, small).collect()}
    logged = defaultdict(int)
    for agent in {s.agent_id for s in sess}:
        spans = sorted((s.login_time, s.logout_time or last) for s in sess if s.agent_id == agent)
        merged = []
        for a, b in spans:
            if b <= a:
                continue
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        for a, b in merged:
            t = a
            while t < b:
                day_end = dt.datetime.combine(t.date() + dt.timedelta(days=1), dt.time())
                logged[(agent, t.date())] += int((min(b, day_end) - t).total_seconds())
                t = min(b, day_end)
    handled = defaultdict(int)
    seen = set()
    for r in enriched:
        if r.agent_id and r.pickup_timestamp:
            seen.add((r.agent_id, r.pickup_timestamp.date()))
            handled[(r.agent_id, r.pickup_timestamp.date())] += r.call_duration_seconds or 0
    keys = {k for k, v in logged.items() if v > 0} | seen
    assert set(got) == keys
    for k in keys:
        assert got[k].logged_in_seconds == logged.get(k, 0)
        assert got[k].handle_seconds == handled.get(k, 0)


def test_timeline_agrees_with_daily_peaks(spark, small):
    tl = sessions.concurrency_timeline(spark, small).collect()
    peaks = {r.day: r for r in sessions.peak_concurrency_daily(spark, small).collect()}
    for day, p in peaks.items():
        start = dt.datetime.combine(day, dt.time())
        end = start + dt.timedelta(days=1)
        levels = [(max(r.valid_from, start), r.open_sessions) for r in tl
                  if r.valid_from < end and (r.valid_to is None or r.valid_to > start)]
        best = max(n for _, n in levels)
        assert p.peak_open_sessions == best
        assert p.first_peak_at == min(t for t, n in levels if n == best)


def test_duckdb_reads_the_tables(small):
    assert duck(small).execute("SELECT count(*) FROM call_records").fetchall()[0][0] > 0
