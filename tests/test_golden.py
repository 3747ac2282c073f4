"""Hand-built rows with known answers: a three-day rota and eight calls against it."""

from __future__ import annotations

import datetime as dt

import pytest

from dispatchlens.operators import cleaning, intervals, load, quality, scores, sessions
from dispatchlens.sources.tables import ACTIVITY_SCHEMA, CALLS_SCHEMA

FMT = "%Y-%m-%d %H:%M:%S"


def rota_rows() -> list[tuple]:
    """Four 6-hour shifts a day on 15 stations for three days; the last shift of the last
    day leaves stations 13-15 logged in."""
    out = []
    for day in range(3):
        base = dt.datetime(2024, 6, 15) + dt.timedelta(days=day)
        for s in range(4):
            for n in range(1, 16):
                agent = f"AGENT_{4 * ((n - 1) % 5) + s + 1:02d}"
                station = f"STATION_{n:02d}"
                login = base + dt.timedelta(hours=6 * s)
                out.append((agent, login.strftime(FMT), "login", station))
                if not (day == 2 and s == 3 and n >= 13):
                    out.append((agent, (login + dt.timedelta(minutes=359)).strftime(FMT), "logout", station))
    return out


# Made-up calls; coordinates are arbitrary.
CALLS = [
    ("C1", 1718431200.0, 1718431210.0, "2024-06-15 01:02:10", 1.0, 2.0, "STATION_01"),
    ("C2", 1718433000000.0, 1718433020900.0, "2024-06-15 01:35:20", 1.0, 2.0, "STATION_06"),
    ("C3", 1718449135.0, 1718449140.0, "2024-06-15 06:00:00", 1.0, 2.0, "STATION_02"),
    ("C4", 1718449195.0, 1718449200.0, "2024-06-15 06:03:00", 1.0, 2.0, "STATION_02"),
    ("C5", 1718697570.0, 1718697600.0, "2024-06-18 03:04:00", 1.0, 2.0, "STATION_13"),
    ("C6", 1718698190.0, 1718698200.0, "2024-06-18 03:11:30", 1.0, 2.0, "STATION_01"),
    ("C7", 1718550000.0, None, None, 1.0, 2.0, None),
    ("C8", 1718553600.0, 1718553605.0, "2024-06-16 11:01:05", 1.0, 2.0, "STATION_99"),
]


@pytest.fixture(scope="module")
def world(spark):
    activity = spark.createDataFrame(rota_rows(), ACTIVITY_SCHEMA)
    calls = spark.createDataFrame(CALLS, CALLS_SCHEMA)
    sess = sessions.sessionize(activity)
    clean = cleaning.clean_calls(calls)
    validated = quality.validate_stations(clean, activity)
    return activity, calls, sess, clean, validated


def test_rota_sessions(world):
    activity, _, sess, _, _ = world
    assert activity.count() == 357
    rows = sess.collect()
    assert len(rows) == 180
    lengths = [(r.logout_time - r.login_time).total_seconds() for r in rows if r.logout_time]
    assert len(lengths) == 177 and set(lengths) == {21540.0}
    assert sorted(r.agent_id for r in rows if r.logout_time is None) == ["AGENT_12", "AGENT_16", "AGENT_20"]


def test_cleaning_and_validation(world):
    _, _, _, clean, validated = world
    assert sorted(r.call_id for r in clean.collect()) == ["C1", "C2", "C3", "C4", "C5", "C6", "C8"]
    assert sorted(r.call_id for r in validated.collect()) == ["C1", "C2", "C3", "C4", "C5", "C6"]
    c2 = [r for r in clean.collect() if r.call_id == "C2"][0]
    assert c2.pickup_timestamp == dt.datetime(2024, 6, 15, 1, 30, 20)
    assert c2.call_duration_seconds == 300


EXPECTED = {
    "C1": ("2024-06-15 01:00:10", "AGENT_01", 15, 5, 120, 10),
    "C2": ("2024-06-15 01:30:20", "AGENT_01", 15, 5, 300, 20),
    "C3": ("2024-06-15 05:59:00", None, 0, 0, 60, 5),
    "C4": ("2024-06-15 06:00:00", "AGENT_06", 15, 5, 180, 5),
    "C5": ("2024-06-18 03:00:00", "AGENT_12", 3, 3, 240, 30),
    "C6": ("2024-06-18 03:10:00", None, 3, 3, 90, 10),
}


def test_enrichment_golden(world):
    _, _, sess, _, validated = world
    e = {r.call_id: r for r in intervals.enrich_calls(validated, sess).collect()}
    d = {r.call_id: r for r in intervals.enrich_calls(validated, sess, distinct_agents=True).collect()}
    waits = {r.call_id: r.wait_time_seconds for r in cleaning.with_wait_time(validated).collect()}
    assert set(e) == set(EXPECTED)
    for cid, (pickup, agent, n_sessions, n_agents, duration, wait) in EXPECTED.items():
        r = e[cid]
        assert r.pickup_timestamp.strftime(FMT) == pickup
        assert r.agent_id == agent
        assert r.total_number_of_agents == n_sessions
        assert d[cid].total_number_of_agents == n_agents
        assert r.call_duration_seconds == duration
        assert waits[cid] == wait


def test_summary_golden(world):
    _, _, sess, _, validated = world
    e = intervals.enrich_calls(validated, sess)
    s = quality.assignment_summary(e, sess).first().asDict()
    assert s == {
        "total_calls": 6, "assigned_calls": 4, "unassigned_calls": 2, "null_station_calls": 0,
        "station_no_agent_calls": 2, "outside_session_calls": 2,
    }


def test_load_golden(world):
    _, _, sess, _, validated = world
    e = intervals.enrich_calls(validated, sess)
    hourly = {(str(r.pickup_date), r.pickup_hour): r for r in load.hourly_load(e).collect()}
    assert hourly[("2024-06-15", 1)].call_count == 2
    assert hourly[("2024-06-15", 1)].erlangs == pytest.approx(0.007777778, rel=1e-6)
    assert hourly[("2024-06-15", 5)].erlangs is None
    assert hourly[("2024-06-18", 3)].erlangs == pytest.approx(0.030555556, rel=1e-6)
    daily = {str(r.pickup_date): r for r in load.daily_load(e).collect()}
    assert daily["2024-06-15"].avg_agents == pytest.approx(11.25)
    assert daily["2024-06-15"].erlangs == pytest.approx(0.000679012, rel=1e-5)
    assert daily["2024-06-18"].erlangs == pytest.approx(0.001273148, rel=1e-5)


def test_scores_golden(world):
    _, _, sess, _, validated = world
    e = intervals.enrich_calls(validated, sess)
    card = {r.agent_id: r for r in scores.agent_scorecard(scores.agent_stats(e)).collect()}
    assert set(card) == {"AGENT_01", "AGENT_06", "AGENT_12"}
    a1, a6, a12 = card["AGENT_01"], card["AGENT_06"], card["AGENT_12"]
    assert (a1.total_calls, a1.total_handle_time, a1.avg_wait_time) == (2, 420, 15.0)
    assert a1.productivity_index_norm == pytest.approx(0.206199, abs=1e-6) and a1.rank_nrpi == 2
    assert a6.productivity_index_norm == pytest.approx(1.0) and a6.rank_nrpi == 1
    assert a12.productivity_index_norm == pytest.approx(0.0) and a12.rank_nrpi == 3
    assert a1.absolute_productivity == pytest.approx(17.071725, abs=1e-6) and a1.rank_aps == 2
    assert a6.absolute_productivity == pytest.approx(19.972261, abs=1e-6) and a6.rank_aps == 1
    assert a12.absolute_productivity == pytest.approx(14.876033, abs=1e-6) and a12.rank_aps == 3
    assert a1.composite_score == pytest.approx(11.342027, abs=1e-6) and a1.rank_composite == 3
    assert a6.composite_score == pytest.approx(16.199723, abs=1e-6) and a6.rank_composite == 1
    assert a12.composite_score == pytest.approx(12.198347, abs=1e-6) and a12.rank_composite == 2


# Session edge cases: one agent at one station, times in seconds after a base instant.
SESSION_CASES = [
    ([("login", 0), ("logout", 100)], "login_first", [(0, 100)]),
    ([("login", 0), ("login", 50), ("logout", 100)], "login_first", [(0, 49), (50, 100)]),
    ([("login", 0)], "login_first", [(0, None)]),
    ([("logout", 0)], "login_first", []),
    ([("login", 0), ("logout", 50), ("logout", 100)], "login_first", [(0, 50)]),
    ([("login", 0), ("logout", 0)], "login_first", []),
    ([("login", 0), ("login", 1), ("logout", 100)], "login_first", [(1, 100)]),
    ([("login", 0), ("logout", 100), ("login", 100), ("logout", 200)], "login_first", [(0, 99)]),
    ([("login", 0), ("logout", 100), ("login", 100), ("logout", 200)], "logout_first", [(0, 100), (100, 200)]),
    ([("login", 0), ("login", 0), ("logout", 100)], "login_first", [(0, 100)]),
    ([("login", 0), ("break", 50), ("logout", 100)], "login_first", [(0, None)]),
    ([("login", 0), ("LOGIN", 50), ("logout", 100)], "login_first", [(0, None)]),
]


@pytest.mark.parametrize("events,tie_order,expected", SESSION_CASES)
def test_session_edge_cases(spark, events, tie_order, expected):
    base = dt.datetime(2024, 6, 1, 8, 0, 0)
    rows = [("A", (base + dt.timedelta(seconds=t)).strftime(FMT), a, "S") for a, t in events]
    # An untimed row and a row of another station must not disturb the sessions.
    rows += [("A", "2024-06-01T08:00:30", "logout", "S"), ("A", None, "login", "S")]
    got = sessions.sessionize(spark.createDataFrame(rows, ACTIVITY_SCHEMA), tie_order).collect()
    as_seconds = sorted(
        (int((r.login_time - base).total_seconds()),
         None if r.logout_time is None else int((r.logout_time - base).total_seconds()))
        for r in got
    )
    assert as_seconds == sorted(expected)


def test_scalar_edge_cases(spark):
    calls = spark.createDataFrame(
        [
            ("a", 1e10, 1e10 + 1, "2024-06-01 00:00:00", None, None, "S"),
            ("b", None, 1718431210.0, "not a time", None, None, "S"),
            ("c", 1718431200.0, 1718431210.0, "2024-06-14 20:00:00", None, None, "S"),
            ("d", 1718431200.0, 1718431210.0, " 2024-06-15 01:00:00", None, None, "S"),
        ],
        CALLS_SCHEMA,
    )
    out = {r.call_id: r for r in cleaning.with_wait_time(cleaning.clean_calls(calls)).collect()}
    assert out["a"].ring_timestamp == dt.datetime(2286, 11, 20, 12, 46, 40)
    assert out["a"].pickup_timestamp == dt.datetime(1970, 4, 26, 12, 46, 40)
    assert out["b"].call_duration_seconds is None and out["b"].wait_time_seconds is None
    assert out["c"].call_duration_seconds == -18010
    assert out["d"].call_duration_seconds is None


def test_narrowing_rules(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, None, float("nan")), (2.0, 2.5, None, 1.0), (None, None, None, None)],
        "a double, b double, c double, d double",
    )
    out = cleaning.narrow_integral_columns(df, ["a", "b", "c", "d", "missing"])
    assert dict(out.dtypes) == {"a": "bigint", "b": "double", "c": "bigint", "d": "double"}


def test_null_station_kept_by_validation(spark):
    activity = spark.createDataFrame([("A", "2024-06-01 00:00:00", "logout", "S1")], ACTIVITY_SCHEMA)
    calls = spark.createDataFrame(
        [("x", 1.0, 2.0, "e", None, None, None), ("y", 1.0, 2.0, "e", None, None, "S1"),
         ("z", 1.0, 2.0, "e", None, None, "s1")],
        CALLS_SCHEMA,
    )
    kept = sorted(r.call_id for r in quality.validate_stations(calls, activity).collect())
    assert kept == ["x", "y"]
    unknown = [r.call_id for r in quality.unknown_station_calls(calls, activity).collect()]
    assert unknown == ["z"]


def test_repeated_and_null_ids_enriched_on_their_own(spark, world):
    activity, _, sess, _, _ = world
    calls = spark.createDataFrame(
        [CALLS[0], CALLS[0], (None,) + CALLS[3][1:], ("C1",) + CALLS[4][1:]], CALLS_SCHEMA
    )
    v = quality.validate_stations(cleaning.clean_calls(calls), activity)
    got = sorted((r.call_id or "", r.agent_id or "", r.total_number_of_agents)
                 for r in intervals.enrich_calls(v, sess).collect())
    assert got == [("", "AGENT_06", 15), ("C1", "AGENT_01", 15), ("C1", "AGENT_01", 15), ("C1", "AGENT_12", 3)]
