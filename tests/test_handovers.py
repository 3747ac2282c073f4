"""Uncovered hand-overs on a hand-built rota."""

from __future__ import annotations

from dispatchlens.operators.concurrency import agent_handover_gaps
from dispatchlens.operators.sessions import sessionize


def test_only_gaps_between_different_agents_count(spark):
    events = [
        ("A", "08:00:00", "login"), ("A", "09:00:00", "logout"), ("B", "09:10:00", "login"), ("B", "10:00:00", "logout"),
        ("B", "10:05:00", "login"), ("B", "11:00:00", "logout"), ("C", "11:00:00", "login"), ("C", "12:00:00", "logout"),
    ]
    log = spark.createDataFrame(
        [(agent, f"2024-06-01 {at}", action, "S") for agent, at, action in events * 2],
        "call_taker_id string, timestamp string, action_type string, call_taker_station_id string",
    )
    got = [(r.from_agent, r.to_agent, r.gap_seconds) for r in agent_handover_gaps(sessionize(log)).collect()]
    assert got == [("A", "B", 600)]
