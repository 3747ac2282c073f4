"""Queries whose row order is part of the result return rows in that order."""

from __future__ import annotations

from dispatchlens.plans import insights, sessions


def _key(v):
    return (v is not None, v)


def test_repaired_log_is_sorted(spark, data_root):
    rows = sessions.repaired_activity(spark, f"{data_root}/odd").collect()
    keys = [(_key(r.call_taker_id), _key(r.call_taker_station_id), _key(r.timestamp_parsed)) for r in rows]
    assert keys == sorted(keys)


def test_load_series_are_chronological_and_cut(spark, data_root):
    tables = f"{data_root}/sf0.001"
    hourly = [r.bucket_start for r in insights.hourly_load_series(spark, tables).collect()]
    daily = [r.bucket_start for r in insights.daily_load_series(spark, tables).collect()]
    assert hourly == sorted(hourly) and len(hourly) == min(50, insights.hourly_load(spark, tables).count())
    assert daily == sorted(daily) and len(daily) == min(20, insights.daily_load(spark, tables).count())
    first = insights.hourly_load(spark, tables).orderBy("pickup_date", "pickup_hour").first()
    assert hourly[0].date() == first.pickup_date and hourly[0].hour == first.pickup_hour


def test_leaderboard_positions(spark, data_root):
    rows = insights.agent_leaderboard(spark, f"{data_root}/sf0.01").collect()
    by_score = {}
    for r in rows:
        by_score.setdefault(r.score_name, []).append(r)
    assert set(by_score) == {"productivity_index_norm", "absolute_productivity", "composite_score"}
    for entries in by_score.values():
        entries.sort(key=lambda r: r.position)
        assert [r.position for r in entries] == list(range(1, len(entries) + 1))
        keys = [((r.score_rank is None), r.score_rank, r.agent_id) for r in entries]
        assert keys == sorted(keys)
        assert len(entries) <= 50
