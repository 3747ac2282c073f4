"""Incremental and streaming maintenance end equal to one batch run, across restarts."""

from __future__ import annotations

import posixpath

import pytest

from dispatchlens.operators import cleaning, intervals, quality, sessions
from dispatchlens.operators.storage import run_dir
from dispatchlens.sources.tables import (
    read_agent_activity,
    read_call_records,
)
from dispatchlens.streaming import pipelines


def _key(rows):
    return sorted(tuple(str(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_streamed_sessions_and_enrichment_across_restart(spark, tables):
    base = run_dir(spark, "test-stream-input")
    calls_dir, act_dir = posixpath.join(base, "calls"), posixpath.join(base, "activity")
    calls = read_call_records(spark, tables)
    act = read_agent_activity(spark, tables)
    call_parts = calls.randomSplit([1.0] * 4, seed=5)
    act_parts = act.randomSplit([1.0] * 4, seed=6)
    root = run_dir(spark, "test-stream-state")
    # First arrivals, processed one file per micro-batch, then the query stops.
    for p in call_parts[:2]:
        p.coalesce(1).write.mode("append").parquet(calls_dir)
    for p in act_parts[:2]:
        p.coalesce(1).write.mode("append").parquet(act_dir)
    pipelines.maintain_enrichment(spark, calls_dir, act_dir, root, max_files=1)
    # Late arrivals, including logouts that close sessions shown as open; restart.
    for p in call_parts[2:]:
        p.coalesce(1).write.mode("append").parquet(calls_dir)
    for p in act_parts[2:]:
        p.coalesce(1).write.mode("append").parquet(act_dir)
    commits = pipelines.maintain_enrichment(spark, calls_dir, act_dir, root, max_files=1)
    assert len(commits) >= 5
    want_sessions = _key(sessions.sessionize(act).collect())
    assert _key(pipelines.sessions_table(spark, root).collect()) == want_sessions
    want = intervals.enrich_calls(quality.validate_stations(cleaning.clean_calls(calls), act), sessions.sessionize(act))
    assert _key(pipelines.enriched_table(spark, root).collect()) == _key(want.collect())


def test_streamed_dedup_keeps_one_row_per_id(spark, tables):
    base = run_dir(spark, "test-dedup-input")
    calls = read_call_records(spark, tables)
    for p in calls.randomSplit([1.0] * 3, seed=9):
        p.coalesce(1).write.mode("append").parquet(base)
    out = pipelines.dedup_calls(spark, base, run_dir(spark, "test-dedup"), max_files=1)
    keyed = out.where("call_id is not null")
    assert keyed.count() == keyed.select("call_id").distinct().count()
    assert keyed.select("call_id").distinct().count() == calls.where("call_id is not null").select("call_id").distinct().count()
    assert out.where("call_id is null").count() == calls.where("call_id is null").count()
    assert keyed.exceptAll(calls).count() == 0


def test_enrichment_plan_shape(spark, tables):
    from dispatchlens.plans import enrichment

    df = enrichment.enrich_calls(spark, tables)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "PushedFilters: [IsNotNull(pick_up_timestamp_unix)" in plan
