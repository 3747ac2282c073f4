"""Results do not depend on ANSI mode or on the session time zone."""

from __future__ import annotations

import pytest

from dispatchlens.plans import calls, enrichment, insights, sessions


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("fn", [calls.clean_calls, sessions.agent_sessions, enrichment.enrich_calls,
                                insights.agent_scorecard, calls.wait_time_by_hour],
                         ids=["clean_calls", "agent_sessions", "enrich_calls", "agent_scorecard", "wait_time_by_hour"])
def test_same_results_across_settings(spark, data_root, fn):
    tables = f"{data_root}/odd"
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    baseline = _rows(fn(spark, tables))
    try:
        for ansi, zone in (("false", "UTC"), ("true", "Asia/Kolkata"), ("false", "America/Los_Angeles")):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _rows(fn(spark, tables)) == baseline
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
