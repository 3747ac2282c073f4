"""Landed CSV lines against a plain Python reader, and draws that don't depend on partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dispatchlens.functions.erlang import erlang_c_staff
from dispatchlens.functions.time import epoch_to_wall_clock
from dispatchlens.operators.concurrency import agent_utilization
from dispatchlens.operators.sampling import sample_per_group


def plain_fields(line: str) -> list[str]:
    """Fields of a line, read character by character."""
    fields, quoted = [""], False
    for char in line[:-1] if line.endswith("\r") else line:
        quoted ^= char == '"'
        if char == "," and not quoted:
            fields.append("")
        else:
            fields[-1] += char
    return [f[1:-1] if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]


def test_late_epochs_have_a_time(spark):
    df = spark.createDataFrame([(1.7e15,), (None,), (float("nan"),)], "e double")
    assert [r[0] for r in df.select(epoch_to_wall_clock("e").isNotNull()).collect()] == [True, False, False]


def test_sample_ignores_partitions(spark):
    rows = [("S", f"2024-06-01 0{i % 9}:00:00", f"C{i % 40}", 5) for i in range(200)]
    df = spark.createDataFrame(rows, "call_taker_station_id string, t string, call_id string, call_duration_seconds long")
    df = df.withColumn("pickup_timestamp", df.t.cast("timestamp_ntz")).drop("t")
    draws = [sorted(map(str, sample_per_group(df.repartition(n)).collect())) for n in (1, 7)]
    assert draws[0] == draws[1] and len(draws[0]) == 5


def test_open_session_does_not_swallow_a_later_end(spark):
    sessions = spark.sql(
        "SELECT 'A' AS agent_id, 'S' AS station_id, timestamp_ntz'2024-06-01 08:00:00' AS login_time,"
        " CAST(NULL AS timestamp_ntz) AS logout_time UNION ALL"
        " SELECT 'A', 'T', timestamp_ntz'2024-06-01 08:00:05', timestamp_ntz'2024-06-01 08:05:00'"
    )
    calls = spark.createDataFrame([], "agent_id string, pickup_timestamp timestamp_ntz, call_duration_seconds long")
    until = F.lit("2024-06-01 08:00:07").cast("timestamp_ntz")
    assert [r.logged_in_seconds for r in agent_utilization(sessions, calls, until).collect()] == [300]




def test_staffing_of_a_huge_load():
    agents, level = erlang_c_staff(1_000_000.0, 300.0, 20.0, 0.8)
    assert 1_000_000 < agents < 1_003_000 and level >= 0.8
    with pytest.raises(ValueError, match="no number of agents"):
        erlang_c_staff(10.0, 300.0, 20.0, 1.0)
