"""Wait percentiles against sorted waits, and formats of odd values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dispatchlens.operators import formats, places, waits
from dispatchlens.operators.cleaning import with_wait_time
from dispatchlens.plans import common
from dispatchlens.plans import waits as queries


def _near_rank(values: list[int], found: int, q: float) -> bool:
    values, wanted = sorted(values), math.ceil(q * len(values))
    return any(abs(k - wanted) <= 0.01 * len(values) for k, v in enumerate(values, 1) if v == found)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rolling_percentiles_are_near_the_exact_ones(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    by_day = defaultdict(list)
    for r in with_wait_time(common.clean(spark, folder)).where("wait_time_seconds IS NOT NULL").collect():
        by_day[r.call_taker_station_id, r.pickup_timestamp.date()].append(r.wait_time_seconds)
    got = queries.rolling_wait_percentiles(spark, folder).collect()
    assert {(r.call_taker_station_id, r.pickup_date) for r in got} == set(by_day) and len(got) == len(by_day)
    for station, day, calls, median, high in got:
        group = [w for k in range(7) for w in by_day.get((station, day - dt.timedelta(days=k)), [])]
        assert calls == len(group) and _near_rank(group, median, 0.5) and _near_rank(group, high, 0.9)


def test_one_summary_of_many_calls_serves_other_periods(spark):
    clean = spark.range(300_000).select(
        F.lit("S").alias("call_taker_station_id"),
        F.expr("TIMESTAMP_NTZ'2024-06-01 00:00:00'").alias("ring_timestamp"),
        F.expr("timestampadd(SECOND, CAST(id * 7919 % 250000 AS INT), TIMESTAMP_NTZ'2024-06-01 00:00:00')").alias("pickup_timestamp"),
    )
    row = waits.period_wait_percentiles(waits.daily_wait_summaries(clean), "2024-06-02", "2024-06-03").first()
    group = [k * 7919 % 250_000 for k in range(300_000) if 86_400 <= k * 7919 % 250_000 < 250_000]
    assert row.calls == len(group)
    assert _near_rank(group, row.p50_wait, 0.5) and _near_rank(group, row.p90_wait, 0.9)


def test_steady_waits_do_not_change_and_planted_ones_do(spark):
    rows = [
        (station, dt.datetime(2024, 6, day), dt.datetime(2024, 6, day, 0, 0, 10 + (20 if station == "B" and day > 12 else 0)))
        for station in "AB" for day in range(1, 29)
    ] + [("single day", dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1))]
    calls = spark.createDataFrame(rows, "call_taker_station_id string, ring_timestamp timestamp_ntz, pickup_timestamp timestamp_ntz")
    a, b = sorted(waits.wait_change_dates(calls).collect())
    assert (a.changed, a.p_value, a.wait_before, a.wait_after) == (False, 1.0, 10, 10)
    assert (b.changed, b.change_date, b.wait_before, b.wait_after) == (True, dt.date(2024, 6, 13), 10, 30)


def test_formats_of_odd_values(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        ("2024-06-03T10:00:00", 0.0), ("2024-07-13T11:00:00", -0.0), ("LogIn é", -12.5), ("LogIn é", 1.7e12), ("", 0.25),
        (None, nan), (None, None), ("\n9", inf), ("(null)", -inf), ("x" * 100_000, 1e22),
    ]
    table = spark.createDataFrame(rows, "`a.b` string, n double")
    got = {(r.column_name, r.format): (r.value_count, r.distinct_values) for r in formats.format_profile(table, "t").collect()}
    assert got == {
        ("a.b", "9999-99-99A99:99:99"): (2, 2), ("a.b", "AaAa é"): (2, 1), ("a.b", ""): (1, 1), ("a.b", "(null)"): (2, 0),
        ("a.b", "\n9"): (1, 1), ("a.b", "(a)"): (1, 1), ("a.b", "a"): (1, 1),
        ("n", "9"): (2, 1), ("n", "-99.9"): (1, 1), ("n", "9" * 13): (1, 1), ("n", "9.9"): (1, 1), ("n", "NaN"): (1, 1),
        ("n", "(null)"): (1, 0), ("n", "Infinity"): (1, 1), ("n", "-Infinity"): (1, 1), ("n", "9" * 23): (1, 1),
    }
    assert formats.format_profile(table.limit(0), "t").count() == 0


def test_profile_accounts_for_every_row(spark, data_root):
    folder = f"{data_root}/odd"
    counts = Counter()
    for r in queries.input_format_profile(spark, folder).collect():
        counts[r.table_name, r.column_name] += r.value_count
    for name, table in (("call_records", common.raw_calls(spark, folder)), ("agent_activity", common.raw_activity(spark, folder))):
        assert {counts[name, c] for c in table.columns} == {table.count()}


def test_no_calls_no_places(spark, data_root):
    none = places.located_calls(common.raw_calls(spark, f"{data_root}/odd").limit(0))
    assert places.call_hot_spots(none).count() == 0 and places.public_call_release(none).count() == 0


def test_one_cell_has_no_score(spark):
    ring = dt.datetime(2024, 6, 1)
    calls = spark.createDataFrame([("a", ring, 1.5, -1.5), ("b", ring, 1.5, -1.5)], "call_id string, ring_timestamp timestamp_ntz, latitude double, longitude double")
    assert [tuple(r) for r in places.call_hot_spots(calls).collect()] == [(1.5, -1.5, 2, None, False)]
    assert [tuple(r)[1:] for r in places.public_call_release(calls, 2).collect()] == [(2.0**-10, 1.5, -1.5, 2)]


def test_formats_are_found_once_for_each_value(spark):
    table = spark.createDataFrame([("a1", 1.5), ("a1", -20.0), (None, 1e20)], "t string, x double")
    profile = formats.format_profile(table, "made_up")
    rows = {(r.column_name, r.format): r.value_count for r in profile.collect()}
    assert rows == {("t", "a9"): 2, ("t", "(null)"): 1, ("x", "9.9"): 1, ("x", "-99"): 1, ("x", "9" * 21): 1}
    before_counting = profile._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[-1].split("\n", 1)[1]
    assert "inline" in before_counting and "regexp_replace" not in before_counting
