"""Batch jobs: outputs replace each other whole, files in and out keep every value."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dispatchlens.operators import intervals
from dispatchlens.operators.storage import current_output, replace_output, run_dir
from dispatchlens.plans import jobs
from dispatchlens.sources import csv as csv_io
from dispatchlens.sources.tables import ACTIVITY_SCHEMA, CALLS_SCHEMA

# Made-up calls and log rows. Call times are epochs, 5 hours ahead of the wall clock.
NOON = 1_718_452_800 + 18_000
CALLS = [
    ("C1", float(NOON), float(NOON + 5), "2024-06-15 12:10:00", 38.1, -90.2, "S1"),
    ("C2", float(NOON), float(NOON + 7_200), "2024-06-15 14:10:00", 0.1 + 0.2, -90.2, "S1"),
    ('C,"3"\n\\', None, float(NOON + 5), "broken\r\ntime", None, None, " S\n2\\"),
    ("C4", float(NOON), None, None, 1.0, 2.0, None),
    ("C5", float(NOON), float(NOON + 5), "2024-06-15 12:10:00", 1.0, 2.0, "nowhere"),
]
LOG = [
    ("A1", "2024-06-15 11:00:00", "login", "S1"), ("A1", "2024-06-15 13:00:00", "logout", "S1"),
    ("A2", "1970-01-01 00:00:00", "login", "S1"), ('A"3', "2024-06-15 11:00:00", "login", " S\n2\\"),
]


@pytest.fixture
def inputs(spark):
    return spark.createDataFrame(CALLS, CALLS_SCHEMA), spark.createDataFrame(LOG, ACTIVITY_SCHEMA)


def _pairs(table) -> list[tuple]:
    return sorted((r.call_id, r.agent_id, r.total_number_of_agents) for r in table.collect())


FOUND = [('C,"3"\n\\', 'A"3', 3), ("C1", "A1", 3), ("C1", "A2", 3), ("C2", "A2", 2)]


def test_runs_replace_each_other_and_a_failed_run_changes_nothing(spark, inputs):
    calls, log = inputs
    out = run_dir(spark, "test-job")
    assert current_output(spark, out) is None
    jobs.run_enrichment_job(calls, log, out)
    first = current_output(spark, out)
    counts = {r.stage: r.row_count for r in spark.read.parquet(f"{first}/stage_row_counts").collect()}
    assert counts == {
        "loaded_calls": 5, "clean_calls": 4, "activity_rows": 4, "sessions": 3, "validated_calls": 3, "enriched_rows": 4,
    }
    broken = log.withColumn("action_type", F.when(F.col("call_taker_id") == "A1", F.raise_error(F.lit("unreadable"))).otherwise("login"))
    with pytest.raises(Exception, match="unreadable"):
        jobs.run_enrichment_job(calls, broken, out)
    assert current_output(spark, out) == first and _pairs(spark.read.parquet(f"{first}/enriched")) == FOUND

    jobs.run_enrichment_job(calls.where("call_id = 'C1'"), log, out)
    second = current_output(spark, out)
    assert _pairs(spark.read.parquet(f"{second}/enriched")) == FOUND[1:3]
    jobs.run_enrichment_job(calls, log, out)
    # However many runs there were, there are two folders and the name of the current one.
    names = {n for n in os.listdir(out.replace("file:", "")) if not n.startswith(".")}
    assert current_output(spark, out) == first and names == {"current", "version-a", "version-b"}


def test_an_unfinished_write_is_never_current(spark):
    out = run_dir(spark, "test-output")

    def write(folder):
        spark.range(3).write.mode("overwrite").parquet(f"{folder}/numbers")
        if os.path.basename(folder) == "version-b":
            raise RuntimeError("stopped")

    first = replace_output(spark, out, write)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="stopped"):
            replace_output(spark, out, write)
        assert current_output(spark, out) == first


def test_enrichment_from_files_to_files(spark, inputs):
    folder = run_dir(spark, "test-files")
    for table, name in zip(inputs, ("calls", "log")):
        csv_io.write_csv(table, f"{folder}/{name}")
    for _ in range(2):
        table = jobs.run_csv_enrichment_job(spark, f"{folder}/calls", f"{folder}/log", f"{folder}/out")
        assert _pairs(table) == FOUND
    row = table.where("call_id = 'C2'").first()
    assert row.latitude == 0.1 + 0.2 and row.pick_up_timestamp_unix == NOON + 7_200
    assert {r.call_end_timestamp for r in table.where("agent_id = 'A\"3'").collect()} == {"broken\r\ntime"}
    summary = spark.read.parquet(f"{current_output(spark, f'{folder}/out')}/assignment_summary").first()
    assert (summary.total_calls, summary.unassigned_calls) == (4, 0)


def test_enriched_files_are_compressed(spark, inputs):
    out = run_dir(spark, "test-compressed")
    jobs.run_enrichment_job(*inputs, out, csv=True)
    files = os.listdir(f"{current_output(spark, out)}/enriched".replace("file:", ""))
    rows = [n for n in files if n.startswith("part-")]
    assert rows and all(n.endswith(".csv.gz") for n in rows)


def test_insights_read_what_the_enrichment_job_wrote(spark, data_root, monkeypatch):
    tables = f"{data_root}/sf0.001"
    jobs.enrichment_job(spark, tables)
    monkeypatch.setattr(jobs, "enrichment_job", None)  # it must not run again
    card = jobs.insights_job(spark, tables)
    out = current_output(spark, jobs.output_dir(spark, "insights_job", tables))
    assert card.count() > 0 and spark.read.parquet(f"{out}/hourly_load").count() > 0


ODD_TEXTS = ["a\nb", "a\r\nb", "\r", "\n", '"', '""', 'a"b', "\\", 'a\\"b,c', "\\n", ",", " x ", "é 漢 😀", "#x", "NULL", "\t", "x\\", '"q"']


def test_csv_keeps_every_text(spark):
    rows = [(k, t, t[::-1]) for k, t in enumerate(ODD_TEXTS)] + [(90, None, ""), (91, "", "x")]
    table = spark.createDataFrame(rows, "k int, t string, u string").repartition(3)
    folder = run_dir(spark, "test-odd-texts")
    csv_io.write_csv(table, folder)
    want = sorted((k, t or None, u or None) for k, t, u in rows)
    for back in (csv_io.read_csv(spark, folder, table.schema), csv_io.read_inferred_csv(spark, folder)):
        assert sorted(tuple(r) for r in back.collect()) == want


def test_long_sessions_are_listed_once(spark):
    log = "agent_id string, station_id string, login_time timestamp_ntz, logout_time timestamp_ntz"
    day = "timestamp_ntz '2024-06-15 10:00:00'"
    sessions = spark.sql(f"""
        select * from values ('open', 'S', timestamp_ntz '1900-01-01 00:00:00', null),
          ('long', 'S', timestamp_ntz '1900-01-01 00:00:00', {day} + interval 1 hour),
          ('over', 'S', timestamp_ntz '1900-01-01 00:00:00', {day}), ('short', 'S', {day}, {day} + interval 1 hour)
        as t(agent_id, station_id, login_time, logout_time)""").to(spark.createDataFrame([], log).schema)
    calls = spark.sql(f"select 'S' as call_taker_station_id, {day} as pickup_timestamp, 7 as k union all select null, {day}, 8")
    found = intervals.attribute_calls(calls, sessions)
    assert {(r.k, r.agent_id) for r in found.collect()} == {(7, "open"), (7, "long"), (7, "short"), (8, None)}
    latest = intervals.attribute_calls(calls, sessions, on_overlap="latest")
    assert {(r.k, r.agent_id) for r in latest.collect()} == {(7, "short"), (8, None)}
