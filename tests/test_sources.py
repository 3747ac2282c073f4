"""CSV readers and writers: fixed schemas by position, bad cells NULL, exact round trips."""

from __future__ import annotations

import datetime as dt
import os

from dispatchlens.operators import scores
from dispatchlens.operators.storage import run_dir
from dispatchlens.sources import csv as csv_io


def _write_text(spark, folder: str, lines: list[str]) -> None:
    spark.createDataFrame([(ln,) for ln in lines], "value string").coalesce(1).write.mode("overwrite").text(folder)


def test_fixed_schema_csv_readers(spark):
    folder = run_dir(spark, "test-csv-calls")
    # Made-up call rows: a good one, one with a bad number and a missing trailing field.
    _write_text(spark, folder, [
        "call_id,ring_timestamp_unix,pick_up_timestamp_unix,call_end_timestamp,latitude,longitude,call_taker_station_id",
        "C1,1718431200,1718431210,2024-06-15 01:02:10,38.5,-90.1,STATION_01",
        "C2,oops,1718431210,2024-06-15 01:02:10,38.5,-90.1,STATION_01",
        "C3,1718431200,1718431210,2024-06-15 01:02:10,38.5",
    ])
    rows = {r.call_id: r for r in csv_io.read_calls_csv(spark, folder).collect()}
    assert rows["C1"].ring_timestamp_unix == 1718431200.0 and rows["C1"].call_taker_station_id == "STATION_01"
    assert rows["C2"].ring_timestamp_unix is None
    assert rows["C3"].longitude is None and rows["C3"].call_taker_station_id is None

    log = run_dir(spark, "test-csv-log")
    _write_text(spark, log, [
        "call_taker_id,timestamp,action_type,call_taker_station_id",
        "A1,2024-06-15 00:00:00,login,S1",
        "A1,2024-06-15T06:00:00,logout,S1",
    ])
    got = sorted(csv_io.read_activity_csv(spark, log).collect(), key=lambda r: r.action_type)
    assert got[0].timestamp_parsed == dt.datetime(2024, 6, 15) and got[1].timestamp_parsed is None


def test_csv_round_trip_and_inference(spark):
    df = spark.createDataFrame(
        [("x", 1.0000000000000002, 3, dt.datetime(2024, 6, 1, 1, 2, 3), "  padded  ", 2**40),
         (None, None, None, None, None, None)],
        "a string, b double, c int, d timestamp_ntz, e string, f bigint",
    )
    folder = run_dir(spark, "test-csv-roundtrip")
    csv_io.write_csv(df, folder)
    back = csv_io.read_csv(spark, folder, df.schema).collect()
    assert sorted(map(str, back)) == sorted(map(str, df.collect()))
    inferred = csv_io.read_inferred_csv(spark, folder)
    assert dict(inferred.dtypes) == {"a": "string", "b": "double", "c": "int", "d": "timestamp_ntz",
                                     "e": "string", "f": "bigint"}
    assert any(f.endswith(".csv") for f in os.listdir(folder.replace("file:", "")))


def test_agents_by_score_order(spark):
    card = spark.createDataFrame([("B", 2.0), ("A", 2.0), ("C", None), ("D", 1.0)], "agent_id string, s double")
    assert [r.agent_id for r in scores.agents_by_score(card, "s").collect()] == ["D", "A", "B", "C"]
    assert [r.agent_id for r in scores.agents_by_score(card, "s", ascending=False).collect()] == ["A", "B", "D", "C"]


def test_inferred_type_fits_every_cell(spark):
    rows = [("1", "3000000000", "99999999999999999999", "", "2024-01-01 00:00:00", "1"), ("-2", "1", "1", None, "", "2024-01-01 00:00:00")]
    table = csv_io.infer_types(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string"))
    assert [kind for _, kind in table.dtypes] == ["int", "bigint", "double", "string", "timestamp_ntz", "string"]
    assert table.first().c == 1e20
