"""Readers for the contact centre's raw tables.

Each reader applies the table's fixed schema by name, so a file with extra columns or a
narrower numeric type still yields the documented columns and types. Reading is lazy:
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CALLS_SCHEMA = StructType(
    [
        StructField("call_id", StringType()),
        StructField("ring_timestamp_unix", DoubleType()),
        StructField("pick_up_timestamp_unix", DoubleType()),
        StructField("call_end_timestamp", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("call_taker_station_id", StringType()),
    ]
)

ACTIVITY_SCHEMA = StructType(
    [
        StructField("call_taker_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("action_type", StringType()),
        StructField("call_taker_station_id", StringType()),
    ]
)

LANDING_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

CALL_COLUMNS = [f.name for f in CALLS_SCHEMA.fields]
ACTIVITY_COLUMNS = [f.name for f in ACTIVITY_SCHEMA.fields]


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the schema's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return conform(spark.read.parquet(path), schema)


def read_call_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw call rows, one per exported call version."""
    return read_table(spark, table_path(tables_dir, "call_records"), CALLS_SCHEMA)


def read_agent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw login/logout log of the call-takers."""
    return read_table(spark, table_path(tables_dir, "agent_activity"), ACTIVITY_SCHEMA)


def read_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of the CSV files dropped late into the landing area."""
    return read_table(spark, table_path(tables_dir, "landing_lines"), LANDING_SCHEMA)


def read_late_activity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of log files that offline stations sent days later."""
    return read_table(spark, table_path(tables_dir, "late_activity_lines"), LANDING_SCHEMA)
