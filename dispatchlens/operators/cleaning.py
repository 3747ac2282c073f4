"""Cleaning of raw call rows.

The steps, in the order :func:`clean_calls` applies them:

1. :func:`narrow_integral_columns` -- epoch columns without fractions become bigint.
2. :func:`with_wall_clock_times` -- repair millisecond epochs, derive the wall-clock ring
   and pickup times (5 hours behind the epoch clock) and the handle time.
3. :func:`drop_incomplete_calls` -- drop calls lacking pickup, end or station.

Every step keeps repeated rows and works row by row, so it parallelises with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from dispatchlens.functions.numeric import has_fraction
from dispatchlens.functions.time import (
    EPOCH_OFFSET_SECONDS,
    MILLIS_THRESHOLD,
    epoch_to_seconds,
    epoch_to_wall_clock,
    seconds_between,
    strict_timestamp,
)
from dispatchlens.sources.tables import CALL_COLUMNS

EPOCH_COLUMNS = ("ring_timestamp_unix", "pick_up_timestamp_unix")


def integral_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Names of the float/double ``columns`` of ``df`` in which every non-NULL value is a
    whole number within the bigint range (an all-NULL column qualifies).

    This is the one eager step of cleaning: the output schema depends on the data. It runs
    a single aggregate over the listed columns only, which Parquet prunes to those columns.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    candidates = [c for c in columns if c in types and isinstance(types[c], (DoubleType, FloatType))]
    if not candidates:
        return []
    row = df.agg(*[F.count_if(has_fraction(F.col(c).cast("double"))).alias(c) for c in candidates]).first()
    return [c for c in candidates if row[c] == 0]


def narrow_integral_columns(df: DataFrame, columns: Sequence[str] = EPOCH_COLUMNS) -> DataFrame:
    """Cast each listed float/double column to bigint when no value would lose precision.

    The decision is per column over the whole table. Absent and non-float columns are
    left alone, as are columns holding a fraction, NaN or an out-of-range value.
    """
    narrow = integral_columns(df, columns)
    if not narrow:
        return df
    return df.withColumns({c: F.col(c).cast("bigint") for c in narrow})


def normalize_epoch_units(calls: DataFrame, threshold: float = MILLIS_THRESHOLD) -> DataFrame:
    """``call_id``, ``ring_seconds``, ``pickup_seconds``: epochs in seconds, fractions kept."""
    return calls.select(
        "call_id",
        epoch_to_seconds("ring_timestamp_unix", threshold).alias("ring_seconds"),
        epoch_to_seconds("pick_up_timestamp_unix", threshold).alias("pickup_seconds"),
    )


def with_wall_clock_times(
    calls: DataFrame,
    offset_seconds: int = EPOCH_OFFSET_SECONDS,
    threshold: float = MILLIS_THRESHOLD,
) -> DataFrame:
    """Add ``ring_timestamp``, ``pickup_timestamp`` (wall clock, whole seconds) and
    ``call_duration_seconds`` (canonical end text minus pickup; negative kept, NULL when
    the end text is not exactly ``yyyy-MM-dd HH:mm:ss``)."""
    ring = epoch_to_wall_clock("ring_timestamp_unix", offset_seconds, threshold)
    pickup = epoch_to_wall_clock("pick_up_timestamp_unix", offset_seconds, threshold)
    return calls.withColumns(
        {
            "ring_timestamp": ring,
            "pickup_timestamp": pickup,
            "call_duration_seconds": seconds_between(pickup, strict_timestamp("call_end_timestamp")),
        }
    )


def incomplete_call(c_pickup: str = "pick_up_timestamp_unix") -> F.Column:
    return (
        F.col(c_pickup).isNull() | F.col("call_end_timestamp").isNull() | F.col("call_taker_station_id").isNull()
    )


def drop_incomplete_calls(calls: DataFrame) -> DataFrame:
    """Keep calls with a pickup epoch, an end text and a station (any may be malformed);
    a missing ring time or call id does not drop a call."""
    return calls.where(~incomplete_call())


def clean_calls(
    calls: DataFrame,
    offset_seconds: int = EPOCH_OFFSET_SECONDS,
    threshold: float = MILLIS_THRESHOLD,
    narrow: bool = True,
) -> DataFrame:
    """Raw calls to clean calls: the seven raw columns (epochs narrowed to bigint where
    lossless, decided over the whole input) plus ``ring_timestamp``,
    ``pickup_timestamp`` and ``call_duration_seconds``, incomplete calls dropped."""
    raw = calls.select(*CALL_COLUMNS)
    if narrow:
        raw = narrow_integral_columns(raw, EPOCH_COLUMNS)
    return drop_incomplete_calls(with_wall_clock_times(raw, offset_seconds, threshold))


def epoch_to_local_time(
    calls: DataFrame,
    offset_seconds: int = EPOCH_OFFSET_SECONDS,
    threshold: float = MILLIS_THRESHOLD,
) -> DataFrame:
    """``call_id``, ``ring_timestamp``, ``pickup_timestamp`` for every raw call."""
    return calls.select(
        "call_id",
        epoch_to_wall_clock("ring_timestamp_unix", offset_seconds, threshold).alias("ring_timestamp"),
        epoch_to_wall_clock("pick_up_timestamp_unix", offset_seconds, threshold).alias("pickup_timestamp"),
    )


def with_wait_time(clean: DataFrame) -> DataFrame:
    """Add ``wait_time_seconds`` = pickup minus ring (NULL when ring is NULL)."""
    return clean.withColumn("wait_time_seconds", seconds_between("ring_timestamp", "pickup_timestamp"))


def call_durations(clean: DataFrame) -> DataFrame:
    return with_wait_time(clean).select(
        "call_id", "call_taker_station_id", "pickup_timestamp", "call_duration_seconds", "wait_time_seconds"
    )


def with_pickup_buckets(df: DataFrame) -> DataFrame:
    """Add ``pickup_date`` and ``pickup_hour`` of the wall-clock pickup."""
    return df.withColumns(
        {
            "pickup_date": F.to_date("pickup_timestamp"),
            "pickup_hour": F.hour("pickup_timestamp"),
        }
    )


def pickup_buckets(clean: DataFrame) -> DataFrame:
    return with_pickup_buckets(clean).select("call_id", "pickup_timestamp", "pickup_date", "pickup_hour")


def duplicate_call_ids(calls: DataFrame) -> DataFrame:
    """Call ids on two or more rows, with their row and distinct-version counts.

    Two aggregations, both with map-side combine: first per (id, version), then per id.
    A NULL inside a version compares equal to NULL because grouping does.
    """
    versions = (
        calls.where(F.col("call_id").isNotNull())
        .groupBy(*CALL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("call_id")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("version_count"))
        .where(F.col("row_count") >= 2)
        .select(
            "call_id",
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("version_count").cast("bigint").alias("version_count"),
            (F.col("version_count") == 1).alias("exact_repeats_only"),
        )
    )
