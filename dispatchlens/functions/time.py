"""Column expressions for the clocks found in contact-centre data.

Every timestamp here is a wall-clock ``timestamp_ntz``: the arithmetic is done on the NTZ
epoch literal with ``timestampadd``/``timestampdiff``, so results never depend on the
session time zone or on daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical text form of a wall-clock time in the raw tables.
CANONICAL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CANONICAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Epochs strictly above this are milliseconds, at or below it seconds.
MILLIS_THRESHOLD = 1e10
# The epoch clock runs this many seconds ahead of the wall clock (5 hours).
EPOCH_OFFSET_SECONDS = 18_000
# The type holds microseconds in 64 bits; one day is left for offsets.
_MAX_ABS_SECONDS = 2**63 // 1_000_000 - 86_400


def ntz_epoch() -> Column:
    """1970-01-01 00:00:00 as a wall-clock literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(text: Column | str) -> Column:
    """Parse text that is exactly ``yyyy-MM-dd HH:mm:ss`` (a valid date and time) to
    ``timestamp_ntz``; anything else, including padded or ISO text, gives NULL."""
    t = _col(text)
    return F.when(t.rlike(CANONICAL_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def epoch_to_seconds(epoch: Column | str, threshold: float = MILLIS_THRESHOLD) -> Column:
    """Repair mixed units: a value strictly above ``threshold`` is milliseconds."""
    e = _col(epoch).cast("double")
    return F.when(e > threshold, e / 1000.0).otherwise(e)


def seconds_to_wall_clock(seconds: Column | str, offset_seconds: int = EPOCH_OFFSET_SECONDS) -> Column:
    """Whole seconds since 1970 (truncated toward zero) moved back by ``offset_seconds``,
    as a wall-clock ``timestamp_ntz``. NaN, infinite values and times beyond the type's range give NULL."""
    s = _col(seconds)
    whole = F.when(F.abs(s) < _MAX_ABS_SECONDS, s.try_cast("bigint"))
    return F.timestamp_add("SECOND", whole - F.lit(offset_seconds), ntz_epoch())


def epoch_to_wall_clock(
    epoch: Column | str,
    offset_seconds: int = EPOCH_OFFSET_SECONDS,
    threshold: float = MILLIS_THRESHOLD,
) -> Column:
    """Epoch in seconds or milliseconds to the wall-clock time it denotes."""
    return seconds_to_wall_clock(epoch_to_seconds(epoch, threshold), offset_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def epoch_seconds_of(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a wall-clock timestamp, as bigint."""
    return F.timestamp_diff("SECOND", ntz_epoch(), _col(ts))


def time_bucket(ts: Column | str, width_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts`` (bigint; NULL for NULL)."""
    return F.floor(epoch_seconds_of(ts) / F.lit(width_seconds)).cast("bigint")


def bucket_start(bucket: Column | str, width_seconds: int) -> Column:
    """Wall-clock start of a bucket produced by :func:`time_bucket`."""
    return F.timestamp_add("SECOND", _col(bucket) * F.lit(width_seconds), ntz_epoch())


def add_seconds(ts: Column | str, seconds: int | Column) -> Column:
    q = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", q, _col(ts))


def date_start(day: Column | str) -> Column:
    """Midnight of a date as a wall-clock timestamp."""
    return F.timestamp_add("DAY", F.datediff(_col(day), F.lit("1970-01-01").cast("date")), ntz_epoch())


def format_wall_clock(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a wall-clock timestamp."""
    return F.date_format(_col(ts), CANONICAL_TIME_FORMAT)
