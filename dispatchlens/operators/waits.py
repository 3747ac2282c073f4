"""How long callers wait at each station: percentiles of any period, and lasting changes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.numeric import safe_div
from dispatchlens.operators.cleaning import with_pickup_buckets, with_wait_time

# Size of a summary: ranks are off by about 0.3 % of the calls, and exact for up to about 1,000.
SUMMARY_SIZE = 1_000
WAIT_PERCENTILES = {"p50_wait": 0.5, "p90_wait": 0.9}


def _station_waits(clean: DataFrame) -> DataFrame:
    return (
        with_pickup_buckets(with_wait_time(clean))
        .where(F.col("wait_time_seconds").isNotNull())
        .select("call_taker_station_id", "pickup_date", F.col("wait_time_seconds").alias("wait"))
    )


def daily_wait_summaries(clean: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """One row per station and pickup date: ``calls`` and ``summary``, a KLL sketch of their waits.

    A sketch has a bounded size however many calls it covers, and sketches of several days merge
    into that of the whole period. Calls without a ring time have no wait and don't count.
    """
    return _station_waits(clean).groupBy("call_taker_station_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("calls"), F.kll_sketch_agg_bigint("wait", size).alias("summary")
    )


def _percentiles(percentiles: Mapping[str, float]) -> list[F.Column]:
    return [F.kll_sketch_get_quantile_bigint("summary", F.lit(q)).alias(name) for name, q in percentiles.items()]


def rolling_wait_percentiles(
    summaries: DataFrame, days: int = 7, percentiles: Mapping[str, float] = WAIT_PERCENTILES
) -> DataFrame:
    """Per station and date with calls, wait percentiles of the ``days`` dates that end with it."""
    recent = (
        Window.partitionBy("call_taker_station_id")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return summaries.select(
        "call_taker_station_id",
        "pickup_date",
        F.sum("calls").over(recent).alias("calls"),
        F.kll_merge_agg_bigint("summary").over(recent).alias("summary"),
    ).select("call_taker_station_id", "pickup_date", "calls", *_percentiles(percentiles))


def period_wait_percentiles(
    summaries: DataFrame, first: str, last: str, percentiles: Mapping[str, float] = WAIT_PERCENTILES
) -> DataFrame:
    """Per station, wait percentiles from date ``first`` to date ``last``, both included."""
    return (
        summaries.where(F.col("pickup_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        .groupBy("call_taker_station_id")
        .agg(F.sum("calls").alias("calls"), F.kll_merge_agg_bigint("summary").alias("summary"))
        .select("call_taker_station_id", "calls", *_percentiles(percentiles))
    )


def wait_change_dates(clean: DataFrame, max_p_value: float = 0.01) -> DataFrame:
    """Per station, the date that best splits its daily median waits into a before and an after.

    This is Pettitt's test: for every date, count the pairs of an earlier and a later day on which
    waits rose, less those on which they fell; the largest absolute count marks the split (the
    earliest, if several reach it). ``changed`` says whether it is more than chance. The count
    changes from one date to the next by how many days have a longer wait than that date's, less
    how many have a shorter one, so two ranks and a running sum replace the comparison of all pairs.

    Stations with calls on fewer than two dates are left out. Medians are the lower middle value.
    """
    daily = _station_waits(clean).groupBy("call_taker_station_id", "pickup_date").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").alias("median")
    )
    station = Window.partitionBy("call_taker_station_id")
    by_date = station.orderBy("pickup_date")
    so_far = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    longer_less_shorter = F.rank().over(station.orderBy(F.desc("median"))) - F.rank().over(station.orderBy("median"))
    splits = (
        daily.withColumn("step", longer_less_shorter.cast("bigint"))
        .select(
            "call_taker_station_id",
            F.count(F.lit(1)).over(station).alias("days"),
            F.row_number().over(by_date).alias("t"),
            F.lead("pickup_date").over(by_date).alias("change_date"),
            F.abs(F.sum("step").over(so_far)).alias("k"),
            F.sum("median").over(so_far).alias("sum_before"),
            F.sum("median").over(station).alias("sum_all"),
        )
        .where(F.col("change_date").isNotNull())
    )
    best = splits.groupBy("call_taker_station_id", "days").agg(
        F.max_by(F.struct("t", "change_date", "k", "sum_before", "sum_all"), F.struct("k", -F.col("t"))).alias("s")
    )
    days = F.col("days").cast("double")
    p_value = F.least(F.lit(1.0), 2 * F.exp(-6 * F.col("s.k") * F.col("s.k") / (days * days * days + days * days)))
    return best.select(
        "call_taker_station_id",
        "days",
        "s.change_date",
        safe_div(F.col("s.sum_before"), F.col("s.t")).alias("wait_before"),
        safe_div(F.col("s.sum_all") - F.col("s.sum_before"), F.col("days") - F.col("s.t")).alias("wait_after"),
        p_value.alias("p_value"),
        (p_value < max_p_value).alias("changed"),
    )
