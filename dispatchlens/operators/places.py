"""Where calls come from: one place for each call, hot spots, and counts fit for publication.

Cells are squares with a side of a power of two degrees. Their southern and western edge belong
to the cell, so every place lies in exactly one cell of each size. Calls are counted per cell
before anything else, so a place with a third of all calls costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.numeric import safe_div
from dispatchlens.functions.time import epoch_to_wall_clock
from dispatchlens.operators.storage import cut_lineage

# One-sided 99.5 % point of the normal distribution.
HOT_Z_SCORE = 2.576


def valid_place(latitude: Column | str = "latitude", longitude: Column | str = "longitude") -> Column:
    """True for coordinates on the globe; 0/0 stands for an unknown place. Never NULL."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (latitude, longitude))
    inside = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    return F.coalesce(inside, F.lit(False))


def located_calls(calls: DataFrame) -> DataFrame:
    """``call_id``, ``ring_timestamp``, ``latitude``, ``longitude`` of each call with a known place.

    Rows with the same id are one call: of those with a ring and a valid place, the smallest
    (ring, latitude, longitude) counts, so resent rows change nothing. A row without an id is a
    call of its own.
    """
    spot = ("ring_timestamp", "latitude", "longitude")
    rows = (
        calls.where(valid_place())
        .select("call_id", epoch_to_wall_clock("ring_timestamp_unix").alias("ring_timestamp"), "latitude", "longitude")
        .where(F.col("ring_timestamp").isNotNull())
    )
    known = rows.where(F.col("call_id").isNotNull()).groupBy("call_id").agg(F.min(F.struct(*spot)).alias("spot"))
    return known.select("call_id", "spot.*").unionByName(rows.where(F.col("call_id").isNull()))


def _cell(degrees: str, cells_per_degree: int) -> Column:
    return F.floor(F.col(degrees) * F.lit(float(cells_per_degree)))


def call_hot_spots(located: DataFrame, cells_per_degree: int = 128, min_z_score: float = HOT_Z_SCORE) -> DataFrame:
    """Per cell with calls, how far the calls in and around it exceed what chance would give.

    The score is the Getis-Ord Gi* statistic: the calls of a cell and its eight neighbours against
    the mean over all cells with calls, in standard deviations. It is NULL where it isn't defined:
    for a single cell, for equal counts everywhere, and where all cells are neighbours. Every cell
    hands its count to its neighbours, so they meet by an aggregate instead of a join of ranges.
    """
    cells = cut_lineage(
        located.groupBy(_cell("latitude", cells_per_degree).alias("row"), _cell("longitude", cells_per_degree).alias("col"))
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    steps = F.array(*[F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r in (-1, 0, 1) for c in (-1, 0, 1)])
    around = (
        cells.select("row", "col", "calls", F.explode(steps).alias("step"))
        .groupBy((F.col("row") + F.col("step.r")).alias("row"), (F.col("col") + F.col("step.c")).alias("col"))
        .agg(
            F.max(F.when((F.col("step.r") == 0) & (F.col("step.c") == 0), F.col("calls"))).alias("calls"),
            F.count(F.lit(1)).alias("w"),
            F.sum("calls").alias("y"),
        )
        .where(F.col("calls").isNotNull())
    )
    overall = cells.agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg("calls").alias("m"), F.stddev_pop("calls").alias("s")
    )
    n, m, s, w = (F.col(c) for c in ("n", "m", "s", "w"))
    z_score = safe_div(F.col("y") - m * w, s * F.sqrt(safe_div(n * w - w * w, n - 1)))
    return (
        around.crossJoin(F.broadcast(overall))  # a single row
        .withColumn("z_score", z_score)
        .select(
            (F.col("row") / F.lit(float(cells_per_degree))).alias("south"),
            (F.col("col") / F.lit(float(cells_per_degree))).alias("west"),
            "calls",
            "z_score",
            F.coalesce(F.col("z_score") >= min_z_score, F.lit(False)).alias("is_hot"),
        )
    )


def public_call_release(located: DataFrame, min_calls: int = 10, finest: int = 10) -> DataFrame:
    """Calls per day and cell, each cell just large enough to hold at least ``min_calls`` of them.

    Cells grow from ``2 ** -finest`` degrees to one degree. A cell that holds enough calls not yet
    published is published with exactly these; the others go on to the next size, and what is left
    after the largest is withheld. Calls without an id are left out, as resent rows among them
    can't be told from further calls.

    Calls are first counted in the finest cells, at most ``4 ** finest`` for a day and square degree.
    All sizes of cells of such a square lie within it, so one shuffle serves them all.
    """
    day_and_square = ["ring_date", "row0", "col0"]
    cells = (
        located.where(F.col("call_id").isNotNull())
        .groupBy(
            F.to_date("ring_timestamp").alias("ring_date"),
            _cell("latitude", 2**finest).alias("row"),
            _cell("longitude", 2**finest).alias("col"),
        )
        .agg(F.count(F.lit(1)).alias("calls"))
        .withColumns({"row0": F.shiftright("row", finest), "col0": F.shiftright("col", finest)})
        .repartition(*day_and_square)
        .withColumn("size", F.lit(None).cast("int"))
    )
    for size in range(finest + 1):
        own_cell = Window.partitionBy(*day_and_square, F.shiftright("row", size), F.shiftright("col", size))
        waiting = F.sum(F.when(F.col("size").isNull(), F.col("calls"))).over(own_cell)
        cells = cells.withColumn("waiting", waiting).withColumn(
            "size", F.when(F.col("size").isNull() & (F.col("waiting") >= min_calls), F.lit(size)).otherwise(F.col("size"))
        )
    side = F.pow(F.lit(2.0), F.col("size") - F.lit(finest))
    return (
        cells.where(F.col("size").isNotNull())
        .groupBy(
            "ring_date",
            side.alias("side_degrees"),
            (F.expr("shiftright(row, size)") * side).alias("south"),
            (F.expr("shiftright(col, size)") * side).alias("west"),
        )
        .agg(F.sum("calls").alias("calls"))
    )
