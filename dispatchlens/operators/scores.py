"""Per call-taker statistics and productivity scores.

Notation: n = calls handled (rows with a call id), H = total handle seconds,
w = mean wait seconds, Hh = H / 3600, wh = w / 3600.

* productivity index = (n / H) / (1 + w), min-max scaled over all agents;
* absolute productivity = (n / Hh) / (1 + wh);
* composite = w1 n / Hh + w2 / Hh + w3 / (1 + wh), weights 0.5, 0.3, 0.2 by default.

Divisions by zero or NULL give NULL; NULL scores rank last; ties share a rank with gaps.
Agents are ranked by score range: each range in a task of its own, after the agents of all
better ranges, which a small table of counts gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.numeric import safe_div
from dispatchlens.functions.time import seconds_between
from dispatchlens.operators.cleaning import with_pickup_buckets
from dispatchlens.operators.storage import cut_lineage

DEFAULT_WEIGHTS = (0.5, 0.3, 0.2)
#: Into how many ranges of nearly equal size agents are split to be ranked.
SCORE_RANGES = 64


def _stats(enriched: DataFrame, keys: list[str]) -> DataFrame:
    wait = seconds_between("ring_timestamp", "pickup_timestamp")
    return (
        enriched.where(F.col("agent_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count("call_id").cast("bigint").alias("total_calls"),
            F.sum("call_duration_seconds").cast("bigint").alias("total_handle_time"),
            safe_div(F.sum("call_duration_seconds"), F.count("call_duration_seconds")).alias("avg_handle_time"),
            safe_div(F.sum(wait), F.count(wait)).alias("avg_wait_time"),
        )
    )


def agent_stats(enriched: DataFrame) -> DataFrame:
    """Per agent: total_calls, total_handle_time, avg_handle_time, avg_wait_time."""
    return _stats(enriched, ["agent_id"])


def agent_daily_stats(enriched: DataFrame) -> DataFrame:
    """As :func:`agent_stats`, per agent and pickup date."""
    return _stats(with_pickup_buckets(enriched), ["agent_id", "pickup_date"])


def with_ranks(df: DataFrame, ranks: dict[str, str], ranges: int = SCORE_RANGES) -> DataFrame:
    """Add an int rank for each ``{score: rank}``: greatest first, NULL last, ties share a rank.

    Rows are split at approximate quantiles of the score. Equal scores share a range, so a rank
    is the row's rank within its range plus the rows of the ranges before. ``df`` is read several
    times and should be cheap to read. NaN counts as the greatest value.
    """
    scores = list(ranks)
    bounds = df.approxQuantile(scores, [i / ranges for i in range(1, ranges)], 0.5 / ranges)
    split = {}
    for i, (score, cuts) in enumerate(zip(scores, bounds)):
        above = [F.when(F.col(score) < cut, 1).otherwise(0) for cut in sorted(set(cuts))]
        split[f"__range{i}"] = F.when(F.col(score).isNull(), len(above) + 1).otherwise(sum(above, F.lit(0)))
    df = df.withColumns(split)
    sizes = (
        df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("score"), F.col(c).alias("range")) for i, c in enumerate(split)])))
        .groupBy("col.score", "col.range").count().collect()
    )
    for i, score in enumerate(scores):
        before, seen = F.lit(0), 0
        for row in sorted((r for r in sizes if r["score"] == i), key=lambda r: r["range"]):
            before = F.when(F.col(f"__range{i}") == row["range"], seen).otherwise(before)
            seen += row["count"]
        within = F.rank().over(Window.partitionBy(f"__range{i}").orderBy(F.col(score).desc_nulls_last()))
        df = df.withColumn(ranks[score], (within + before).cast("int"))
    return df.drop(*split)


def with_scores(stats: DataFrame, weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Add every score column and rank to :func:`agent_stats` output."""
    w1, w2, w3 = weights
    n, H, w = F.col("total_calls"), F.col("total_handle_time"), F.col("avg_wait_time")
    hh = safe_div(H, F.lit(3600))
    wh = safe_div(w, F.lit(3600))
    index = safe_div(safe_div(n, H), F.lit(1.0) + w)
    scored = stats.withColumns(
        {
            "productivity_index": index,
            "total_handle_time_hr": hh,
            "avg_wait_time_hr": wh,
        }
    ).withColumns(
        {
            "absolute_productivity": safe_div(safe_div(n, F.col("total_handle_time_hr")), F.lit(1.0) + F.col("avg_wait_time_hr")),
            "calls_per_hour": safe_div(n, F.col("total_handle_time_hr")),
            "inv_handle_time": safe_div(F.lit(1.0), F.col("total_handle_time_hr")),
            "inv_wait_time": safe_div(F.lit(1.0), F.lit(1.0) + F.col("avg_wait_time_hr")),
        }
    )
    scored = scored.withColumn(
        "composite_score",
        F.lit(w1) * F.col("calls_per_hour") + F.lit(w2) * F.col("inv_handle_time") + F.lit(w3) * F.col("inv_wait_time"),
    )
    # One row per agent, read again for the extremes, the score ranges and the result.
    scored = cut_lineage(scored)
    lo, hi = scored.agg(F.min("productivity_index"), F.max("productivity_index")).first()
    scaled = F.lit(None).cast("double")
    if lo != hi:
        scaled = safe_div(F.col("productivity_index") - F.lit(lo), F.lit(hi) - F.lit(lo))
    return with_ranks(scored.withColumn("productivity_index_norm", scaled), dict(SCORE_RANKS))


def productivity_normalized(stats: DataFrame) -> DataFrame:
    return with_scores(stats).select(
        "agent_id",
        "total_calls",
        "total_handle_time",
        "avg_wait_time",
        "productivity_index",
        "productivity_index_norm",
        "rank_nrpi",
    )


def absolute_productivity(stats: DataFrame) -> DataFrame:
    return with_scores(stats).select(
        "agent_id", "total_calls", "total_handle_time_hr", "avg_wait_time_hr", "absolute_productivity", "rank_aps"
    )


def composite_score(stats: DataFrame, weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> DataFrame:
    return with_scores(stats, weights).select(
        "agent_id", "calls_per_hour", "inv_handle_time", "inv_wait_time", "composite_score", "rank_composite"
    )


def agent_scorecard(stats: DataFrame, weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """One row per agent with base statistics, all three scores and their ranks."""
    return with_scores(stats, weights).select(
        "agent_id",
        "total_calls",
        "total_handle_time",
        "avg_handle_time",
        "avg_wait_time",
        "productivity_index_norm",
        "rank_nrpi",
        "absolute_productivity",
        "rank_aps",
        "composite_score",
        "rank_composite",
    )


SCORE_RANKS = [
    ("productivity_index_norm", "rank_nrpi"),
    ("absolute_productivity", "rank_aps"),
    ("composite_score", "rank_composite"),
]


def agent_leaderboard(scorecard: DataFrame, k: int = 50) -> DataFrame:
    """For each score, the best ``k`` agents by rank then agent id, with their position.

    ``orderBy(...).limit(k)`` plans as a take-ordered: each partition keeps its own best
    ``k`` and only those meet in one task, so the report costs O(k) per partition.
    """
    parts = []
    for score, rank in SCORE_RANKS:
        order = [F.col(rank).asc_nulls_last(), F.col("agent_id").asc_nulls_last()]
        top = scorecard.orderBy(*order).limit(k)
        parts.append(
            top.select(
                F.lit(score).alias("score_name"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                "agent_id",
                F.col(score).cast("double").alias("score_value"),
                F.col(rank).alias("score_rank"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def agents_by_score(scorecard: DataFrame, score: str, ascending: bool = True) -> DataFrame:
    """Every agent with ``score``, sorted by it (then by agent id as text), in the chosen
    direction -- the order of a horizontal bar chart. NULL scores come last."""
    value = F.col(score)
    order = value.asc_nulls_last() if ascending else value.desc_nulls_last()
    return scorecard.select(F.col("agent_id").cast("string").alias("agent_id"), value.alias(score)).orderBy(
        order, F.col("agent_id").asc_nulls_last()
    )
