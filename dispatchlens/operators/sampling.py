"""Random audit samples drawn per group without letting one group fill a task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIT_GROUP = ["call_taker_station_id", "pickup_date"]
AUDIT_COLUMNS = ["call_taker_station_id", "pickup_date", "call_id", "pickup_timestamp", "call_duration_seconds"]


def sample_per_group(
    clean: DataFrame,
    k: int = 5,
    seed: int = 20240601,
    salts: int = 16,
) -> DataFrame:
    """Up to ``k`` clean calls per (station, pickup date), uniformly at random without
    replacement; identical repeated rows are distinct rows. The draw is repeatable for a
    given ``seed`` and input, and the seed is recorded in the metadata of ``call_id``.

    Every row gets a key by hash of the seed, its values and its number among identical
    rows, so the draw depends neither on partitions nor on the order of the rows; the sample is
    the ``k`` rows with the smallest keys. To keep a large group from landing in one task, the rows are first cut
    into ``salts`` sub-groups by the key itself, each keeps its ``k`` smallest, and only
    those ``k * salts`` candidates per group meet in the final ranking.
    """
    copy = F.row_number().over(Window.partitionBy(*clean.columns).orderBy(F.lit(1)))
    keyed = clean.withColumn("__copy", copy).withColumn("pickup_date", F.to_date("pickup_timestamp"))
    keyed = keyed.withColumn("__r", F.xxhash64(F.lit(seed), *clean.columns, "__copy"))
    keyed = keyed.withColumn("__salt", F.pmod("__r", F.lit(salts)).cast("int"))
    w1 = Window.partitionBy(*AUDIT_GROUP, "__salt").orderBy("__r")
    cand = keyed.withColumn("__n", F.row_number().over(w1)).where(F.col("__n") <= k)
    w2 = Window.partitionBy(*AUDIT_GROUP).orderBy("__r")
    picked = cand.withColumn("__n", F.row_number().over(w2)).where(F.col("__n") <= k)
    return picked.select(
        "call_taker_station_id",
        "pickup_date",
        F.col("call_id").alias("call_id", metadata={"sample_seed": seed, "sample_size": k}),
        "pickup_timestamp",
        "call_duration_seconds",
    )
