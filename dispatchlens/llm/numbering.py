"""Gapless numbers for the rows of each key, without gathering a key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add the bigint column ``name``: 0, 1, 2, ... within each value of ``key``.

    Rows of a key are dealt over as many parts as there are shuffle partitions; each part is
    numbered on its own and starts where the parts before it end. A key with a third of all
    rows is thus spread over the cluster. The order takes in every column, so a task that
    runs again numbers its rows as before. Read ``df`` from a written table or checkpoint:
    it is used twice.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int"))
    before = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(key, "__part").agg(F.count(F.lit(1)).alias("__n"))
        .select(key, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    )
    within = F.row_number().over(Window.partitionBy(key, "__part").orderBy(*df.columns)) - 1
    return (
        dealt.withColumn("__row", within)
        .join(starts, [key, "__part"])
        .select(*df.columns, (F.col("__start") + F.col("__row")).cast("long").alias(name))
    )
