"""Turns of conversations in their order, as short rows without their texts.

Whatever runs over a conversation in order is computed for ranges of ``RANGE`` turn numbers, each
on its own, and every range starts with what the ranges before it add up to. So a conversation
with a third of all rows is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = 4096
OPENING = 40
#: Characters that aren't white space of ASCII.
WORD = r"[^\x20\x09-\x0D]+"


def running(
    rows: DataFrame, key: str, position: Column, order: list[Column], values: dict[str, Column], total=F.sum
) -> DataFrame:
    """Add running totals of ``values``, the row itself included, within ``key`` in ``order``.

    ``position`` never falls in that order; NULL comes first. ``total`` is ``sum`` or ``bit_xor``.
    """
    dealt = rows.withColumn("__range", F.coalesce(F.floor(position / RANGE).cast("long"), F.lit(-(1 << 62)))).repartition(key, "__range")
    inside = Window.partitionBy(key, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        dealt.groupBy(key, "__range").agg(*[total(v).alias(n) for n, v in values.items()])
        .select(F.col(key).alias("__key"), F.col("__range").alias("__at"), *[total(n).over(before).alias(f"__{n}") for n in values])
        .where(" or ".join(f"__{n} is not null" for n in values))  # few keys have more than one range
    )

    def both(name: str) -> Column:
        earlier = F.coalesce(f"__{name}", F.lit(0))
        return F.col(name).bitwiseXOR(earlier) if total is F.bit_xor else F.col(name) + earlier

    found = dealt.select("*", *[total(v).over(inside).alias(n) for n, v in values.items()])
    joined = found.join(carried, (F.col(key) == F.col("__key")) & (F.col("__range") == F.col("__at")), "left")
    return joined.select(*rows.columns, *[both(n).alias(n) for n in values])


def checksums(role: Column, text: Column) -> list[Column]:
    """Two checksums of a turn, ``code_a`` and ``code_b``: 128 bits in all."""
    return [F.xxhash64(role, text).alias("code_a"), F.xxhash64(text, F.lit(1), role).alias("code_b")]


def numbered_turns(conversations: DataFrame, missing: str, **extra: Column) -> DataFrame:
    """``conv_id``, ``turn``, the checksums, ``extra`` columns of ``role`` and ``text``, and
    ``number``: 1, 2, ... in each conversation by turn, NULL first.

    A NULL role or text is read as ``missing``. Rows of one turn are ordered by role, then by the
    first ``OPENING`` characters of the text, then by checksum, so equal rows stand together. Rows without a ``conv_id`` belong to no conversation.
    """
    filled = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit(missing)).alias(c) for c in ("role", "text")],
    )
    rows = filled.select(
        "conv_id", "turn", "role", F.left("text", F.lit(OPENING)).alias("opening"), *checksums(F.col("role"), F.col("text")), *[c.alias(n) for n, c in extra.items()]
    )
    order = [F.col("turn").asc_nulls_first(), *map(F.col, ("role", "opening", "code_a", "code_b"))]
    return running(rows, "conv_id", F.col("turn"), order, {"number": F.lit(1).cast("long")}).drop("role", "opening")
