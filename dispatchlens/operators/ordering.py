"""Order-dependent helpers that stay parallel when one key holds much of the data.

A plain ``lead`` or running sum over ``Window.partitionBy(key)`` sends every row of a key
to one task, and a global running sum sends the whole table to one task. Both helpers
here hash-partition the rows once by the key *and* a bucket of an integral position
column (usually epoch seconds), then stitch the buckets together through a small table
with one row per (key, bucket):

* :func:`lead_in_order` -- the next row's fields; the last row of a bucket takes the
  first row of the key's next non-empty bucket.
* :func:`running_aggregate` -- cumulative sum or max; each bucket adds a carry-in from
  all earlier buckets of the key.

The per-(key, bucket) tables are bounded by the number of buckets a key spans, not by
the number of rows. Every branch starts from the same ``repartition`` exchange, which
Spark computes once and reuses, and the small table is joined back on exactly the
partitioning columns, so the large side is shuffled only once. NULL keys are carried as
a (value, is-NULL) pair so that the joins are plain equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_NULL_BUCKET = -(2**62)


def _split(df: DataFrame, keys: Sequence[str], position: str, bucket_width: int) -> tuple[DataFrame, list[str], list[str]]:
    """Add non-NULL key columns and the bucket; hash-partition by them once."""
    cols: dict[str, Column] = {}
    key_cols: list[str] = []
    for i, k in enumerate(keys):
        cols[f"__k{i}"] = F.coalesce(F.col(k).cast("string"), F.lit(""))
        cols[f"__n{i}"] = F.col(k).isNull()
        key_cols += [f"__k{i}", f"__n{i}"]
    # NULL positions form their own bucket, ordered before every real one.
    cols[_BUCKET] = F.coalesce(F.floor(F.col(position) / F.lit(bucket_width)).cast("bigint"), F.lit(_NULL_BUCKET))
    part = [*key_cols, _BUCKET]
    return df.withColumns(cols).repartition(*part), key_cols, part


def _small_side(small: DataFrame, part: Sequence[str]) -> DataFrame:
    return small.select(*[F.col(c).alias(f"__r{c}") for c in part], *[c for c in small.columns if c not in part])


def _on(left: DataFrame, right: DataFrame, part: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in part:
        cond = cond & (left[c] == right[f"__r{c}"])
    return cond


def lead_in_order(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    bucket_width: int,
    order: Sequence[str],
    fields: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + f`` for each field: its value on the next row of the same ``keys``
    in ascending ``order`` (NULL on a key's last row).

    ``position`` is an integral column that is non-decreasing in ``order`` (NULL positions
    sort first and form their own bucket); rows are bucketed by ``position // bucket_width``.
    ``order`` must be a total order of ascending columns; NULL sorts first.
    """
    data, key_cols, part = _split(df, keys, position, bucket_width)
    w = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    row = F.struct(*[F.col(f).alias(f) for f in fields])
    windowed = data.withColumn("__nxt", F.lead(row).over(w))

    # First row of each (key, bucket), then the first row of the key's following bucket.
    # Struct ordering is field by field with NULL first, as in the window.
    firsts = data.groupBy(*part).agg(
        F.min(F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], row.alias("__row"))).alias("__first")
    )
    wk = Window.partitionBy(*key_cols).orderBy(F.col(_BUCKET).asc_nulls_first())
    following = _small_side(
        firsts.select(*part, F.lead(F.col("__first.__row")).over(wk).alias("__follow")), part
    )
    j = windowed.join(following, _on(windowed, following, part), "left")
    nxt = F.coalesce(F.col("__nxt"), F.col("__follow"))
    return j.select(*[windowed[c] for c in df.columns], *[nxt[f].alias(prefix + f) for f in fields])


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    bucket_width: int,
    order: Sequence[str],
    value: str,
    out: str,
    how: str = "sum",
    include_current: bool = True,
) -> DataFrame:
    """Add ``out``: the cumulative ``how`` (``'sum'`` or ``'max'``) of ``value`` over rows
    of the same ``keys`` up to this row (or up to the row before, if not
    ``include_current``) in ascending ``order``. ``position`` must be a non-NULL integral
    column non-decreasing in ``order``. An empty prefix gives 0 for sums and NULL for max.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    data, key_cols, part = _split(df, keys, position, bucket_width)

    totals = data.groupBy(*part).agg(agg(value).alias("__total"))
    wk = Window.partitionBy(*key_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = _small_side(totals.select(*part, agg("__total").over(wk).alias("__carry")), part)

    end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    windowed = data.withColumn("__within", agg(value).over(w))
    j = windowed.join(carry, _on(windowed, carry, part), "left")
    if how == "sum":
        total = F.coalesce(F.col("__within"), F.lit(0)) + F.coalesce(F.col("__carry"), F.lit(0))
    else:
        total = F.greatest(F.col("__within"), F.col("__carry"))
    return j.select(*[windowed[c] for c in df.columns], total.alias(out))
