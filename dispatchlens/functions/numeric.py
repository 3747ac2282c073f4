"""Arithmetic that yields NULL instead of failing, in ANSI mode or not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def has_fraction(c: Column) -> Column:
    """True for a non-NULL double that cannot be stored losslessly as bigint:
    a fraction, NaN, an infinity, or a value beyond the bigint range."""
    return c.isNotNull() & (
        F.isnan(c) | (c >= F.lit(9.223372036854775807e18)) | (c < F.lit(-9.223372036854775808e18)) | ((c % 1) != 0)
    )
