"""Which forms the values of a table's columns take, so that new dirt is seen before a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def text_format(text: Column) -> Column:
    """``A`` for a run of A-Z, ``a`` for a run of a-z, ``9`` for each digit; all else stays."""
    for found, shown in (("[A-Z]+", "A"), ("[a-z]+", "a"), ("[0-9]", "9")):
        text = F.regexp_replace(text, found, shown)
    return text


def number_format(number: Column) -> Column:
    """Sign, a ``9`` for each digit before the decimal point, ``.9`` for a fraction.

    NaN and the infinities are named. Digits are those of plain notation, not of ``1.0E10``.
    """
    value = number.cast("double")
    size = F.abs(value)
    whole = F.when(size < 1e18, size.cast("bigint").cast("string")).otherwise(F.format_string("%.0f", size - size % 1))
    digits = F.repeat(F.lit("9"), F.length(whole))
    plain = F.concat(F.when(value < 0, "-").otherwise(""), digits, F.when(size % 1 != 0, ".9").otherwise(""))
    return F.when(F.isnan(value) | (size == float("inf")), value.cast("string")).when(value.isNotNull(), plain)


def format_profile(table: DataFrame, table_name: str) -> DataFrame:
    """One row per column and format: rows, different values and an example.

    NULL has the format ``(null)``, no values and no example. Equal values are counted together
    before formats are, so a value that fills a third of the rows is no burden on one task, and
    its format is found once.
    """
    cells, numbers = [], []
    for field in table.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, NumericType):
            value = F.when(value == 0, F.lit(0).cast(field.dataType)).otherwise(value)  # one zero, not 0.0 and -0.0
            numbers.append(field.name)
        cells.append(F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value")))
    values = table.select(F.inline(F.array(*cells))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    number = number_format(F.col("value").try_cast("double"))
    form = F.when(F.col("column_name").isin(numbers), number).otherwise(text_format(F.col("value")))
    return values.groupBy("column_name", F.coalesce(form, F.lit("(null)")).alias("format")).agg(
        F.sum("n").alias("value_count"), F.count("value").alias("distinct_values"), F.min("value").alias("example")
    ).select(F.lit(table_name).alias("table_name"), "column_name", "format", "value_count", "distinct_values", "example")
