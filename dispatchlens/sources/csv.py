"""CSV files in and out: fixed-schema readers, the headered sink, and type inference.

Wall-clock times are written and read as ``yyyy-MM-dd HH:mm:ss`` and NULL is an empty
cell; an empty text is NULL, too. All other text comes back unchanged: quotes are doubled, a
backslash is a character like any other, and a quoted cell may hold line breaks. Doubles are
written in their shortest round-trip form, so they read back exactly.

As a cell may hold line breaks, a file is read by one task. Folders written here have many
files; give ``one_line_rows=True`` for a huge single file without line breaks in its cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from dispatchlens.functions.time import CANONICAL_TIME_FORMAT, strict_timestamp
from dispatchlens.sources.tables import ACTIVITY_SCHEMA, CALLS_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": CANONICAL_TIME_FORMAT,
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    # Text is kept exactly as written: no trimming on either side.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_INT = r"^[+-]?\d+\z"
_DOUBLE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z|^NaN\z|^[+-]?Infinity\z"


def _without_empty_text(df: DataFrame) -> DataFrame:
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in df.columns])


def read_csv(spark: SparkSession, path: str, schema: StructType | str, one_line_rows: bool = False) -> DataFrame:
    """Headered CSV with a fixed schema bound by position; bad cells become NULL."""
    return _without_empty_text(spark.read.options(**_CSV_OPTIONS, multiLine=not one_line_rows).schema(schema).csv(path))


def read_calls_csv(spark: SparkSession, path: str, one_line_rows: bool = False) -> DataFrame:
    """Call rows from headered CSV files with the seven-column calls schema."""
    return read_csv(spark, path, CALLS_SCHEMA, one_line_rows)


def read_activity_csv(spark: SparkSession, path: str, one_line_rows: bool = False) -> DataFrame:
    """Log rows from headered CSV files, with the event time parsed."""
    rows = read_csv(spark, path, ACTIVITY_SCHEMA, one_line_rows)
    return rows.withColumn("timestamp_parsed", strict_timestamp("timestamp"))


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, compression: str = "none"
) -> None:
    """Headered CSV files in one folder, written in parallel, replacing earlier output.

    With ``compression="gzip"`` they take a fraction of the space; readers notice it by their names.
    """
    w = df.write.mode(mode).options(**_CSV_OPTIONS, compression=compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


_IS_INT, _IS_LONG, _IS_DOUBLE, _IS_TIME, _IS_TEXT = 1, 2, 4, 8, 16


def _kind(cell: Column) -> Column:
    """The narrowest kind that fits a cell, as a bit; 0 for an empty one."""
    whole = F.when(cell.try_cast("int").isNotNull(), _IS_INT).when(cell.try_cast("bigint").isNotNull(), _IS_LONG)
    return (
        F.when(cell.isNull() | (cell == ""), 0)
        .when(cell.rlike(_INT), whole.otherwise(_IS_DOUBLE))
        .when(cell.rlike(_DOUBLE), _IS_DOUBLE)
        .when(strict_timestamp(cell).isNotNull(), _IS_TIME)
        .otherwise(_IS_TEXT)
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest of int, bigint, double, timestamp_ntz or
    string that fits all of its non-empty cells (all-empty stays string).

    One aggregate pass gathers, per column, which kinds of cells it has; the schema follows
    from those. A cell is tested only until its kind is known. Timestamps are recognised only in
    the canonical ``yyyy-MM-dd HH:mm:ss`` form and parsed without any time zone.
    """
    # One cell a row: faster than tests of all columns side by side.
    cells = df.select(F.posexplode(F.array(*[F.col(c).cast("string") for c in df.columns])).alias("at", "cell"))
    found = dict(cells.groupBy("at").agg(F.bit_or(_kind(F.col("cell")))).collect())
    fields = []
    for at, c in enumerate(df.columns):
        kinds = found.get(at, 0)
        if kinds == 0:
            t = StringType()
        elif kinds == _IS_INT:
            t = IntegerType()
        elif kinds <= _IS_INT | _IS_LONG:
            t = LongType()
        elif kinds <= _IS_INT | _IS_LONG | _IS_DOUBLE:
            t = DoubleType()
        elif kinds == _IS_TIME:
            t = TimestampNTZType()
        else:
            t = StringType()
        fields.append(StructField(c, t))
    cols = []
    for f in fields:
        v = F.when(F.col(f.name) != "", F.col(f.name))
        if isinstance(f.dataType, TimestampNTZType):
            cols.append(strict_timestamp(v).alias(f.name))
        elif isinstance(f.dataType, StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(v.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_inferred_csv(spark: SparkSession, path: str, one_line_rows: bool = False) -> DataFrame:
    """Headered CSV with column types inferred from the values (see :func:`infer_types`)."""
    raw = spark.read.options(**_CSV_OPTIONS, multiLine=not one_line_rows).csv(path)
    return infer_types(_without_empty_text(raw))
