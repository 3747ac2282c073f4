"""Structured Streaming versions of the enrichment work.

Every query reads its tables as file streams, processes them in micro-batches with a
checkpoint in the shared folder, and can be stopped and restarted at any point: the
streaming checkpoint records which input was consumed, and each micro-batch writes only
folders named after its batch id, so a replayed batch overwrites its own output.

* :func:`dedup_calls` -- one row per call id (``dropDuplicates`` with state).
* :func:`ingest_call_lines` -- landed calls lines parsed into a call table, bad lines
  into a quarantine table.
* :func:`maintain_enrichment` -- calls and activity streams feeding the incremental
  enrichment state (enriched table, hourly load, sessions), corrected as late rows arrive.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dispatchlens.operators import landing as landing_ops
from dispatchlens.plans import incremental
from dispatchlens.sources.landing import parse_calls_lines
from dispatchlens.sources.tables import (
    ACTIVITY_COLUMNS,
    ACTIVITY_SCHEMA,
    CALL_COLUMNS,
    CALLS_SCHEMA,
    LANDING_SCHEMA,
)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet folder -- or a single Parquet file, watched through its folder with a
    name filter -- read as a stream with a fixed schema."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, path):
        folder, name = posixpath.split(path)
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def dedup_calls(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Stream call rows from ``source`` keeping one row per non-NULL call id; rows with a
    NULL id pass through once per occurrence. Output is a Parquet table under ``root``."""
    calls = read_stream(spark, source, CALLS_SCHEMA, max_files)
    keyed = calls.where(F.col("call_id").isNotNull()).dropDuplicates(["call_id"])
    unkeyed = calls.where(F.col("call_id").isNull())
    out = posixpath.join(root, "calls")
    _run(keyed.unionByName(unkeyed).writeStream.format("parquet").option("path", out), posixpath.join(root, "_checkpoint"))
    return spark.read.schema(CALLS_SCHEMA).parquet(out)


def ingest_call_lines(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Stream landed lines; valid calls lines go to ``root/calls``, invalid ones with
    their reason to ``root/quarantine``. Returns the call table."""
    lines = read_stream(spark, source, LANDING_SCHEMA, max_files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid = landing_ops.valid_call_rows(batch).drop("received_at")
        valid.write.mode("overwrite").parquet(posixpath.join(root, "calls", f"batch={batch_id}"))
        landing_ops.quarantine_call_lines(batch).write.mode("overwrite").parquet(
            posixpath.join(root, "quarantine", f"batch={batch_id}")
        )
        batch.unpersist()

    _run(lines.writeStream.foreachBatch(write_batch), posixpath.join(root, "_checkpoint"))
    schema = parse_calls_lines(spark.createDataFrame([], LANDING_SCHEMA)).drop("received_at").schema
    return spark.read.parquet(posixpath.join(root, "calls")).select(*schema.names)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(root, "quarantine")).select("file_name", "line_no", "line", "reason")


def _tagged(calls: DataFrame | None, activity: DataFrame | None) -> DataFrame:
    """Calls and log rows in one stream: ``kind`` plus the columns of both tables."""
    parts = []
    if calls is not None:
        parts.append(
            calls.select(F.lit("call").alias("kind"), *CALL_COLUMNS,
                         *[F.lit(None).cast("string").alias(f"a_{c}") for c in ACTIVITY_COLUMNS])
        )
    if activity is not None:
        parts.append(
            activity.select(F.lit("log").alias("kind"),
                            *[F.lit(None).cast(f.dataType).alias(f.name) for f in CALLS_SCHEMA.fields],
                            *[F.col(c).alias(f"a_{c}") for c in ACTIVITY_COLUMNS])
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def maintain_enrichment(
    spark: SparkSession,
    calls_source: str | None,
    activity_source: str | None,
    root: str,
    max_files: int | None = None,
    with_load: bool = False,
) -> list[incremental.Commit]:
    """Feed the call and/or activity streams into the incremental enrichment state under
    ``root`` (starting empty) and return its commits once all input is consumed.

    Each micro-batch appends its call rows (repeats kept) and log rows, then re-enriches
    the calls the batch can change: a late logout that closes a session shown as
    open, or a late login that splits one, corrects every affected row. ``with_load`` keeps
    the hourly load table up to date, too.
    """
    state = posixpath.join(root, "state")
    if not incremental.read_commits(spark, state):
        incremental.start_state(
            spark, state, spark.createDataFrame([], CALLS_SCHEMA), spark.createDataFrame([], ACTIVITY_SCHEMA)
        )

    calls = read_stream(spark, calls_source, CALLS_SCHEMA, max_files) if calls_source else None
    activity = read_stream(spark, activity_source, ACTIVITY_SCHEMA, max_files) if activity_source else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        n = batch_id + 1
        commits = incremental.read_commits(spark, state)
        if any(c.batch == n for c in commits):
            return
        prev = commits[-1]
        batch = batch.persist()
        new_calls = batch.where(F.col("kind") == "call").select(*CALL_COLUMNS)
        new_log = batch.where(F.col("kind") == "log").select(*[F.col(f"a_{c}").alias(c) for c in ACTIVITY_COLUMNS])
        incremental.apply_batch(spark, state, prev, n, [], appended_calls=new_calls, new_activity=new_log,
                                with_load=with_load)
        batch.unpersist()

    _run(_tagged(calls, activity).writeStream.foreachBatch(apply), posixpath.join(root, "_checkpoint"))
    return incremental.read_commits(spark, state)


def enriched_table(spark: SparkSession, root: str) -> DataFrame:
    return incremental.read_enriched_state(spark, posixpath.join(root, "state"))


def hourly_load_table(spark: SparkSession, root: str) -> DataFrame:
    return incremental.read_hourly_load_state(spark, posixpath.join(root, "state"))


def sessions_table(spark: SparkSession, root: str) -> DataFrame:
    return incremental.read_sessions_state(spark, posixpath.join(root, "state"))
