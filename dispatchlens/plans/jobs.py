"""The two batch jobs and the queries that write and read back tables.

Outputs go under the cluster's shared folder (``spark.checkpoint.dir``), one folder for each job
and input. A run replaces the job's earlier output when all its tables are written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dispatchlens.operators import cleaning, intervals, load, quality, scores, sessions
from dispatchlens.operators.storage import current_output, job_dir, replace_output
from dispatchlens.plans.common import enriched
from dispatchlens.sources import csv as csv_io
from dispatchlens.sources.tables import read_agent_activity, read_call_records


def output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of the job's outputs for one input location; the same in every run."""
    return job_dir(spark, job, input_tag(tables_dir))


def input_tag(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.encode()).hexdigest()[:12]


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_enrichment_job(calls: DataFrame, activity: DataFrame, out: str, csv: bool = False) -> DataFrame:
    """Take raw calls and the login/logout log from any source, clean, sessionize, validate,
    attribute and count. Returns the enriched table as written.

    The folder ``out`` keeps the tables ``enriched`` (gzipped headered CSV files with ``csv``, otherwise
    Parquet), ``sessions``, ``stage_row_counts``, ``assignment_summary`` and ``unassigned_calls``.
    They replace those of the earlier run together, after all are written; a failed run leaves the
    earlier ones in place. ``storage.current_output(spark, out)`` names their folder. Reports are
    computed from the written tables, so no stage runs twice.
    """
    spark = calls.sparkSession
    written: dict[str, DataFrame] = {}

    def write(folder: str) -> None:
        built = _write_parquet(sessions.sessionize(activity), f"{folder}/sessions")
        validated = quality.validate_stations(cleaning.clean_calls(calls), activity)
        enriched_calls = intervals.enrich_calls(validated, built)
        if csv:
            csv_io.write_csv(enriched_calls, f"{folder}/enriched", compression="gzip")
            table = csv_io.read_csv(spark, f"{folder}/enriched", enriched_calls.schema)
        else:
            table = _write_parquet(enriched_calls, f"{folder}/enriched")
        written["enriched"] = table
        for name, report in (
            ("stage_row_counts", quality.stage_row_counts(calls, activity, built, table)),
            ("assignment_summary", quality.assignment_summary(table, built)),
            ("unassigned_calls", quality.unassigned_calls(table)),
        ):
            report.write.mode("overwrite").parquet(f"{folder}/{name}")

    replace_output(spark, out, write)
    return written["enriched"]


def enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch enrichment job; returns the enriched table it wrote."""
    calls, activity = read_call_records(spark, tables_dir), read_agent_activity(spark, tables_dir)
    return run_enrichment_job(calls, activity, output_dir(spark, "enrichment_job", tables_dir))


def run_csv_enrichment_job(spark: SparkSession, calls_path: str, activity_path: str, out: str) -> DataFrame:
    """The enrichment job from files to files: a calls CSV and an activity CSV in, the enriched
    table out as gzipped headered CSV, with the reports beside it (see :func:`run_enrichment_job`)."""
    calls, activity = csv_io.read_calls_csv(spark, calls_path), csv_io.read_activity_csv(spark, activity_path)
    return run_enrichment_job(calls, activity, out, csv=True)


def run_insights_job(spark: SparkSession, enriched_path: str, out: str) -> DataFrame:
    """Read the enriched table and write hourly load, daily load and the agent scorecard, replacing
    those of the earlier run together under ``out``; returns the scorecard as written."""
    table = spark.read.parquet(enriched_path)

    def write(folder: str) -> None:
        card = scores.agent_scorecard(scores.agent_stats(table))
        for name, df in (("hourly_load", load.hourly_load(table)), ("daily_load", load.daily_load(table)), ("agent_scorecard", card)):
            df.write.mode("overwrite").parquet(f"{folder}/{name}")

    return spark.read.parquet(f"{replace_output(spark, out, write)}/agent_scorecard")


def insights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The insights job on the table that the enrichment job wrote for the same input. Where that
    job hasn't run yet, it runs first."""
    source = output_dir(spark, "enrichment_job", tables_dir)
    if current_output(spark, source) is None:
        enrichment_job(spark, tables_dir)
    return run_insights_job(spark, f"{current_output(spark, source)}/enriched", output_dir(spark, "insights_job", tables_dir))


def _write_enriched_csv(spark: SparkSession, tables_dir: str) -> tuple[str, StructType]:
    table = enriched(spark, tables_dir)
    folder = output_dir(spark, "enriched_csv", tables_dir)
    return replace_output(spark, folder, lambda path: csv_io.write_csv(table, path)), table.schema


def sink_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched table as headered CSV and read it back with its schema."""
    return csv_io.read_csv(spark, *_write_enriched_csv(spark, tables_dir))


def scan_inferred_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the enriched CSV back with column types inferred from its values."""
    return csv_io.read_inferred_csv(spark, _write_enriched_csv(spark, tables_dir)[0])


def write_enriched_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched table partitioned by pickup date; a rerun replaces only the
    dates it covers. Returns the folder read back, with ``pickup_date``."""
    path = job_dir(spark, "enriched_by_date", input_tag(tables_dir))
    e = enriched(spark, tables_dir).withColumn("pickup_date", F.to_date("pickup_timestamp"))
    e.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pickup_date").parquet(path)
    return spark.read.parquet(path)
