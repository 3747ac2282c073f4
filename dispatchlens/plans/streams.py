"""Streaming queries over the raw tables, each run until it has read all that is there.

Progress and results are kept in the folder ``root``; a later call with the same folder goes on
where the last one stopped. By default each call starts in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.operators.storage import run_dir
from dispatchlens.sources.tables import table_path
from dispatchlens.streaming import pipelines


def streaming_sessions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Sessions maintained from the activity log read as a stream."""
    root = root or run_dir(spark, "streaming_sessions")
    pipelines.maintain_enrichment(spark, None, table_path(tables_dir, "agent_activity"), root)
    return pipelines.sessions_table(spark, root)


def streaming_enrichment(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Enriched calls maintained from the call and activity streams."""
    root = root or run_dir(spark, "streaming_enrichment")
    pipelines.maintain_enrichment(
        spark, table_path(tables_dir, "call_records"), table_path(tables_dir, "agent_activity"), root
    )
    return pipelines.enriched_table(spark, root)


def streaming_hourly_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Hourly load maintained from the call and activity streams, late rows included."""
    root = root or run_dir(spark, "streaming_hourly_load")
    pipelines.maintain_enrichment(
        spark, table_path(tables_dir, "call_records"), table_path(tables_dir, "agent_activity"), root,
        with_load=True,
    )
    return pipelines.hourly_load_table(spark, root)


def streaming_call_dedup(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The call stream with repeated call ids dropped."""
    root = root or run_dir(spark, "streaming_call_dedup")
    return pipelines.dedup_calls(spark, table_path(tables_dir, "call_records"), root)


def streaming_call_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Landed calls lines ingested as a stream; the call table."""
    root = root or run_dir(spark, "streaming_call_lines")
    return pipelines.ingest_call_lines(spark, table_path(tables_dir, "landing_lines"), root)
