"""Connected components, and the teams of call-takers and stations that share sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.operators.storage import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in the edges.

    ``edges`` has two columns of one orderable type. Each round hangs every node below the
    smallest node it knows of, first for its larger neighbours, then for the smaller ones
    (alternating large-star and small-star). Distances shrink by half or more, so a chain of
    a million nodes takes some twenty rounds, and no round has more edges than the first.
    """
    a, b = (F.col(c) for c in edges.columns)
    ordered = edges.where(a != b).select(
        F.when(a > b, a).otherwise(b).alias("node"), F.when(a > b, b).otherwise(a).alias("root")
    )
    links, before = cut_lineage(ordered.distinct()), None
    known = cut_lineage(edges.select(a.alias("id")).union(edges.select(b)).where(F.col("id").isNotNull()).distinct())
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            break
        before = now
        both = links.union(links.select(F.col("root"), F.col("node")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        lowest = lowest.select("node", F.when(F.col("low") < F.col("node"), F.col("low")).otherwise(F.col("node")).alias("low"))
        larger = (
            both.join(lowest, "node").where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (
            larger.join(lowest, "node").where(F.col("root") != F.col("low"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
        )
        links = cut_lineage(smaller.union(lowest).distinct())
    return known.join(links.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("root", "id").alias("component")
    )


def agent_station_groups(sessions: DataFrame) -> DataFrame:
    """Per agent: ``group_id`` = the smallest station id (ordinal text order) in its
    connected component of the agent-station graph, and the component's numbers of agents
    and stations.
    """
    edges = cut_lineage(
        sessions.where(F.col("agent_id").isNotNull() & F.col("station_id").isNotNull())
        .select("agent_id", "station_id")
        .distinct()
    )
    # Stations sort before agents, so the smallest node of a component is a station.
    station = F.struct(F.lit(0).alias("kind"), F.col("station_id").alias("name"))
    agent = F.struct(F.lit(1).alias("kind"), F.col("agent_id").alias("name"))
    found = connected_components(edges.select(station.alias("a"), agent.alias("b")))
    labels = cut_lineage(
        found.where(F.col("id.kind") == 1)
        .select(F.col("id.name").alias("agent_id"), F.col("component.name").alias("label"))
    )
    per_group_agents = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_agents"))
    per_group_stations = (
        edges.join(labels, "agent_id").select("label", "station_id").distinct()
        .groupBy("label").agg(F.count(F.lit(1)).alias("group_stations"))
    )
    return (
        labels.join(per_group_agents, "label")
        .join(per_group_stations, "label")
        .select(
            "agent_id",
            F.col("label").alias("group_id"),
            F.col("group_agents").cast("bigint").alias("group_agents"),
            F.col("group_stations").cast("bigint").alias("group_stations"),
        )
    )
