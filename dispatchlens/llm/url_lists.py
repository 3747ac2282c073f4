"""Judge page captures by the URL lists that were in force when each page was fetched.

Lists change: a site is listed one day and taken off another. Dated additions and removals
become intervals in which an entry holds, and each capture is judged as of its fetch time, so
a list entered today doesn't condemn what was fetched before, and a result can be reproduced.

Captures are never compared with the lists one by one. The distinct hosts are joined with the
entries for any of their parent domains, which gives each host its history; a capture then
looks up the history of its host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.operators.storage import stored

_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"


def host_of(url: Column) -> Column:
    """Host in lower case without a final dot; NULL if the URL has none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _HOST, 1)), r"\.$", "")
    return F.when(host != "", host)


def entry_intervals(events: DataFrame) -> DataFrame:
    """``list``, ``domain``, ``path``, ``valid_from`` and ``valid_to`` (exclusive, NULL: still valid).

    ``events`` has ``list``, ``domain``, ``path`` (a prefix; NULL or empty: the whole domain),
    ``action`` ('add' or 'remove') and ``at``. An entry holds from an addition to the next
    event for the same entry. At equal times a removal counts last. Repeated events change
    nothing; events without list, domain or time are left out.
    """
    clean = (
        events.where(F.col("list").isNotNull() & F.col("at").isNotNull() & F.col("action").isin("add", "remove"))
        .select("list", F.lower("domain").alias("domain"), F.coalesce("path", F.lit("")).alias("path"), "action", "at")
        .where(F.col("domain") != "").distinct()
    )
    order = Window.partitionBy("list", "domain", "path").orderBy("at", "action")
    return (
        clean.withColumn("valid_to", F.lead("at").over(order))
        .where((F.col("action") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("at"))))
        .select("list", "domain", "path", F.col("at").alias("valid_from"), "valid_to")
    )


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``lists``, the sorted names of the lists that held the URL at its ``fetched_at``,
    and ``blocked``, whether there are any.

    An entry covers its domain and all domains below it, and its path with all paths below that:
    ``/en`` covers ``/en/news`` but not ``/enough``.
    URLs without a host and captures without a time are on no list. Other columns stay.
    """
    hosts = captures.select(host_of(F.col("url")).alias("__host")).where("__host is not null").distinct()
    labels = F.split("__host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    entry = F.struct("list", "path", "valid_from", "valid_to")
    history = (
        hosts.select("__host", F.explode(parents).alias("domain"))
        .join(entry_intervals(events), "domain")
        .groupBy("__host").agg(F.collect_list(entry).alias("__history"))
    )
    path, at = F.regexp_extract("url", _PATH, 1), F.col("fetched_at")

    def below(entry: Column) -> Column:
        return (entry == "") | (path == entry) | path.startswith(F.concat(F.rtrim(entry, F.lit("/")), F.lit("/")))

    active = F.filter(
        "__history", lambda e: (e["valid_from"] <= at) & (e["valid_to"].isNull() | (at < e["valid_to"])) & below(e["path"])
    )
    names = F.array_sort(F.array_distinct(F.transform(active, lambda e: e["list"])))
    return (
        captures.drop("lists", "blocked").withColumn("__host", host_of(F.col("url")))
        .join(stored(history, "host-histories"), "__host", "left")
        .withColumn("lists", F.coalesce(names, F.array().cast("array<string>")))
        .withColumn("blocked", F.size("lists") > 0)
        .drop("__host", "__history")
    )
